"""Row-level predicates for forecast tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, when

from shelfcast.functions.columns import all_finite


def is_horizon() -> Column:
    """Check whether the row's date had no actual value at training time."""
    return col("y").isNull()


def is_forecast() -> Column:
    """Check whether the row is a horizon row with a finite prediction."""
    return is_horizon() & all_finite("yhat")


def has_interval() -> Column:
    """Check that both prediction interval bounds are finite and lower <= upper."""
    return all_finite("yhat_lower", "yhat_upper") & (
        col("yhat_lower") <= col("yhat_upper")
    )


def breach_side() -> Column:
    """Return 'high' or 'low' if ``y`` is strictly outside the bounds, otherwise null."""
    y = col("y").cast("double")
    return when(y > col("yhat_upper"), "high").when(y < col("yhat_lower"), "low")
