"""Alerts for daily sales that fall outside their prediction interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import max_by

from shelfcast.functions.forecast_rows import breach_side, has_interval, is_horizon
from shelfcast.schemas import ALERTS
from shelfcast.settings import DAY_KEYS


def latest_intervals(forecasts: DataFrame) -> DataFrame:
    """Return the bounds of the latest run with a valid forecast interval, per series and day."""
    bounds = (
        max_by(name, "training_date").alias(name)
        for name in ("yhat_lower", "yhat_upper")
    )
    return (
        forecasts.filter(is_horizon() & has_interval())
        .groupBy(*DAY_KEYS)
        .agg(F.max("training_date").alias("training_date"), *bounds)
    )


def flag_interval_breaches(history: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join daily totals to their intervals and set ``side`` to the breach direction, if any."""
    flagged = history.join(intervals, list(DAY_KEYS)).withColumn("side", breach_side())
    return flagged.select(*ALERTS.names)
