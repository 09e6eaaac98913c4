"""Packed series: one row per series, with its keys and then ``days``, a sorted array of (ds, y).

Packing lets a series be split at cutoffs, fitted, and exploded into predictions within one
stage, with no join back to the history. The array has one element per calendar day regardless
of the number of source records, so a century of history is about a megabyte.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    collect_list,
    element_at,
    flatten,
    inline_outer,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from shelfcast.functions.columns import with_optimizer_barrier
from shelfcast.operators.history import (
    filter_complete_sales,
    week_to_daily_array,
    weekly_totals,
)
from shelfcast.session import repartition_for_compute
from shelfcast.settings import MIN_DAYS_TO_FIT, SERIES_KEYS

Solver = Callable[[np.ndarray, np.ndarray], object]


def pack_sales(sales: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Aggregate sales records into packed daily series. Any columns can be the series keys."""
    weeks = repartition_for_compute(
        weekly_totals(filter_complete_sales(sales), keys), *keys
    )
    grouped = weeks.groupBy(*keys).agg(
        collect_list(week_to_daily_array()).alias("weeks")
    )
    # Arrays sort by their first element, which puts the weeks in chronological order.
    return grouped.select(
        *keys, with_optimizer_barrier(flatten(sort_array("weeks")).alias("days"))
    )


def pack_history(history: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Pack a history in one shuffle. It must have no nulls and one row per series and day."""
    days = sort_array(collect_list(struct("ds", "y")))
    return (
        repartition_for_compute(history, *keys).groupBy(*keys).agg(days.alias("days"))
    )


def unpack_series(series: DataFrame) -> DataFrame:
    """Explode ``days`` into one row per day, with ``ds`` and ``y`` columns."""
    # The array is never empty. inline_outer avoids the non-empty filter, which would build it twice.
    return series.select("*", inline_outer("days")).drop("days")


def get_series_keys(series: DataFrame) -> list[str]:
    """Return the key columns of a packed series, which are those preceding ``days``."""
    return series.columns[: series.columns.index("days")]


def first_day() -> Column:
    return element_at("days", 1)["ds"]


def last_day() -> Column:
    return element_at("days", -1)["ds"]


def filter_days(condition: Callable[[Column], Column]) -> Column:
    """Return the elements of ``days`` whose date satisfies the condition."""
    return F.filter("days", lambda day: condition(day["ds"]))


def filter_fittable_series(series: DataFrame) -> DataFrame:
    """Keep the packed series that have enough days to fit a model."""
    return series.where(size("days") >= MIN_DAYS_TO_FIT)


def solve_series(solver: Solver, result_type: DataType) -> Column:
    """Apply ``solver(epoch_days, values)`` to each packed series using an Arrow UDF."""
    arrow_type = to_arrow_type(result_type)

    def solve(dates: pa.Array, values: pa.Array) -> pa.Array:
        results = [
            solver(
                ds.values.view(pa.int32()).to_numpy(), y.values.to_numpy().astype(float)
            )
            for ds, y in zip(dates, values)
        ]
        return pa.array(results, arrow_type)

    # Solvers are deterministic. The flag only stops the optimizer from duplicating a costly call.
    return arrow_udf(solve, result_type).asNondeterministic()("days.ds", "days.y")
