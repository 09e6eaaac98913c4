"""Aggregate sales records into daily history and compute series statistics before fitting.

Records are first summed by series *and day*, so even a hot series is partially aggregated before
the shuffle and distributed by date. After that, a series has at most one row per calendar day,
which makes it safe to window or fit within a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_min,
    col,
    count,
    date_add,
    date_sub,
    explode,
    expr,
    lit,
    sequence,
    size,
    weekday,
)

from shelfcast.functions.columns import all_finite, all_not_null, array_max_abs
from shelfcast.functions.model import fit_status, scale_factor
from shelfcast.schemas import SALES
from shelfcast.settings import HORIZON_DAYS, SERIES_KEYS

_WEEKDAYS = range(7)


def filter_complete_sales(sales: DataFrame) -> DataFrame:
    """Keep records with a non-null date, store, item and sales quantity."""
    return sales.filter(all_not_null(*SALES.names))


def daily_totals(sales: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Aggregate units sold (``y``) and record count (``n_records``) per series and date ``ds``."""
    return (
        filter_complete_sales(sales)
        .groupBy(*keys, col("date").alias("ds"))
        .agg(F.sum("sales").alias("y"), count("*").alias("n_records"))
    )


def daily_history(sales: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Return the training data: ``keys``, ``ds`` and ``y``. Missing dates are not filled in."""
    return daily_totals(sales, keys).drop("n_records")


def weekly_totals(sales: DataFrame, keys: Sequence[str] = SERIES_KEYS) -> DataFrame:
    """Pivot sales into daily totals ``y0`` (Monday) to ``y6`` per series and ``week_start``.

    Also counts ``n_records``. Use this before grouping by series: a hot series is still partially
    aggregated and spread across tasks, but only a seventh of the rows need to be shuffled again.
    """
    week_start = date_sub("date", weekday("date")).alias("week_start")
    totals = [
        expr(f"sum(if(weekday(date) = {n}, sales, null)) AS y{n}") for n in _WEEKDAYS
    ]
    return sales.groupBy(*keys, week_start).agg(count("*").alias("n_records"), *totals)


def week_to_daily_array() -> Column:
    """Convert a ``weekly_totals`` row to an array of (ds, y), omitting days with a null total."""
    days = [
        f"nvl2(y{n}, struct(week_start + {n} AS ds, y{n} AS y), null)"
        for n in _WEEKDAYS
    ]
    return array_compact(array(*map(expr, days))).alias("days")


def series_stats(sales: DataFrame) -> DataFrame:
    """Compute counts, date range and scale per series, even if all its records are incomplete."""
    weekly_df = weekly_totals(sales.filter(all_not_null(*SERIES_KEYS))).select(
        "*", week_to_daily_array()
    )
    n_days = F.sum(size("days"))
    return weekly_df.groupBy(*SERIES_KEYS).agg(
        F.sum("n_records").alias("n_records"),
        n_days.alias("n_days"),
        F.min(array_min("days.ds")).alias("ds_min"),
        F.max(array_max("days.ds")).alias("ds_max"),
        scale_factor(F.max(array_max_abs("days.y"))).alias("y_scale"),
        fit_status(n_days).alias("status"),
    )


def horizon_lead_days(horizon_days: int) -> Column:
    """Return the array 1, 2, ..., ``horizon_days``, which is empty for a horizon of 0."""
    return F.slice(sequence(lit(0), lit(horizon_days)), 2, horizon_days)


def with_horizon(series: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Explode each row into one row per horizon date ``ds``, ``lead_days`` after its ``ds_max``."""
    horizon_df = series.withColumn(
        "lead_days", explode(horizon_lead_days(horizon_days))
    )
    return horizon_df.withColumn("ds", date_add("ds_max", "lead_days"))


def future_frame(
    history: DataFrame,
    horizon_days: int = HORIZON_DAYS,
    include_history: bool = True,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Build the dates to predict: each series' history and the horizon after its last date.

    ``y`` is null for horizon rows and ``lead_days`` is 0 for history rows. The two are unioned,
    so no join is needed to attach the actuals.
    """
    end_dates = history.groupBy(*keys).agg(F.max("ds").alias("ds_max"))
    actuals = history.select(*keys, "ds", "y", lit(0).alias("lead_days"))
    horizon_df = with_horizon(end_dates, horizon_days).drop("ds_max")
    return actuals.filter(lit(include_history)).unionByName(
        horizon_df, allowMissingColumns=True
    )


def shipments_to_sales(
    lineitem: DataFrame, supplier: DataFrame, nation: DataFrame, part: DataFrame
) -> DataFrame:
    """Convert order lines to sales records, mapping supplier region to store, part type to item."""
    regions = supplier.join(nation, col("s_nationkey") == col("n_nationkey"))
    return (
        lineitem.filter(all_finite("l_quantity"))
        .join(regions, col("l_suppkey") == col("s_suppkey"))
        .join(part, col("l_partkey") == col("p_partkey"))
        .select(
            col("l_shipdate").cast("date").alias("date"),
            col("n_regionkey").alias("store"),
            col("p_type").alias("item"),
            col("l_quantity").alias("sales"),
        )
    )
