"""Demand planning views over the forecast archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    flatten,
    max_by,
    row_number,
    sort_array,
    struct,
    trunc,
    when,
)

from shelfcast.functions.forecast_rows import is_forecast
from shelfcast.operators.accuracy import with_actuals
from shelfcast.operators.levels import roll_up
from shelfcast.operators.prediction import PREDICTION_COLUMNS
from shelfcast.schemas import FORECASTS
from shelfcast.settings import DAY_KEYS, SERIES_KEYS

PREVIEW_ROWS = 20


def preview(forecasts: DataFrame, n_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``n_rows`` of a forecast table, latest run first, numbered by ``row_no``."""
    sort_columns = [col("training_date").desc(), *DAY_KEYS]
    row_no = row_number().over(Window.orderBy(*sort_columns)).alias("row_no")
    return (
        forecasts.orderBy(*sort_columns).limit(n_rows).select(row_no, *FORECASTS.names)
    )


def weekly_demand(forecasts: DataFrame) -> DataFrame:
    """Sum the latest run's forecast units per week by store, by item and chain-wide."""
    latest_date = forecasts.agg(F.max("training_date")).scalar()
    run_date = col("training_date")
    per_series = (
        forecasts.filter(
            is_forecast() & (run_date == latest_date) & (col("ds") >= run_date)
        )
        .groupBy(trunc("ds", "week").alias("week_start"), *SERIES_KEYS)
        .agg(count("*").alias("n_days"), F.sum("yhat").alias("units"))
    )
    totals = (F.sum(name).alias(name) for name in ("n_days", "units"))
    return roll_up(per_series, "week_start", *totals)


def keep_newest_forecasts(entries: DataFrame) -> DataFrame:
    """Keep the latest run's forecast per series and day, collecting all run dates in ``runs``.

    The earliest ``batch`` takes precedence within a run, so a run can be resent with extra rows.
    """
    sort_key = struct("training_date", -col("batch"))
    return (
        entries.groupBy(*DAY_KEYS)
        .agg(
            max_by(struct("training_date", *PREDICTION_COLUMNS), sort_key).alias(
                "forecast"
            ),
            sort_array(array_distinct(flatten(collect_list("runs")))).alias("runs"),
        )
        .select(*DAY_KEYS, "forecast.*", "runs")
    )


def restate_actuals(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Update ``y`` in the forecast table with current actuals, adding ``y_before`` and ``action``.

    ``action`` is 'filled' if a missing actual was backfilled, 'restated' if an existing actual
    changed, and null if nothing changed.
    """
    old_y = col("y")
    new_y = coalesce(col("actual").cast("float"), col("y"))
    action = when(old_y.eqNullSafe(new_y), None).when(old_y.isNull(), "filled")
    return (
        with_actuals(forecasts, history, "left")
        .withColumns(
            {"y": new_y, "y_before": old_y, "action": action.otherwise("restated")}
        )
        .select(*FORECASTS.names, "y_before", "action")
    )
