"""Inspection, maintenance and demand planning queries for the forecast archive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.functions.forecast_rows import is_horizon
from shelfcast.operators import diagnostics, planning
from shelfcast.plans import forecast_upkeep
from shelfcast.queries import inputs
from shelfcast.session import new_work_dir
from shelfcast.sources.forecast_store import archive_runs, read_forecasts, replace_run
from shelfcast.streaming.sales import BreachAlertJob


def preview_saved_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 20 rows of the archive, latest run first."""
    return planning.preview(inputs.forecasts(spark, data_dir))


def audit_saved_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each saved forecast for a complete horizon, no missing values and ordered bounds."""
    return diagnostics.audit_forecasts(inputs.forecasts(spark, data_dir))


def forecast_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure forecast changes between consecutive runs on their overlapping dates."""
    return diagnostics.forecast_revisions(inputs.forecasts(spark, data_dir))


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consecutive days with sales above or below the prediction interval."""
    return diagnostics.anomaly_streaks(inputs.forecasts(spark, data_dir))


def demand_plan_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the latest run's weekly demand by store, by item and overall."""
    return planning.weekly_demand(inputs.forecasts(spark, data_dir))


def replace_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all runs, overwrite the latest with only its horizon rows, and return the archive."""
    forecasts = inputs.forecasts(spark, data_dir)
    archive_dir = new_work_dir(spark, "archive")
    archive_runs(forecasts, archive_dir)
    (latest_training_date,) = forecasts.agg(F.max("training_date")).first()
    if latest_training_date:
        replace_run(forecasts.filter(is_horizon()), archive_dir, latest_training_date)
    return read_forecasts(spark, archive_dir)


def upsert_latest_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all runs into the planning table, keeping the latest forecast per series and day."""
    forecasts = inputs.forecasts(spark, data_dir)
    table_dir = new_work_dir(spark, "latest")
    return forecast_upkeep.merge_latest_forecasts(forecasts, table_dir)


def backfill_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a copy of the archive with up-to-date actuals and return the changed rows."""
    forecasts = inputs.forecasts(spark, data_dir)
    history = inputs.history(spark, data_dir)
    return forecast_upkeep.backfill_actuals(
        forecasts, history, new_work_dir(spark, "backfill")
    )


def stream_interval_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available streamed sales and return the breach alerts that remain active."""
    job = BreachAlertJob(
        spark, new_work_dir(spark, "alerts"), inputs.forecasts(spark, data_dir)
    )
    return job.catch_up(inputs.sales_stream(spark, data_dir))
