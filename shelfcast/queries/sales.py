"""Queries on the sales feed and its daily history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators import features, feed_quality, fitting, history, sale_days
from shelfcast.plans.history_upkeep import get_changes_since, history_table, merge_sales
from shelfcast.plans.training import SALES_VIEW, register_temp_view
from shelfcast.queries import inputs
from shelfcast.session import new_work_dir
from shelfcast.streaming.sales import DailyHistoryJob


def daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum units sold per store, item and day, and register the sales records as a temp view."""
    return history.daily_history(
        register_temp_view(inputs.sales(spark, data_dir), SALES_VIEW)
    )


def series_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' size, date range and scale, and whether it can be fitted."""
    return history.series_stats(inputs.sales(spark, data_dir))


def future_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each series' prediction dates: its history with actuals, plus the forecast horizon."""
    return history.future_frame(inputs.history(spark, data_dir))


def history_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing date ranges in each series, including trailing gaps."""
    return sale_days.find_history_gaps(inputs.history(spark, data_dir))


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build features for each history day: scaled time, scaled sales and seasonal Fourier terms."""
    return features.model_features(inputs.series(spark, data_dir))


def place_changepoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the candidate trend changepoints for each series."""
    return sale_days.changepoints(inputs.history(spark, data_dir))


def trim_history_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outliers (spikes and double-counted days) that would distort a fit."""
    return fitting.detect_history_outliers(inputs.series(spark, data_dir))


def sales_feed_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incomplete, duplicate, negative and late records by store and month."""
    return feed_quality.feed_quality(inputs.sales(spark, data_dir))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly counts of active series, stores and items for sizing the training job."""
    return feed_quality.active_series_by_month(inputs.sales(spark, data_dir))


def merge_new_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the initial history, merge two incremental batches, and report the changes."""
    sales = inputs.sales(spark, data_dir)
    received_at = col("received_at")
    first_cutoff, second_cutoff = inputs.MERGE_TIMES
    table = history_table(spark, new_work_dir(spark, "history"))
    merge_sales(table, sales.filter(received_at < first_cutoff), batch=0)
    merge_sales(
        table,
        sales.filter((received_at >= first_cutoff) & (received_at < second_cutoff)),
        batch=1,
    )
    merge_sales(table, sales.filter(received_at >= second_cutoff), batch=2)
    return get_changes_since(table, batch=0)


def stream_daily_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process all available streamed sales and return the resulting daily history."""
    job = DailyHistoryJob(spark, new_work_dir(spark, "live-history"))
    return job.catch_up(inputs.sales_stream(spark, data_dir))
