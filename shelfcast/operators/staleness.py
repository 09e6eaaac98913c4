"""Detect series whose model is stale relative to their sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, when

from shelfcast.functions import metrics
from shelfcast.functions.columns import utc_day
from shelfcast.operators.fitting import input_hash
from shelfcast.operators.history import filter_complete_sales
from shelfcast.operators.prediction import predict
from shelfcast.operators.series import filter_fittable_series, unpack_series
from shelfcast.settings import MIN_DAYS_TO_FIT, SERIES_KEYS


def find_series_needing_refit(
    feed: DataFrame, models: DataFrame, requests: DataFrame
) -> DataFrame:
    """Return series that have no model, or have new or late-arriving sales since training.

    ``n_requests`` counts the distinct requests for each series, to help prioritize refits.
    """
    keys = list(SERIES_KEYS)
    days = (
        filter_complete_sales(feed)
        .groupBy(*keys, "date")
        .agg(utc_day(F.max("received_at")).alias("last_received"))
    )
    has_no_model = col("model_id").isNull()
    is_new = has_no_model | (col("date") > col("ds_max"))
    is_late = ~is_new & (col("last_received") > col("training_date"))
    n_new = col("n_new_days")
    n_late = col("n_late_days")
    stale_series = (
        days.join(models, keys, "left")
        .groupBy(*keys, "model_id")
        .agg(
            count("*").alias("n_days"),
            count_if(is_new).alias("n_new_days"),
            count_if(is_late).alias("n_late_days"),
        )
        .filter((col("n_days") >= MIN_DAYS_TO_FIT) & (n_new + n_late > 0))
    )
    request_counts = requests.groupBy(*keys).agg(
        count_distinct("request_id").alias("n_requests")
    )
    reason = (
        when(has_no_model, "no_model")
        .when(n_late > 0, "late_sales")
        .otherwise("new_sales")
    )
    return (
        stale_series.join(request_counts, keys, "left")
        .select(*keys, "model_id", reason.alias("reason"), n_new, n_late, "n_requests")
        .fillna({"n_requests": 0})
    )


def find_changed_series(
    series: DataFrame, models: DataFrame, settings: ModelSettings
) -> DataFrame:
    """Return fittable packed series with no model trained on the same history and settings."""
    hashed = filter_fittable_series(series).select("*", input_hash(settings))
    return hashed.join(models, [*SERIES_KEYS, "input_hash"], "left_anti").drop(
        "input_hash"
    )


def model_rmse(series: DataFrame, models: DataFrame) -> DataFrame:
    """Compute each model's ``rmse`` over the days of its packed series."""
    days = unpack_series(series.join(models, list(SERIES_KEYS)))
    return (
        predict(days)
        .groupBy(*SERIES_KEYS)
        .agg(metrics.rmse(metrics.difference("y", "yhat")))
    )
