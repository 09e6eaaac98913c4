"""Evaluate saved forecasts and models against subsequent actuals from the daily ``history``."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    last,
    lit,
    max_by,
    min_by,
    try_divide,
    weekday,
    when,
)

from shelfcast.functions import metrics
from shelfcast.functions.columns import all_finite, zero_below
from shelfcast.functions.forecast_rows import has_interval, is_forecast, is_horizon
from shelfcast.operators.joins import prefilter_by_date_range
from shelfcast.operators.models import get_latest_model_pairs
from shelfcast.operators.prediction import predict
from shelfcast.settings import DAY_KEYS, RUN_KEYS, SERIES_KEYS

_EPSILON = 1e-9


def with_actuals(
    forecasts: DataFrame, history: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join each day's sales as ``actual``. Days without records are treated as missing, not 0."""
    return forecasts.join(_actuals_for(forecasts, history), list(DAY_KEYS), how)


def horizon_accuracy(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute bias and error metrics per run and series over horizon days that have actuals."""
    error = _forecast_error()
    return (
        with_actuals(forecasts.filter(is_forecast()), history)
        .groupBy(*RUN_KEYS)
        .agg(
            count("*").alias("n_days"),
            metrics.bias(error),
            metrics.mae(error),
            metrics.mse(error),
            metrics.rmse(error),
        )
    )


def accuracy_by_lead_time(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute error metrics per run and lead time (days since the series' last observation)."""
    origins = (
        forecasts.filter(~is_horizon())
        .groupBy(*RUN_KEYS)
        .agg(F.max("ds").alias("origin"))
    )
    error = _forecast_error()
    return (
        with_actuals(forecasts.filter(is_forecast()), history)
        .join(origins, list(RUN_KEYS))
        .filter(col("ds") > col("origin"))
        .groupBy("training_date", datediff("ds", "origin").alias("lead_days"))
        .agg(
            count("*").alias("n_series"),
            metrics.mae(error),
            metrics.rmse(error),
            metrics.wape(error, "actual"),
        )
    )


def interval_coverage(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute empirical and nominal prediction interval coverage per run, store and segment."""
    intervals = forecasts.filter(has_interval())
    in_sample = intervals.filter(all_finite("y")).withColumns(
        {"segment": lit("history"), "outcome": col("y").cast("double")}
    )
    out_of_sample = with_actuals(intervals.filter(is_horizon()), history).withColumns(
        {"segment": lit("horizon"), "outcome": col("actual").cast("double")}
    )
    is_below = col("outcome") < col("yhat_lower")
    is_above = col("outcome") > col("yhat_upper")
    return (
        in_sample.unionByName(out_of_sample.drop("actual"))
        .groupBy("training_date", "store", "segment")
        .agg(
            count("*").alias("n_days"),
            count_if(is_below).alias("n_below"),
            count_if(is_above).alias("n_above"),
            (count_if(~is_below & ~is_above) / count("*")).alias("coverage"),
            avg("interval_width").alias("nominal"),
            avg(metrics.difference("yhat_upper", "yhat_lower")).alias("mean_width"),
        )
    )


def skill_against_seasonal_naive(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    """Compute each forecast's MAE relative to a seasonal naive baseline.

    The baseline repeats the last observed total for the same weekday.
    """
    weekday_window = (
        Window.partitionBy(*RUN_KEYS, weekday("ds"))
        .orderBy("ds")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    naive = last(when(all_finite("y"), col("y")), ignorenulls=True).over(weekday_window)
    paired = forecasts.withColumn("naive", naive).filter(
        is_forecast() & col("naive").isNotNull()
    )
    return (
        paired.join(
            _actuals_for(forecasts.filter(is_forecast()), history), list(DAY_KEYS)
        )
        .groupBy(*RUN_KEYS)
        .agg(
            count("*").alias("n_days"),
            metrics.mae(_forecast_error()),
            metrics.mae(metrics.difference("naive", "actual")).alias("naive_mae"),
        )
        .withColumn("relative_mae", try_divide("mae", "naive_mae"))
    )


def days_after_training(history: DataFrame, models: DataFrame) -> DataFrame:
    """Join each series' history to its model, keeping only the days after the training period."""
    return history.join(models, list(SERIES_KEYS)).filter(col("ds") > col("ds_max"))


def prefilter_after_training(history: DataFrame, models: DataFrame) -> DataFrame:
    """Apply a cheap date prefilter before ``days_after_training``.

    Useful when most of the history predates the end of training.
    """
    return prefilter_by_date_range(history, models, "ds_max", lit(date.max))


def serving_accuracy(history: DataFrame, models: DataFrame) -> DataFrame:
    """Compute bias and error metrics for each series' model on days after its training period."""
    error = metrics.difference("yhat", "y")
    return (
        predict(days_after_training(history, models))
        .groupBy(*SERIES_KEYS, "model_id")
        .agg(
            count("*").alias("n_days"),
            metrics.bias(error),
            metrics.mae(error),
            metrics.rmse(error),
        )
        .withColumns(
            {name: zero_below(name, _EPSILON) for name in ("bias", "mae", "rmse")}
        )
    )


def compare_model_versions(history: DataFrame, saved_models: DataFrame) -> DataFrame:
    """Compare each series' current and previous models on days that neither was trained on.

    New models are served without prior validation, so this is where retraining regressions surface.
    """
    model_pairs = get_latest_model_pairs(saved_models)
    days = prefilter_after_training(history, saved_models).join(
        model_pairs, list(SERIES_KEYS)
    )
    is_current = col("is_current")
    error = metrics.difference("yhat", "y")
    return (
        predict(days.filter(col("ds") > col("last_seen")))
        .groupBy(*SERIES_KEYS)
        .agg(
            max_by("model_id", is_current).alias("model_id"),
            min_by("model_id", is_current).alias("previous_id"),
            count_if(is_current).alias("n_days"),
            metrics.mae(when(is_current, error)),
            metrics.mae(when(~is_current, error)).alias("previous_mae"),
        )
        .withColumn(
            "is_worse", col("mae") > col("previous_mae") * (1 + _EPSILON) + _EPSILON
        )
    )


def _actuals_for(forecasts: DataFrame, history: DataFrame) -> DataFrame:
    return prefilter_by_date_range(history, forecasts).select(
        *DAY_KEYS, col("y").alias("actual")
    )


def _forecast_error() -> Column:
    """Return the signed error, which is positive when the forecast is too high."""
    return metrics.difference("yhat", "actual")
