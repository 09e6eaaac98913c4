"""Baseline forecasts for benchmarking fitted models, implemented without Python UDFs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    count,
    datediff,
    explode,
    lit,
    regr_slope,
    sequence,
    size,
    sqrt,
    try_divide,
    unix_date,
    var_pop,
    weekday,
    when,
)

from shelfcast.functions import metrics
from shelfcast.functions.columns import with_optimizer_barrier, zero_below
from shelfcast.operators.history import with_horizon
from shelfcast.operators.series import filter_days, unpack_series
from shelfcast.settings import HORIZON_DAYS, MIN_DAYS_TO_FIT, SERIES_KEYS

_EPSILON = 1e-7


def weekday_mean_errors(series: DataFrame, cutoff: date = date.max) -> DataFrame:
    """Compute in-sample errors of the weekday-mean baseline per series, before the cutoff."""
    totals = filter_days(lambda ds: (weekday(ds) == col("weekday")) & (ds < cutoff))[
        "y"
    ]
    weekday_sum = aggregate("totals", lit(0.0), lambda acc, y: acc + y)
    error = metrics.difference("y", "yhat")
    return (
        series.withColumn("weekday", explode(sequence(lit(0), lit(6))))
        .select(*SERIES_KEYS, with_optimizer_barrier(totals.alias("totals")))
        .withColumn("yhat", try_divide(weekday_sum, size("totals")))
        .withColumn("y", explode("totals"))
        .groupBy(*SERIES_KEYS)
        .agg(
            count("*").alias("n_days"),
            metrics.mae(error),
            metrics.mse(error),
            metrics.rmse(error),
        )
    )


def weekday_mean_backtest(
    series: DataFrame, cutoffs: Sequence[date], horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute the holdout ``baseline_rmse`` of the weekday-mean baseline per series and cutoff.

    Weekdays with no training data fall back to the overall training mean.
    """
    lead_days = datediff("ds", "cutoff")
    train = when(lead_days < 0, col("y").cast("double"))
    test = when(lead_days.between(0, horizon_days - 1), col("y").cast("double"))
    weekday_stats = (
        unpack_series(series)
        .withColumn("cutoff", explode(lit(list(cutoffs))))
        .groupBy(*SERIES_KEYS, "cutoff", weekday("ds"))
        .agg(
            count(train).alias("n_train"),
            F.sum(train).alias("train_sum"),
            count(test).alias("n_test"),
            avg(test).alias("test_mean"),
            var_pop(test).alias("test_variance"),
        )
    )
    fold = Window.partitionBy(*SERIES_KEYS, "cutoff")
    overall_mean = try_divide(
        F.sum("train_sum").over(fold), F.sum("n_train").over(fold)
    )
    bias = col("test_mean") - coalesce(try_divide("train_sum", "n_train"), overall_mean)
    return (
        weekday_stats.withColumn(
            "squared", col("n_test") * (col("test_variance") + bias**2)
        )
        .groupBy(*SERIES_KEYS, "cutoff")
        .agg(sqrt(try_divide(F.sum("squared"), F.sum("n_test"))).alias("baseline_rmse"))
    )


def linear_trend_forecast(
    history: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Extrapolate each series' least-squares trend over the horizon. ``slope`` is units per day."""
    day = unix_date("ds")
    trends = history.groupBy(*SERIES_KEYS).agg(
        count("*").alias("n_days"),
        regr_slope("y", day).alias("slope"),
        avg(day).alias("mean_day"),
        avg("y").alias("mean_y"),
        F.max("ds").alias("ds_max"),
    )
    yhat = col("mean_y") + col("slope") * (day - col("mean_day"))
    return with_horizon(
        trends.filter(col("n_days") >= MIN_DAYS_TO_FIT), horizon_days
    ).select(
        *SERIES_KEYS,
        "ds",
        zero_below("slope", _EPSILON).alias("slope"),
        zero_below(yhat, _EPSILON).alias("yhat"),
    )
