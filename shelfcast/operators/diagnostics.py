"""Diagnostics for saved forecasts: completeness, residuals, anomalies and revisions."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    greatest,
    lit,
    sqrt,
    unix_date,
    when,
)

from shelfcast.functions.columns import all_finite
from shelfcast.functions.forecast_rows import (
    breach_side,
    has_interval,
    is_forecast,
    is_horizon,
)
from shelfcast.functions.metrics import difference
from shelfcast.operators.evaluation import scored_rows
from shelfcast.operators.prediction import PREDICTION_COLUMNS
from shelfcast.settings import DAY_KEYS, HORIZON_DAYS, RUN_KEYS, SERIES_KEYS

RESIDUAL_LAGS = (1, 7)
_RESIDUAL_TOLERANCE = 1e-9


def audit_forecasts(
    forecasts: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Check each run and series for a complete horizon, finite predictions and ordered bounds."""
    is_finite = all_finite(*PREDICTION_COLUMNS)
    is_ordered = col("yhat").between(col("yhat_lower"), col("yhat_upper"))
    origin = F.max(when(~is_horizon(), col("ds")))
    horizon_day = when(is_horizon(), col("ds"))
    # Dates are unique within a run, so the count and both endpoints prove the horizon is complete.
    is_complete = (
        (count(horizon_day) == horizon_days)
        & (datediff(F.min(horizon_day), origin) == 1)
        & (datediff(F.max(horizon_day), origin) == horizon_days)
    )
    audit_df = forecasts.groupBy(*RUN_KEYS).agg(
        count("y").alias("n_history"),
        count(horizon_day).alias("n_horizon"),
        (count("*") - count_if(is_finite)).alias("n_missing"),
        count_if(is_finite & ~is_ordered).alias("n_crossed"),
        coalesce(is_complete, lit(False)).alias("horizon_complete"),
    )
    has_valid_predictions = (col("n_missing") == 0) & (col("n_crossed") == 0)
    return audit_df.withColumn(
        "passed", col("horizon_complete") & has_valid_predictions
    )


def residual_diagnostics(forecasts: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Compute residual mean, standard deviation and autocorrelation per run and series.

    Lags are measured in calendar days, so pairs with a missing date are skipped.
    """
    day_window = Window.partitionBy(*RUN_KEYS).orderBy("day")
    full_window = day_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    lagged_errors = {
        f"error_{lag}": F.max("error").over(day_window.rangeBetween(-lag, -lag))
        for lag in RESIDUAL_LAGS
    }
    residuals = (
        scored_rows(forecasts, cutoff)
        .withColumn("day", unix_date("ds"))
        .withColumns({"mean": avg("error").over(full_window), **lagged_errors})
    )
    centred = col("error") - col("mean")
    sd = sqrt(avg(centred * centred))

    def autocorrelation(lag: int) -> Column:
        products = F.sum(centred * (col(f"error_{lag}") - col("mean")))
        return when(sd >= _RESIDUAL_TOLERANCE, products / F.sum(centred * centred))

    return residuals.groupBy(*RUN_KEYS).agg(
        count("*").alias("n_days"),
        avg("error").alias("mean_residual"),
        sd.alias("sd"),
        *(autocorrelation(lag).alias(f"acf_{lag}") for lag in RESIDUAL_LAGS),
    )


def anomaly_streaks(forecasts: DataFrame) -> DataFrame:
    """Find consecutive days that breach the same interval bound in each series' latest run."""
    latest_runs = forecasts.groupBy(*SERIES_KEYS).agg(
        F.max("training_date").alias("training_date")
    )
    breaches = (
        forecasts.filter(all_finite("y") & has_interval())
        .withColumn("side", breach_side())
        .filter(col("side").isNotNull())
        .join(latest_runs, list(RUN_KEYS), "left_semi")
    )
    # Gaps and islands: date minus row number is constant within a streak, so it identifies it.
    row_number = F.row_number().over(
        Window.partitionBy(*RUN_KEYS, "side").orderBy("ds")
    )
    excess = greatest(difference("y", "yhat_upper"), difference("yhat_lower", "y"))
    return (
        breaches.withColumn("spell", unix_date("ds") - row_number)
        .groupBy(*RUN_KEYS, "side", "spell")
        .agg(
            F.min("ds").alias("first_day"),
            F.max("ds").alias("last_day"),
            count("*").alias("n_days"),
            F.sum(excess).alias("excess"),
        )
        .select(
            *SERIES_KEYS,
            "training_date",
            "first_day",
            "last_day",
            "n_days",
            "side",
            "excess",
        )
    )


def forecast_revisions(forecasts: DataFrame) -> DataFrame:
    """Measure forecast changes between consecutive runs of a series on overlapping dates."""
    predictions = forecasts.filter(is_forecast()).select(*RUN_KEYS, "ds", "yhat")
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("training_date")
    consecutive_runs = (
        predictions.select(*RUN_KEYS)
        .distinct()
        .withColumn("previous_date", F.lag("training_date").over(series_window))
    )
    day_window = Window.partitionBy(*DAY_KEYS).orderBy("training_date")
    revisions = predictions.withColumns(
        {
            "previous_date": F.lag("training_date").over(day_window),
            "previous_yhat": F.lag("yhat").over(day_window),
        }
    )
    change = F.abs(difference("yhat", "previous_yhat"))
    return (
        revisions.groupBy(*RUN_KEYS, "previous_date")
        .agg(
            count("*").alias("n_days"),
            F.sum("previous_yhat").alias("previous_total"),
            F.sum("yhat").alias("new_total"),
            avg(change).alias("mean_change"),
            F.max(change).alias("max_change"),
        )
        .join(consecutive_runs, [*RUN_KEYS, "previous_date"])
    )
