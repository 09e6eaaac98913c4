"""Backtest models on held-out days.

Each packed series is split at every cutoff and fitted with every candidate within a single task,
so additional cutoffs and candidates cost CPU but no extra shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, datediff, explode, lit, row_number, size

from shelfcast.functions import metrics
from shelfcast.functions.columns import with_optimizer_barrier
from shelfcast.operators.baselines import weekday_mean_backtest
from shelfcast.operators.fitting import with_fitted_model
from shelfcast.operators.prediction import (
    PREDICTION_COLUMNS,
    predict_with_bounds,
    with_interval_terms,
)
from shelfcast.operators.series import (
    filter_days,
    filter_fittable_series,
    unpack_series,
)
from shelfcast.settings import (
    ADDITIVE,
    DAY_KEYS,
    DEFAULT_SETTINGS,
    HORIZON_DAYS,
    MULTIPLICATIVE,
    SERIES_KEYS,
    ModelSettings,
)

SEASONALITY_CANDIDATES = tuple(
    ModelSettings(seasonality_mode=mode, yearly_seasonality=yearly)
    for mode in (MULTIPLICATIVE, ADDITIVE)
    for yearly in (True, False)
)


def holdout_forecast(
    series: DataFrame,
    cutoff: date,
    settings: ModelSettings = DEFAULT_SETTINGS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Train on the days before the cutoff and predict the observed days within the horizon."""
    predictions = _held_out_predictions(series, [cutoff], [settings], horizon_days)
    return predictions.select(*DAY_KEYS, "y", *PREDICTION_COLUMNS)


def rolling_backtest(
    series: DataFrame,
    cutoffs: Sequence[date],
    settings: ModelSettings = DEFAULT_SETTINGS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Compute holdout errors of the model and the weekday-mean baseline per series and cutoff."""
    cutoffs = sorted(set(cutoffs))
    error = metrics.difference("y", "yhat")
    model_errors = (
        _held_out_predictions(series, cutoffs, [settings], horizon_days)
        .groupBy(*SERIES_KEYS, "cutoff", "n_train", "n_test")
        .agg(metrics.mae(error), metrics.rmse(error))
    )
    baseline_errors = weekday_mean_backtest(series, cutoffs, horizon_days)
    return model_errors.join(baseline_errors, [*SERIES_KEYS, "cutoff"])


def select_seasonality(
    series: DataFrame, cutoff: date, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute holdout RMSE per series and seasonality candidate, and mark the best as ``chosen``.

    Ties are broken in favour of the default settings: multiplicative mode, then yearly seasonality.
    """
    rank_window = Window.partitionBy(*SERIES_KEYS).orderBy(
        "rmse", col("seasonality_mode") != MULTIPLICATIVE, ~col("yearly_seasonality")
    )
    return (
        _held_out_predictions(series, [cutoff], SEASONALITY_CANDIDATES, horizon_days)
        .groupBy(
            *SERIES_KEYS, "seasonality_mode", "yearly_seasonality", "n_train", "n_test"
        )
        .agg(metrics.rmse(metrics.difference("y", "yhat")))
        .withColumn("chosen", row_number().over(rank_window) == 1)
    )


def _held_out_predictions(
    series: DataFrame,
    cutoffs: Sequence[date],
    candidates: Sequence[ModelSettings],
    horizon_days: int,
) -> DataFrame:
    """Return one prediction per series, cutoff, candidate and test day."""
    train = filter_days(lambda ds: ds < col("cutoff"))
    test = filter_days(lambda ds: datediff(ds, "cutoff").between(0, horizon_days - 1))
    sizes = {
        "n_train": size("days").cast("bigint"),
        "n_test": size("test").cast("bigint"),
    }
    folds = (
        series.withColumn("cutoff", explode(lit(list(cutoffs))))
        .select(
            *SERIES_KEYS,
            "cutoff",
            with_optimizer_barrier(train.alias("days"), test.alias("test")),
        )
        .withColumns(sizes)
        .filter(col("n_test") > 0)
    )
    models = with_interval_terms(
        with_fitted_model(filter_fittable_series(folds), *candidates)
    )
    test_days = unpack_series(models.drop("days").withColumnRenamed("test", "days"))
    return predict_with_bounds(test_days, allow_for_youth=True)
