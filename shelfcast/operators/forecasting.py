"""Build forecast tables with daily predictions over each series' history and forecast horizon."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, date_add, lit, struct, transform

from shelfcast.operators.fitting import run_date, with_fitted_model
from shelfcast.operators.history import horizon_lead_days, with_horizon
from shelfcast.operators.prediction import (
    PREDICTION_COLUMNS,
    predict,
    predict_with_bounds,
    with_interval_terms,
)
from shelfcast.operators.series import (
    get_series_keys,
    last_day,
    filter_fittable_series,
    unpack_series,
)
from shelfcast.schemas import FORECASTS
from shelfcast.settings import (
    DEFAULT_SETTINGS,
    HORIZON_DAYS,
    SERIES_KEYS,
    ModelSettings,
)


def forecast(
    series: DataFrame,
    settings: ModelSettings = DEFAULT_SETTINGS,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Fit and forecast packed series, returning keys, ``ds``, ``y``, ``yhat`` and its bounds.

    ``y`` is null over the horizon. Series that are too short to fit produce no rows.
    """
    predictions = explode_forecast(
        with_fitted_model(filter_fittable_series(series), settings), horizon_days
    )
    return predictions.select(*get_series_keys(series), "ds", "y", *PREDICTION_COLUMNS)


def explode_forecast(
    fitted_df: DataFrame, horizon_days: int = HORIZON_DAYS, allow_for_youth: bool = True
) -> DataFrame:
    """Explode fitted packed series into one prediction row per history and horizon day."""
    horizon = transform(
        horizon_lead_days(horizon_days),
        lambda lead: struct(
            date_add(last_day(), lead).alias("ds"), lit(None).alias("y")
        ),
    )
    series = with_interval_terms(fitted_df).withColumn("days", concat("days", horizon))
    return predict_with_bounds(unpack_series(series), allow_for_youth)


def to_forecast_table(df: DataFrame, training_date: date | None = None) -> DataFrame:
    """Cast predictions to the forecast table schema.

    If the ``training_date`` column is missing, it is set to the given date or the current date.
    """
    if "training_date" not in df.columns:
        df = df.withColumn("training_date", run_date(training_date))
    return df.select([col(field.name).cast(field.dataType) for field in FORECASTS])


def forecast_from_models(
    series: DataFrame, models: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build the forecast table for packed series with a match in ``models``, without refitting."""
    joined_df = series.join(models, list(SERIES_KEYS))
    return to_forecast_table(
        explode_forecast(joined_df, horizon_days, allow_for_youth=False)
    )


def forecast_horizon(
    models: DataFrame, horizon_days: int = HORIZON_DAYS, allow_for_youth: bool = False
) -> DataFrame:
    """Return predictions and bounds after each model's training period, using only the models."""
    horizon_df = with_horizon(with_interval_terms(models), horizon_days)
    predictions = predict_with_bounds(horizon_df, allow_for_youth)
    return predictions.select(*SERIES_KEYS, "ds", *PREDICTION_COLUMNS)


def forecast_components(
    models: DataFrame, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Decompose each horizon prediction into the sum of trend, weekly and yearly components."""
    return predict(with_horizon(models, horizon_days)).select(
        *SERIES_KEYS,
        "ds",
        "seasonality_mode",
        "trend",
        "weekly_effect",
        "yearly_effect",
        "yhat",
    )
