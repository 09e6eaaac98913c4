"""Training job: read sales files, and write a forecast table and optionally the models."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.fitting import fit_models, to_model_table, with_fitted_model
from shelfcast.operators.forecasting import to_forecast_table, explode_forecast
from shelfcast.operators.series import filter_fittable_series, pack_sales
from shelfcast.session import cached
from shelfcast.settings import DEFAULT_SETTINGS, HORIZON_DAYS, ModelSettings
from shelfcast.sources.csv_files import read_sales
from shelfcast.sources.tables import overwrite_table

# Names of the temporary views that expose the sales and forecasts to Spark SQL.
SALES_VIEW = "train"
FORECASTS_VIEW = "new_forecasts"


def register_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register ``df`` as a temporary view and return a DataFrame that reads from it."""
    df.createOrReplaceTempView(view_name)
    return df.sparkSession.table(view_name)


def train_and_forecast(
    spark: SparkSession,
    sales_path: str,
    output: str,
    training_date: date | None = None,
    *,
    save_models: bool = False,
    settings: ModelSettings = DEFAULT_SETTINGS,
    horizon_days: int = HORIZON_DAYS,
    sales_format: str = "csv",
) -> DataFrame:
    """Aggregate sales by day, fit every series, and overwrite ``<output>/forecasts``.

    ``training_date`` defaults to today. ``save_models`` also overwrites ``<output>/models`` with
    the same fitted models. Returns the written forecast table.
    """
    training_date = training_date or date.today()
    sales = register_temp_view(read_sales(spark, sales_path, sales_format), SALES_VIEW)
    fitted = with_fitted_model(pack_sales(sales), settings)
    forecasts = to_forecast_table(
        explode_forecast(filter_fittable_series(fitted), horizon_days), training_date
    )

    def save_forecasts() -> DataFrame:
        return register_temp_view(
            overwrite_table(forecasts, f"{output}/forecasts"), FORECASTS_VIEW
        )

    if not save_models:
        return save_forecasts()
    with cached(fitted):
        overwrite_table(
            to_model_table(fitted, settings, training_date), f"{output}/models"
        )
        return save_forecasts()


def train_models(
    sales: DataFrame,
    output: str,
    training_date: date | None = None,
    settings: ModelSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Fit every series, overwrite ``<output>/models``, and return the written table."""
    return overwrite_table(
        fit_models(pack_sales(sales), settings, training_date), f"{output}/models"
    )
