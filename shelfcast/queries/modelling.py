"""Model fitting, forecasting and backtesting queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators import backtesting, baselines, cold_start, fitting
from shelfcast.operators.forecasting import forecast
from shelfcast.operators.history import shipments_to_sales
from shelfcast.operators.models import filter_usable_models
from shelfcast.operators.series import pack_sales
from shelfcast.plans.model_upkeep import refit_changed, trained_models_table
from shelfcast.plans.training import train_models
from shelfcast.queries import inputs
from shelfcast.session import new_work_dir
from shelfcast.settings import SERIES_KEYS, ModelSettings
from shelfcast.sources.tables import read_table
from shelfcast.streaming.sales import ForecastRefreshJob


def fit_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one model per series, and return the saved coefficients."""
    sales = inputs.sales(spark, data_dir)
    output_dir = new_work_dir(spark, "models")
    summary_cols = ("n_days", "ds_min", "ds_max", "y_scale", "status")
    coefficient_cols = ("k", "m", "sigma", "changepoints", "deltas", "weekly", "yearly")
    models = train_models(sales, output_dir, inputs.RUN_DATE)
    return models.select(*SERIES_KEYS, *summary_cols, *coefficient_cols)


def fit_additive_to_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each series' additive model, with sparse trend changes, to its exact optimum."""
    return fitting.fit_additive_optimum(inputs.series(spark, data_dir))


def fit_trend_times_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend with seven multiplicative weekday factors to each series."""
    return fitting.fit_trend_times_weekday(inputs.series(spark, data_dir))


def forecast_store_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard forecast at store level, fitting one model to each store's total sales."""
    return forecast(pack_sales(inputs.sales(spark, data_dir), ["store"]))


def forecast_without_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard forecast with outlier days excluded from training but kept in the output."""
    return forecast(inputs.series(spark, data_dir), ModelSettings(trim_outliers=True))


def forecast_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the standard forecast on warehouse order lines, by supplier region and part type."""
    table_names = ("lineitem", "supplier", "nation", "part")
    sales = shipments_to_sales(
        *(read_table(spark, data_dir, name) for name in table_names)
    )
    return forecast(pack_sales(sales))


def forecast_new_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast four weeks for cold-start series using item-level and chain-level patterns."""
    series = inputs.series(spark, data_dir)
    return cold_start.forecast_young_series(series, inputs.COLD_START_CUTOFF)


def linear_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extrapolate each series' linear trend over the forecast horizon."""
    return baselines.linear_trend_forecast(inputs.history(spark, data_dir))


def weekday_mean_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' weekday-mean baseline error on the days the evaluation job scores."""
    return baselines.weekday_mean_errors(
        inputs.series(spark, data_dir), inputs.EVALUATION_CUTOFF
    )


def holdout_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predictions and actuals for a 90-day holdout period."""
    return backtesting.holdout_forecast(
        inputs.series(spark, data_dir), inputs.HOLDOUT_CUTOFF
    )


def rolling_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest each series against the weekday-mean baseline at three successive cutoffs."""
    return backtesting.rolling_backtest(
        inputs.series(spark, data_dir), inputs.BACKTEST_CUTOFFS
    )


def select_model_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate four seasonality settings on each series' holdout period and flag the best."""
    return backtesting.select_seasonality(
        inputs.series(spark, data_dir), inputs.HOLDOUT_CUTOFF
    )


def refit_changed_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on on-time records, then refit only the series changed by late-arriving records."""
    sales = inputs.sales(spark, data_dir)
    work_dir = new_work_dir(spark, "refit")
    on_time_sales = sales.filter(col("received_at") < inputs.FIRST_TRAINING_TIME)
    initial_models = fitting.fit_models(
        pack_sales(on_time_sales), training_date=inputs.RUN_DATE
    )
    trained_models_table(spark, work_dir).append(filter_usable_models(initial_models))
    return refit_changed(pack_sales(sales), work_dir)


def stream_refresh_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh models and forecasts from the sales stream and return a per-series summary."""
    job = ForecastRefreshJob(spark, new_work_dir(spark, "live-forecasts"))
    return job.catch_up(inputs.sales_stream(spark, data_dir))
