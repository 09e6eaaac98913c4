"""Streaming jobs on the sales feed: daily history, model accuracy, alerts and forecast refresh."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.operators.accuracy import (
    days_after_training,
    serving_accuracy,
    prefilter_after_training,
)
from shelfcast.operators.alerts import flag_interval_breaches, latest_intervals
from shelfcast.operators.fitting import fit_models, training_rmse
from shelfcast.operators.forecasting import forecast_horizon
from shelfcast.operators.history import daily_totals
from shelfcast.operators.joins import (
    bloom_filter_by_day,
    bloom_filter_by_series,
    prefilter_by_date_range,
)
from shelfcast.operators.models import filter_usable_models
from shelfcast.operators.series import pack_history
from shelfcast.plans.history_upkeep import history_table, merge_sales
from shelfcast.plans.model_upkeep import model_ledger
from shelfcast.schemas import ALERTS, HORIZON, SERVING_ACCURACY
from shelfcast.settings import DAY_KEYS, DEFAULT_SETTINGS, SERIES_KEYS, ModelSettings
from shelfcast.sources.ledger import Ledger, latest_by
from shelfcast.streaming.job import StreamingJob


class DailyHistoryJob(StreamingJob):
    """Maintains daily totals. Late-arriving records update their sale date, however old."""

    sums_by_day = True

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.history = history_table(spark, f"{folder}/history")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        merge_sales(self.history, batch_df, batch_id)

    def result(self) -> DataFrame:
        return self.history.read()


class AccuracyJob(StreamingJob):
    """Tracks the error of ``models`` (one per series) on dates after their training period.

    Errors are computed on daily totals, so the job stores those totals and re-evaluates a series
    whenever one of them changes. Use a new folder for different models.
    """

    needs_same_lookups = True
    sums_by_day = True

    def __init__(self, spark: SparkSession, folder: str, models: DataFrame) -> None:
        super().__init__(spark, folder, models)
        self.models = models
        self.days = history_table(spark, f"{folder}/days")
        latest_by_series = latest_by(*SERIES_KEYS)
        self.accuracy = Ledger(
            spark, f"{folder}/accuracy", SERVING_ACCURACY, latest_by_series
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        out_of_sample = days_after_training(
            prefilter_after_training(daily_totals(batch_df), self.models), self.models
        )
        updated_series = _filter_to_updated_series(
            self.days, self.days.add(out_of_sample, batch_id)
        )
        self.accuracy.add(serving_accuracy(updated_series, self.models), batch_id)

    def result(self) -> DataFrame:
        return self.accuracy.read()


class BreachAlertJob(StreamingJob):
    """Maintains an alert for each day whose running total is outside its latest forecast interval.

    Every day that a batch updates is re-evaluated, and a null ``side`` clears the alert.
    Use a new folder for different forecasts.
    """

    needs_same_lookups = True
    sums_by_day = True

    def __init__(self, spark: SparkSession, folder: str, forecasts: DataFrame) -> None:
        self.intervals = latest_intervals(forecasts)
        super().__init__(spark, folder, self.intervals)
        self.days = history_table(spark, f"{folder}/days")
        self.alerts = Ledger(spark, f"{folder}/alerts", ALERTS, _get_active_alerts)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals = prefilter_by_date_range(daily_totals(batch_df), self.intervals)
        updated_days = self.days.add(
            batch_totals.join(self.intervals, list(DAY_KEYS), "left_semi"), batch_id
        )
        totals = self.days.read(lambda df: bloom_filter_by_day(df, updated_days))
        totals = totals.join(updated_days, list(DAY_KEYS), "left_semi")
        self.alerts.add(flag_interval_breaches(totals, self.intervals), batch_id)

    def result(self) -> DataFrame:
        return self.alerts.read()


class ForecastRefreshJob(StreamingJob):
    """Refits each series updated by a batch on its full history and refreshes its forecast."""

    sums_by_day = True

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: ModelSettings = DEFAULT_SETTINGS,
    ) -> None:
        super().__init__(spark, folder)
        self.settings = settings
        self.history = history_table(spark, f"{folder}/history")
        self.models = model_ledger(spark, f"{folder}/models")
        self.forecasts = Ledger(
            spark, f"{folder}/forecasts", HORIZON, latest_by(*SERIES_KEYS)
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        updated_series = _filter_to_updated_series(
            self.history, merge_sales(self.history, batch_df, batch_id)
        )
        fitted_models = filter_usable_models(
            fit_models(pack_history(updated_series), self.settings)
        )
        models = self.models.add(fitted_models, batch_id)
        self.forecasts.add(forecast_horizon(models, allow_for_youth=True), batch_id)

    def result(self) -> DataFrame:
        """Return each series' training span, RMSE and total units forecast over the horizon."""
        totals = (
            self.forecasts.read()
            .groupBy(*SERIES_KEYS)
            .agg(F.sum("yhat").alias("total"))
        )
        return (
            self.models.read()
            .join(totals, list(SERIES_KEYS))
            .select(
                *SERIES_KEYS,
                "n_days",
                "ds_max",
                training_rmse().alias("rmse"),
                col("total").alias("horizon_total"),
            )
        )


def _filter_to_updated_series(history: Ledger, updates: DataFrame) -> DataFrame:
    """Return the full history of series in ``updates``. Most others are filtered at scan time."""
    updated_keys = updates.select(*SERIES_KEYS).distinct()
    prefiltered = history.read(lambda df: bloom_filter_by_series(df, updated_keys))
    return prefiltered.join(updated_keys, list(SERIES_KEYS), "left_semi")


def _get_active_alerts(verdicts: DataFrame) -> DataFrame:
    return latest_by(*DAY_KEYS)(verdicts).filter(col("side").isNotNull())
