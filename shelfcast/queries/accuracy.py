"""In-sample and out-of-sample accuracy queries for saved forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import accuracy, diagnostics, evaluation
from shelfcast.plans.evaluation import evaluate_and_log
from shelfcast.queries import inputs
from shelfcast.queries.inputs import EVALUATION_CUTOFF
from shelfcast.session import new_work_dir


def evaluate_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the evaluation job on the forecast archive and return its output table."""
    archive_path = f"{data_dir}/saved_forecasts.parquet"
    output_dir = new_work_dir(spark, "evaluation")
    return evaluate_and_log(spark, archive_path, output_dir, EVALUATION_CUTOFF)


def accuracy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each run's error metrics by store, by item and overall."""
    return evaluation.accuracy_rollup(
        inputs.forecasts(spark, data_dir), EVALUATION_CUTOFF
    )


def accuracy_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each series' RMSE across consecutive runs."""
    return evaluation.accuracy_drift(
        inputs.forecasts(spark, data_dir), EVALUATION_CUTOFF
    )


def worst_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 series with the highest WAPE (error relative to volume) in each run."""
    return evaluation.worst_series(inputs.forecasts(spark, data_dir), EVALUATION_CUTOFF)


def approx_error_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of the daily error per run and store."""
    return evaluation.error_quantiles(
        inputs.forecasts(spark, data_dir), EVALUATION_CUTOFF
    )


def residual_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bias and residual autocorrelation at 1- and 7-day lags per run and series."""
    return diagnostics.residual_diagnostics(
        inputs.forecasts(spark, data_dir), EVALUATION_CUTOFF
    )


def horizon_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute out-of-sample error against actual sales per run and series."""
    return accuracy.horizon_accuracy(*_forecasts_and_history(spark, data_dir))


def accuracy_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's error metrics by lead time in days."""
    return accuracy.accuracy_by_lead_time(*_forecasts_and_history(spark, data_dir))


def interval_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare empirical and nominal prediction interval coverage for history and horizon."""
    return accuracy.interval_coverage(*_forecasts_and_history(spark, data_dir))


def skill_against_seasonal_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each forecast's MAE with a weekly seasonal naive baseline."""
    return accuracy.skill_against_seasonal_naive(
        *_forecasts_and_history(spark, data_dir)
    )


def _forecasts_and_history(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return inputs.forecasts(spark, data_dir), inputs.history(spark, data_dir)
