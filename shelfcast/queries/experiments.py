"""Log and export evaluation runs, and report on runs in the experiment tracker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import tracking
from shelfcast.operators.evaluation import evaluate, evaluation_runs
from shelfcast.plans.evaluation import log_runs
from shelfcast.queries import inputs
from shelfcast.session import new_work_dir
from shelfcast.settings import DEFAULT_EXPERIMENT
from shelfcast.sources.run_log import read_run_log
from shelfcast.sources.tables import read_table
from shelfcast.sources.tracker import export_runs, open_tracker

TRACKER_CONF_KEY = "spark.shelfcast.tracker"


def log_evaluation_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log three metrics and eight parameters per evaluated series and return the run log."""
    log_dir = new_work_dir(spark, "run-log")
    log_runs(_evaluation(spark, data_dir), log_dir)
    return read_run_log(spark, log_dir)


def export_runs_to_tracker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each evaluation run to the tracker once and return the assigned run IDs.

    The tracker address comes from the ``spark.shelfcast.tracker`` session config and defaults
    to a new drop directory.
    """
    export_dir = new_work_dir(spark, "export")
    tracker = open_tracker(
        spark, spark.conf.get(TRACKER_CONF_KEY, f"{export_dir}/drop")
    )
    runs = evaluation_runs(_evaluation(spark, data_dir))
    return export_runs(runs, tracker, DEFAULT_EXPERIMENT, f"{export_dir}/deliveries")


def tracked_run_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten tracked runs into typed rows, flagging those superseded by a task retry."""
    return tracking.flatten_runs(read_table(spark, data_dir, "tracked_runs"))


def best_run_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tracked run with the lowest RMSE per series, with its seasonality settings."""
    return tracking.get_best_runs(read_table(spark, data_dir, "tracked_runs"))


def compare_experiments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare experiments pairwise on the series that both evaluated."""
    return tracking.compare_experiments(read_table(spark, data_dir, "tracked_runs"))


def _evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate(inputs.forecasts(spark, data_dir), inputs.EVALUATION_CUTOFF)
