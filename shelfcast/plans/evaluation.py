"""Evaluation job: read a forecast table, write an evaluation table, and log the runs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators.evaluation import evaluate, evaluation_runs, run_log_entries
from shelfcast.plans.training import FORECASTS_VIEW, register_temp_view
from shelfcast.schemas import EVALUATION
from shelfcast.session import cached
from shelfcast.settings import DEFAULT_EXPERIMENT
from shelfcast.sources.forecast_store import read_forecasts
from shelfcast.sources.run_log import write_run_log
from shelfcast.sources.tables import overwrite_table
from shelfcast.sources.tracker import Tracker, export_runs


def evaluate_and_log(
    spark: SparkSession,
    forecasts_path: str,
    output: str,
    cutoff: date | None = None,
    *,
    log_path: str | None = None,
    experiment: str = DEFAULT_EXPERIMENT,
    tracker: Tracker | None = None,
) -> DataFrame:
    """Evaluate each run and series on its history before ``cutoff`` (the full history if None).

    Logs one run per series to ``log_path`` (default ``<output>/run_log``), and to ``tracker`` if
    provided. Overwrites ``<output>/evaluation`` and returns the written table.
    """
    forecasts = register_temp_view(
        read_forecasts(spark, forecasts_path), FORECASTS_VIEW
    )
    with cached(evaluate(forecasts, cutoff)) as evaluation:
        log_runs(evaluation, log_path or f"{output}/run_log", experiment)
        if tracker:
            export_runs(
                evaluation_runs(evaluation), tracker, experiment, f"{output}/deliveries"
            )
        return overwrite_table(evaluation.to(EVALUATION), f"{output}/evaluation")


def log_runs(
    evaluation: DataFrame, log_path: str, experiment: str = DEFAULT_EXPERIMENT
) -> None:
    """Log each evaluated series. This is a table write, so task retries create no duplicates."""
    write_run_log(run_log_entries(evaluation), log_path, experiment)
