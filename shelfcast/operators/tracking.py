"""Reports on experiment tracker runs, which contain arrays of named metrics and parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    lit,
    max_by,
    reverse,
    struct,
    when,
)

from shelfcast.functions.columns import all_finite, with_optimizer_barrier, utc_day
from shelfcast.functions.metrics import METRIC_COLUMNS
from shelfcast.functions.parsing import parse_as
from shelfcast.operators.joins import left_join_lookup
from shelfcast.schemas import BIGINT, BOOLEAN, DOUBLE, MODELS
from shelfcast.settings import SERIES_KEYS, SETTING_COLUMNS

FINISHED = "FINISHED"

# Regex that a logged parameter of each type must match. String parameters are used as is.
_PARAMETER_PATTERNS = {
    BIGINT: "[0-9]+",
    DOUBLE: r"[0-9]+(?:\.[0-9]+)?",
    BOOLEAN: "True|False",
}


def flatten_runs(runs: DataFrame) -> DataFrame:
    """Flatten each run into one row with typed metric and parameter columns.

    A run is ``superseded`` if a later finished run has the same experiment, run name and UTC day.
    """
    group_keys = ["experiment", "run_name", "day"]
    with_day = runs.withColumn("day", utc_day("started_at"))
    last_finished = (
        with_day.filter(col("status") == FINISHED)
        .groupBy(*group_keys)
        .agg(F.max(_run_sort_key()).alias("last_finished"))
    )
    with_metrics = _pivot_entries(with_day, "metrics", *METRIC_COLUMNS)
    typed = _pivot_entries(
        with_metrics, "params", *SERIES_KEYS, *SETTING_COLUMNS
    ).select(
        "run_id",
        "experiment",
        "run_name",
        "status",
        *(_parameter(name) for name in SERIES_KEYS),
        *(_metric(name) for name in METRIC_COLUMNS),
        *(_parameter(name) for name in SETTING_COLUMNS),
        "day",
        "started_at",
    )
    superseded = coalesce(_run_sort_key() < col("last_finished"), lit(False))
    return left_join_lookup(typed, last_finished, group_keys).select(
        *typed.drop("day", "started_at").columns, superseded.alias("superseded")
    )


def get_best_runs(runs: DataFrame) -> DataFrame:
    """Return the lowest-RMSE run per run name, with its seasonality. Ties go to the latest run."""
    output_columns = (
        "run_id",
        "experiment",
        "rmse",
        "seasonality_mode",
        "yearly_seasonality",
    )
    ranking_key = struct(-col("rmse"), _run_sort_key())
    return (
        _pivot_entries(
            _scored_runs(runs), "params", "seasonality_mode", "yearly_seasonality"
        )
        .groupBy("run_name")
        .agg(
            count("*").alias("n_runs"),
            max_by(struct(*output_columns), ranking_key).alias("best"),
        )
        .select("run_name", "n_runs", "best.*")
    )


def compare_experiments(runs: DataFrame) -> DataFrame:
    """Compute wins, ties and mean RMSE for each pair of experiments, on the series both evaluated.

    Runs are first deduplicated to the latest per experiment and series, so the self-join yields one
    row per series and experiment pair, however many times the series was logged.
    """
    latest = (
        _scored_runs(runs)
        .groupBy("run_name", "experiment")
        .agg(max_by("rmse", _run_sort_key()).alias("rmse"))
    )
    runs_a = latest.toDF("run_name", "experiment_a", "rmse_a")
    runs_b = latest.toDF("run_name", "experiment_b", "rmse_b")
    rmse_a, rmse_b = col("rmse_a"), col("rmse_b")
    return (
        runs_a.join(runs_b, "run_name")
        .filter(col("experiment_a") < col("experiment_b"))
        .groupBy("experiment_a", "experiment_b")
        .agg(
            count("*").alias("n_series"),
            count_if(rmse_a < rmse_b).alias("a_wins"),
            count_if(rmse_b < rmse_a).alias("b_wins"),
            count_if(rmse_a == rmse_b).alias("n_ties"),
            avg(rmse_a).alias("mean_rmse_a"),
            avg(rmse_b).alias("mean_rmse_b"),
        )
    )


def _scored_runs(runs: DataFrame) -> DataFrame:
    finished = runs.filter((col("status") == FINISHED) & col("run_name").isNotNull())
    return _pivot_entries(finished, "metrics", "rmse").filter(all_finite("rmse"))


def _run_sort_key() -> Column:
    return struct("started_at", "run_id")


def _pivot_entries(runs: DataFrame, array_column: str, *names: str) -> DataFrame:
    """Pivot a (name, value) array into one column per name, holding its last value or null."""
    reversed_entries = runs.withColumns(
        {
            "names": reverse(f"{array_column}.name"),
            "values": reverse(f"{array_column}.value"),
        }
    )
    values = (
        get("values", array_position("names", name) - 1).alias(name) for name in names
    )
    return reversed_entries.select("*", with_optimizer_barrier(*values)).drop(
        array_column, "names", "values"
    )


def _metric(name: str) -> Column:
    return when(all_finite(name), col(name)).alias(name)


def _parameter(name: str) -> Column:
    raw_value = col(name)
    data_type = MODELS[name].dataType
    if data_type not in _PARAMETER_PATTERNS:
        return raw_value
    return parse_as(raw_value, _PARAMETER_PATTERNS[data_type], data_type).alias(name)
