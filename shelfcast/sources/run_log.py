"""The run log, which stores experiments and their run metrics and parameters in the data lake.

<log>/experiments/<experiment id>.json
<log>/entries/experiment_id=<id>/training_date=<day>/*.parquet
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shelfcast.schemas import RUN_LOG, STRING, build_schema
from shelfcast.sources.filesystem import SharedPath
from shelfcast.sources.tables import read_parquet_or_empty, overwrite_partitions


def experiment_id(name: str) -> str:
    """Return a deterministic, path-safe id for any experiment name."""
    return "e" + hashlib.sha256(name.encode()).hexdigest()[:24]


def open_experiment(spark: SparkSession, log_path: str, name: str) -> str:
    """Create the experiment if it does not exist, and return its id."""
    exp_id = experiment_id(name)
    SharedPath(spark, f"{log_path}/experiments/{exp_id}.json").create_json(
        {"name": name}
    )
    return exp_id


def write_run_log(entries: DataFrame, log_path: str, experiment: str) -> None:
    """Write log entries, overwriting the experiment's partitions for the same training dates."""
    exp_id = open_experiment(entries.sparkSession, log_path, experiment)
    log_df = entries.withColumn("experiment", lit(experiment)).to(RUN_LOG)
    output_df = log_df.withColumn("experiment_id", lit(exp_id))
    overwrite_partitions(
        output_df, f"{log_path}/entries", "experiment_id", "training_date"
    )


def read_run_log(
    spark: SparkSession, log_path: str, experiment: str | None = None
) -> DataFrame:
    """Read the log entries, optionally filtered to one experiment."""
    schema = build_schema(RUN_LOG, experiment_id=STRING)
    entries = read_parquet_or_empty(spark, f"{log_path}/entries", schema)
    if experiment is not None:
        entries = entries.filter(col("experiment_id") == experiment_id(experiment))
    return entries.drop("experiment_id")
