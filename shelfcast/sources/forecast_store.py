"""Readers and writers for the forecast, evaluation and model tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.schemas import EVALUATION, FORECASTS, MODELS
from shelfcast.sources.tables import (
    collect_distinct_dates,
    read_parquet,
    overwrite_partitions,
    overwrite_table,
)


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Read the 14-column forecast table from a single run or a multi-run archive."""
    return read_parquet(spark, path, FORECASTS)


def read_evaluation(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, EVALUATION)


def read_models(spark: SparkSession, path: str) -> DataFrame:
    return read_parquet(spark, path, MODELS)


def archive_runs(forecasts: DataFrame, archive_path: str) -> None:
    """Write runs to the archive, overwriting only their ``training_date`` partitions."""
    overwrite_partitions(forecasts.to(FORECASTS), archive_path, "training_date")


def replace_run(forecasts: DataFrame, archive_path: str, training_date: date) -> None:
    """Overwrite the ``training_date`` partition with its forecasts, even if there are none."""
    run_df = forecasts.to(FORECASTS).filter(col("training_date") == training_date)
    if run_df.isEmpty():
        overwrite_table(
            run_df.drop("training_date"),
            f"{archive_path}/training_date={training_date}",
        )
    else:
        archive_runs(run_df, archive_path)


def split_by_training_date(df: DataFrame) -> list[DataFrame]:
    """Return one DataFrame per training date, oldest first."""
    training_dates = collect_distinct_dates(df, "training_date")
    return [
        df.filter(col("training_date") == training_date)
        for training_date in training_dates
    ]
