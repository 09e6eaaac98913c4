"""Read and write plain Parquet tables. Reads always use an explicit schema."""

from __future__ import annotations

import secrets
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit
from pyspark.sql.types import StructType, TimestampNTZType

from shelfcast import schemas
from shelfcast.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from shelfcast.sources.filesystem import SharedPath

# The tables in a data folder, each stored as ``<name>.parquet`` (a single file or a folder).
INPUT_TABLES = {
    "sales_records": schemas.SALES_FEED,
    "csv_uploads": schemas.UPLOADS,
    "saved_forecasts": schemas.FORECASTS,
    "saved_models": schemas.MODELS,
    "scoring_requests": schemas.REQUESTS,
    "form_posts": schemas.FORM_POSTS,
    "tracked_runs": schemas.TRACKED_RUNS,
    "model_files": schemas.MODEL_FILES,
    "lineitem": build_schema(
        l_partkey=BIGINT,
        l_suppkey=BIGINT,
        l_quantity=DOUBLE,
        l_shipdate=TimestampNTZType(),
    ),
    "supplier": build_schema(s_suppkey=BIGINT, s_nationkey=INT),
    "nation": build_schema(n_nationkey=INT, n_regionkey=INT),
    "part": build_schema(p_partkey=BIGINT, p_type=STRING),
}

FILE_STREAM_OPTIONS = {
    # Process a backlog in micro-batches of this size, so a failure reprocesses at most one of them.
    "maxBytesPerTrigger": 256 * 2**30,
    # Accept files of any age, since a moved file may keep an old modification time.
    "maxFileAge": "36500d",
}

# Matches everything an unpartitioned Spark write leaves in its folder, whether or not it completed.
_OUTPUT_FILES = "{part-*,_*,.*.crc}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the ``INPUT_TABLES`` from a data folder."""
    return read_parquet(spark, f"{data_dir}/{name}.parquet", INPUT_TABLES[name])


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the existing and newly arriving files of one of the ``INPUT_TABLES``."""
    # A file stream requires a folder or a glob; using a glob also supports a single file.
    return stream_parquet(spark, f"{data_dir}/{{{name}.parquet}}", INPUT_TABLES[name])


def stream_parquet(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream Parquet files as they arrive in a folder."""
    return (
        spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS).parquet(folder)
    )


def read_parquet(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a Parquet table with its columns, including partition columns, in schema order."""
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def read_parquet_or_empty(
    spark: SparkSession, path: str, schema: StructType
) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if the path does not exist."""
    if SharedPath(spark, path).exists():
        return read_parquet(spark, path, schema)
    return empty_table(spark, schema)


def empty_table(spark: SparkSession, schema: StructType) -> DataFrame:
    """Return an empty DataFrame that lets the optimizer eliminate downstream joins and unions."""
    null_columns = [
        lit(None).cast(field.dataType).alias(field.name) for field in schema
    ]
    return spark.range(0).select(*null_columns).filter(lit(False))


def collect_distinct_dates(df: DataFrame, date_column: Column | str) -> list[date]:
    """Collect the distinct non-null dates, oldest first. The date range bounds the result size."""
    return sorted(day for (day,) in df.select(date_column).distinct().collect() if day)


def read_date_partitions(
    spark: SparkSession,
    path: str,
    schema: StructType,
    date_column: str,
    dates: Sequence[date],
) -> DataFrame:
    """Read the given ``date_column`` partitions without listing any other partitions."""
    table = SharedPath(spark, path)
    partitions = [f"{date_column}={day}" for day in dates]
    existing_paths = [
        f"{path}/{name}" for name in partitions if (table / name).exists()
    ]
    if not existing_paths:
        return empty_table(spark, schema)
    reader = spark.read.schema(schema).option("basePath", path)
    return reader.parquet(*existing_paths).select(*schema.names)


def get_overwrite_writer(df: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites a job's previous output at ``path``.

    Raises ``FileExistsError`` if the path contains anything else, to guard against mistyped paths.
    """
    folder = SharedPath(df.sparkSession, path)
    if folder.count() != folder.count(_OUTPUT_FILES):
        raise FileExistsError(f"{path} holds something other than a former output")
    return df.write.mode("overwrite").option("path", path)


def overwrite_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite a job's previous output, and return the table read back from storage."""
    get_overwrite_writer(df, path).format("parquet").save()
    return read_parquet(df.sparkSession, path, df.schema)


def overwrite_partitions(df: DataFrame, path: str, *partition_columns: str) -> None:
    """Overwrite only the partitions present in ``df``, staging the new data first."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*partition_columns).parquet(path)


def append_rows(
    df: DataFrame, path: str, *partition_columns: str, file_format: str = "parquet"
) -> None:
    """Append ``df`` without publishing uncommitted output left by an earlier killed write."""
    # A commit publishes all task output staged under its attempt id, which defaults to 0.
    options = {"mapreduce.job.application.attempt.id": secrets.randbelow(2**31)}
    df.write.options(**options).partitionBy(*partition_columns).save(
        path, file_format, "append"
    )


def append_date_partitions(df: DataFrame, path: str, date_column: str) -> None:
    """Append to a date-partitioned table, rebalancing to limit small files and handle skew."""
    append_rows(df.hint("rebalance", date_column), path, date_column)


def filter_new_rows(df: DataFrame, path: str, key: str, date_column: str) -> DataFrame:
    """Return the rows whose ``key`` is not yet in the table partitioned by ``date_column``.

    A key must always map to the same date. The scan is limited to the input's date partitions and
    key range, which skips nearly all data as long as keys increase over time.
    """
    dates, min_key, max_key = df.agg(
        collect_set(date_column), F.min(key), F.max(key)
    ).first()
    existing_df = read_date_partitions(
        df.sparkSession, path, df[[key, date_column]].schema, date_column, dates
    )
    return df.join(
        existing_df.filter(col(key).between(min_key, max_key)), key, "left_anti"
    )


def append_new_rows(df: DataFrame, path: str, key: str, date_column: str) -> None:
    """Append only the rows returned by ``filter_new_rows``, making the write idempotent."""
    append_date_partitions(
        filter_new_rows(df, path, key, date_column), path, date_column
    )
