"""Read CSV files with a header into an explicit schema, nulling bad fields and keeping all records.

Spark's CSV source is more lenient than ``functions.parsing`` and silently drops some malformed
lines. Files are therefore scanned as text, which still splits large files across tasks, and parsed
with column expressions. Reading takes a single pass and no shuffle.
"""

from __future__ import annotations

import codecs
import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    get,
    left,
    length,
    size,
    struct,
    trim,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from shelfcast.functions.columns import with_optimizer_barrier
from shelfcast.functions.parsing import csv_fields, parse_csv_value, is_plain_csv
from shelfcast.schemas import BIGINT, BOOLEAN, SALES, build_schema
from shelfcast.sources.filesystem import TaskPath
from shelfcast.sources.landing import decode_file_name
from shelfcast.sources.tables import FILE_STREAM_OPTIONS, read_parquet

_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": True}
_LINE_METADATA_SCHEMA = build_schema(position=BIGINT, is_header=BOOLEAN)


def read_records(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a CSV file or folder as ``file_name``, ``place`` and the schema's fields.

    ``place`` is the sort key for records within a file. Both extra columns are pruned if unused.
    """
    return _parse_records(spark.read.text(path, **_TEXT_OPTIONS), schema)


def stream_records(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """Stream CSV files as they arrive in a folder, with the same columns as ``read_records``."""
    reader = spark.readStream.options(**FILE_STREAM_OPTIONS)
    return _parse_records(reader.text(folder, **_TEXT_OPTIONS), schema)


def read_sales(spark: SparkSession, path: str, file_format: str = "csv") -> DataFrame:
    """Sale records (date, store, item, sales) from CSV files or a typed Parquet table."""
    if file_format == "csv":
        return read_records(spark, path, SALES).select(*SALES.names)
    if file_format == "parquet":
        return read_parquet(spark, path, SALES)
    raise ValueError(f"sales come as 'csv' or 'parquet', not {file_format!r}")


def validate_lines(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse each line once, returning its location, the schema's fields and any failure ``reason``.

    Raw text is retained only for invalid lines. Cache or write the result before passing it to
    ``get_valid_records`` and ``get_invalid_lines``, as a second scan may split files differently.
    """
    is_record = ~_is_blank() & ~col("is_header")
    reason = when(~is_record, None).when(size("fields") < len(schema), "short_line")
    for name in schema.names:
        reason = reason.when(col(name).isNull(), f"bad_{name}")
    lines = _parse_lines(
        _with_line_positions(_extract_lines(spark.read.text(path, **_TEXT_OPTIONS))),
        schema,
    )
    return lines.withColumn("reason", reason).select(
        *("file", "split", "position", "reason", *schema.names),
        is_record.alias("is_record"),
        when(col("reason").isNotNull(), col("line")).alias("line"),
    )


def get_valid_records(validated_df: DataFrame, schema: StructType) -> DataFrame:
    """Return the schema's fields and ``file_name`` for each record that passed validation."""
    valid_df = validated_df.filter(col("is_record") & col("reason").isNull())
    return valid_df.select(*schema.names, _file_name())


def get_invalid_lines(validated_df: DataFrame) -> DataFrame:
    """Return ``file_name``, ``line_no``, ``line`` and ``reason`` for each invalid record.

    Valid lines are only counted, so they are never shuffled.
    """
    running_total = F.sum("count").over(Window.partitionBy("file").orderBy("split"))
    splits = validated_df.groupBy("file", "split").count()
    line_no = (col("n_before") + col("position")).alias("line_no")
    return (
        validated_df.filter(col("reason").isNotNull())
        .join(
            splits.withColumn("n_before", running_total - col("count")),
            ["file", "split"],
        )
        .select(_file_name(), line_no, "line", "reason")
    )


def _parse_records(text_df: DataFrame, schema: StructType) -> DataFrame:
    lines = _with_line_positions(_extract_lines(text_df)).filter(
        ~_is_blank() & ~col("is_header")
    )
    sort_key = struct("split", "position").alias("place")
    return _parse_lines(lines, schema).select(_file_name(), sort_key, *schema.names)


def _extract_lines(text_df: DataFrame) -> DataFrame:
    value = col("value")
    line = when(value.endswith("\r"), left(value, length(value) - 1)).otherwise(value)
    return text_df.select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        line.alias("line"),
    )


def _with_line_positions(lines: DataFrame) -> DataFrame:
    """Add each line's 1-based ``position`` within its split and an ``is_header`` flag.

    A window would shuffle all the text, and a join with each file's first line would scan it twice.
    A scan yields each split's lines consecutively, so counting runs of equal split ids gives the
    same result within the partition, without sending any text to Python. The header is a split's
    first non-blank line, provided that all earlier splits are blank.
    """

    def compute_line_metadata(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        last_id, line_count, seen_text = None, 0, False
        for batch in batches:
            ids, has_text = (
                batch.field(n).to_numpy(zero_copy_only=False) for n in range(2)
            )
            positions = np.zeros(len(ids), np.int64)
            is_header = np.zeros(len(ids), bool)
            for indices in np.split(
                np.arange(len(ids)), np.flatnonzero(ids[1:] != ids[:-1]) + 1
            ):
                if ids[indices[0]] != last_id:
                    last_id = ids[indices[0]]
                    line_count = 0
                    seen_text = False
                positions[indices] = line_count + 1 + np.arange(len(indices))
                line_count += len(indices)
                if not seen_text and has_text[indices].any():
                    first_idx = indices[has_text[indices].argmax()]
                    seen_text = True
                    split_info = batch.field(2)[first_idx].as_py()
                    is_header[first_idx] = not (
                        split_info and _has_text_before(**split_info)
                    )
            yield pa.StructArray.from_arrays(
                [positions, is_header], _LINE_METADATA_SCHEMA.names
            )

    non_first_split = when(col("split") > 0, struct("file", "split"))
    # The result depends on neighbouring rows, so the optimizer must not push filters past the UDF.
    metadata_udf = arrow_udf(
        compute_line_metadata, _LINE_METADATA_SCHEMA
    ).asNondeterministic()
    metadata = metadata_udf(
        struct(xxhash64("file", "split"), ~_is_blank(), non_first_split)
    )
    return lines.withColumn("marks", metadata).select(*lines.columns, "marks.*")


def _has_text_before(file: str, split: int) -> bool:
    """Return whether an earlier split has a non-blank line. Usually reads only the first line."""
    offset = 0
    with io.BufferedReader(TaskPath.from_uri(file).open()) as lines:
        for line in lines:
            if offset > split:
                break
            text = line if offset else line.removeprefix(codecs.BOM_UTF8)
            if text.removesuffix(b"\n").removesuffix(b"\r").strip(b" "):
                return True
            offset += len(line)
    return False


def _parse_lines(lines: DataFrame, schema: StructType) -> DataFrame:
    line = col("line")
    fields_df = lines.withColumns(
        {"fields": csv_fields(line), "is_plain": is_plain_csv(line, schema)}
    )
    values = []
    for position, field in enumerate(schema):
        text = get("fields", position)
        value = when(col("is_plain"), text.try_cast(field.dataType))
        values.append(
            value.otherwise(parse_csv_value(text, field.dataType)).alias(field.name)
        )
    return fields_df.select("*", with_optimizer_barrier(*values))


def _is_blank() -> Column:
    return trim("line") == ""


def _file_name() -> Column:
    return decode_file_name(col("file")).alias("file_name")
