"""Ingest files into the landing zone as ``<landing>/<dataset>/<file name>``, never overwriting.

Each landed file gets one permanent receipt in ``<landing>/receipts``. Files with a receipt are
skipped without being opened. Files are written by Spark tasks, which are safe to retry.
"""

from __future__ import annotations

import hashlib
import io
import posixpath
import re
from collections.abc import Iterator
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    replace,
    struct,
    substring_index,
    when,
)

from shelfcast.functions.parsing import percent_decode
from shelfcast.schemas import BIGINT, CSV_DATASETS, STRING, build_schema
from shelfcast.session import repartition_for_compute
from shelfcast.sources.filesystem import SharedPath, TaskPath
from shelfcast.sources.tables import append_rows, read_parquet_or_empty
from shelfcast.tasks import map_rows

RECEIPTS = build_schema(
    dataset=STRING,
    file_name=STRING,
    upload_id=BIGINT,
    n_bytes=BIGINT,
    sha256=STRING,
    n_skipped=BIGINT,
)

_FILE_KEYS = ["dataset", "file_name"]
_READ_CHUNK_BYTES = 2**20
_MAX_NAME_LENGTH = 240
# Not a valid percent escape, so it can safely mark a name that is empty or continues in a subfolder.
_FILLER = "%-"
# Characters that make Spark skip a file as hidden or partially copied, or treat it as compressed.
_UNSAFE_NAME_PATTERN = re.compile(
    r"^[._]|\.(?=(_COPYING_|gz|gzip|bz2|deflate|lz4|snappy|zstd?)$)", re.I
)


def encode_file_name(file_name: str) -> str:
    """Escape a name to prevent path traversal and keep it visible to Spark. Safe names are kept."""
    escaped = quote(file_name, safe=" ()")
    escaped = _UNSAFE_NAME_PATTERN.sub(lambda match: f"%{ord(match[0]):02X}", escaped)
    segments = re.findall(f".{{1,{_MAX_NAME_LENGTH}}}", escaped)
    return f"{_FILLER}/".join(segments) or _FILLER


def decode_file_name(file_uri: Column) -> Column:
    """Recover a file's original name by reversing the URI encoding, then ``encode_file_name``."""
    filler = quote(_FILLER)
    joined = replace(file_uri, lit(f"{filler}/"))
    encoded = replace(substring_index(joined, "/", -1), lit(filler))
    return when(
        encoded.contains("%"), percent_decode(percent_decode(encoded))
    ).otherwise(encoded)


def get_first_uploads(uploads: DataFrame, landed_files: DataFrame) -> DataFrame:
    """Return the earliest upload and ``n_uploads`` for each new file in a known dataset.

    Uploads are deduplicated without their content, which is repartitioned by the unique upload id.
    This avoids skew from frequently re-uploaded names and balances file writes across tasks.
    """
    known_uploads = uploads.filter(col("dataset").isin(*CSV_DATASETS))
    first_uploads = known_uploads.groupBy(*_FILE_KEYS).agg(
        F.min(struct("uploaded_at", "upload_id"))["upload_id"].alias("upload_id"),
        count("*").alias("n_uploads"),
    )
    new_uploads = first_uploads.join(landed_files, _FILE_KEYS, "left_anti")
    return repartition_for_compute(
        known_uploads.select("upload_id", "content"), "upload_id"
    ).join(new_uploads, "upload_id")


def land_uploads(uploads: DataFrame, landing: str) -> DataFrame:
    """Write the earliest upload for each known dataset and file name, unless the file exists.

    Returns the receipts of all files landed so far. ``n_skipped`` counts the other uploads of the
    same file in that call. If a file exists without a receipt, e.g. after an interrupted run, the
    receipt describes the existing file, and ``upload_id`` is null unless the content matches.
    """
    spark = uploads.sparkSession
    landing_uri = _prepare_landing(spark, landing)

    def write_uploads(candidates: Iterator[dict]) -> Iterator[dict]:
        landing_dir = TaskPath.from_uri(landing_uri)
        for upload in candidates:
            content = upload.pop("content")
            target = (
                landing_dir / upload["dataset"] / encode_file_name(upload["file_name"])
            )
            upload_stats = _compute_size_and_checksum(io.BytesIO(content))
            file_stats = (
                upload_stats
                if target.create(io.BytesIO(content))
                else _compute_size_and_checksum(target.open())
            )
            if file_stats != upload_stats:
                upload["upload_id"] = None
            yield upload | file_stats | {
                "n_skipped": upload["n_uploads"] - (file_stats == upload_stats)
            }

    files = get_first_uploads(uploads, read_receipts(spark, landing))
    files = files.withColumn("content", col("content").cast("binary"))
    append_rows(map_rows(files, write_uploads, RECEIPTS), f"{landing}/receipts")
    return read_receipts(spark, landing)


def land_folder(spark: SparkSession, source: str, landing: str) -> DataFrame:
    """Copy each dataset's files into the landing zone, skipping those that already exist.

    A dataset is read from ``<source>/<dataset>/``, falling back to ``<source>/<dataset>.csv``.
    If any dataset is missing, nothing is copied. Listing and copying run in parallel on the
    executors. Returns receipts as ``land_uploads`` does.
    """
    source_uri = SharedPath(spark, source).uri()
    landing_uri = _prepare_landing(spark, landing)

    def list_files(datasets: Iterator[dict]) -> Iterator[dict]:
        source_dir = TaskPath.from_uri(source_uri)
        for row in datasets:
            for path in _source_paths(source_dir, row["dataset"]):
                yield row | {"path": path, "file_name": posixpath.basename(path)}

    def copy_files(files: Iterator[dict]) -> Iterator[dict]:
        source_dir = TaskPath.from_uri(source_uri)
        landing_dir = TaskPath.from_uri(landing_uri)
        for file in files:
            target = landing_dir / file["dataset"] / encode_file_name(file["file_name"])
            with (source_dir / file["path"]).open() as content:
                target.create(content)
            yield file | _compute_size_and_checksum(target.open()) | {"n_skipped": 0}

    datasets = spark.createDataFrame(pa.table({"dataset": list(CSV_DATASETS)}))
    files = map_rows(
        datasets,
        list_files,
        build_schema(dataset=STRING, file_name=STRING, path=STRING),
    )
    new_files = files.join(read_receipts(spark, landing), _FILE_KEYS, "left_anti")
    append_rows(
        map_rows(repartition_for_compute(new_files, "path"), copy_files, RECEIPTS),
        f"{landing}/receipts",
    )
    return read_receipts(spark, landing)


def read_receipts(spark: SparkSession, landing: str) -> DataFrame:
    """Read the receipts table, which has one row per landed file."""
    return read_parquet_or_empty(spark, f"{landing}/receipts", RECEIPTS)


def find_missing_datasets(spark: SparkSession, landing: str) -> list[str]:
    """Return the datasets that have no landed files yet."""
    landed = read_receipts(spark, landing).agg(collect_set("dataset")).first()[0]
    return [dataset for dataset in CSV_DATASETS if dataset not in landed]


def _prepare_landing(spark: SparkSession, landing: str) -> str:
    for dataset in CSV_DATASETS:
        SharedPath(spark, f"{landing}/{dataset}").make_folder()
    return SharedPath(spark, landing).uri()


def _source_paths(source_dir: TaskPath, dataset: str) -> list[str]:
    if names := [
        name for name in (source_dir / dataset).file_names() if name[0] not in "._"
    ]:
        return [f"{dataset}/{name}" for name in names]
    if (source_dir / f"{dataset}.csv").exists():
        return [f"{dataset}.csv"]
    raise FileNotFoundError(f"{source_dir.path} holds no {dataset} dataset")


def _compute_size_and_checksum(stream: BinaryIO) -> dict:
    n_bytes, digest = 0, hashlib.sha256()
    with stream:
        while chunk := stream.read(_READ_CHUNK_BYTES):
            n_bytes += len(chunk)
            digest.update(chunk)
    return {"n_bytes": n_bytes, "sha256": digest.hexdigest()}
