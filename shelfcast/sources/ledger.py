"""An append-only, merge-on-read table in which each batch writes only its own changes.

    <table>/batch=<n>/     changes from batch n
    <table>/upto=<n>/      snapshot of batches 0 to n, written by ``compact``

Each folder is one plain Spark write, and is committed once it has a ``_SUCCESS`` marker. A read
merges the latest snapshot with all subsequent batches.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, rank
from pyspark.sql.types import StructType

from shelfcast.schemas import BIGINT, build_schema
from shelfcast.sources.filesystem import SharedPath
from shelfcast.sources.tables import empty_table, read_parquet, get_overwrite_writer

MergeFn = Callable[[DataFrame], DataFrame]

# Aggregating this many distinct keys in one task needs a hash table of about 100 MB.
ROWS_PER_TASK = 1_000_000

_SUCCESS = "_SUCCESS"
_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"


def sum_by(*keys: str) -> MergeFn:
    """Return a merge function that sums the value columns for each key."""

    def merge(entries: DataFrame) -> DataFrame:
        value_columns = [
            name for name in entries.columns if name not in (*keys, "batch")
        ]
        return entries.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in value_columns)
        )

    return merge


def latest_by(*keys: str) -> MergeFn:
    """Return a merge function that keeps the rows from the latest batch for each key."""

    def merge(entries: DataFrame) -> DataFrame:
        batch_rank = rank().over(Window.partitionBy(*keys).orderBy(desc("batch")))
        return entries.withColumn("age", batch_rank).filter(col("age") == 1)

    return merge


@dataclass
class Ledger:
    """A single-writer table of batches numbered from 0. ``compact`` may run concurrently.

    For high-cardinality tables, set ``spread_by`` to the keys so the task count scales with size.
    """

    spark: SparkSession
    path: str
    schema: StructType
    combine: MergeFn
    spread_by: Sequence[str] = ()

    def __post_init__(self) -> None:
        # A table with a commit log has no batch folders and would otherwise be read as empty.
        if SharedPath(self.spark, f"{self.path}/commits").exists():
            raise ValueError(
                f"{self.path} is kept by a commit log; rebuild it in a new folder"
            )

    def n_batches(self) -> int:
        root = SharedPath(self.spark, self.path)
        count = max(self._finished("upto"), default=-1) + 1
        while (root / f"batch={count}/{_SUCCESS}").exists():
            count += 1
        return count

    def add(self, df: DataFrame, batch: int) -> DataFrame:
        """Write the next batch, skipping it if already committed (e.g. on replay after a restart).

        Returns the stored batch, or the input rows if retention has deleted its folder.
        """
        next_batch = self.n_batches()
        folder = f"{self.path}/batch={batch}"
        if not 0 <= batch <= next_batch:
            raise ValueError(f"{self.path} expects batch {next_batch}, not {batch}")
        if batch == next_batch:
            self._write(df, "batch", batch)
        if SharedPath(self.spark, f"{folder}/{_SUCCESS}").exists():
            return read_parquet(self.spark, folder, self.schema)
        return df.to(self.schema)

    def append(self, df: DataFrame) -> None:
        """Write the rows as a new batch. Intended for tables whose merge is idempotent."""
        self._write(df, "batch", self.n_batches())

    def stored_columns(self) -> list[str]:
        """Return the column names of the latest folder, which must exist."""
        return self.spark.read.parquet(f"{self.path}/{self._folders(None)[-1]}").columns

    def read(
        self, filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df
    ) -> DataFrame:
        """Read the merged table, optionally filtering keys with ``filter_fn`` before the merge."""
        return self.combine(self.spread_entries(filter_fn)).select(*self.schema.names)

    def entries(self, apart_after: int | None = None) -> DataFrame:
        """Return the unmerged rows with their ``batch``. Compacted rows carry their snapshot's.

        If ``apart_after`` is set, snapshots that include any later batch are ignored.
        """
        schema = build_schema(self.schema, batch=BIGINT)
        paths = [f"{self.path}/{name}" for name in self._folders(apart_after)]
        if not paths:
            return empty_table(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*paths)

    def spread_entries(
        self,
        filter_fn: Callable[[DataFrame], DataFrame] = lambda df: df,
        apart_after: int | None = None,
    ) -> DataFrame:
        """Filter the ``entries`` and repartition to at most about ``ROWS_PER_TASK`` rows per task.

        Each batch is pre-aggregated, so there are no hot keys. Partial aggregation before the
        shuffle would save little and would hold all of a split's keys in memory.
        """
        entries = self.entries(apart_after)
        # The count reads only the Parquet footers.
        n_tasks = math.ceil(entries.count() / ROWS_PER_TASK) if self.spread_by else 0
        if n_tasks <= 1:
            return filter_fn(entries)
        cores = self.spark.sparkContext.defaultParallelism
        return filter_fn(entries).repartition(max(n_tasks, cores), *self.spread_by)

    def compact(self) -> None:
        """Merge all committed batches into one snapshot. Safe to interrupt."""
        last_batch = self.n_batches() - 1
        if len(self._folders(last_batch)) > 1:
            entries = self.spread_entries(
                lambda df: df.filter(col("batch") <= last_batch), last_batch
            )
            self._write(self.combine(entries), "upto", last_batch)

    def superseded_folders(self) -> list[str]:
        """List the folders made obsolete by compaction. Deleting them is left to retention."""
        *older, latest = self._finished("upto") or [-1]
        names = [f"batch={n}" for n in self._finished("batch") if n <= latest]
        return [
            f"{self.path}/{name}" for name in (*names, *(f"upto={n}" for n in older))
        ]

    def _folders(self, apart_after: int | None) -> list[str]:
        snapshots = [
            n for n in self._finished("upto") if apart_after is None or n <= apart_after
        ]
        batches = range(max(snapshots, default=-1) + 1, self.n_batches())
        return [
            *(f"upto={n}" for n in snapshots[-1:]),
            *(f"batch={n}" for n in batches),
        ]

    def _finished(self, kind: str) -> list[int]:
        names = SharedPath(self.spark, self.path).children_with(f"{kind}=*", _SUCCESS)
        return sorted(int(name.partition("=")[2]) for name in names)

    def _write(self, df: DataFrame, kind: str, batch_id: int) -> None:
        batch_df = df.to(self.schema).withColumn("batch", lit(batch_id).cast(BIGINT))
        writer = get_overwrite_writer(batch_df, f"{self.path}/{kind}={batch_id}")
        if self.spread_by:
            # Files per split are limited, so this bounds rows per split regardless of compression.
            writer = writer.option("maxRecordsPerFile", ROWS_PER_TASK)
        writer.option(_SUCCESS_MARKER_KEY, "true").format("parquet").save()
