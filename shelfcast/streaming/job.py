"""Base class for streaming jobs: table and checkpoint location, and the two trigger modes."""

from __future__ import annotations

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import AbstractContextManager, ExitStack, contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, count, xxhash64
from pyspark.sql.streaming import StreamingQuery

from shelfcast.session import (
    cached,
    default_setting,
    small_tasks,
    get_num_partitions,
    tasks_sized_for,
)
from shelfcast.sources.filesystem import SharedPath
from shelfcast.sources.ledger import Ledger

logger = logging.getLogger(__name__)

# Unless this is set, Spark launches one listing task per file in a micro-batch.
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


class StreamingJob(ABC):
    """Incrementally processes a stream into tables under ``folder``.

    The checkpoint is stored in the same folder because it must stay consistent with the tables.
    ``lookups`` are the static tables that every batch joins; they are cached while the job runs.
    """

    # Set by jobs that filter sales by their lookup tables. The stored tables would be invalid for
    # different lookups, so the job fails at startup if they have changed.
    needs_same_lookups = False

    # Set by jobs with high-cardinality aggregations (nearly one key per record). They run with
    # ``small_tasks`` so that a large backlog increases task count rather than task size.
    sums_by_day = False

    def __init__(self, spark: SparkSession, folder: str, *lookups: DataFrame) -> None:
        self.spark = spark
        self.folder = folder
        self._lookups = lookups

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch. An interrupted batch is replayed with the same rows and ID."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the job's main output table for the batches processed so far."""

    def compact(self) -> None:
        """Compact the batches in each of the job's ledgers to reduce read cost."""
        for table in vars(self).values():
            if isinstance(table, Ledger):
                table.compact()
                logger.info("no longer needed: %s", table.superseded_folders())

    def catch_up(
        self, stream: DataFrame, compact_every: int | None = None
    ) -> DataFrame:
        """Process all data that has arrived since the last run, stop, and return the result."""
        with self._running(stream, compact_every, availableNow=True) as query:
            query.awaitTermination()
        return self.result()

    def follow(
        self,
        stream: DataFrame,
        interval: str = "1 minute",
        compact_every: int | None = None,
    ) -> AbstractContextManager[StreamingQuery]:
        """Process one micro-batch per interval in the background, until the ``with`` block ends.

        If ``compact_every`` is set, ``compact`` is called every ``compact_every`` batches.
        """
        return self._running(stream, compact_every, processingTime=interval)

    @contextmanager
    def _running(
        self,
        stream: DataFrame,
        compact_every: int | None,
        **trigger_options: str | bool,
    ) -> Iterator[StreamingQuery]:
        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with tasks_sized_for(batch_df) if self.sums_by_day else nullcontext():
                self.process(batch_df, batch_id)
            if compact_every and (batch_id + 1) % compact_every == 0:
                self.compact()

        with ExitStack() as stack:
            n_tasks = get_num_partitions(self.spark)
            stack.enter_context(
                default_setting(self.spark, _LISTING_PARALLELISM_CONF, n_tasks)
            )
            if self.sums_by_day:
                stack.enter_context(small_tasks(self.spark))
            for table in self._lookups:
                stack.enter_context(cached(table))
            if self.needs_same_lookups:
                self._check_lookups()
            writer = stream.writeStream.foreachBatch(process_batch).trigger(
                **trigger_options
            )
            query = writer.start(checkpointLocation=f"{self.folder}/checkpoint")
            stack.callback(query.stop)
            yield query

    def _check_lookups(self) -> None:
        checksums = [
            list(
                table.agg(count("*"), bit_xor(xxhash64(*sorted(table.columns)))).first()
            )
            for table in self._lookups
        ]
        checksum_file = SharedPath(self.spark, f"{self.folder}/lookups.json")
        if (
            not checksum_file.create_json(checksums)
            and checksum_file.read_json() != checksums
        ):
            raise ValueError(
                f"{self.folder} was started with other lookups; use a new folder"
            )
