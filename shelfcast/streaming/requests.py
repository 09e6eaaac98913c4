"""Streaming jobs on the request log: score each request once, and aggregate traffic counts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from shelfcast.functions.columns import utc_day
from shelfcast.operators.scoring import (
    answer,
    hourly_traffic,
    join_models,
    parse_requests,
)
from shelfcast.schemas import SCORED_REQUESTS, BIGINT, DATE, TIMESTAMP, build_schema
from shelfcast.session import cached
from shelfcast.settings import SERIES_KEYS
from shelfcast.sources.ledger import Ledger, sum_by
from shelfcast.sources.tables import (
    append_date_partitions,
    read_parquet_or_empty,
    filter_new_rows,
)
from shelfcast.streaming.job import StreamingJob

TRAFFIC_SCHEMA = build_schema(
    hour_start=TIMESTAMP,
    store=BIGINT,
    n_requests=BIGINT,
    n_no_model=BIGINT,
    n_bad_date=BIGINT,
    n_ok=BIGINT,
)

# One model per series: either a static DataFrame or a callable that loads the current models.
ModelSource = DataFrame | Callable[[], DataFrame]

# A duplicate request keeps its original arrival time, so it can only be in that day's partition.
_PARTITION_COLUMN = "received_day"


class _RequestJob(StreamingJob):
    """Base request job. A callable ``models`` runs per batch, so new models need no restart."""

    def __init__(self, spark: SparkSession, folder: str, models: ModelSource) -> None:
        is_static = isinstance(models, DataFrame)
        super().__init__(spark, folder, *([models] if is_static else []))
        self.read_models = (lambda: models) if is_static else models

    def _new_requests(self, request_log: DataFrame, table_name: str) -> DataFrame:
        """Return the deduplicated requests that are not yet in the job's ``table_name`` table."""
        partition_columns = {_PARTITION_COLUMN: utc_day("received_at")}
        new_rows = filter_new_rows(
            request_log.withColumns(partition_columns),
            f"{self.folder}/{table_name}",
            "request_id",
            _PARTITION_COLUMN,
        )
        return parse_requests(new_rows).withColumns(partition_columns)


class ScoringJob(_RequestJob):
    """Appends one scored row per request. Duplicate requests and newer models never update it."""

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        scored_requests = answer(
            self._new_requests(batch_df, "answers"), self.read_models()
        )
        append_date_partitions(
            scored_requests.select(*SCORED_REQUESTS.names, _PARTITION_COLUMN),
            f"{self.folder}/answers",
            _PARTITION_COLUMN,
        )

    def result(self) -> DataFrame:
        return self.dated_answers().drop(_PARTITION_COLUMN)

    def dated_answers(self) -> DataFrame:
        """Return the scored requests, including the ``received_day`` partition column."""
        schema = build_schema(SCORED_REQUESTS, **{_PARTITION_COLUMN: DATE})
        return read_parquet_or_empty(self.spark, f"{self.folder}/answers", schema)


class TrafficJob(_RequestJob):
    """Counts requests by hour, store and outcome. Each batch counts only new requests."""

    def __init__(self, spark: SparkSession, folder: str, models: ModelSource) -> None:
        super().__init__(spark, folder, models)
        self.traffic = Ledger(
            spark, f"{folder}/traffic", TRAFFIC_SCHEMA, sum_by("hour_start", "store")
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        model_ids = self.read_models().select(*SERIES_KEYS, "model_id")
        with cached(self._new_requests(batch_df, "counted")) as new_requests:
            # Write counts first: if the job stops between writes, a replay sees the requests as new.
            self.traffic.add(
                hourly_traffic(join_models(new_requests, model_ids)), batch_id
            )
            append_date_partitions(
                new_requests.select("request_id", _PARTITION_COLUMN),
                f"{self.folder}/counted",
                _PARTITION_COLUMN,
            )

    def result(self) -> DataFrame:
        return self.traffic.read()
