"""Export evaluation runs idempotently from Spark tasks to an experiment tracker.

Each run has an idempotency key derived from its training date and name. If the key exists, the
tracker returns the existing run, so task retries and job restarts create no duplicates.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from datetime import datetime, time, timezone
from typing import Protocol
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import Request, urlopen

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, left, lit, sha2

from shelfcast.schemas import DATE, STRING, TRACKED_RUNS, build_schema
from shelfcast.session import cached
from shelfcast.sources.filesystem import SharedPath
from shelfcast.sources.run_log import experiment_id
from shelfcast.sources.tables import (
    append_rows,
    collect_distinct_dates,
    empty_table,
    read_parquet_or_empty,
)
from shelfcast.tasks import map_rows

_RUN_KEY_SCHEMA = build_schema(training_date=DATE, run_name=STRING)
_EXPORT_RESULT_SCHEMA = build_schema(_RUN_KEY_SCHEMA, tracker_run_id=STRING)
_RUN_DOCUMENT_SCHEMA = build_schema(
    _EXPORT_RESULT_SCHEMA,
    **{n: TRACKED_RUNS[n].dataType for n in ("metrics", "params")},
)
EXPORT_LOG_SCHEMA = build_schema(build_schema(experiment=STRING), _EXPORT_RESULT_SCHEMA)
DEFAULT_CONNECTIONS = 16

_RUN_KEY_TAG = "run_key"
_TIMEOUT_SECONDS = 60


class Tracker(Protocol):
    def deliver(self, runs: DataFrame, experiment: str) -> DataFrame:
        """Export the runs that are not yet in the experiment, creating the experiment if needed.

        ``runs`` has ``training_date``, ``run_name``, ``metrics`` and ``params``. Returns the first
        two columns plus ``tracker_run_id``. The export may be deferred until the result is read.
        """


@dataclass(frozen=True)
class FolderTracker:
    """A drop folder for trackers that the cluster can't reach, with one line of JSON per run:

    ``<folder>/<experiment id>/runs/training_date=<day>/*.json``
    """

    spark: SparkSession
    folder: str

    def deliver(self, runs: DataFrame, experiment: str) -> DataFrame:
        root = self._root(experiment)
        SharedPath(self.spark, f"{root}/experiment.json").create_json(
            {"name": experiment}
        )
        keyed_runs = runs.withColumn("tracker_run_id", _run_key()).select(
            *_RUN_DOCUMENT_SCHEMA.names
        )
        date_filter = col("training_date").isin(
            collect_distinct_dates(runs, "training_date")
        )
        new_runs = keyed_runs.join(
            self.read_runs(experiment).filter(date_filter),
            "tracker_run_id",
            "left_anti",
        )
        rebalanced_runs = new_runs.hint("rebalance", "training_date")
        append_rows(
            rebalanced_runs, f"{root}/runs", "training_date", file_format="json"
        )
        return keyed_runs.select(*_EXPORT_RESULT_SCHEMA.names)

    def read_runs(self, experiment: str) -> DataFrame:
        """Read the experiment's exported runs, each with its ``tracker_run_id``."""
        path = f"{self._root(experiment)}/runs"
        if not SharedPath(self.spark, path).exists():
            return empty_table(self.spark, _RUN_DOCUMENT_SCHEMA)
        return self.spark.read.json(path, _RUN_DOCUMENT_SCHEMA).select(
            *_RUN_DOCUMENT_SCHEMA.names
        )

    def _root(self, experiment: str) -> str:
        return f"{self.folder}/{experiment_id(experiment)}"


def _send_request(request: Request) -> dict:
    with urlopen(request, timeout=_TIMEOUT_SECONDS) as response:
        return json.load(response)


@dataclass(frozen=True)
class RestTracker:
    """An MLflow REST API client that exports runs from ``connections`` parallel tasks.

    The API has no atomic create-if-absent, so disable speculative execution while exporting.
    """

    url: str
    headers: dict[str, str] = field(default_factory=dict, repr=False)
    send: Callable[[Request], dict] = _send_request
    connections: int = DEFAULT_CONNECTIONS

    def deliver(self, runs: DataFrame, experiment: str) -> DataFrame:
        exp_id = self.open_experiment(experiment)

        def log_partition(pending_runs: Iterator[dict]) -> Iterator[dict]:
            for run in pending_runs:
                yield run | {"tracker_run_id": self.log_run(exp_id, run)}

        keyed_runs = runs.withColumn(_RUN_KEY_TAG, _run_key()).repartition(
            self.connections, _RUN_KEY_TAG
        )
        return map_rows(keyed_runs, log_partition, _EXPORT_RESULT_SCHEMA)

    def open_experiment(self, name: str) -> str:
        """Create the experiment if it does not exist, and return its id."""
        # If creation fails for any reason other than a name conflict, the lookup fails too.
        with suppress(HTTPError):
            return self._call("experiments/create", {"name": name})["experiment_id"]
        response = self._call(
            f"experiments/get-by-name?{urlencode({'experiment_name': name})}"
        )
        return response["experiment"]["experiment_id"]

    def log_run(self, exp_id: str, run: dict) -> str:
        """Log the run to the experiment, reusing any run with the same key, and return its id."""
        midnight = datetime.combine(run["training_date"], time(), timezone.utc)
        millis = int(midnight.timestamp()) * 1000
        run_info = self._find_or_create(exp_id, run, millis)
        run_id = run_info["run_id"]
        if run_info["status"] != "FINISHED":
            # A fixed timestamp makes resending a metric idempotent.
            metrics = [
                {**_to_key_value(m), "timestamp": millis, "step": 0}
                for m in run["metrics"]
            ]
            params = [_to_key_value(param) for param in run["params"]]
            self._call(
                "runs/log-batch",
                {"run_id": run_id, "metrics": metrics, "params": params},
            )
            self._call(
                "runs/update",
                {"run_id": run_id, "status": "FINISHED", "end_time": millis},
            )
        return run_id

    def _find_or_create(self, exp_id: str, run: dict, millis: int) -> dict:
        key = run[_RUN_KEY_TAG]
        query = {"experiment_ids": [exp_id], "filter": f"tags.{_RUN_KEY_TAG} = '{key}'"}
        if existing_runs := self._call("runs/search", query).get("runs"):
            return existing_runs[0]["info"]
        new_run = {
            "experiment_id": exp_id,
            "run_name": run["run_name"],
            "start_time": millis,
            "tags": [{"key": _RUN_KEY_TAG, "value": key}],
        }
        return self._call("runs/create", new_run)["run"]["info"]

    def _call(self, endpoint: str, body: dict | None = None) -> dict:
        url = f"{self.url.rstrip('/')}/api/2.0/mlflow/{endpoint}"
        data = None if body is None else json.dumps(body).encode()
        return self.send(
            Request(url, data, {"Content-Type": "application/json", **self.headers})
        )


def open_tracker(
    spark: SparkSession, tracking_uri: str, connections: int = DEFAULT_CONNECTIONS
) -> Tracker:
    """Return a ``RestTracker`` for an HTTP(S) URI, otherwise a ``FolderTracker``."""
    if tracking_uri.startswith(("http://", "https://")):
        return RestTracker(tracking_uri, connections=connections)
    return FolderTracker(spark, tracking_uri)


def export_runs(
    runs: DataFrame, tracker: Tracker, experiment: str, log_path: str
) -> DataFrame:
    """Export the runs that are not yet in the export log at ``log_path``, and record them there.

    Returns the experiment's export log entries.
    """

    def read_export_log() -> DataFrame:
        export_log = read_parquet_or_empty(
            runs.sparkSession, log_path, EXPORT_LOG_SCHEMA
        )
        return export_log.filter(col("experiment") == experiment)

    with cached(runs):
        new_runs = runs.join(read_export_log(), _RUN_KEY_SCHEMA.names, "left_anti")
        results = tracker.deliver(new_runs, experiment).withColumn(
            "experiment", lit(experiment)
        )
        append_rows(results, log_path)
    return read_export_log()


def _run_key() -> Column:
    return left(sha2(concat_ws("/", *_RUN_KEY_SCHEMA.names), 256), lit(32))


def _to_key_value(entry: dict) -> dict:
    return {"key": entry["name"], "value": entry["value"]}
