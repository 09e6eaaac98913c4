"""Tests that runs are exported to the tracker exactly once despite failures and retries."""

from __future__ import annotations

import json
import sys
from pathlib import Path
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit
from urllib.request import Request

import pytest
from pyspark import TaskContext, cloudpickle
from pyspark.errors import PythonException

from shelfcast.operators.evaluation import evaluate, evaluation_runs
from shelfcast.queries import experiments, experiments_sql, inputs
from shelfcast.sources.tracker import (
    FolderTracker,
    RestTracker,
    export_runs,
    open_tracker,
)
from tests.builders import day
from tests.compare import run_sql

# Pickle the fake server by value because executors can't import the test modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

RUN = {
    "run_key": "made-up-key",
    "training_date": day("2018-01-08"),
    "run_name": "store=4_item17",
    "metrics": [{"name": "mae", "value": 1.5}],
    "params": [{"name": "store", "value": "4"}],
}


class FakeTrackingServer:
    """In-memory MLflow REST server. Call number ``timeout_on_call`` is applied, then times out."""

    def __init__(self, timeout_on_call: int | None = None) -> None:
        self.experiments = []
        self.runs = []
        self.n_calls = 0
        self.lose = timeout_on_call

    def __call__(self, request: Request) -> dict:
        url = urlsplit(request.full_url)
        body = json.loads(request.data) if request.data else parse_qs(url.query)
        response = self.handle(url.path.removeprefix("/api/2.0/mlflow/"), body)
        self.n_calls += 1
        if self.n_calls == self.lose:
            raise TimeoutError
        return response

    def handle(self, endpoint: str, body: dict) -> dict:
        match endpoint:
            case "experiments/create" if body["name"] in self.experiments:
                raise HTTPError(endpoint, 400, "RESOURCE_ALREADY_EXISTS", None, None)
            case "experiments/create":
                self.experiments.append(body["name"])
                return {"experiment_id": str(len(self.experiments) - 1)}
            case "experiments/get-by-name":
                experiment_id = self.experiments.index(*body["experiment_name"])
                return {"experiment": {"experiment_id": str(experiment_id)}}
            case "runs/search":
                matches = [
                    run
                    for run in self.runs
                    if run["tags"][0]["value"] in body["filter"]
                ]
                return {"runs": [{"info": run} for run in matches]} if matches else {}
            case "runs/create":
                self.runs.append(
                    body | {"run_id": str(len(self.runs)), "status": "RUNNING"}
                )
                return {"run": {"info": self.runs[-1]}}
            case "runs/log-batch" | "runs/update":
                self.runs[int(body["run_id"])] |= body
                return {}
        raise HTTPError(endpoint, 404, "ENDPOINT_NOT_FOUND", None, None)


class FileBackedTrackingServer(FakeTrackingServer):
    """Fake server that shares state across tasks through a file. Not safe for concurrent use.

    On each task's first attempt, the second ``runs/create`` call is applied, then times out.
    If ``refuses`` is set, runs for store 2 raise ``ConnectionError``.
    """

    def __init__(self, state_path: Path, refuses: bool = False) -> None:
        super().__init__()
        self.state = state_path
        self.refuses = refuses
        self.n_created = 0

    def handle(self, endpoint: str, body: dict) -> dict:
        if self.refuses and body.get("run_name", "").startswith("store=2"):
            raise ConnectionError("refused on purpose")
        if self.state.exists():
            self.experiments, self.runs = json.loads(self.state.read_text())
        response = super().handle(endpoint, body)
        self.state.write_text(json.dumps([self.experiments, self.runs]))
        self.n_created += endpoint == "runs/create"
        if self.n_created == 2 and TaskContext.get().attemptNumber() == 0:
            raise TimeoutError
        return response


def read_run_documents(tracker_dir: Path) -> list[dict]:
    return [
        json.loads(line) | dict([path.parent.name.split("=")])
        for path in tracker_dir.glob("*/runs/*/*.json")
        for line in path.read_text().splitlines()
    ]


def test_experiment_is_created_once_and_reused():
    tracker = RestTracker("http://tracker.invalid/", send=FakeTrackingServer())
    assert [tracker.open_experiment(name) for name in ("a & b", "c", "a & b")] == [
        "0",
        "1",
        "0",
    ]


@pytest.mark.parametrize("lost_call", [1, 2, 3, 4])
def test_retry_after_timeout_leaves_one_finished_run(lost_call):
    server = FakeTrackingServer(lost_call)
    tracker = RestTracker("http://tracker.invalid", send=server)
    with pytest.raises(TimeoutError):
        tracker.log_run("0", RUN)
    assert tracker.log_run("0", RUN) == tracker.log_run("0", RUN) == "0"

    (run,) = server.runs
    assert (run["run_name"], run["status"]) == ("store=4_item17", "FINISHED")
    assert run["params"] == [{"key": "store", "value": "4"}]
    assert [(metric["key"], metric["value"]) for metric in run["metrics"]] == [
        ("mae", 1.5)
    ]


def test_open_tracker_selects_backend_from_uri(spark, tmp_path):
    assert isinstance(open_tracker(spark, "https://tracker.invalid"), RestTracker)
    assert isinstance(open_tracker(spark, str(tmp_path)), FolderTracker)


def test_exported_runs_match_run_log(spark, any_dir, tmp_path, configure):
    configure({experiments.TRACKER_CONF_KEY: tmp_path})
    deliveries = experiments.export_runs_to_tracker(spark, any_dir)
    actual = {
        (run["training_date"], run["run_name"], entry["name"]): entry["value"]
        for run in read_run_documents(tmp_path)
        for entry in run["metrics"] + run["params"]
    }
    expected = {
        (str(row["training_date"]), row["run_name"], row["name"]): row[
            f"{row['kind']}_value"
        ]
        for row in run_sql(experiments_sql.RUN_LOG, any_dir).to_pylist()
    }
    assert actual == pytest.approx(expected)
    assert deliveries.select("tracker_run_id").distinct().count() == len(expected) // 11


def test_failed_export_resumes_and_rerun_skips_delivered_runs(spark, odd_dir, tmp_path):
    runs = evaluation_runs(evaluate(inputs.forecasts(spark, odd_dir)))
    state_path = tmp_path / "server.json"

    def export(refuses: bool):
        tracker = RestTracker(
            "http://tracker.invalid",
            {},
            FileBackedTrackingServer(state_path, refuses),
            1,
        )
        return export_runs(runs, tracker, "trial", f"{tmp_path}/deliveries").collect()

    with pytest.raises(PythonException, match="refused on purpose"):
        export(refuses=True)
    deliveries = export(refuses=False)
    _, server_runs = json.loads(state_path.read_text())
    assert len(server_runs) == runs.count() and {
        run["status"] for run in server_runs
    } == {"FINISHED"}
    assert sorted(row.tracker_run_id for row in deliveries) == sorted(
        run["run_id"] for run in server_runs
    )

    state_path.write_text(json.dumps([["trial"], []]))
    assert (
        len(export(refuses=True)) == len(server_runs)
        and not json.loads(state_path.read_text())[1]
    )


def test_folder_tracker_deduplicates_runs_when_delivery_log_is_lost(
    spark, odd_dir, tmp_path
):
    runs = evaluation_runs(evaluate(inputs.forecasts(spark, odd_dir)))
    tracker = FolderTracker(spark, f"{tmp_path}/drop")
    for attempt, input_runs in enumerate(
        (runs.filter("run_name LIKE 'store=1%'"), runs)
    ):
        deliveries = export_runs(
            input_runs, tracker, "trial", f"{tmp_path}/deliveries-{attempt}"
        )
        assert (
            deliveries.count()
            == len(read_run_documents(tmp_path / "drop"))
            == input_runs.count()
        )
