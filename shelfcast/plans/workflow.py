"""End-to-end workflow on one data lake: land the datasets, train and forecast, evaluate and log.

    <lake>/landing/<dataset>/                   landed files, shared by all runs
    <lake>/run_log/                             the run log, shared by all runs
    <lake>/runs/<run date>/forecasts, models, evaluation, deliveries
    <lake>/runs/<run date>/progress/            one marker file per attempt and per finished stage

A stage is marked finished only after its output is fully written. Restarting the same run date
skips the finished stages and reruns the first unfinished one from scratch.
"""

from __future__ import annotations

import itertools
import logging
from dataclasses import asdict, dataclass
from datetime import date, datetime, timezone
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from shelfcast.plans.evaluation import evaluate_and_log
from shelfcast.plans.training import train_and_forecast
from shelfcast.settings import (
    DEFAULT_EXPERIMENT,
    DEFAULT_SETTINGS,
    RUN_KEYS,
    ModelSettings,
)
from shelfcast.sources.filesystem import SharedPath
from shelfcast.sources.forecast_store import read_evaluation, read_forecasts
from shelfcast.sources.landing import (
    land_folder,
    land_uploads,
    find_missing_datasets,
    read_receipts,
)
from shelfcast.sources.tracker import Tracker

logger = logging.getLogger(__name__)


class MissingDatasetsError(Exception):
    """Raised when a required dataset has not landed. Restart the run once it is available."""


@dataclass
class Workflow:
    """A workflow run for one date. ``source`` is a table of uploads or a directory of datasets.

    The evaluation stage also exports its runs to ``tracker``, if provided. With
    ``wait_for_datasets``, landing fails until the lake has at least one file for every dataset.
    """

    spark: SparkSession
    source: DataFrame | str
    lake: str
    run_date: date
    cutoff: date | None = None
    settings: ModelSettings = DEFAULT_SETTINGS
    experiment: str = DEFAULT_EXPERIMENT
    tracker: Tracker | None = None
    wait_for_datasets: bool = False

    @property
    def landing(self) -> str:
        return f"{self.lake}/landing"

    @property
    def run_log(self) -> str:
        return f"{self.lake}/run_log"

    @property
    def run_folder(self) -> str:
        return f"{self.lake}/runs/{self.run_date}"

    def start(self) -> None:
        """Run the unfinished stages in order, stopping at the first failure."""
        self._check_same_options()
        stages = {"land": self.land, "train": self.train, "evaluate": self.evaluate}
        unfinished = [name for name in stages if not self.finished_in(name)]
        if not unfinished:
            logger.info("run %s is already finished", self.run_date)
            return
        attempt = next(n for n in itertools.count(1) if self._record(f"start-{n}"))
        for name in unfinished:
            logger.info("run %s, start %d: %s", self.run_date, attempt, name)
            stages[name]()
            self._record(name, finished_in=attempt)

    def land(self) -> None:
        """Land all three datasets in one stage, so training never starts on partial input."""
        if isinstance(self.source, str):
            land_folder(self.spark, self.source, self.landing)
        else:
            land_uploads(self.source, self.landing)
        if self.wait_for_datasets and (
            missing := find_missing_datasets(self.spark, self.landing)
        ):
            raise MissingDatasetsError(f"no file has landed of {', '.join(missing)}")

    def train(self) -> None:
        """Fit on every sales file that has landed so far, and save forecasts and models."""
        train_and_forecast(
            self.spark,
            f"{self.landing}/train",
            self.run_folder,
            self.run_date,
            save_models=True,
            settings=self.settings,
        )

    def evaluate(self) -> None:
        """Evaluate the saved forecast table, and log one run per series."""
        evaluate_and_log(
            self.spark,
            f"{self.run_folder}/forecasts",
            self.run_folder,
            self.cutoff,
            log_path=self.run_log,
            experiment=self.experiment,
            tracker=self.tracker,
        )

    def finished_in(self, stage: str) -> int | None:
        """Return the attempt number in which the stage finished, or None if it is unfinished."""
        marker = self._marker(stage)
        return marker.read_json()["finished_in"] if marker.exists() else None

    def output_of(self, stage: str) -> DataFrame:
        """Read a finished stage's output table: landing receipts, forecasts or evaluation."""
        if not self.finished_in(stage):
            raise RuntimeError(
                f"stage {stage!r} of run {self.run_date} has not finished"
            )
        reader, path = {
            "land": (read_receipts, self.landing),
            "train": (read_forecasts, f"{self.run_folder}/forecasts"),
            "evaluate": (read_evaluation, f"{self.run_folder}/evaluation"),
        }[stage]
        return reader(self.spark, path)

    def stage_report(self) -> DataFrame:
        """Return the successful attempt and output row count for each stage of a finished run."""
        counts = [
            self.output_of(stage).agg(
                lit(stage).alias("stage"),
                lit(self.finished_in(stage)).alias("finished_in"),
                count("*").alias("n_out"),
            )
            for stage in ("land", "train", "evaluate")
        ]
        return reduce(DataFrame.union, counts)

    def series_report(self) -> DataFrame:
        """Return each evaluated series' metrics and counts of saved and scored forecast rows."""
        scored_actual = when(col("ds") < (self.cutoff or date.max), col("y"))
        row_counts = (
            self.output_of("train")
            .groupBy(*RUN_KEYS)
            .agg(
                count("*").alias("n_forecast_rows"),
                count(scored_actual).alias("n_scored"),
            )
        )
        return row_counts.join(self.output_of("evaluate"), list(RUN_KEYS))

    def _options(self) -> dict:
        return {
            "cutoff": str(self.cutoff),
            "experiment": self.experiment,
            **asdict(self.settings),
        }

    def _check_same_options(self) -> None:
        """Raise if training finished with different options, since its output can't be reused."""
        marker = self._marker("train")
        if (
            marker.exists()
            and (options := marker.read_json()["options"]) != self._options()
        ):
            raise ValueError(
                f"run {self.run_date} was trained with other options: {options}"
            )

    def _marker(self, name: str) -> SharedPath:
        return SharedPath(self.spark, f"{self.run_folder}/progress/{name}.json")

    def _record(self, name: str, **metadata: int) -> bool:
        now = datetime.now(timezone.utc).isoformat()
        return self._marker(name).create_json(
            {"at": now, "options": self._options(), **metadata}
        )
