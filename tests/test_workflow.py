"""Tests of the training job and its workflow, including recovery from failures."""

from __future__ import annotations

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from shelfcast.operators.forecasting import forecast_from_models
from shelfcast.operators.models import get_current_models
from shelfcast.operators.series import pack_sales
from shelfcast.plans.submission import write_submission
from shelfcast.plans.training import train_and_forecast
from shelfcast.plans.workflow import MissingDatasetsError, Workflow
from shelfcast.queries import inputs
from shelfcast.queries.lake import land_train_evaluate, rerun_workflow_on_new_uploads
from shelfcast.settings import ModelSettings
from shelfcast.solvers import seasonal
from shelfcast.sources.forecast_store import read_forecasts, read_models
from shelfcast.sources.run_log import read_run_log
from shelfcast.sources.tables import read_table
from tests.compare import assert_same_rows

STAGES = ("land", "train", "evaluate")


class SimulatedFailure(Exception):
    pass


@pytest.fixture
def workflow_on(spark, odd_dir):
    uploads = read_table(spark, odd_dir, "csv_uploads")
    return lambda lake_dir: Workflow(spark, uploads, str(lake_dir), inputs.RUN_DATE)


def fail_during_stage(workflow: Workflow, stage: str, table_name: str) -> None:
    """Run the workflow and fail at the end of ``stage``, leaving a corrupt file in its table."""
    run_stage = getattr(workflow, stage)

    def run_then_fail() -> None:
        run_stage()
        Path(workflow.run_folder, table_name, "part-99999.parquet").write_bytes(
            b"PAR1 cut short"
        )
        raise SimulatedFailure

    setattr(workflow, stage, run_then_fail)
    with pytest.raises(SimulatedFailure):
        workflow.start()


def modification_times(directory: Path) -> dict[Path, int]:
    files = (path for path in directory.rglob("*") if path.is_file())
    return {path: path.stat().st_mtime_ns for path in files}


def test_resumed_run_matches_uninterrupted_run(spark, workflow_on, tmp_path):
    baseline = workflow_on(tmp_path / "unbroken")
    lake_dir = tmp_path / "stopped"
    baseline.start()

    fail_during_stage(workflow_on(lake_dir), "train", "forecasts")
    assert not Path(workflow_on(lake_dir).run_folder, "evaluation").exists()
    with pytest.raises(RuntimeError, match="has not finished"):
        workflow_on(lake_dir).output_of("train")
    landing_mtimes = modification_times(lake_dir / "landing")
    fail_during_stage(workflow_on(lake_dir), "evaluate", "evaluation")
    resumed = workflow_on(lake_dir)
    resumed.start()

    assert [resumed.finished_in(stage) for stage in STAGES] == [1, 2, 3]
    assert modification_times(lake_dir / "landing") == landing_mtimes
    for stage in STAGES:
        assert_same_rows(resumed.output_of(stage), baseline.output_of(stage))
    assert_same_rows(
        read_run_log(spark, resumed.run_log), read_run_log(spark, baseline.run_log)
    )

    final_mtimes = modification_times(lake_dir)
    workflow_on(lake_dir).start()
    with pytest.raises(ValueError, match="other options"):
        replace(
            workflow_on(lake_dir), settings=ModelSettings(interval_width=0.8)
        ).start()
    assert modification_times(lake_dir) == final_mtimes


def test_run_resumes_after_missing_dataset_lands(workflow_on, tmp_path):
    workflow = replace(workflow_on(tmp_path), wait_for_datasets=True)
    with pytest.raises(MissingDatasetsError, match="of test"):
        replace(workflow, source=workflow.source.filter("dataset <> 'test'")).start()
    assert not Path(workflow.run_folder, "forecasts").exists()
    replace(workflow, source=workflow.source.filter("dataset = 'test'")).start()
    assert [workflow.finished_in(stage) for stage in STAGES] == [2, 2, 2]


def test_daily_runs_are_tracked_once_and_match_standalone_runs(
    spark, data_dir, tmp_path
):
    tracked_runs = rerun_workflow_on_new_uploads(spark, data_dir)
    assert tracked_runs.select("n_runs").distinct().collect() == [(1,)]
    uploads = read_table(spark, data_dir, "csv_uploads")
    initial_uploads = uploads.filter(col("uploaded_at") < inputs.FIRST_UPLOAD_CUTOFF)
    initial_uploads.write.parquet(f"{tmp_path}/csv_uploads.parquet")
    for run_date, input_dir in (
        (inputs.RUN_DATE, str(tmp_path)),
        (inputs.NEXT_RUN_DATE, data_dir),
    ):
        expected = land_train_evaluate(spark, input_dir).drop(
            "training_date", "n_forecast_rows"
        )
        actual = tracked_runs.filter(col("training_date") == run_date)
        assert_same_rows(
            actual.select(
                [actual[name].cast(dtype) for name, dtype in expected.dtypes]
            ),
            expected,
        )


def test_training_overwrites_output_and_registers_views(spark, odd_dir, tmp_path):
    sales_path = f"{inputs.landing(spark, odd_dir)}/train"
    output_dir = str(tmp_path)
    train_and_forecast(spark, sales_path, output_dir, inputs.RUN_DATE)
    forecasts = train_and_forecast(spark, sales_path, output_dir, horizon_days=7)

    stored = read_forecasts(spark, f"{output_dir}/forecasts")
    assert forecasts.select("training_date").distinct().collect() == [(date.today(),)]
    assert_same_rows(spark.sql("SELECT * FROM new_forecasts"), stored)
    assert spark.sql("SELECT sum(sales) FROM train WHERE store = 5").collect() == [(5,)]
    assert forecasts.filter("store = 5").count() == 2 + 7


def test_saved_models_reproduce_saved_forecasts(spark, odd_dir, tmp_path):
    forecasts = train_and_forecast(
        spark,
        f"{inputs.landing(spark, odd_dir)}/train",
        str(tmp_path),
        save_models=True,
        settings=ModelSettings(
            0.8, seasonality_mode="additive", yearly_seasonality=False
        ),
    )
    models = get_current_models(read_models(spark, f"{tmp_path}/models"))
    assert_same_rows(
        forecast_from_models(pack_sales(spark.table("train")), models), forecasts
    )


def test_training_fits_each_series_once_when_saving_models(
    spark, odd_dir, tmp_path, monkeypatch
):
    n_fits = spark.sparkContext.accumulator(0)
    original_fit = seasonal.fit_seasonal_model

    def count_and_fit(days, y, settings):
        n_fits.add(1)
        return original_fit(days, y, settings)

    monkeypatch.setattr(seasonal, "fit_seasonal_model", count_and_fit)
    sales_path = f"{inputs.landing(spark, odd_dir)}/train"
    train_and_forecast(spark, sales_path, str(tmp_path), save_models=True)
    assert n_fits.value == read_models(spark, f"{tmp_path}/models").count()


def test_submission_is_written_as_csv_with_header(spark, odd_dir, tmp_path):
    submission = write_submission(spark, inputs.landing(spark, odd_dir), str(tmp_path))
    sales_by_id = {}
    for part_file in tmp_path.glob("submission/*.csv"):
        header, *rows = csv.reader(part_file.read_text().splitlines())
        assert header == ["id", "sales"]
        sales_by_id |= {
            int(row_id): float(sales) if sales else None for row_id, sales in rows
        }
    assert sales_by_id == dict(submission.select("id", "sales").collect())
