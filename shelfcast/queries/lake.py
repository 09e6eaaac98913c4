"""Land, read and validate uploaded files, and run the downstream forecasting jobs."""

from __future__ import annotations

from contextlib import suppress
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.operators.evaluation import delivered_metrics
from shelfcast.plans import training
from shelfcast.plans.quarantine import quarantine_bad_lines
from shelfcast.plans.submission import write_submission
from shelfcast.plans.workflow import MissingDatasetsError, Workflow
from shelfcast.queries import inputs
from shelfcast.schemas import BIGINT, DATE, SALES, SERIES, build_schema
from shelfcast.session import new_work_dir
from shelfcast.settings import DEFAULT_EXPERIMENT, RUN_KEYS
from shelfcast.sources.csv_files import read_records, stream_records
from shelfcast.sources.landing import read_receipts
from shelfcast.sources.tables import empty_table, read_table
from shelfcast.sources.tracker import FolderTracker
from shelfcast.streaming.files import FileIngestJob


def land_files_if_absent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the first upload of each file in a new data lake and list the landed files."""
    return read_receipts(spark, inputs.landing(spark, data_dir))


def read_sales_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all records from the landed sales files, setting missing or malformed fields to null."""
    return read_records(spark, _sales_path(spark, data_dir), SALES).drop("place")


def quarantine_bad_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the sales lines training would skip and return them with location and reason."""
    output_dir = new_work_dir(spark, "validation")
    return quarantine_bad_lines(spark, _sales_path(spark, data_dir), output_dir)


def stream_ingest_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the landed sales files into a typed table and return per-file ingestion stats."""
    records = stream_records(spark, _sales_path(spark, data_dir), SALES)
    return FileIngestJob(spark, new_work_dir(spark, "ingest")).catch_up(records)


def train_and_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job on the landed sales files and return its forecast table."""
    sales_path = _sales_path(spark, data_dir)
    output_dir = new_work_dir(spark, "training")
    return training.train_and_forecast(spark, sales_path, output_dir, inputs.RUN_DATE)


def land_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full workflow on a new data lake and return row counts and metrics per series."""
    uploads = read_table(spark, data_dir, "csv_uploads")
    lake_dir = new_work_dir(spark, "lake")
    workflow = Workflow(
        spark, uploads, lake_dir, inputs.RUN_DATE, inputs.EVALUATION_CUTOFF
    )
    workflow.start()
    return workflow.series_report()


def rerun_workflow_on_new_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the workflow for two dates, rerun the second, and return the tracked metrics."""
    uploads = read_table(spark, data_dir, "csv_uploads")
    lake_dir = new_work_dir(spark, "lake")
    tracker = FolderTracker(spark, new_work_dir(spark, "tracker"))
    make_workflow = partial(
        Workflow,
        cutoff=inputs.EVALUATION_CUTOFF,
        tracker=tracker,
        wait_for_datasets=True,
    )
    is_before_cutoff = col("uploaded_at") < inputs.FIRST_UPLOAD_CUTOFF
    first_run = make_workflow(
        spark, uploads.filter(is_before_cutoff), lake_dir, inputs.RUN_DATE
    )
    second_run = make_workflow(
        spark, uploads.filter(~is_before_cutoff), lake_dir, inputs.NEXT_RUN_DATE
    )
    for workflow in (
        first_run,
        second_run,
        make_workflow(spark, uploads, lake_dir, inputs.NEXT_RUN_DATE),
    ):
        with suppress(MissingDatasetsError):
            workflow.start()

    scored_counts = empty_table(
        spark, build_schema(SERIES, training_date=DATE, n_scored=BIGINT)
    )
    for workflow in (first_run, second_run):
        if workflow.finished_in("evaluate"):
            scored_counts = scored_counts.union(
                workflow.series_report().select(*scored_counts.columns)
            )
    tracked_metrics = delivered_metrics(tracker.read_runs(DEFAULT_EXPERIMENT))
    return scored_counts.join(tracked_metrics, list(RUN_KEYS), "left")


def fill_submission(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the landed submission template with predictions for the landed test records."""
    output_dir = new_work_dir(spark, "submission")
    return write_submission(spark, inputs.landing(spark, data_dir), output_dir)


def _sales_path(spark: SparkSession, data_dir: str) -> str:
    return f"{inputs.landing(spark, data_dir)}/train"
