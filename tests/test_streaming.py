"""Tests that streaming results match batch results regardless of micro-batching or restarts."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfcast.operators.history import filter_complete_sales
from shelfcast.plans.model_upkeep import load_models, publish_models, serving_table
from shelfcast.queries import (
    archive_sql,
    inputs,
    lake_sql,
    modelling,
    sales_sql,
    serving_sql,
)
from shelfcast.schemas import FORECASTS, MODELS, REQUESTS, SALES
from shelfcast.settings import ModelSettings
from shelfcast.sources.csv_files import read_sales, stream_records
from shelfcast.sources.landing import land_uploads
from shelfcast.sources.tables import read_table, stream_parquet
from shelfcast.streaming.files import FileIngestJob
from shelfcast.streaming.job import StreamingJob
from shelfcast.streaming.requests import ScoringJob, TrafficJob
from shelfcast.streaming.sales import (
    AccuracyJob,
    BreachAlertJob,
    DailyHistoryJob,
    ForecastRefreshJob,
)
from tests.builders import (
    make_arrow_table,
    day,
    make_forecast_row,
    make_dataframe,
    instant,
    model,
    make_sale,
)
from tests.compare import assert_same_rows, run_sql

MONDAY = day("2018-01-01")


class StreamHarness:
    """Manages the source and output directories of a streaming job under test."""

    def __init__(self, spark, root: Path) -> None:
        self.spark = spark
        self.folder = root / "inbox"
        self.output = str(root / "output")
        self.folder.mkdir()

    def send(self, table: pa.Table) -> None:
        file_name = f"{len(list(self.folder.iterdir()))}.parquet"
        pq.write_table(table, self.folder / ".draft")
        (self.folder / ".draft").rename(self.folder / file_name)

    def stream(self, schema=SALES):
        return stream_parquet(self.spark, str(self.folder), schema)

    def sell(self, job: StreamingJob, *records: dict):
        self.send(make_arrow_table(records, SALES))
        return job.catch_up(self.stream())


@pytest.fixture
def inbox(spark, tmp_path) -> StreamHarness:
    return StreamHarness(spark, tmp_path)


def run_and_fail_after(
    target: object, method_name: str, job: StreamingJob, stream
) -> None:
    """Run the job and inject a failure after the given method returns, before the checkpoint."""
    original_method = getattr(target, method_name)

    def call_then_fail(*args) -> None:
        original_method(*args)
        raise OSError("stopped on purpose")

    setattr(target, method_name, call_then_fail)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up(stream)


def run_with_restart(
    inbox: StreamHarness,
    table_path: str,
    schema,
    make_job,
    fail_after_table: str | None = None,
):
    """Stream the table in three shuffled micro-batches, failing and restarting in the second.

    The failure follows the write to ``fail_after_table`` if given, or else the end of the batch.
    The tables are compacted after the failed batch is replayed.
    """
    table = pq.read_table(table_path)
    shuffled_indices = np.random.default_rng(0).permutation(table.num_rows)
    for batch_id, row_indices in enumerate(np.array_split(shuffled_indices, 3)):
        inbox.send(table.take(row_indices))
        job = make_job()
        if batch_id != 1:
            job.catch_up(inbox.stream(schema), compact_every=2)
        elif fail_after_table:
            run_and_fail_after(
                getattr(job, fail_after_table), "add", job, inbox.stream(schema)
            )
        else:
            run_and_fail_after(job, "process", job, inbox.stream(schema))
    return make_job().catch_up(inbox.stream(schema))


def test_daily_history_matches_batch_after_restart(spark, odd_dir, inbox):
    def make_job():
        return DailyHistoryJob(spark, inbox.output)

    result = run_with_restart(
        inbox, f"{odd_dir}/sales_records.parquet", SALES, make_job
    )
    assert_same_rows(result, run_sql(sales_sql.DAILY_TOTALS, odd_dir))


def test_backlog_is_aggregated_in_small_partitions_regardless_of_session_config(
    spark, inbox, configure
):
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": "1g",
        "spark.sql.files.minPartitionNum": "1",
        "spark.sql.shuffle.partitions": "1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    configure(spark_conf)
    # Spark counts every file as at least 4 MB, so these files simulate a 96 MB backlog.
    for store in range(24):
        inbox.send(
            make_arrow_table(
                [make_sale(MONDAY, store, item, 2) for item in range(100)], SALES
            )
        )
    history = DailyHistoryJob(spark, inbox.output).catch_up(inbox.stream())

    output_files = Path(inbox.output).glob("history/*/*.parquet")
    assert max(pq.read_metadata(path).num_rows for path in output_files) < 600
    assert history.groupBy("y", "n_records").count().collect() == [(2, 1, 2400)]
    assert {key: spark.conf.get(key) for key in spark_conf} == spark_conf
    assert (
        spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes", None) is None
    )


def test_model_accuracy_matches_batch_after_restart(spark, odd_dir, inbox):
    def make_job():
        return AccuracyJob(spark, inbox.output, inputs.serving_models(spark, odd_dir))

    result = run_with_restart(
        inbox, f"{odd_dir}/sales_records.parquet", SALES, make_job, "days"
    )
    assert_same_rows(result, run_sql(serving_sql.SERVING_ACCURACY, odd_dir))


def test_alerts_match_batch_after_restart(spark, odd_dir, inbox):
    def make_job():
        return BreachAlertJob(spark, inbox.output, inputs.forecasts(spark, odd_dir))

    result = run_with_restart(
        inbox, f"{odd_dir}/sales_records.parquet", SALES, make_job, "days"
    )
    assert_same_rows(result, run_sql(archive_sql.INTERVAL_BREACHES, odd_dir))


def test_forecast_refresh_matches_uninterrupted_run_after_restart(
    spark, odd_dir, inbox
):
    def make_job():
        return ForecastRefreshJob(spark, inbox.output)

    result = run_with_restart(
        inbox, f"{odd_dir}/sales_records.parquet", SALES, make_job, "models"
    )
    assert_same_rows(result, modelling.stream_refresh_forecasts(spark, odd_dir))


@pytest.mark.parametrize(
    "job_class, sql, first_table",
    [
        (ScoringJob, serving_sql.SCORED_REQUESTS, None),
        (TrafficJob, serving_sql.REQUEST_TRAFFIC, None),
        (TrafficJob, serving_sql.REQUEST_TRAFFIC, "traffic"),
    ],
    ids=["answers", "traffic", "traffic between its tables"],
)
def test_request_jobs_match_batch_after_restart(
    spark, odd_dir, inbox, job_class, sql, first_table
):
    def make_job():
        return job_class(spark, inbox.output, inputs.serving_models(spark, odd_dir))

    requests_path = f"{odd_dir}/scoring_requests.parquet"
    result = run_with_restart(inbox, requests_path, REQUESTS, make_job, first_table)
    assert_same_rows(result, run_sql(sql, odd_dir))


def requests(*request_ids: int) -> pa.Table:
    base_request = {
        "received_at": instant("2018-01-01 09:00"),
        "date": "2018-01-02",
        "store": 1,
        "item": 1,
    }
    return make_arrow_table(
        [base_request | {"request_id": request_id} for request_id in request_ids],
        REQUESTS,
    )


def test_scoring_uses_model_published_between_batches(spark, inbox, tmp_path):
    registry_path = f"{tmp_path}/registry"
    job = ScoringJob(spark, inbox.output, serving_table(spark, registry_path).read)
    with job.follow(inbox.stream(REQUESTS), "100 milliseconds") as query:
        for model_id, request_ids in ((7, [1]), (8, [1, 2])):
            publish_models(
                make_dataframe(spark, [model(model_id, 1, 1)], MODELS), registry_path
            )
            inbox.send(requests(*request_ids))
            query.processAllAvailable()
            query.processAllAvailable()
    assert sorted(job.result().select("request_id", "model_id").collect()) == [
        (1, 7),
        (2, 8),
    ]


def test_traffic_deduplicates_requests_within_and_across_batches(spark, inbox):
    job = TrafficJob(spark, inbox.output, make_dataframe(spark, [], MODELS))
    for request_ids in (range(100), (5, 200, 200)):
        inbox.send(requests(*request_ids))
        job.catch_up(inbox.stream(REQUESTS))
    assert sorted(job.traffic.entries()["batch", "n_requests"].collect()) == [
        (0, 100),
        (1, 1),
    ]


@pytest.mark.parametrize(
    "job_class, schema, lookup",
    [
        (AccuracyJob, MODELS, lambda item: model(item, 1, item)),
        (
            BreachAlertJob,
            FORECASTS,
            lambda item: make_forecast_row(MONDAY, 1, item, MONDAY, None, 9.0),
        ),
    ],
    ids=["accuracy", "alerts"],
)
def test_job_rejects_changed_lookup_after_dropping_unmatched_sales(
    spark, inbox, job_class, schema, lookup
):
    def make_job(*items: int) -> StreamingJob:
        return job_class(
            spark, inbox.output, make_dataframe(spark, map(lookup, items), schema)
        )

    inbox.sell(make_job(1, 2), make_sale(MONDAY, 1, 3, 4))
    with pytest.raises(ValueError, match="other lookups"):
        inbox.sell(
            make_job(1, 2, 3), make_sale(MONDAY, 1, 3, 1), make_sale(MONDAY, 1, 1, 1)
        )
    assert make_job(2, 1).catch_up(inbox.stream()).select("item").collect() == [(1,)]


def test_file_ingestion_matches_batch_after_restart(spark, odd_dir, tmp_path):
    uploads = read_table(spark, odd_dir, "csv_uploads")
    source_dir = f"{tmp_path}/train"
    for batch_id in range(3):
        land_uploads(
            uploads.filter(f"pmod(hash(file_name), 3) = {batch_id}"), str(tmp_path)
        )
        job = FileIngestJob(spark, f"{tmp_path}/output")
        if batch_id == 1:
            run_and_fail_after(
                job, "process", job, stream_records(spark, source_dir, SALES)
            )
        else:
            job.catch_up(stream_records(spark, source_dir, SALES))
    assert_same_rows(job.result(), run_sql(lake_sql.INGESTED_FILES, odd_dir))
    assert_same_rows(job.sales(), filter_complete_sales(read_sales(spark, source_dir)))


def test_alert_is_raised_updated_and_cleared(spark, inbox):
    forecasts = make_dataframe(
        spark, [make_forecast_row(MONDAY, 1, 1, MONDAY, None, 10.0)], FORECASTS
    )
    job = BreachAlertJob(spark, inbox.output, forecasts)
    alerts = [
        inbox.sell(job, make_sale(MONDAY, 1, 1, units)).select("y", "side").collect()
        for units in (2, 18, -7)
    ]
    assert alerts == [[(2, "low")], [(20, "high")], []]


def test_refresh_replaces_forecasts_only_for_updated_series(spark, inbox):
    dates = [day("2018-01-01", n) for n in range(3)]
    job = ForecastRefreshJob(spark, inbox.output)
    inbox.sell(
        job,
        *(
            make_sale(sale_date, 1, item, 5)
            for sale_date in dates[:2]
            for item in range(40)
        ),
    )
    job = ForecastRefreshJob(spark, inbox.output, ModelSettings(interval_width=0.5))
    inbox.sell(job, make_sale(dates[2], 1, 7, 5))

    models = load_models(spark, job.models.path)
    assert models.filter("interval_width = 0.5").select("item").collect() == [(7,)]
    tables = (job.history, job.models, job.forecasts)
    assert [table.entries().filter("batch = 1").count() for table in tables] == [
        1,
        1,
        90,
    ]
    horizons = (
        job.forecasts.read().groupBy("item").agg(F.min("ds"), count("*")).collect()
    )
    assert sorted(horizons) == [
        (item, day("2018-01-03", item == 7), 90) for item in range(40)
    ]


def test_file_with_old_modification_time_is_processed(spark, inbox):
    job = DailyHistoryJob(spark, inbox.output)
    inbox.sell(job, make_sale(MONDAY, 1, 1, 1))
    inbox.send(make_arrow_table([make_sale(MONDAY, 1, 1, 2)], SALES))
    os.utime(inbox.folder / "1.parquet", (86_400, 86_400))

    with job.follow(inbox.stream(), "1 second") as query:
        query.processAllAvailable()
    assert not query.isActive
    assert job.result().select("y", "n_records").collect() == [(3, 2)]
