"""Tests that writes to stored tables are atomic, idempotent and limited to the affected data."""

from __future__ import annotations

import shutil
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, raise_error

from shelfcast.functions.columns import format_decimal
from shelfcast.operators.evaluation import evaluate
from shelfcast.operators.history import daily_totals
from shelfcast.operators.series import pack_history
from shelfcast.plans.evaluation import evaluate_and_log, log_runs
from shelfcast.plans.forecast_upkeep import backfill_actuals, merge_latest_forecasts
from shelfcast.plans.model_upkeep import load_models, publish_models, refit_changed
from shelfcast.queries import archive_sql, experiments_sql, inputs, serving_sql
from shelfcast.schemas import DAILY_TOTALS, FORECASTS, MODELS, SALES
from shelfcast.settings import DAY_KEYS, ModelSettings
from shelfcast.sources.forecast_store import (
    archive_runs,
    read_forecasts,
    replace_run,
    split_by_training_date,
)
from shelfcast.sources.ledger import Ledger, sum_by
from shelfcast.sources.run_log import read_run_log
from shelfcast.sources.tables import (
    append_new_rows,
    read_date_partitions,
    overwrite_table,
)
from tests.builders import day, make_forecast_row, make_dataframe, model, make_sale
from tests.compare import assert_same_rows, run_sql

JANUARY = day("2017-01-31")
FEBRUARY = day("2017-02-01")


@pytest.fixture
def history(spark, tmp_path):
    """Return a ledger with two daily totals for a single series."""
    ledger = Ledger(spark, str(tmp_path), DAILY_TOTALS, sum_by(*DAY_KEYS))
    sales = make_dataframe(
        spark, [make_sale(JANUARY, 1, 1, 5), make_sale(FEBRUARY, 1, 1, 7)], SALES
    )
    ledger.append(daily_totals(sales))
    return ledger


@pytest.fixture
def late_sale(spark):
    return make_dataframe(spark, [make_sale(JANUARY, 1, 1, 10)], SALES)


def collect_totals_by_day(df: DataFrame) -> dict:
    return {row.ds: row.y for row in df.collect()}


def test_read_snapshot_is_isolated_from_later_appends(history, late_sale):
    snapshot = history.read()
    history.append(daily_totals(late_sale))
    assert collect_totals_by_day(history.read()) == {JANUARY: 15, FEBRUARY: 7}
    assert collect_totals_by_day(snapshot) == {JANUARY: 5, FEBRUARY: 7}


def test_merge_writes_only_incoming_rows_as_plain_parquet(spark, tmp_path):
    for run_date, items in ((JANUARY, (1, 2, 3)), (FEBRUARY, (1,))):
        rows = [
            make_forecast_row(run_date, 1, item, FEBRUARY, None, float(run_date.month))
            for item in items
        ]
        latest = merge_latest_forecasts(
            make_dataframe(spark, rows, FORECASTS), str(tmp_path)
        )
    assert sorted(latest["item", "yhat", "n_runs"].collect()) == [
        (1, 2, 2),
        (2, 1, 1),
        (3, 1, 1),
    ]
    assert spark.read.parquet(str(tmp_path), recursiveFileLookup=True).count() == 4


def test_failed_append_leaves_table_unchanged_and_can_be_retried(history, late_sale):
    with pytest.raises(SparkRuntimeException, match="lost"):
        history.append(
            history.read().withColumn("y", raise_error("lost").cast("bigint"))
        )
    assert collect_totals_by_day(history.read()) == {JANUARY: 5, FEBRUARY: 7}
    history.append(daily_totals(late_sale))
    assert collect_totals_by_day(history.read()) == {JANUARY: 15, FEBRUARY: 7}


def test_table_with_commit_log_raises_instead_of_reading_as_empty(spark, tmp_path):
    (tmp_path / "commits").mkdir()
    with pytest.raises(ValueError, match="commit log"):
        load_models(spark, str(tmp_path))


def test_append_ignores_staged_files_from_aborted_write(spark, tmp_path):
    sales = make_dataframe(
        spark, [make_sale(JANUARY, store, 1, 5) for store in range(5)], SALES
    )
    append_new_rows(sales, f"{tmp_path}/other", "store", "date")
    staging_dir = tmp_path / "table/_temporary/0/task_201801080000_0001_m_000000"
    shutil.copytree(tmp_path / f"other/date={JANUARY}", staging_dir / f"date={JANUARY}")

    for _ in range(2):
        append_new_rows(sales, f"{tmp_path}/table", "store", "date")
    stored = read_date_partitions(
        spark, f"{tmp_path}/table", SALES, "date", [JANUARY, FEBRUARY]
    )
    assert_same_rows(stored, sales)


@pytest.mark.parametrize("target", ["", "sales", "sales/train.csv"])
def test_overwrite_rejects_path_with_unrelated_files(late_sale, tmp_path, target):
    (tmp_path / "sales").mkdir()
    (tmp_path / "sales/train.csv").write_text("kept")
    with pytest.raises(FileExistsError):
        overwrite_table(late_sale, str(tmp_path / target))
    assert (tmp_path / "sales/train.csv").read_text() == "kept"


def test_reads_forecasts_saved_with_int32_ids(spark, odd_dir, tmp_path):
    forecasts = inputs.forecasts(spark, odd_dir)
    int32_forecasts = forecasts.withColumns(
        {key: col(key).cast("int") for key in ("store", "item")}
    )
    overwrite_table(int32_forecasts, str(tmp_path))
    assert_same_rows(read_forecasts(spark, str(tmp_path)), forecasts)


@pytest.mark.parametrize("kept_rows", ["y IS NULL", "false"])
def test_replace_run_overwrites_only_its_partition(spark, odd_dir, tmp_path, kept_rows):
    forecasts = inputs.forecasts(spark, odd_dir)
    archive_path = str(tmp_path)
    run_date = day("2017-12-01")
    archive_runs(forecasts, archive_path)
    other_files = {
        f
        for f in read_forecasts(spark, archive_path).inputFiles()
        if f"={run_date}" not in f
    }
    for _ in range(2):
        replace_run(forecasts.filter(kept_rows), archive_path, run_date)
        stored = read_forecasts(spark, archive_path)
        assert_same_rows(
            stored, forecasts.filter(f"training_date <> '{run_date}' OR {kept_rows}")
        )
        assert other_files <= set(stored.inputFiles())


def test_forecast_merge_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    forecasts = inputs.forecasts(spark, odd_dir)
    for run in reversed(split_by_training_date(forecasts)):
        merge_latest_forecasts(run, str(tmp_path))
    stored = merge_latest_forecasts(forecasts, str(tmp_path))
    assert_same_rows(stored, run_sql(archive_sql.LATEST_FORECASTS, odd_dir))


def test_model_publishing_is_order_independent_and_idempotent(spark, odd_dir, tmp_path):
    models = inputs.saved_models(spark, odd_dir)
    registry_path = str(tmp_path)
    for run in reversed(split_by_training_date(models)):
        publish_models(run, registry_path)
    report = publish_models(models, registry_path)

    assert_same_rows(report, run_sql(serving_sql.PUBLISHED_MODELS, odd_dir))
    serving_models = load_models(spark, f"{registry_path}/serving")
    assert_same_rows(serving_models, inputs.serving_models(spark, odd_dir))
    rejection_counts = (
        spark.read.parquet(f"{registry_path}/rejected").groupBy("reason").count()
    )
    assert dict(rejection_counts.collect()) == {
        "missing_value": 5,
        "not_finite": 6,
        "empty_span": 1,
        "bad_scale": 2,
        "bad_interval_width": 1,
        "unpaired_changepoints": 1,
        "unpaired_harmonics": 1,
        "unsupported_growth": 1,
        "unsupported_mode": 1,
    }


@pytest.mark.parametrize(
    "n_runs, in_bulk, n_commits", [(4, False, 4), (10, False, 10), (365, True, 1)]
)
def test_runs_are_committed_separately_unless_merged_in_bulk(
    spark, tmp_path, n_runs, in_bulk, n_commits
):
    run_dates = [day("2016-01-01", n) for n in range(n_runs)]
    rows = [
        make_forecast_row(run_date, 1, 1, JANUARY, None, float(n))
        for n, run_date in enumerate(run_dates, 1)
    ]
    latest = merge_latest_forecasts(
        make_dataframe(spark, rows, FORECASTS), f"{tmp_path}/latest", in_bulk
    )
    assert latest["training_date", "yhat", "n_runs"].collect() == [
        (run_dates[-1], n_runs, n_runs)
    ]
    assert len(list(tmp_path.glob("latest/batch=*/_SUCCESS"))) == n_commits

    model_rows = [
        model(-n, 1, 1, training_date=run_date)
        for n, run_date in enumerate(run_dates, 1)
    ]
    report = publish_models(
        make_dataframe(spark, model_rows, MODELS), str(tmp_path), in_bulk
    )
    assert report.collect() == [(1, 1, -n_runs, run_dates[-1], n_runs, 0)]
    assert len(list(tmp_path.glob("serving/batch=*/_SUCCESS"))) == n_commits


def test_rerun_inserts_new_series_without_double_counting(spark, tmp_path):
    initial_rows = [make_forecast_row(JANUARY, 1, 1, FEBRUARY, None, 5.0)]
    rerun_rows = [
        make_forecast_row(JANUARY, 1, item, FEBRUARY, None, 9.0) for item in (1, 2)
    ]
    for rows in (initial_rows, rerun_rows):
        latest = merge_latest_forecasts(
            make_dataframe(spark, rows, FORECASTS), str(tmp_path)
        )
    assert sorted(latest.select("item", "yhat", "n_runs").collect()) == [
        (1, 5, 1),
        (2, 9, 1),
    ]


def test_backfill_updates_only_actuals_and_is_idempotent(spark, odd_dir, tmp_path):
    forecasts = inputs.forecasts(spark, odd_dir)
    actuals = inputs.history(spark, odd_dir)
    assert not backfill_actuals(forecasts, actuals, f"{tmp_path}/first").isEmpty()
    updated = read_forecasts(spark, f"{tmp_path}/first/forecasts")
    assert_same_rows(updated.drop("y"), forecasts.drop("y"))
    assert backfill_actuals(updated, actuals, f"{tmp_path}/second").isEmpty()


def test_refit_skips_unchanged_series(spark, odd_dir, tmp_path):
    daily_history = inputs.history(spark, odd_dir)
    output_dir = str(tmp_path)
    initial_report = refit_changed(pack_history(daily_history), output_dir, JANUARY)
    assert {row.action for row in initial_report.collect()} == {"new"}
    updated_history = daily_history.withColumn("y", expr("y + IF(item = 9, 1, 0)"))
    refit_changed(pack_history(updated_history), output_dir, FEBRUARY)
    refitted = load_models(spark, f"{output_dir}/models").filter(
        col("training_date") == FEBRUARY
    )
    assert refitted.select("store", "item").collect() == [(3, 9)]


def test_changed_settings_refit_every_series(spark, odd_dir, tmp_path):
    series = inputs.series(spark, odd_dir).filter("store = 1")
    refit_changed(series, str(tmp_path))
    report = refit_changed(
        series, str(tmp_path), settings=ModelSettings(trim_outliers=True)
    )
    assert {row.action for row in report.collect()} == {"refitted"}


def test_evaluate_and_log_is_idempotent(spark, odd_dir, tmp_path):
    job_args = (
        spark,
        f"{odd_dir}/saved_forecasts.parquet",
        str(tmp_path),
        inputs.EVALUATION_CUTOFF,
    )
    first_result = evaluate_and_log(*job_args).toArrow()
    assert_same_rows(evaluate_and_log(*job_args), first_result)
    run_log = read_run_log(spark, f"{tmp_path}/run_log")
    assert_same_rows(run_log, run_sql(experiments_sql.RUN_LOG, odd_dir))


def test_log_runs_overwrites_only_matching_experiment_and_date(
    spark, odd_dir, tmp_path: Path
):
    evaluation = evaluate(inputs.forecasts(spark, odd_dir).filter("store = 1"))
    log_path = str(tmp_path)
    for experiment in ("año/1", "Año/1"):
        log_runs(evaluation, log_path, experiment)
    log_runs(
        evaluation.filter("training_date = '2017-11-01' AND item = 1"),
        log_path,
        "año/1",
    )

    def count_runs_by_date(experiment: str) -> list[int]:
        counts = (
            read_run_log(spark, log_path, experiment)
            .groupBy("training_date")
            .count()
            .collect()
        )
        return [count // 11 for _, count in sorted(counts)]

    assert (count_runs_by_date("año/1"), count_runs_by_date("Año/1")) == (
        [1, 2, 3],
        [3, 2, 3],
    )
    assert len(list(tmp_path.glob("experiments/*.json"))) == 2


def test_interval_widths_are_formatted_as_shortest_decimal(spark):
    expected = ["0.95", "0.8", "0.99999994", "0.001", "0.0001", "0.00000025", "1.0"]
    widths = spark.createDataFrame([(float(text),) for text in expected], "width FLOAT")
    assert [
        text for (text,) in widths.select(format_decimal(col("width"))).collect()
    ] == expected
