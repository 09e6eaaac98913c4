"""Ledger tests: idempotent incremental writes, compaction and failure recovery."""

from __future__ import annotations

import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, raise_error, spark_partition_id

from shelfcast.operators.history import daily_totals
from shelfcast.plans.history_upkeep import get_changes_since, history_table, merge_sales
from shelfcast.queries import inputs
from shelfcast.schemas import SALES
from shelfcast.sources import ledger
from tests.builders import day, make_dataframe, instant, make_sale
from tests.compare import assert_same_rows

JANUARY = day("2017-01-31")
FEBRUARY = day("2017-02-01")


@pytest.fixture
def history(spark, tmp_path):
    table = history_table(spark, f"{tmp_path}/history")
    merge_sales(
        table,
        make_dataframe(
            spark, [make_sale(JANUARY, 1, 1, 5), make_sale(FEBRUARY, 1, 1, 7)], SALES
        ),
        0,
    )
    return table


@pytest.fixture
def late_sale(spark):
    return make_dataframe(spark, [make_sale(JANUARY, 1, 1, 10)], SALES)


def collect_totals(df: DataFrame) -> list[int]:
    return [row.y for row in df.orderBy("ds").collect()]


def count_rows_by_file(folder: Path) -> dict[Path, int]:
    return {path: pq.read_metadata(path).num_rows for path in folder.rglob("*.parquet")}


def test_incremental_merge_writes_at_most_batch_row_count(spark, data_dir, tmp_path):
    sales = inputs.sales(spark, data_dir)
    table = history_table(spark, str(tmp_path))
    is_today = col("received_at").between(instant("2017-12-20"), instant("2017-12-21"))
    merge_sales(table, sales.filter(~is_today), 0)
    counts_before = count_rows_by_file(tmp_path)
    merge_sales(table, sales.filter(is_today), 1)
    counts_after = count_rows_by_file(tmp_path)

    assert counts_before.items() < counts_after.items()
    n_written = sum(counts_after.values()) - sum(counts_before.values())
    assert (
        n_written <= sales.filter(is_today).count() < sum(counts_before.values()) / 100
    )
    assert_same_rows(table.read(), daily_totals(sales))


def test_large_history_is_aggregated_in_bounded_partitions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(ledger, "ROWS_PER_TASK", 1000)
    sales = spark.range(20_000).selectExpr(
        "DATE '2017-01-31' AS date", "id AS store", "id AS item", "2 AS sales"
    )
    table = history_table(spark, str(tmp_path))
    for batch_id in (0, 1):
        merge_sales(table, sales, batch_id)
    for df in (table.read(), get_changes_since(table, 0)):
        partition_counts = df.groupBy(spark_partition_id()).count().collect()
        assert max(row["count"] for row in partition_counts) <= 1000
    table.compact()
    assert max(count_rows_by_file(tmp_path).values()) <= 1000
    assert_same_rows(table.read(), daily_totals(sales.union(sales)))


def test_merge_is_idempotent_across_restarts_and_rejects_batch_gaps(
    spark, history, late_sale
):
    for batch_id in (1, 1, 2, 0):
        merge_sales(history_table(spark, history.path), late_sale, batch_id)
    with pytest.raises(ValueError, match="expects batch 3"):
        merge_sales(history, late_sale, 4)
    assert collect_totals(history.read()) == [25, 7]


def test_batch_without_success_marker_is_ignored_and_rewritten(history, late_sale):
    ignore_markers = shutil.ignore_patterns("*_SUCCESS*")
    shutil.copytree(
        f"{history.path}/batch=0", f"{history.path}/batch=1", ignore=ignore_markers
    )
    assert collect_totals(history.read()) == [5, 7]
    merge_sales(history, late_sale, 1)
    assert collect_totals(history.read()) == [15, 7]


def test_failed_compaction_leaves_table_unchanged(history, late_sale):
    merge_sales(history, late_sale, 1)
    failing_table = replace(
        history, combine=lambda df: df.withColumn("y", raise_error("lost"))
    )
    with pytest.raises(SparkRuntimeException, match="lost"):
        failing_table.compact()
    for part_file in Path(history.path).glob("batch=1/*.parquet"):
        shutil.copy(part_file, f"{history.path}/upto=1")
    assert (
        collect_totals(history.read()) == [15, 7] and not history.superseded_folders()
    )
    history.compact()
    assert collect_totals(history.read()) == [15, 7]
    assert all("upto=1" in file for file in history.read().inputFiles())


def test_compacted_table_works_without_superseded_folders(spark, history, late_sale):
    merge_sales(history, late_sale, 1)
    history.compact()
    changes = (
        get_changes_since(history, 0).orderBy("ds").select("y_before", "y", "action")
    )
    assert changes.collect() == [(5, 15, "updated"), (7, 7, "kept")]

    superseded = [Path(folder).name for folder in history.superseded_folders()]
    assert superseded == ["batch=0", "batch=1"]
    shutil.copytree(
        history.path, f"{history.path}-kept", ignore=shutil.ignore_patterns(*superseded)
    )
    vacuumed_table = history_table(spark, f"{history.path}-kept")
    for batch_id in (1, 2):
        merge_sales(vacuumed_table, late_sale, batch_id)
    assert collect_totals(vacuumed_table.read()) == [25, 7]
