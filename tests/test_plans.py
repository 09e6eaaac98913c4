"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, spark_partition_id, to_date

from shelfcast.operators import joins
from shelfcast.operators.evaluation import evaluate
from shelfcast.operators.forecasting import forecast
from shelfcast.operators.models import get_current_models
from shelfcast.operators.scoring import answer, replay_requests
from shelfcast.operators.series import pack_history, pack_sales
from shelfcast.operators.tracking import flatten_runs
from shelfcast.queries import (
    accuracy,
    accuracy_sql,
    inputs,
    modelling,
    sales,
    serving,
    serving_sql,
)
from shelfcast.queries.catalog import all_queries
from shelfcast.sources.csv_files import read_sales
from shelfcast.sources.tables import read_table
from tests.compare import assert_same_rows, run_sql

N_ROWS = 240_000


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_last_execution_id(spark) -> int:
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    status_store = spark._jsparkSession.sharedState().statusStore()
    count = status_store.executionsCount()
    return (
        status_store.executionsList(count - 1, 1).head().executionId() if count else -1
    )


def get_plans_since(spark, execution_id: int) -> str:
    """Return the plans of all actions after `execution_id`, including writes and micro-batches."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    executions = map(
        status_store.execution,
        range(execution_id + 1, get_last_execution_id(spark) + 1),
    )
    return "\n".join(
        entry.get().physicalPlanDescription()
        for entry in executions
        if entry.isDefined()
    )


def largest_task_share(df: DataFrame) -> float:
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return partition_ids.to_pandas().value_counts(normalize=True).max()


@pytest.fixture
def as_on_a_cluster(configure):
    """Simulate cluster scale: disable auto broadcast joins and lower the AQE size thresholds."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 64,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
            "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        }
    )


@pytest.fixture
def one_hot_series(spark) -> DataFrame:
    """Return skewed data where a third of the rows belong to series (1, 1) on a single day."""
    return spark.range(0, N_ROWS, 1, 32).selectExpr(
        "id",
        "IF(id % 3 = 0, 1, id) AS store",
        "IF(id % 3 = 0, 1, id) AS item",
        "timestamp_seconds(1515000000 + id % 60) AS at",
        "CAST(date_add(DATE '2018-01-05', CAST(id % 3 AS INT)) AS STRING) AS date",
    )


@pytest.mark.parametrize("name", all_queries())
def test_query_avoids_unbounded_broadcasts_cross_joins_and_row_wise_udfs(
    spark, odd_dir, configure, name
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.ui.explainMode": "simple",
        }
    )
    execution_id = get_last_execution_id(spark)
    plan = get_executed_plan(all_queries()[name](spark, odd_dir)) + get_plans_since(
        spark, execution_id
    )
    assert not re.search(
        "BroadcastNestedLoop|CartesianProduct|BatchEvalPython|Coalesce ", plan
    )
    bounded_broadcasts = re.findall(
        r"BroadcastHashJoin .*\[filter_row#\w+\], LeftSemi, BuildRight", plan
    )
    assert len(bounded_broadcasts) == plan.count("BroadcastExchange")


def test_captured_plans_include_intermediate_writes(spark, odd_dir):
    execution_id = get_last_execution_id(spark)
    assert "ArrowEvalPython" not in get_executed_plan(
        modelling.fit_models(spark, odd_dir)
    )
    assert "ArrowEvalPython" in get_plans_since(spark, execution_id)


@pytest.mark.parametrize(
    "query", [accuracy.horizon_accuracy, serving.replay_requests_as_of]
)
def test_semi_join_filters_sales_before_aggregation(spark, odd_dir, query):
    plan = get_executed_plan(query(spark, odd_dir))
    assert re.search(
        r"partial_sum\(sales.*\n.*BroadcastHashJoin .*filter_row.*LeftSemi", plan
    )


@pytest.mark.parametrize("n_rows", [1, 3])
def test_saturated_join_filter_has_no_false_negatives(
    spark, data_dir, monkeypatch, n_rows
):
    monkeypatch.setattr(joins, "FILTER_ROWS", n_rows)
    scores = accuracy.horizon_accuracy(spark, data_dir)
    assert f", 42), {n_rows})" in get_executed_plan(scores)
    assert_same_rows(scores, run_sql(accuracy_sql.HORIZON_ACCURACY, data_dir))
    replayed = serving.replay_requests_as_of(spark, data_dir)
    assert_same_rows(replayed, run_sql(serving_sql.REPLAYED_REQUESTS, data_dir))


@pytest.mark.parametrize("query", [sales.history_gaps, sales.place_changepoints])
def test_days_are_aggregated_into_bitmasks_before_first_shuffle(spark, odd_dir, query):
    steps = re.findall(
        "Exchange|partial_bit_or|FileScan", get_executed_plan(query(spark, odd_dir))
    )
    assert steps[-3:] == ["Exchange", "partial_bit_or", "FileScan"]


@pytest.mark.parametrize(
    "query",
    [
        serving.score_requests,
        serving.answer_form_posts,
        serving.replay_requests_as_of,
        serving.forecast_from_saved_models,
    ],
)
def test_scoring_saved_models_uses_no_python_udfs(spark, odd_dir, query):
    assert not re.search("Python|Arrow", get_executed_plan(query(spark, odd_dir)))


def test_evaluation_pushes_down_date_filter_and_prunes_interval_columns(spark, odd_dir):
    plan = get_executed_plan(
        evaluate(inputs.forecasts(spark, odd_dir), inputs.EVALUATION_CUTOFF)
    )
    assert "LessThan(ds,2018-01-01)" in plan
    assert not re.search("Python|yhat_lower|yhat_upper", plan)


def test_training_parses_lines_once_and_aggregates_before_shuffle(spark, odd_dir):
    sales = read_sales(spark, f"{inputs.landing(spark, odd_dir)}/train")
    plan = get_executed_plan(forecast(pack_sales(sales)))
    steps = re.findall(
        r"solve\(|Exchange|Join|(?<=\[)partial_sum|split\(|FileScan", plan
    )
    assert steps[::-1] == "FileScan split( partial_sum Exchange Exchange solve(".split()


def test_stored_daily_history_is_shuffled_once(spark, odd_dir, tmp_path):
    inputs.history(spark, odd_dir).write.parquet(f"{tmp_path}/history")
    series = pack_history(spark.read.parquet(f"{tmp_path}/history"))
    assert get_executed_plan(forecast(series)).count("Exchange") == 1
    assert sorted(series.collect()) == sorted(inputs.series(spark, odd_dir).collect())


def test_model_candidates_share_history_shuffle(spark, odd_dir):
    plan = get_executed_plan(modelling.select_model_settings(spark, odd_dir))
    steps = re.findall(
        r"ArrowEvalPython|Exchange|(?<=\[)partial_(?:sum|avg)|FileScan", plan
    )[::-1]
    assert (
        steps[:6]
        == "FileScan partial_sum Exchange Exchange ArrowEvalPython partial_avg".split()
    )


def test_worst_series_applies_window_group_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        "WindowGroupLimit.*Partial",
        get_executed_plan(accuracy.worst_series(spark, odd_dir)),
    )


@pytest.mark.usefixtures("as_on_a_cluster")
class TestAHotKeyIsSplitOverTasks:
    def test_sales_aggregation(self, one_hot_series):
        records = one_hot_series.withColumns({"date": to_date("date"), "sales": lit(1)})
        series = pack_sales(records)
        assert largest_task_share(series) < 0.1
        assert series.where("store = 1 AND item = 1").first().days[0].y == N_ROWS / 3

    def test_request_scoring(self, spark, odd_dir, one_hot_series):
        requests = one_hot_series.withColumn("ds", to_date("date"))
        models = get_current_models(inputs.saved_models(spark, odd_dir))
        assert largest_task_share(answer(requests, models)) < 0.1

    def test_request_replay(self, spark, odd_dir, one_hot_series):
        request_log = one_hot_series.withColumnsRenamed(
            {"id": "request_id", "at": "received_at"}
        )
        models = inputs.saved_models(spark, odd_dir)
        history = inputs.history(spark, odd_dir)
        replayed = replay_requests(request_log, models, history)
        assert replayed.toArrow().num_rows == N_ROWS
        final_plan = get_executed_plan(replayed).partition("Initial Plan")[0]
        assert (
            re.findall(r"(Join\S*).*LeftOuter", final_plan) == ["Join(skew=true)"] * 3
        )

    def test_tracked_run_flattening(self, spark, odd_dir, one_hot_series):
        runs = one_hot_series.selectExpr(
            "id AS run_id",
            "CAST(store % 2 AS STRING) AS experiment",
            "CAST(item AS STRING) AS run_name",
            "at AS started_at",
            "'FINISHED' AS status",
        ).to(read_table(spark, odd_dir, "tracked_runs").schema)
        assert largest_task_share(flatten_runs(runs)) < 0.1
