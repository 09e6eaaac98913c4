"""Compare queries with their reference SQL on sample, edge-case and empty tables."""

from __future__ import annotations

import pytest

from shelfcast.queries import (
    accuracy,
    accuracy_sql,
    archive,
    archive_sql,
    experiments,
    experiments_sql,
    lake,
    lake_sql,
    modelling,
    modelling_sql,
    sales,
    sales_sql,
    serving,
    serving_sql,
)
from shelfcast.queries.catalog import all_queries
from tests.compare import assert_same_rows, run_sql

REFERENCE_SQL = {
    lake.land_files_if_absent: lake_sql.LANDED_FILES,
    lake.read_sales_csv: lake_sql.SALES_CSV_RECORDS,
    lake.quarantine_bad_sales_lines: lake_sql.QUARANTINED_LINES,
    lake.stream_ingest_sales_files: lake_sql.INGESTED_FILES,
    sales.daily_history: sales_sql.DAILY_HISTORY,
    sales.series_stats: sales_sql.SERIES_STATS,
    sales.future_frame: sales_sql.FUTURE_FRAME,
    sales.history_gaps: sales_sql.HISTORY_GAPS,
    sales.model_features: sales_sql.MODEL_FEATURES,
    sales.place_changepoints: sales_sql.CHANGEPOINTS,
    sales.trim_history_outliers: sales_sql.HISTORY_OUTLIERS,
    sales.sales_feed_quality: sales_sql.FEED_QUALITY,
    sales.merge_new_sales: sales_sql.MERGED_HISTORY,
    sales.stream_daily_history: sales_sql.DAILY_TOTALS,
    modelling.linear_trend_forecast: modelling_sql.LINEAR_TREND_FORECAST,
    modelling.weekday_mean_baseline: modelling_sql.WEEKDAY_MEAN_ERRORS,
    serving.publish_current_models: serving_sql.PUBLISHED_MODELS,
    serving.score_requests: serving_sql.SCORED_REQUESTS,
    serving.answer_form_posts: serving_sql.ANSWERED_POSTS,
    serving.replay_requests_as_of: serving_sql.REPLAYED_REQUESTS,
    serving.series_needing_refit: serving_sql.SERIES_NEEDING_REFIT,
    serving.compare_model_versions: serving_sql.MODEL_VERSIONS,
    serving.forecast_from_saved_models: serving_sql.FORECAST_FROM_MODELS,
    serving.forecast_components: serving_sql.FORECAST_COMPONENTS,
    serving.stream_score_requests: serving_sql.SCORED_REQUESTS,
    serving.stream_request_traffic: serving_sql.REQUEST_TRAFFIC,
    serving.stream_forecast_accuracy: serving_sql.SERVING_ACCURACY,
    accuracy.evaluate_forecasts: accuracy_sql.EVALUATION,
    accuracy.accuracy_rollup: accuracy_sql.ACCURACY_ROLLUP,
    accuracy.accuracy_drift: accuracy_sql.ACCURACY_DRIFT,
    accuracy.worst_series: accuracy_sql.WORST_SERIES,
    accuracy.residual_diagnostics: accuracy_sql.RESIDUAL_DIAGNOSTICS,
    accuracy.horizon_accuracy: accuracy_sql.HORIZON_ACCURACY,
    accuracy.accuracy_by_lead_time: accuracy_sql.ACCURACY_BY_LEAD_TIME,
    accuracy.interval_coverage: accuracy_sql.INTERVAL_COVERAGE,
    accuracy.skill_against_seasonal_naive: accuracy_sql.SKILL_AGAINST_SEASONAL_NAIVE,
    archive.preview_saved_forecasts: archive_sql.PREVIEW,
    archive.audit_saved_forecasts: archive_sql.FORECAST_AUDIT,
    archive.forecast_revisions: archive_sql.FORECAST_REVISIONS,
    archive.sales_anomalies: archive_sql.ANOMALY_SPELLS,
    archive.demand_plan_totals: archive_sql.WEEKLY_DEMAND,
    archive.replace_forecast_run: archive_sql.ARCHIVE_AFTER_RERUN,
    archive.upsert_latest_forecasts: archive_sql.LATEST_FORECASTS,
    archive.backfill_actuals: archive_sql.BACKFILLED_ROWS,
    archive.stream_interval_breaches: archive_sql.INTERVAL_BREACHES,
    experiments.log_evaluation_runs: experiments_sql.RUN_LOG,
    experiments.tracked_run_table: experiments_sql.FLAT_RUNS,
    experiments.best_run_per_series: experiments_sql.BEST_RUNS,
    experiments.compare_experiments: experiments_sql.EXPERIMENT_COMPARISON,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, any_dir, query):
    assert_same_rows(query(spark, any_dir), run_sql(REFERENCE_SQL[query], any_dir))


@pytest.mark.parametrize("name", all_queries())
def test_empty_input_returns_no_rows_and_leaves_nothing_cached(spark, empty_dir, name):
    assert all_queries()[name](spark, empty_dir).collect() == []
    assert not spark.sparkContext._jsc.getPersistentRDDs()
