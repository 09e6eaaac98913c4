"""Tests of report queries on small inputs against hand-calculated results."""

from __future__ import annotations

from math import sqrt

import pytest

from shelfcast.queries import accuracy, archive, experiments, serving
from tests.builders import (
    day,
    make_forecast_row,
    instant,
    model,
    make_sale,
    write_tables,
)

OCTOBER, NOVEMBER, DECEMBER = (day(f"2017-{month}-01") for month in (10, 11, 12))


def nth_day(n: int):
    return day("2017-09-04", n)


def make_forecast_run_rows(
    run_date, values_by_day: dict[int, tuple], item: int = 1
) -> list[dict]:
    """Build one run's forecast rows from ``{day offset: (y, yhat)}``, with bounds of yhat +/- 3."""
    return [
        make_forecast_row(run_date, 1, item, nth_day(n), y, yhat)
        for n, (y, yhat) in values_by_day.items()
    ]


@pytest.fixture
def check(spark, tmp_path):
    def assert_query_result(query, expected: list[tuple], **tables: list[dict]) -> None:
        result = query(spark, write_tables(tmp_path, tables))
        rows = [tuple(row) for row in result.orderBy(*result.columns).collect()]
        assert rows == [pytest.approx(row) for row in expected]

    return assert_query_result


def test_accuracy_drift_skips_runs_without_scored_rows(check):
    forecasts = [
        *make_forecast_run_rows(OCTOBER, {0: (11, 10), 1: (3, 10)}),
        *make_forecast_run_rows(NOVEMBER, {0: (None, 10)}),
        *make_forecast_run_rows(DECEMBER, {0: (20, 10)}),
    ]
    expected = [
        (OCTOBER, 1, 1, 5, None, None, None, 5),
        (DECEMBER, 1, 1, 10, OCTOBER, 5, 2, 5),
    ]
    check(accuracy.accuracy_drift, expected, saved_forecasts=forecasts)


def test_lead_time_is_measured_from_last_observed_day_per_series(check):
    forecasts = [
        *make_forecast_run_rows(OCTOBER, {0: (9, 9), 1: (None, 11), 2: (None, 4)}),
        *make_forecast_run_rows(OCTOBER, {5: (9, 9), 6: (None, 23)}, item=2),
    ]
    sales = [
        make_sale(nth_day(1), 1, 1, 4),
        make_sale(nth_day(1), 1, 1, 6),
        make_sale(nth_day(2), 1, 1, 0),
    ]
    sales.append(make_sale(nth_day(6), 1, 2, 30))
    expected = [(OCTOBER, 1, 2, 4, 5, 8 / 40), (OCTOBER, 2, 1, 4, 4, None)]
    check(
        accuracy.accuracy_by_lead_time,
        expected,
        saved_forecasts=forecasts,
        sales_records=sales,
    )


def test_residual_lags_are_calendar_days(check):
    # The residuals are 4, 0, 1 and 3, or 2, -2, -1 and 1 after subtracting their mean.
    forecasts = make_forecast_run_rows(
        OCTOBER, {0: (14, 10), 1: (10, 10), 3: (11, 10), 7: (13, 10)}
    )
    expected = [(OCTOBER, 1, 1, 4, 2, sqrt(10 / 4), -4 / 10, 2 / 10)]
    check(accuracy.residual_diagnostics, expected, saved_forecasts=forecasts)


def test_revisions_compare_only_overlapping_forecast_days(check):
    forecasts = [
        *make_forecast_run_rows(OCTOBER, {0: (None, 99), 1: (None, 10), 2: (None, 20)}),
        *make_forecast_run_rows(
            NOVEMBER, {0: (5, 5), 1: (None, 12), 2: (None, 14), 3: (None, 99)}
        ),
    ]
    expected = [(NOVEMBER, 1, 1, OCTOBER, 2, 30, 26, 4, 6)]
    check(archive.forecast_revisions, expected, saved_forecasts=forecasts)


def test_anomaly_streak_ends_at_date_gap_side_change_or_value_on_bound(check):
    totals = {0: 14, 1: 18, 2: 5, 4: 6, 5: 7}
    forecasts = make_forecast_run_rows(OCTOBER, {n: (y, 10) for n, y in totals.items()})
    expected = [
        (1, 1, OCTOBER, nth_day(0), nth_day(1), 2, "high", 6),
        (1, 1, OCTOBER, nth_day(2), nth_day(2), 1, "low", 2),
        (1, 1, OCTOBER, nth_day(4), nth_day(4), 1, "low", 1),
    ]
    check(archive.sales_anomalies, expected, saved_forecasts=forecasts)


def test_seasonal_naive_forecast_uses_last_total_for_same_weekday(check):
    values_by_day = {
        0: (99, 0),
        7: (8, 0),
        14: (None, 11),
        15: (None, 99),
        21: (None, 17),
    }
    sales = [
        make_sale(nth_day(14), 1, 1, 10),
        make_sale(nth_day(15), 1, 1, 1),
        make_sale(nth_day(21), 1, 1, 14),
    ]
    tables = {
        "saved_forecasts": make_forecast_run_rows(OCTOBER, values_by_day),
        "sales_records": sales,
    }
    check(
        accuracy.skill_against_seasonal_naive, [(OCTOBER, 1, 1, 2, 2, 4, 0.5)], **tables
    )


def test_experiment_comparison_joins_latest_runs_on_run_name(check):
    run_metrics = [
        ("a", "x", 9),
        ("a", "x", 1),
        ("a", "y", 3),
        ("a", "z", 7),
        ("B", "x", 2),
        ("B", "y", 3),
    ]
    common_fields = {"started_at": instant("2017-03-01"), "status": "FINISHED"}
    runs = [
        common_fields
        | {"run_id": run_id, "experiment": experiment, "run_name": run_name}
        | {"metrics": [{"name": "rmse", "value": rmse}]}
        for run_id, (experiment, run_name, rmse) in enumerate(run_metrics)
    ]
    check(
        experiments.compare_experiments,
        [("B", "a", 2, 0, 1, 1, 2.5, 2)],
        tracked_runs=runs,
    )


def test_model_versions_are_scored_on_shared_out_of_sample_days(check):
    constant_params = {
        "y_scale": 1.0,
        "k": 0.0,
        "changepoints": [],
        "deltas": [],
        "weekly": [],
        "yearly": [],
    }
    models = [
        model(
            1, 1, 1, training_date=OCTOBER, ds_max=nth_day(0), m=10.0, **constant_params
        ),
        model(
            2,
            1,
            1,
            training_date=NOVEMBER,
            ds_max=nth_day(1),
            m=16.0,
            **constant_params,
        ),
    ]
    sales = [
        make_sale(nth_day(n), 1, 1, units) for n, units in ((1, 99), (2, 11), (3, 13))
    ]
    expected = [(1, 1, 2, 1, 2, 4, 2, True)]
    check(
        serving.compare_model_versions,
        expected,
        saved_models=models,
        sales_records=sales,
    )
