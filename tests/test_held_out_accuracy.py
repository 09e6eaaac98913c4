"""Backtest and cold-start tests: forecasts beat the baselines without test data leakage."""

from __future__ import annotations

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr, weekday, when

from shelfcast.operators.backtesting import holdout_forecast
from shelfcast.operators.cold_start import forecast_young_series
from shelfcast.operators.series import pack_history
from shelfcast.queries import inputs, modelling
from tests.brute_force import (
    SERIES,
    assert_ordered_bounds,
    interval_coverage,
    day_number,
    load_history,
    rms,
    to_sorted_tuples,
    to_pandas,
    predict_weekday_means,
)
from tests.compare import assert_same_rows


def compute_expected_folds(history: pd.DataFrame, *cutoffs: str) -> pd.DataFrame:
    """Return train/test sizes and baseline RMSE for each series and cutoff with enough data."""
    rows = []
    for cutoff in map(day_number, cutoffs):
        for key, days in history.groupby(SERIES):
            train = days[days.ds < cutoff]
            test = days[days.ds.between(cutoff, cutoff + 89)]
            if len(train) >= 2 and len(test):
                baseline_rmse = rms(test.y - predict_weekday_means(train, test.ds))
                rows.append((*key, cutoff, len(train), len(test), baseline_rmse))
    return pd.DataFrame(
        rows, columns=[*SERIES, "cutoff", "n_train", "n_test", "baseline"]
    )


def baseline_win_rate(scores: pd.DataFrame) -> float:
    """Return the fraction of long series that beat the baseline, or 1 if there are too few."""
    eligible = scores[(scores.n_train >= 730) & (scores.n_test >= 28)]
    return (eligible.rmse < eligible.baseline).mean() if len(eligible) >= 20 else 1.0


def test_holdout_forecast_beats_weekday_mean_baseline(spark, any_dir):
    history = load_history(any_dir)
    forecasts = to_pandas(modelling.holdout_forecast(spark, any_dir))
    expected = compute_expected_folds(history, "2017-10-03")
    test_days = history.merge(expected).query("cutoff <= ds < cutoff + 90")
    assert to_sorted_tuples(forecasts, [*SERIES, "ds", "y"]) == to_sorted_tuples(
        test_days, [*SERIES, "ds", "y"]
    )
    assert_ordered_bounds(forecasts)

    errors = (
        forecasts.assign(rmse=forecasts.y - forecasts.yhat)
        .groupby(SERIES, as_index=False)
        .rmse.agg(rms)
    )
    assert baseline_win_rate(errors.merge(expected)) >= 0.75
    long_series = expected.query("n_train >= 730 and n_test >= 28")
    assert (
        len(long_series) < 20
        or 0.85 <= interval_coverage(forecasts.merge(long_series)) <= 0.99
    )
    new_series = (
        history.groupby(SERIES)
        .ds.min()
        .loc[lambda first_day: first_day > day_number("2016-10-03")]
    )
    new_forecasts = forecasts.merge(new_series.index.to_frame(index=False))
    assert (
        new_forecasts.groupby(SERIES).ngroups < 20
        or interval_coverage(new_forecasts) >= 0.85
    )


def test_rolling_backtest_matches_holdout_metrics_at_each_cutoff(spark, any_dir):
    report = to_pandas(modelling.rolling_backtest(spark, any_dir))
    expected = compute_expected_folds(
        load_history(any_dir), "2017-04-06", "2017-07-05", "2017-10-03"
    )
    size_cols = [*SERIES, "cutoff", "n_train", "n_test"]
    assert to_sorted_tuples(report, size_cols) == to_sorted_tuples(expected, size_cols)
    joined = report.merge(expected).sort_values(SERIES)
    np.testing.assert_allclose(joined.baseline_rmse, joined.baseline, rtol=1e-9)
    assert baseline_win_rate(joined) >= 0.75

    for cutoff in inputs.BACKTEST_CUTOFFS:
        forecasts = to_pandas(holdout_forecast(inputs.series(spark, any_dir), cutoff))
        errors = (
            forecasts.assign(error=(forecasts.y - forecasts.yhat).abs())
            .groupby(SERIES)
            .error
        )
        fold = joined[joined.cutoff == day_number(str(cutoff))]
        np.testing.assert_allclose(fold.rmse, errors.agg(rms))
        np.testing.assert_allclose(fold.mae, errors.mean())


def test_model_selection_picks_lowest_rmse_per_series(spark, any_dir):
    report = to_pandas(modelling.select_model_settings(spark, any_dir))
    expected = compute_expected_folds(load_history(any_dir), "2017-10-03")
    size_cols = [*SERIES, "n_train", "n_test"]
    candidates = report.groupby(["seasonality_mode", "yearly_seasonality"])
    assert candidates.ngroups == 4
    assert all(
        to_sorted_tuples(rows, size_cols) == to_sorted_tuples(expected, size_cols)
        for _, rows in candidates
    )
    assert np.isfinite(report.rmse).all()

    sort_cols = ["rmse", "seasonality_mode", "yearly_seasonality"]
    best = (
        report.sort_values(sort_cols, ascending=[True, False, False])
        .groupby(SERIES)
        .head(1)
    )
    assert sorted(best.index) == sorted(report.index[report.chosen])
    assert baseline_win_rate(best.merge(expected)) >= 0.8


def test_cold_start_beats_series_mean_baseline(spark, any_dir):
    history = load_history(any_dir)
    cutoff = day_number("2017-12-04")
    forecasts = to_pandas(modelling.forecast_new_series(spark, any_dir))
    train_groups = history[history.ds < cutoff].groupby(SERIES, as_index=False)
    new_series = train_groups.agg(
        first=("ds", "min"), n_train=("y", "size"), own_mean=("y", "mean")
    )
    new_series = new_series[new_series["first"] >= cutoff - 28]
    expected = pd.concat([new_series.assign(ds=cutoff + lead) for lead in range(28)])
    size_cols = [*SERIES, "ds", "n_train"]
    actual_cols = [*SERIES, "ds", "y"]
    assert to_sorted_tuples(forecasts, size_cols) == to_sorted_tuples(
        expected, size_cols
    )
    assert np.isfinite(forecasts.yhat).all()

    observed = forecasts[forecasts.y.notna()].merge(new_series)
    assert to_sorted_tuples(observed, actual_cols) == to_sorted_tuples(
        expected.merge(history), actual_cols
    )
    error, baseline_error = (
        (observed.y - y_pred).abs().sum()
        for y_pred in (observed.yhat, observed.own_mean)
    )
    assert len(new_series) < 50 or error < baseline_error


def test_cold_start_uses_item_weekly_seasonality_with_one_day_of_history(spark):
    days = spark.range(1, 400).selectExpr(
        "date_sub(DATE '2017-12-04', CAST(id AS INT)) AS ds"
    )
    history = days.selectExpr(
        "explode(IF(ds = DATE '2017-12-03', array(1L, 2L, 10L), array(1L, 2L))) AS store",
        "7L AS item",
        "ds",
    ).withColumn("y", col("store") * (10 + 2 * weekday("ds")))
    rows = forecast_young_series(
        pack_history(history), inputs.COLD_START_CUTOFF
    ).collect()
    assert len(rows) == 28
    assert [r.yhat for r in rows] == pytest.approx(
        [100 + 20 * r.ds.weekday() for r in rows], 1e-3
    )


def test_new_item_uses_weekly_seasonality_of_other_items(spark):
    days = spark.range(1, 400).selectExpr(
        "date_sub(DATE '2017-12-04', CAST(id AS INT)) AS ds"
    )
    history = days.selectExpr(
        "1L AS store",
        "explode(IF(ds > DATE '2017-11-30', array(1L, 5L), array(1L))) AS item",
        "ds",
    ).withColumn("y", col("item") * (10 + 2 * weekday("ds")))
    rows = forecast_young_series(
        pack_history(history), inputs.COLD_START_CUTOFF
    ).collect()
    assert len(rows) == 28
    assert [r.yhat for r in rows] == pytest.approx(
        [50 + 10 * r.ds.weekday() for r in rows], 0.02
    )


def make_noisy_seasonal_series(spark, cutoff: date, ages: list[int]):
    """Generate noisy series with weekly and yearly seasonality, `ages` days old at the cutoff."""
    rng, frames = np.random.default_rng(0), []
    for store, age in enumerate(ages):
        ds = day_number(str(cutoff)) + np.arange(-age, 90)
        seasonality = (
            np.sin(2 * np.pi * ds / 7) + np.sin(2 * np.pi * ds / 365.25 + store % 6)
        ) / 4
        y = rng.poisson(rng.uniform(20, 200) * (1 + seasonality))
        frames.append(
            pd.DataFrame({"store": store, "item": store % 6, "ds": ds, "y": y})
        )
    history = pd.concat(frames, ignore_index=True)
    history_df = spark.createDataFrame(history).withColumn(
        "ds", expr("date_from_unix_date(int(ds))")
    )
    return history, pack_history(history_df)


def test_cold_start_beats_series_mean_baseline_on_synthetic_data(spark):
    cutoff = inputs.COLD_START_CUTOFF
    history, series = make_noisy_seasonal_series(
        spark, cutoff, [800] * 4 + [1 + n % 28 for n in range(60)]
    )
    forecasts = to_pandas(forecast_young_series(series, cutoff))
    train_mean = history[history.ds < day_number(str(cutoff))].groupby("store").y.mean()
    assert forecasts.store.nunique() == 60
    assert (forecasts.y - forecasts.yhat).abs().sum() < 0.8 * (
        forecasts.y - forecasts.store.map(train_mean)
    ).abs().sum()


def test_interval_coverage_with_less_than_one_year_of_history(spark):
    _, series = make_noisy_seasonal_series(
        spark, inputs.HOLDOUT_CUTOFF, list(range(5, 365, 5))
    )
    assert (
        0.85
        <= interval_coverage(to_pandas(holdout_forecast(series, inputs.HOLDOUT_CUTOFF)))
        <= 0.99
    )


@pytest.mark.parametrize("ages", [[*range(2, 8)] * 10, [*range(181, 365, 3)]])
def test_interval_coverage_by_history_length(spark, ages):
    _, series = make_noisy_seasonal_series(spark, inputs.HOLDOUT_CUTOFF, ages)
    assert (
        interval_coverage(to_pandas(holdout_forecast(series, inputs.HOLDOUT_CUTOFF)))
        >= 0.88
    )


@pytest.mark.parametrize(
    "predict, cutoff",
    [
        (holdout_forecast, inputs.HOLDOUT_CUTOFF),
        (forecast_young_series, inputs.COLD_START_CUTOFF),
    ],
)
def test_sales_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, odd_dir, predict, cutoff
):
    history = inputs.history(spark, odd_dir)
    perturbed = history.withColumn(
        "y", when(col("ds") < cutoff, col("y")).otherwise(999)
    )
    assert_same_rows(
        *(predict(pack_history(df), cutoff).drop("y") for df in (perturbed, history))
    )
