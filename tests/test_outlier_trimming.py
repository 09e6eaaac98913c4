"""Outlier trimming tests: results match a fit on pre-filtered history, and accuracy improves."""

from __future__ import annotations

from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.operators.backtesting import holdout_forecast
from shelfcast.operators.forecasting import forecast
from shelfcast.operators.series import pack_history
from shelfcast.queries import inputs, modelling, sales_sql
from shelfcast.settings import DAY_KEYS, SERIES_KEYS, ModelSettings
from tests.brute_force import SERIES, assert_ordered_bounds, to_sorted_tuples, to_pandas
from tests.compare import assert_same_rows, run_sql


def test_trimmed_forecast_matches_forecast_on_cleaned_history(spark, any_dir):
    result = modelling.forecast_without_outliers(spark, any_dir).toArrow()
    forecasts = to_pandas(result)
    all_days = to_pandas(run_sql(sales_sql.FUTURE_FRAME, any_dir))
    fitted_days = all_days[all_days.groupby(SERIES).ds.transform("size") >= 2 + 90]
    assert to_sorted_tuples(forecasts, [*DAY_KEYS, "y"]) == to_sorted_tuples(
        fitted_days, [*DAY_KEYS, "y"]
    )
    assert_ordered_bounds(forecasts)

    history = inputs.history(spark, any_dir)
    outliers = spark.createDataFrame(run_sql(sales_sql.HISTORY_OUTLIERS, any_dir))
    cleaned = history.join(outliers, list(DAY_KEYS), "left_anti")
    # Exclude series whose first or last day was removed, since their time scaling would differ.
    date_ranges = [
        df.groupBy(*SERIES_KEYS).agg(F.min("ds"), F.max("ds"))
        for df in (history, cleaned)
    ]
    comparable = cleaned.join(
        date_ranges[0].intersect(date_ranges[1]), list(SERIES_KEYS), "left_semi"
    )
    expected = forecast(pack_history(comparable)).toArrow()
    assert_same_rows(
        result.join(expected, list(DAY_KEYS), join_type="left semi"), expected
    )


def test_trimming_outliers_reduces_holdout_error(spark, data_dir):
    def total_absolute_error(trim_outliers: bool) -> float:
        settings = ModelSettings(trim_outliers=trim_outliers)
        forecasts = holdout_forecast(
            inputs.series(spark, data_dir), inputs.HOLDOUT_CUTOFF, settings
        )
        return forecasts.agg(F.sum(F.abs(col("y") - col("yhat")))).first()[0]

    assert total_absolute_error(trim_outliers=True) < total_absolute_error(
        trim_outliers=False
    )
