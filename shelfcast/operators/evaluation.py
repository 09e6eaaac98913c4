"""Compute in-sample metrics for saved forecasts and format them for experiment tracking."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    format_string,
    initcap,
    inline,
    lag,
    lit,
    map_from_entries,
    min_by,
    percentile_approx,
    row_number,
    sqrt,
    struct,
    try_divide,
)

from shelfcast.functions import metrics
from shelfcast.functions.columns import all_finite, format_decimal
from shelfcast.functions.metrics import METRIC_COLUMNS
from shelfcast.operators.levels import roll_up
from shelfcast.schemas import BOOLEAN, FLOAT, FORECASTS
from shelfcast.settings import RUN_KEYS, SERIES_KEYS, SETTING_COLUMNS

PARAMETER_COLUMNS = (*SERIES_KEYS, *SETTING_COLUMNS)
WORST_PER_RUN = 20
ERROR_PERCENTILES = (50, 90, 99)
# Approximate quantiles have a relative rank error of at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000
# Round before ranking so the result doesn't depend on floating-point summation order.
_RANKING_DECIMALS = 9


def scored_rows(forecasts: DataFrame, cutoff: date | None) -> DataFrame:
    """Return rows before the cutoff with finite y and yhat, adding ``error`` = y - yhat."""
    valid_df = forecasts.filter(all_finite("y", "yhat"))
    if cutoff:
        valid_df = valid_df.filter(col("ds") < cutoff)
    return valid_df.withColumn("error", metrics.difference("y", "yhat"))


def evaluate(forecasts: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Compute ``n_days``, MAE, MSE and RMSE per run and series.

    Model settings are taken from the first scored day.
    """
    # Grouping by settings keeps the large pass a hash aggregate; min_by here would force a sort.
    by_settings = (
        scored_rows(forecasts, cutoff)
        .groupBy(*RUN_KEYS, *SETTING_COLUMNS)
        .agg(*_error_sums(), F.min("ds").alias("first_day"))
    )
    settings = min_by(struct(*SETTING_COLUMNS), "first_day").alias("settings")
    return (
        by_settings.groupBy(*RUN_KEYS)
        .agg(*_pooled_metrics(), settings)
        .select(*RUN_KEYS, "n_days", *METRIC_COLUMNS, "settings.*")
    )


def evaluation_runs(evaluation: DataFrame) -> DataFrame:
    """Build one tracking run per evaluated series, with a name, 3 metrics and 8 parameters."""

    def to_entries(values: dict[str, Column]) -> Column:
        pairs = [
            struct(lit(n).alias("name"), v.alias("value")) for n, v in values.items()
        ]
        return array(*pairs)

    return evaluation.select(
        "training_date",
        _run_name(),
        to_entries({name: col(name) for name in METRIC_COLUMNS}).alias("metrics"),
        to_entries({name: _parameter_text(name) for name in PARAMETER_COLUMNS}).alias(
            "params"
        ),
    )


def delivered_metrics(runs: DataFrame) -> DataFrame:
    """Parse ``evaluation_runs`` output into metrics and ``n_runs`` per training date and series."""
    params = map_from_entries("params")
    values = map_from_entries("metrics")
    key_columns = (params[key].cast("bigint").alias(key) for key in SERIES_KEYS)
    return runs.groupBy("training_date", *key_columns).agg(
        *(F.max(values[name]).alias(name) for name in METRIC_COLUMNS),
        count("*").alias("n_runs"),
    )


def run_log_entries(evaluation: DataFrame) -> DataFrame:
    """Return the tracking runs in long format, with one row per metric or parameter."""

    def build_entry(
        kind: str, name: str, metric_value: Column | None, param_value: Column | None
    ) -> Column:
        values = {
            "kind": kind,
            "name": name,
            "metric_value": metric_value,
            "param_value": param_value,
        }
        return struct(*(lit(value).alias(column) for column, value in values.items()))

    entries = array(
        *(build_entry("metric", name, col(name), None) for name in METRIC_COLUMNS),
        *(
            build_entry("param", name, None, _parameter_text(name))
            for name in PARAMETER_COLUMNS
        ),
    )
    runs = evaluation.select("*", _run_name())
    return runs.select("training_date", "run_name", inline(entries))


def accuracy_rollup(forecasts: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Aggregate each run's errors by store, by item and overall, weighting scored days equally."""
    per_series = scored_rows(forecasts, cutoff).groupBy(*RUN_KEYS).agg(*_error_sums())
    return roll_up(per_series, "training_date", *_pooled_metrics())


def accuracy_drift(forecasts: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Compare each run's RMSE with the series' previous run and its best run so far."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("training_date")
    return (
        scored_rows(forecasts, cutoff)
        .groupBy(*RUN_KEYS)
        .agg(metrics.rmse(col("error")))
        .withColumn("previous_date", lag("training_date").over(series_window))
        .withColumn("previous_rmse", lag("rmse").over(series_window))
        .withColumn("ratio", try_divide("rmse", "previous_rmse"))
        .withColumn("best_rmse", F.min("rmse").over(series_window))
    )


def worst_series(
    forecasts: DataFrame, cutoff: date | None = None, top_n: int = WORST_PER_RUN
) -> DataFrame:
    """Return the ``top_n`` series with the highest WAPE in each run.

    Spark applies the limit per task before the shuffle, so no single task receives an entire run.
    """
    error = col("error")
    rank_window = Window.partitionBy("training_date").orderBy(
        F.round("wape", _RANKING_DECIMALS).desc(), *SERIES_KEYS
    )
    return (
        scored_rows(forecasts, cutoff)
        .groupBy(*RUN_KEYS)
        .agg(count("*").alias("n_days"), metrics.mae(error), metrics.wape(error, "y"))
        .filter(col("wape").isNotNull())
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .select("training_date", "place", *SERIES_KEYS, "n_days", "mae", "wape")
    )


def error_quantiles(forecasts: DataFrame, cutoff: date | None = None) -> DataFrame:
    """Estimate percentiles of absolute daily error per run and store using mergeable sketches."""
    abs_error = F.abs("error")
    quantiles = [percent / 100 for percent in ERROR_PERCENTILES]
    estimates = percentile_approx(abs_error, quantiles, _QUANTILE_ACCURACY)
    return (
        scored_rows(forecasts, cutoff)
        .groupBy("training_date", "store")
        .agg(
            count("*").alias("n_days"),
            *(
                estimates[i].alias(f"p{percent}")
                for i, percent in enumerate(ERROR_PERCENTILES)
            ),
            F.max(abs_error).alias("max_error"),
        )
    )


def _error_sums() -> list[Column]:
    error = col("error")
    return [
        count("*").alias("n_days"),
        F.sum(F.abs(error)).alias("absolute_sum"),
        F.sum(error * error).alias("squared_sum"),
    ]


def _pooled_metrics() -> list[Column]:
    """Merge the partial aggregates from ``_error_sums`` into metrics over all underlying days."""
    n_days = F.sum("n_days")
    mse = F.sum("squared_sum") / n_days
    return [
        n_days.alias("n_days"),
        (F.sum("absolute_sum") / n_days).alias("mae"),
        mse.alias("mse"),
        sqrt(mse).alias("rmse"),
    ]


def _run_name() -> Column:
    return format_string("store=%d_item%d", *SERIES_KEYS).alias("run_name")


def _parameter_text(name: str) -> Column:
    data_type = FORECASTS[name].dataType
    if data_type == FLOAT:
        return format_decimal(col(name))
    text = col(name).cast("string")
    return initcap(text) if data_type == BOOLEAN else text
