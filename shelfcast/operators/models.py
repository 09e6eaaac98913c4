"""Validate saved models and select the model to serve for each series."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    desc,
    element_at,
    last,
    max_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from shelfcast.functions.columns import all_finite, all_not_null
from shelfcast.schemas import DOUBLE, DOUBLE_ARRAY, MODELS
from shelfcast.settings import ADDITIVE, LINEAR, MULTIPLICATIVE, SERIES_KEYS


def rejection_reason() -> Column:
    """Return the first validation check that the model fails, or null if it is valid."""
    scalar_columns = [field.name for field in MODELS if field.dataType == DOUBLE]
    array_columns = [field.name for field in MODELS if field.dataType == DOUBLE_ARRAY]
    # Nulls sort first and NaN last, so all values are finite if the first and last are.
    sorted_values = sort_array(concat(array(*scalar_columns), *array_columns))
    checks = {
        "missing_value": all_not_null(*MODELS.names),
        "not_finite": all_finite(
            element_at(sorted_values, 1), element_at(sorted_values, -1)
        ),
        "empty_span": col("ds_min") < col("ds_max"),
        "bad_scale": (col("y_scale") > 0) & (col("sigma") >= 0),
        "bad_interval_width": (col("interval_width") > 0) & (col("interval_width") < 1),
        "unpaired_changepoints": size("changepoints") == size("deltas"),
        "unpaired_harmonics": (size("weekly") % 2 == 0) & (size("yearly") % 2 == 0),
        "unsupported_growth": col("growth") == LINEAR,
        "unsupported_mode": col("seasonality_mode").isin(ADDITIVE, MULTIPLICATIVE),
    }
    failures = [
        when(passed, None).otherwise(reason) for reason, passed in checks.items()
    ]
    return coalesce(*failures)


def filter_usable_models(models: DataFrame) -> DataFrame:
    return models.filter(rejection_reason().isNull())


def newest_models(models: DataFrame) -> DataFrame:
    """Return each series' latest model by ``training_date``, then by highest ``model_id``."""
    value_columns = [name for name in models.columns if name not in SERIES_KEYS]
    latest_model = max_by(
        struct(*value_columns), struct("training_date", "model_id")
    ).alias("model")
    latest_df = (
        models.groupBy(*SERIES_KEYS).agg(latest_model).select(*SERIES_KEYS, "model.*")
    )
    return latest_df.select(*models.columns)


def get_current_models(models: DataFrame) -> DataFrame:
    """Return the latest usable model for each series, which is the one to serve."""
    return newest_models(filter_usable_models(models))


def get_latest_model_pairs(models: DataFrame) -> DataFrame:
    """Return the two latest usable models per series, excluding series with fewer than two.

    ``is_current`` flags the newer model, and ``last_seen`` is the last date either was trained on.
    Spark keeps only two models per series in each task before the shuffle, so a series with many
    models doesn't cause skew.
    """
    series_window = Window.partitionBy(*SERIES_KEYS)
    rank_window = series_window.orderBy(desc("training_date"), desc("model_id"))
    return (
        filter_usable_models(models)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= 2)
        .withColumns(
            {
                "is_current": col("place") == 1,
                "last_seen": F.max("ds_max").over(series_window),
                "n_models": count("*").over(series_window),
            }
        )
        .filter(col("n_models") == 2)
        .drop("place", "n_models")
    )


def get_models_as_of(daily_df: DataFrame, models: DataFrame) -> DataFrame:
    """Find the latest ``model_id`` trained before each distinct (store, item, ``day``).

    This as-of join unions each series' lookup dates with its training dates and forward-fills the
    model ID, which avoids comparing every date with every model.
    """
    lookup_keys = daily_df.select(*SERIES_KEYS, "day").distinct()
    training_runs = models.groupBy(*SERIES_KEYS, col("training_date").alias("day")).agg(
        F.max("model_id").alias("trained_id")
    )
    fill_window = (
        Window.partitionBy(*SERIES_KEYS)
        .orderBy("day", col("trained_id").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        lookup_keys.unionByName(training_runs, allowMissingColumns=True)
        .withColumn("model_id", last("trained_id", ignorenulls=True).over(fill_window))
        .filter(col("trained_id").isNull() & col("model_id").isNotNull())
        .drop("trained_id")
    )
