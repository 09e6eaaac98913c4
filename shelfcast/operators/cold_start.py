"""Cold-start forecasts for series with too little history to fit their own model.

An item's weekly and yearly seasonality is similar across stores, so the standard model is fitted
to each item's demand index, pooled over stores, and a new series only has to provide its level.
The shorter an item's history, the more its index is shrunk toward the chain-wide index.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    get,
    greatest,
    least,
    lit,
    map_from_entries,
    sequence,
    size,
    sort_array,
    try_element_at,
    when,
)

from shelfcast.functions.columns import with_optimizer_barrier
from shelfcast.operators.fitting import with_fitted_model
from shelfcast.operators.joins import left_join_lookup
from shelfcast.operators.prediction import predict
from shelfcast.operators.series import (
    filter_days,
    first_day,
    pack_history,
    unpack_series,
)
from shelfcast.settings import DAY_KEYS, SERIES_KEYS, ModelSettings

NEW_SERIES_DAYS = 28
COLD_START_HORIZON_DAYS = 28

# Cap daily sales at this multiple of the series median so a single spike can't distort the index.
_MAX_INDEX = 4.0
# Keep the index away from zero, because a new series' daily sales are divided by it.
_MIN_INDEX = 0.05
# Days of history at which the item index and the chain-wide index are weighted equally.
_HALF_WEIGHT_DAYS = 56
# Stores enter and leave the pool, so level shifts in the index say little about the trend.
_INDEX_SETTINGS = ModelSettings(max_changepoints=0)


def forecast_young_series(
    series: DataFrame,
    cutoff: date,
    young_days: int = NEW_SERIES_DAYS,
    horizon_days: int = COLD_START_HORIZON_DAYS,
) -> DataFrame:
    """Forecast from the cutoff for packed series that started in the preceding ``young_days``.

    Training uses all series, but only dates before the cutoff. Later actuals are included as
    ``y`` for comparison.
    """
    start = cutoff - timedelta(young_days)
    end = cutoff + timedelta(horizon_days - 1)
    item_history = _observed_index(series, cutoff)
    mean_index = F.sum(col("weight") * col("y")) / F.sum("weight")
    chain_history = item_history.groupBy("ds").agg(
        lit(0).alias("item"), mean_index.alias("y")
    )
    item_index = _predicted_index(item_history, start, end)
    chain_index = _predicted_index(chain_history, start, end).select(
        "ds", col("index").alias("chain")
    )

    daily_total = try_element_at(map_from_entries("days"), "ds")
    daily_df = (
        series.filter((first_day() >= start) & (first_day() < cutoff))
        .withColumn("ds", explode(sequence(first_day(), lit(end))))
        .select(*DAY_KEYS, daily_total.alias("y"))
        .join(item_index, ["item", "ds"], "left")
    )
    daily_df = left_join_lookup(daily_df, chain_index, ["ds"]).fillna(
        {"index": 1.0, "chain": 1.0, "trust": 0.0}
    )
    blended_index = col("chain") + col("trust") * (col("index") - col("chain"))
    series_window = Window.partitionBy(*SERIES_KEYS)
    y_train = when(col("ds") < cutoff, col("y"))
    return daily_df.select(
        *DAY_KEYS,
        count(y_train).over(series_window).alias("n_train"),
        "y",
        (F.median(y_train / blended_index).over(series_window) * blended_index).alias(
            "yhat"
        ),
    ).filter(col("ds") >= cutoff)


def _observed_index(series: DataFrame, cutoff: date) -> DataFrame:
    """Compute demand ``y`` relative to median daily sales, per item and day before the cutoff.

    Each series is weighted by its day count minus one, since the other days establish its baseline.
    """
    history = series.select(
        "item",
        with_optimizer_barrier(filter_days(lambda ds: ds < cutoff).alias("days")),
    )
    median = get(sort_array("days.y"), (size("days") / 2).cast("int"))
    baseline = col("typical")
    weight = col("weight")
    weighted_df = history.withColumns(
        {"typical": median, "weight": size("days").cast("double") - 1}
    )
    clipped = least(greatest("y", lit(0)), _MAX_INDEX * baseline)
    index = F.sum(weight * clipped) / F.sum(weight * baseline)
    return (
        unpack_series(weighted_df.filter((baseline > 0) & (weight > 0)))
        .groupBy("item", "ds")
        .agg(index.alias("y"), F.sum(weight).alias("weight"))
    )


def _predicted_index(observed_df: DataFrame, start: date, end: date) -> DataFrame:
    """Predict each item's daily ``index`` from ``start`` to ``end``, with its weight ``trust``."""
    item_weight = 1 - 1 / (1 + (size("days") / _HALF_WEIGHT_DAYS) ** 2)
    fitted_df = with_fitted_model(pack_history(observed_df, ["item"]), _INDEX_SETTINGS)
    dates = explode(sequence(lit(start), lit(end)))
    daily_df = (
        fitted_df.withColumn("trust", item_weight).drop("days").withColumn("ds", dates)
    )
    index = least(greatest("yhat", lit(_MIN_INDEX)), lit(_MAX_INDEX))
    return predict(daily_df).select("item", "ds", index.alias("index"), "trust")
