"""Simulated prediction intervals, for when the normal approximation in ``prediction`` is inadequate.

Spark computes the point predictions. Only the interval half-widths are computed in Python, per
model on the executors. Sampling is seeded by the series keys, so reruns and task retries match.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    datediff,
    element_at,
    first,
    inline,
    lit,
    size,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from shelfcast.functions.model import mean_abs_slope_change
from shelfcast.operators.history import with_horizon
from shelfcast.operators.prediction import predict
from shelfcast.schemas import DOUBLE, DOUBLE_ARRAY
from shelfcast.session import repartition_for_compute
from shelfcast.settings import DAY_KEYS, HORIZON_DAYS, SERIES_KEYS
from shelfcast.solvers.futures import Uncertainty

_P10_P90_INTERVAL_WIDTH = 0.8


def sampled_intervals(models: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return the prediction and bounds for each horizon day, using each model's interval width."""
    half_widths = _sample(
        Uncertainty.daily_half_widths, col("interval_width"), DOUBLE_ARRAY
    )
    margin = col("y_scale") * element_at("half_widths", col("lead_days"))
    return (
        _horizon_predictions(models, horizon_days)
        .withColumn("half_widths", half_widths)
        .select("*", inline("days"))
        .select(
            *DAY_KEYS,
            "yhat",
            (col("yhat") - margin).alias("yhat_lower"),
            (col("yhat") + margin).alias("yhat_upper"),
        )
    )


def horizon_demand(models: DataFrame, horizon_days: int = HORIZON_DAYS) -> DataFrame:
    """Return each series' expected total demand over the horizon, with its 10% and 90% quantiles.

    Daily noise mostly cancels out in a sum while a trend change doesn't, so this interval is much
    narrower than the summed daily bounds.
    """
    half_width = _sample(
        Uncertainty.total_half_width, lit(_P10_P90_INTERVAL_WIDTH), DOUBLE
    )
    return (
        _horizon_predictions(models, horizon_days)
        .withColumn("margin", col("y_scale") * half_width)
        .select(
            *SERIES_KEYS,
            "expected_total",
            (col("expected_total") - col("margin")).alias("total_p10"),
            (col("expected_total") + col("margin")).alias("total_p90"),
        )
    )


def _horizon_predictions(models: DataFrame, horizon_days: int) -> DataFrame:
    """Return one row per model, with its ``uncertainty`` and an array of horizon predictions."""
    span_days = datediff("ds_max", "ds_min")
    uncertainty = struct(
        xxhash64(*SERIES_KEYS).alias("seed"),
        (size("deltas") / span_days).alias("change_rate"),
        (mean_abs_slope_change() / span_days).alias("change_size"),
        "sigma",
    )
    repartitioned = repartition_for_compute(models, *SERIES_KEYS).withColumn(
        "uncertainty", uncertainty
    )
    days = sort_array(collect_list(struct("lead_days", "ds", "yhat", "trend_weight")))
    model_columns = (
        first(name).alias(name) for name in ("uncertainty", "y_scale", "interval_width")
    )
    return (
        predict(with_horizon(repartitioned, horizon_days))
        .groupBy(*SERIES_KEYS)
        .agg(days.alias("days"), F.sum("yhat").alias("expected_total"), *model_columns)
    )


def _sample(
    method: Callable[[Uncertainty, np.ndarray, float], object],
    width: Column,
    result_type: DataType,
) -> Column:
    """Apply an ``Uncertainty`` sampling method to each row of ``_horizon_predictions``."""
    arrow_type = to_arrow_type(result_type)

    def sample(
        uncertainties: pa.Array, weights: pa.Array, widths: pa.Array
    ) -> pa.Array:
        rows = zip(uncertainties.to_pylist(), weights, widths.to_pylist())
        sampled = [
            method(Uncertainty(**u), day_weights.values.to_numpy(), w)
            for u, day_weights, w in rows
        ]
        return pa.array(sampled, arrow_type)

    return arrow_udf(sample, result_type)("uncertainty", "days.trend_weight", width)
