"""Compute predictions and intervals from model columns and a date ``ds``, without Python UDFs."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    datediff,
    greatest,
    hypot,
    least,
    lit,
    sin,
    size,
    sqrt,
    when,
)

from shelfcast.functions.model import (
    mean_abs_slope_change,
    two_sided_z_score,
    scaled_time,
    scaled_trend,
    seasonal_component,
)
from shelfcast.settings import CHANGEPOINT_PERCENT, MULTIPLICATIVE, WEEKLY, YEARLY

PREDICTION_COLUMNS = ("yhat", "yhat_lower", "yhat_upper")

# Standard deviation of yearly seasonality that hasn't been observed yet, relative to the level.
UNSEEN_SEASON_SD = 0.2


def with_interval_terms(models: DataFrame) -> DataFrame:
    """Precompute the per-model terms for ``predict_with_bounds``, before exploding to daily rows.

    Future changepoints are assumed to match the fitted ones in frequency and magnitude. The trend
    variance is then ``drift_variance`` times the cube of the scaled time since training ended.
    """
    return models.withColumns(
        {
            "z": two_sided_z_score(col("interval_width")),
            "drift_variance": 2 * size("deltas") * mean_abs_slope_change() ** 2 / 3,
            "last_slope": aggregate(
                "deltas", col("k"), lambda slope, delta: slope + delta
            ),
        }
    )


def predict(df: DataFrame) -> DataFrame:
    """Add ``yhat`` and its components ``trend``, ``weekly_effect`` and ``yearly_effect``, unscaled.

    ``trend_weight`` is the sensitivity of ``yhat`` to the trend. Predictions are null if the model
    or date is missing. Values are not clipped at zero.
    """
    components_df = df.withColumn("t", scaled_time()).withColumns(
        {
            "trend": col("y_scale") * scaled_trend(),
            "weekly_wave": seasonal_component(WEEKLY),
            "yearly_wave": seasonal_component(YEARLY),
        }
    )
    trend = col("trend")
    weekly = col("weekly_wave")
    yearly = col("yearly_wave")
    is_multiplicative = col("seasonality_mode") == MULTIPLICATIVE
    seasonal_scale = when(is_multiplicative, trend).otherwise(col("y_scale"))
    return components_df.withColumns(
        {
            "weekly_effect": seasonal_scale * weekly,
            "yearly_effect": seasonal_scale * yearly,
            "trend_weight": when(is_multiplicative, 1 + weekly + yearly).otherwise(1.0),
            "yhat": trend + seasonal_scale * (weekly + yearly),
        }
    )


def predict_with_bounds(df: DataFrame, allow_for_youth: bool = False) -> DataFrame:
    """Run ``predict`` and add ``yhat_lower`` and ``yhat_upper``. Requires ``with_interval_terms``.

    Intervals for saved models cover only noise and trend drift. Jobs that fit models also set
    ``allow_for_youth`` to widen the intervals of series with a short history.
    """
    scaled_lead = greatest(col("t") - 1, lit(0.0))
    drift = (
        col("trend_weight") * scaled_lead * sqrt(col("drift_variance") * scaled_lead)
    )
    sd = hypot("sigma", drift)
    if allow_for_youth:
        sd = hypot(sd, _short_history_error())
    margin = col("z") * col("y_scale") * sd
    return predict(df).withColumns(
        {"yhat_lower": col("yhat") - margin, "yhat_upper": col("yhat") + margin}
    )


def _short_history_error() -> Column:
    """Estimate the extra scaled forecast error for a series with under two years of history.

    Until the yearly cycle repeats, the fit can't separate it from the trend, so seasonal changes
    are unmodelled and the entire extrapolated slope may be spurious. A very short series also has
    a noisy trend estimate. This uncertainty decays to zero over the second year.

    In the first year, the level comes from the last linear trend segment, so seasonal change is
    measured from the midpoint of that segment.
    """
    n_days = datediff("ds_max", "ds_min") + 1
    lead = datediff("ds", "ds_max")
    decay_factor = least(2 - n_days / YEARLY.period_days, lit(1.0))
    level = greatest(F.abs(col("yhat") / col("y_scale")), F.abs("m"))
    last_segment_days = n_days * (1 - CHANGEPOINT_PERCENT / 100)
    effective_lead = lead + when(
        n_days < YEARLY.period_days, last_segment_days / 2
    ).otherwise(0.0)
    seasonal_change = 2 * sin(
        math.pi * least(effective_lead / YEARLY.period_days, lit(0.5))
    )
    extrapolation_error = col("last_slope") * (col("t") - 1)
    trend_std_error = col("sigma") * sqrt((1 + 12 * (col("t") - 0.5) ** 2) / n_days)
    uncertainty = hypot(
        UNSEEN_SEASON_SD * level * seasonal_change,
        hypot(extrapolation_error, trend_std_error),
    )
    needs_adjustment = col("yearly_seasonality") & (lead > 0) & (decay_factor > 0)
    return when(needs_adjustment, decay_factor * uncertainty).otherwise(0.0)
