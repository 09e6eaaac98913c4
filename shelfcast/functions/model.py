"""The model's formula, as column expressions over model parameters and a date ``ds``.

    t      = (ds - ds_min) / (ds_max - ds_min)
    trend  = m + k·t + Σ deltas[j] · max(0, t - changepoints[j])
    season = Σ a_n · sin(2πn·d / period) + b_n · cos(2πn·d / period),  d = days since 1970-01-01

Spark interprets higher-order functions, which is about ten times slower than generated code. The
sums are therefore unrolled for arrays of the expected length, and fall back to ``aggregate`` for
other lengths.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    datediff,
    expr,
    greatest,
    lit,
    reflect,
    size,
    try_divide,
    when,
)

from shelfcast.settings import (
    MAX_CHANGEPOINTS,
    MIN_DAYS_TO_FIT,
    SETTING_COLUMNS,
    ModelSettings,
    Season,
)


def scaled_time() -> Column:
    """Scale ``ds`` linearly so that ``ds_min`` is 0 and ``ds_max`` is 1."""
    return try_divide(datediff("ds", "ds_min"), datediff("ds_max", "ds_min"))


def scale_factor(max_abs: Column) -> Column:
    """Return a series' scaling divisor: its maximum absolute value, or 1 if that is zero."""
    return when(max_abs == 0, 1).otherwise(max_abs)


def fit_status(n_days: Column) -> Column:
    """Return 'ok' if the series has enough history to fit a model, otherwise 'too_short'."""
    return when(n_days >= MIN_DAYS_TO_FIT, "ok").otherwise("too_short")


def scaled_trend() -> Column:
    """Evaluate the piecewise-linear trend at the row's scaled time ``t``."""
    unrolled = [
        f"deltas[{j}] * greatest(0D, t - changepoints[{j}])"
        for j in range(MAX_CHANGEPOINTS)
    ]
    fallback = (
        "zip_with(deltas, changepoints, (delta, at) -> delta * greatest(0D, t - at))"
    )
    return expr(f"m + k * t + {_dot_product_sql('deltas', unrolled, fallback)}")


def seasonal_terms(season: Season) -> list[Column]:
    """Return the season's Fourier terms at ``ds``: one sine and one cosine per harmonic."""
    return [expr(term) for term in _harmonics(season)]


def seasonal_component(season: Season) -> Column:
    """Compute the seasonal effect at ``ds`` from the coefficients in column ``season.name``."""
    unrolled = [
        f"{season.name}[{i}] * {term}" for i, term in enumerate(_harmonics(season))
    ]
    angle = f"(i div 2 + 1) * {_angle(season)}"
    fallback = f"transform({season.name}, (c, i) -> c * if(i % 2 = 0, sin({angle}), cos({angle})))"
    return expr(_dot_product_sql(season.name, unrolled, fallback))


def mean_abs_slope_change() -> Column:
    """Return the mean absolute value of the model's deltas, or 0 if it has none."""
    total = aggregate("deltas", lit(0.0), lambda acc, delta: acc + F.abs(delta))
    return total / greatest(size("deltas"), lit(1))


def two_sided_z_score(probability: Column) -> Column:
    """Return z such that a standard normal value lies in [-z, z] with the given probability."""
    # Spark SQL has no inverse error function, so use the one in its bundled Commons Math library.
    erf_inv = reflect(
        lit("org.apache.commons.math3.special.Erf"), lit("erfInv"), probability
    )
    return erf_inv.cast("double") * math.sqrt(2)


def setting_literals(settings: ModelSettings) -> list[Column]:
    """Return the six persisted settings as literal columns."""
    return [lit(getattr(settings, name)).alias(name) for name in SETTING_COLUMNS]


def _angle(season: Season) -> str:
    # Taking the day modulo the cycle length keeps the angle small, preserving sin/cos precision.
    return f"(pmod(unix_date(ds), {season.cycle_days}) * {2 * math.pi / season.period_days!r}D)"


def _harmonics(season: Season) -> list[str]:
    orders = range(1, season.harmonics + 1)
    return [
        f"{trig_fn}({n} * {_angle(season)})"
        for n in orders
        for trig_fn in ("sin", "cos")
    ]


def _dot_product_sql(
    coefficients: str, unrolled_terms: list[str], fallback_terms: str
) -> str:
    unrolled_sum = " + ".join(unrolled_terms)
    fallback_sum = f"aggregate({fallback_terms}, 0D, (total, term) -> total + term)"
    return f"if(size({coefficients}) = {len(unrolled_terms)}, {unrolled_sum}, {fallback_sum})"
