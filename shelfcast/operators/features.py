"""Model features as DataFrames, for inspecting a fit or training another model."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col

from shelfcast.functions.columns import array_max_abs, zero_below
from shelfcast.functions.model import scale_factor, scaled_time, seasonal_terms
from shelfcast.operators.series import (
    first_day,
    get_series_keys,
    last_day,
    filter_fittable_series,
    unpack_series,
)
from shelfcast.settings import WEEKLY, YEARLY, Season

_EPSILON = 1e-9


def with_seasonal_features(df: DataFrame) -> DataFrame:
    """Add ``weekly`` and ``yearly`` arrays of Fourier terms (sine and cosine pairs) for ``ds``."""

    def build_fourier_terms(season: Season) -> Column:
        return array(*(zero_below(term, _EPSILON) for term in seasonal_terms(season)))

    return df.withColumns(
        {season.name: build_fourier_terms(season) for season in (WEEKLY, YEARLY)}
    )


def model_features(series: DataFrame) -> DataFrame:
    """Return scaled time, scaled sales and seasonal terms per day for fittable packed series."""
    y_scale = scale_factor(array_max_abs("days.y"))
    fittable_df = filter_fittable_series(series).withColumns(
        {"ds_min": first_day(), "ds_max": last_day(), "y_scale": y_scale}
    )
    y_scaled = (col("y") / col("y_scale")).alias("y_scaled")
    scaled_df = unpack_series(fittable_df).select(
        *get_series_keys(series), "ds", scaled_time().alias("t"), y_scaled
    )
    return with_seasonal_features(scaled_df)
