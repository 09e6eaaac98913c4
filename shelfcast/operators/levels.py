"""Roll up totals to the planning levels: store, item and chain-wide."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, count, grouping, lit, when

from shelfcast.settings import SERIES_KEYS


def roll_up(per_series: DataFrame, period: str, *aggregates: Column) -> DataFrame:
    """Aggregate one row per series and ``period`` to every ``level``, counting ``n_series``.

    Pre-aggregated input makes the count exact without a distinct and leaves few rows to expand.
    """
    grouping_sets = [[period, key] for key in SERIES_KEYS] + [[period]]
    level = coalesce(
        *(when(grouping(key) == 0, key) for key in SERIES_KEYS), lit("total")
    )
    rollup_df = per_series.groupingSets(grouping_sets, period, *SERIES_KEYS).agg(
        level.alias("level"), count("*").alias("n_series"), *aggregates
    )
    return rollup_df.select(period, "level", *rollup_df.drop(period, "level").columns)
