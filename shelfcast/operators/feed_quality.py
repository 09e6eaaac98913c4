"""Data quality and volume metrics for the raw sales feed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    theta_sketch_agg,
    theta_sketch_estimate,
    trunc,
    when,
    xxhash64,
)

from shelfcast.functions.columns import all_not_null, utc_day
from shelfcast.operators.history import filter_complete_sales
from shelfcast.schemas import SALES, SALES_FEED
from shelfcast.settings import SERIES_KEYS

ON_TIME_DAYS = 1
# Theta sketches with 2^13 entries are exact up to that many distinct values, then within about 1%.
_SKETCH_LOG2_ENTRIES = 13


def feed_quality(feed: DataFrame) -> DataFrame:
    """Count incomplete, negative, duplicate and late records per store and arrival month."""
    deduplicated_df = feed.groupBy(*SALES_FEED.names).agg(count("*").alias("copies"))
    arrival_date = utc_day("received_at")
    delay_days = datediff(arrival_date, "date")

    def count_records_where(condition: Column) -> Column:
        return F.sum(when(condition, col("copies")).otherwise(0))

    return deduplicated_df.groupBy(
        "store", trunc(arrival_date, "month").alias("received_month")
    ).agg(
        F.sum("copies").alias("n_records"),
        count_records_where(~all_not_null(*SALES.names)).alias("n_incomplete"),
        count_records_where(col("sales") < 0).alias("n_negative"),
        F.sum(col("copies") - 1).alias("n_repeats"),
        count_records_where(delay_days > ON_TIME_DAYS).alias("n_late"),
        F.max(delay_days).alias("max_delay_days"),
    )


def active_series_by_month(sales: DataFrame) -> DataFrame:
    """Count records and estimate distinct series, stores and items per sales month.

    Only sketches are shuffled. They retain the smallest hashes, so the estimates are unaffected
    by duplicate records or input order.
    """

    def estimate_distinct(*columns: str) -> Column:
        sketch = theta_sketch_agg(xxhash64(*columns), _SKETCH_LOG2_ENTRIES)
        return theta_sketch_estimate(sketch)

    return (
        filter_complete_sales(sales)
        .groupBy(trunc("date", "month").alias("sales_month"))
        .agg(
            count("*").alias("n_records"),
            estimate_distinct(*SERIES_KEYS).alias("n_series"),
            estimate_distinct("store").alias("n_stores"),
            estimate_distinct("item").alias("n_items"),
        )
    )
