"""Join helpers for handling skewed keys and prefiltering selective joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_get, broadcast, col, floor

from shelfcast.functions.columns import (
    MASK_BITS,
    bit_mask,
    with_optimizer_barrier,
    series_bucket,
)

# Maximum number of rows in a broadcast filter. At three numbers per row, this is about 25 MB.
FILTER_ROWS = 2**19


def left_join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left-join a lookup table with one row per key, letting Spark split skewed keys in ``df``.

    The lookup grows with the data, so it has no broadcast hint. Adaptive query execution (AQE)
    broadcasts it if its runtime size is small. Otherwise AQE splits skewed partitions, but only if
    both sides come directly from a shuffle, which a lookup just aggregated by the join keys would
    skip. An optimizer barrier on the keys forces that shuffle.
    """
    value_columns = [name for name in lookup_df.columns if name not in keys]
    unpartitioned_df = lookup_df.select(with_optimizer_barrier(*keys), *value_columns)
    return df.join(unpartitioned_df, list(keys), "left")


def prefilter_by_date_range(
    daily_df: DataFrame,
    keys_df: DataFrame,
    first: Column | str = "ds",
    last: Column | str = "ds",
) -> DataFrame:
    """Prefilter ``daily_df`` for a join with ``keys_df``, whose rows span ``first`` to ``last``.

    All matching rows are kept, along with some false positives. Spark pushes this filter below the
    daily aggregation, so unneeded sales history is dropped at the scan instead of being shuffled.
    Series are hashed into a fixed number of buckets with one date range each, which bounds the
    broadcast size: more series only widen the ranges.
    """
    bucket = series_bucket(FILTER_ROWS)
    date_ranges = keys_df.groupBy(bucket.alias("filter_row")).agg(
        F.min(first).alias("span_start"), F.max(last).alias("span_end")
    )
    is_in_range = col("ds").between(col("span_start"), col("span_end"))
    return daily_df.join(
        broadcast(date_ranges), (bucket == col("filter_row")) & is_in_range, "left_semi"
    )


def bloom_filter_by_day(daily_df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Like ``prefilter_by_date_range``, but use a fixed-size Bloom filter for sparse dates."""
    return bloom_filter_by_series(daily_df, keys_df, "ds")


def bloom_filter_by_series(
    daily_df: DataFrame, keys_df: DataFrame, *extra_keys: str
) -> DataFrame:
    """Like ``bloom_filter_by_day``, but match on the series keys and any ``extra_keys``."""
    bucket = series_bucket(FILTER_ROWS * MASK_BITS, *extra_keys)
    word_index = floor(bucket / MASK_BITS)
    bit_index = (bucket % MASK_BITS).cast("int")
    bitmap_df = keys_df.groupBy(word_index.alias("filter_row")).agg(
        bit_mask(bit_index).alias("bits")
    )
    is_set = bit_get("bits", bit_index) == 1
    return daily_df.join(
        broadcast(bitmap_df), (word_index == col("filter_row")) & is_set, "left_semi"
    )
