"""Operators that depend only on which dates a series has, not on its sales values.

Dates are encoded as bitmasks, one per series and 64-day block. Records are partially aggregated
before the shuffle, so the windows sort a few rows per series and year instead of one row per day.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    coalesce,
    col,
    collect_list,
    date_add,
    date_sub,
    datediff,
    element_at,
    explode,
    flatten,
    floor,
    get,
    lead,
    least,
    lit,
    pmod,
    posexplode,
    rint,
    sequence,
    size,
    sort_array,
    transform,
    unix_date,
)

from shelfcast.functions.columns import MASK_BITS, bit_mask
from shelfcast.functions.model import scaled_time
from shelfcast.session import repartition_for_compute
from shelfcast.settings import CHANGEPOINT_PERCENT, MAX_CHANGEPOINTS, SERIES_KEYS


def find_history_gaps(history: DataFrame) -> DataFrame:
    """Return each series' missing date ranges, from its first date to the latest date overall."""
    max_date = history.agg(F.max("ds")).scalar()
    block_window = Window.partitionBy(*SERIES_KEYS).orderBy("block_start")
    blocks = _day_blocks(history, SERIES_KEYS).withColumn(
        "after_block", lead(get("days", 0)).over(block_window)
    )
    next_day = coalesce(get("days", col("position") + 1), "after_block")
    return (
        blocks.select("*", posexplode("days").alias("position", "ds"))
        .withColumn("last_day", coalesce(date_sub(next_day, 1), max_date))
        .filter(col("last_day") > col("ds"))
        .select(
            *SERIES_KEYS,
            date_add("ds", 1).alias("first_day"),
            "last_day",
            datediff("last_day", "ds").cast("bigint").alias("n_days"),
            next_day.isNull().alias("is_open"),
        )
    )


def changepoints(
    history: DataFrame,
    max_changepoints: int = MAX_CHANGEPOINTS,
    keys: Sequence[str] = SERIES_KEYS,
) -> DataFrame:
    """Return each series' candidate trend changepoints, indexed by ``j``, with their scaled time.

    They are spaced evenly over the first 80% of the observed days, so none falls in a gap and
    the final slope is always estimated from a fifth of the data.
    """
    days = flatten(sort_array(collect_list("days"))).alias("days")
    last_index = floor(size("days") * CHANGEPOINT_PERCENT / 100) - 1
    n_changepoints = least(lit(max_changepoints), last_index).cast("int")
    return (
        _day_blocks(history, keys)
        .groupBy(*keys)
        .agg(days)
        .filter(n_changepoints >= 1)
        .withColumn("j", explode(sequence(lit(1), n_changepoints)))
        .withColumns(
            {
                "ds": get(
                    "days", rint(col("j") * last_index / n_changepoints).cast("int")
                ),
                "ds_min": element_at("days", 1),
                "ds_max": element_at("days", -1),
            }
        )
        .select(*keys, "j", "ds", scaled_time().alias("t"))
    )


def _day_blocks(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the sorted observed ``days`` per series and non-empty block, partitioned by series."""
    offset = pmod(unix_date("ds"), MASK_BITS)
    block_start = date_sub("ds", offset).alias("block_start")
    masks = history.groupBy(*keys, block_start).agg(bit_mask(offset).alias("mask"))
    all_offsets = sequence(lit(0), lit(MASK_BITS - 1))
    offsets = F.filter(all_offsets, lambda n: bit_get("mask", n) == 1)
    days = transform(offsets, lambda n: date_add("block_start", n))
    return repartition_for_compute(masks, *keys).select(
        *keys, "block_start", days.alias("days")
    )
