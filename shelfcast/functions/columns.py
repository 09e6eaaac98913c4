"""Column expression helpers shared across operators."""

from __future__ import annotations

import math
import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    bit_or,
    call_function,
    col,
    date_from_unix_date,
    expr,
    floor,
    format_string,
    greatest,
    inline,
    lit,
    pmod,
    regexp_replace,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from shelfcast.settings import SERIES_KEYS

MASK_BITS = 64

_HOUR_SECONDS = 3600
_DAY_SECONDS = 24 * _HOUR_SECONDS


def all_not_null(*names: str) -> Column:
    """Check that no column is null. Unlike ``dropna``, this is pushed down into a Parquet scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in names))


def all_finite(*values: Column | str) -> Column:
    """Return true only if no value is null, NaN or infinite; otherwise false or null."""
    # Spark sorts NaN above infinity, so one comparison rules out both.
    return reduce(operator.and_, (F.abs(value) < math.inf for value in values))


def with_optimizer_barrier(*columns: Column | str) -> Column:
    """Project named columns behind a barrier that hides their expressions from the optimizer.

    Otherwise, predicate pushdown would evaluate an expensive column again in a downstream filter.
    """
    return inline(array(struct(*columns)))


def zero_below(value: Column | str, tolerance: float) -> Column:
    """Zero out values whose magnitude is below ``tolerance`` to remove floating-point noise."""
    value = col(value) if isinstance(value, str) else value
    return when(F.abs(value) < tolerance, 0.0).otherwise(value)


def array_max_abs(array_col: str) -> Column:
    """Return the maximum absolute value in an array, or null if it is empty."""
    return greatest(array_max(array_col), -array_min(array_col))


def series_bucket(n_buckets: int, *extra_keys: str) -> Column:
    """Return the hash bucket of the row's series, independent of its keys' integer width."""
    keys = (col(key).cast("bigint") for key in SERIES_KEYS)
    return pmod(xxhash64(*keys, *extra_keys), n_buckets)


def bit_mask(bit_index: Column) -> Column:
    """Aggregate bit indices below ``MASK_BITS`` into a bitmask."""
    return bit_or(call_function("shiftleft", lit(1).cast("bigint"), bit_index))


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _DAY_SECONDS).cast("int")
    )


def utc_hour(timestamp: Column | str) -> Column:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    return timestamp_seconds(
        floor(unix_seconds(timestamp) / _HOUR_SECONDS) * _HOUR_SECONDS
    )


def format_decimal(number: Column) -> Column:
    """Format a FLOAT as its shortest decimal, such as ``0.95``, without scientific notation."""
    text = number.cast("string")
    fixed_point = format_string("%.30f", text.try_cast("double"))
    trimmed = regexp_replace(fixed_point, r"(?<=\d)0+\z", "")
    return when(text.contains("E"), trimmed).otherwise(text)
