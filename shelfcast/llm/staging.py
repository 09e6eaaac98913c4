"""Staging tables on shared cluster storage, and Bloom filter joins that reduce shuffle volume."""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bit_get, broadcast, col, floor, lit, pmod, xxhash64

from shelfcast.functions.columns import MASK_BITS, bit_mask
from shelfcast.operators.joins import FILTER_ROWS
from shelfcast.session import default_setting, new_work_dir
from shelfcast.sources.tables import read_parquet

Store = Callable[..., DataFrame]

_RELEASE_SHUFFLE_FILES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, label: str, *partition_columns: str) -> DataFrame:
    """Write the DataFrame to shared storage and read it back, so it survives executor loss."""
    return _write(df, new_work_dir(df.sparkSession, label), partition_columns)


@contextmanager
def scratch_tables(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a ``store(df, *partition_columns)`` function that writes temporary tables.

    Tables are written to a new, randomly named directory. Only that directory is deleted on exit.
    """
    work_dir = new_work_dir(spark, label)
    table_ids = itertools.count()
    try:
        yield lambda df, *columns: _write(df, f"{work_dir}/{next(table_ids)}", columns)
    finally:
        path = spark._jvm.org.apache.hadoop.fs.Path(work_dir)
        path.getFileSystem(spark._jsc.hadoopConfiguration()).delete(path, True)


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key may be in ``keys_df`` and rows whose key definitely is not.

    The Bloom filter is capped at ``FILTER_ROWS`` words to bound the broadcast size. More keys only
    raise the false positive rate. Rows with a null key go to the second DataFrame.
    """

    def get_bit_position(value: Column) -> tuple[Column, Column]:
        bit = pmod(xxhash64(value), lit(FILTER_ROWS * MASK_BITS))
        return floor(bit / MASK_BITS), (bit % MASK_BITS).cast("int")

    word_no, bit_no = get_bit_position(col(key).cast(df.schema[key].dataType))
    bloom = keys_df.groupBy(word_no.alias("word_no")).agg(
        bit_mask(bit_no).alias("bits")
    )
    word_no, bit_no = get_bit_position(col(key))
    is_set = (word_no == bloom["word_no"]) & (bit_get(bloom["bits"], bit_no) == 1)
    may_match = is_set & col(key).isNotNull()
    return tuple(
        df.join(broadcast(bloom), may_match, how) for how in ("left_semi", "left_anti")
    )


def _write(df: DataFrame, path: str, partition_columns: tuple[str, ...]) -> DataFrame:
    with default_setting(df.sparkSession, _RELEASE_SHUFFLE_FILES, "true"):
        df.write.partitionBy(*partition_columns).parquet(path, compression="zstd")
    return read_parquet(df.sparkSession, path, df.schema)
