"""Spark session setup and helpers for shared work directories, partition sizing and caching."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Config keys for scan and shuffle partition sizes, and the cap ``small_tasks`` applies to each.
_PARTITION_SIZE_KEYS = (
    "spark.sql.files.maxPartitionBytes",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
)
_SMALL_PARTITION_BYTES = 16 * 2**20

# Without this, AQE doesn't coalesce a cached DataFrame's small partitions.
_RESIZE_CACHED_PARTITIONS = "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning"

# Results don't depend on these settings; they only improve performance or reduce skew.
SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    app_name: str = "shelfcast", overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults. Master and sizing come from ``spark-submit``."""
    settings = {**SESSION_DEFAULTS, **(overrides or {})}
    return SparkSession.builder.appName(app_name).config(map=settings).getOrCreate()


def new_work_dir(spark: SparkSession, prefix: str) -> str:
    """Name a new folder inside the shared folder that the cluster sets in ``spark.checkpoint.dir``.

    Only a local session may leave that unset, and then gets a temporary folder.
    """
    base_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not base_dir:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR} to a folder that all executors share"
            )
        base_dir = tempfile.mkdtemp(prefix="shelfcast-")
        spark.sparkContext.setCheckpointDir(base_dir)
    return f"{base_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def get_num_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count to use, with at least one partition per core."""
    n_cores = spark.sparkContext.defaultParallelism
    # Spark's default of 200 would create many small tasks and files on a single machine.
    if _is_local(spark) and not spark.conf.get(SHUFFLE_PARTITIONS, None):
        return n_cores
    return max(int(spark.conf.get(SHUFFLE_PARTITIONS)), n_cores)


def repartition_for_compute(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` for CPU-intensive work on a small volume of data.

    The partition count is explicit because AQE would otherwise coalesce the small partitions.
    """
    return frame.repartition(get_num_partitions(frame.sparkSession), *keys)


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame and unpersist it on exit, unless it was already cached.

    Lost blocks are recomputed from lineage.
    """
    if frame.is_cached:
        yield frame
        return
    with default_setting(frame.sparkSession, _RESIZE_CACHED_PARTITIONS, "true"):
        frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


@contextmanager
def default_setting(spark: SparkSession, name: str, value: int | str) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    with _override_conf(
        spark, {name: value} if spark.conf.get(name, None) is None else {}
    ):
        yield


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily cap scan and shuffle partition sizes for aggregations on nearly unique keys.

    A sales record takes about 3 bytes on disk and 100 in a task's aggregation hash map, so Spark's
    default 128 MB partition would need gigabytes of memory. Sizes below the cap are unchanged.
    """
    as_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    keys_to_cap = [
        name
        for name in _PARTITION_SIZE_KEYS
        if as_bytes(spark.conf.get(name)) > _SMALL_PARTITION_BYTES
    ]
    with _override_conf(spark, dict.fromkeys(keys_to_cap, _SMALL_PARTITION_BYTES)):
        yield


@contextmanager
def tasks_sized_for(frame: DataFrame) -> Iterator[None]:
    """Apply ``small_tasks`` and use at least as many shuffle partitions as input splits."""
    spark = frame.sparkSession
    with small_tasks(spark):
        n_splits = frame.rdd.getNumPartitions()
        needs_more_partitions = int(spark.conf.get(SHUFFLE_PARTITIONS)) < n_splits
        with _override_conf(
            spark, {SHUFFLE_PARTITIONS: n_splits} if needs_more_partitions else {}
        ):
            yield


@contextmanager
def _override_conf(
    spark: SparkSession, settings: Mapping[str, int | str]
) -> Iterator[None]:
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"
