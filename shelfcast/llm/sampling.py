"""Bounded stratified sampling of labelled documents for classifier training."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, pmod, xxhash64

from shelfcast.llm.arrays import run_starts
from shelfcast.llm.staging import scratch_tables
from shelfcast.llm.text import row_bytes

# Models store weights per class, so reject label columns with a higher cardinality.
MAX_CLASSES = 1024


@dataclass(frozen=True)
class SampleLimits:
    """Maximum row count and total text size of a training sample.

    Documents are never truncated. Any that exceed a quarter of either limit are skipped.
    """

    max_rows: int
    max_bytes: int


def sample_features(
    docs: DataFrame,
    labels: DataFrame,
    feature_fn: Callable[[str], Column],
    limits: SampleLimits,
    distinct_texts: bool = False,
) -> pa.Table:
    """Return a sample's ``features``, ``label`` and ``weight``, deterministically shuffled.

    Reads ``docs`` (doc_id, text) and ``labels`` (doc_id, label). Classes are sampled equally until
    they run out of documents, and the weights restore the original class distribution. Null ids,
    null labels and labels without a matching document are ignored. If a document has multiple
    labels, the maximum is used. Spark shuffles only ids, sizes and hashes, not the text.

    With ``distinct_texts``, texts are deduplicated within each class. This happens before
    sampling, so duplicates don't displace other documents.
    """
    spark = docs.sparkSession
    with scratch_tables(spark, "sample") as store:
        labelled = store(
            (_distinct_sizes if distinct_texts else _labelled_sizes)(docs, labels)
        )
        sampled_labels = _draw_sample(labelled, limits)
    schema = labelled.select("doc_id", "label", lit(0.0).alias("weight")).schema
    # Safe to broadcast: at most ``limits.max_rows`` rows.
    sample_df = broadcast(spark.createDataFrame(sampled_labels, schema))
    sample = (
        docs.select("doc_id", "text")
        .join(sample_df, "doc_id")
        .select(
            feature_fn("text").alias("features"),
            "label",
            "weight",
            xxhash64("text", "label").alias("order"),
        )
        .toArrow()
        .sort_by("order")
    )
    return (
        sample.take(run_starts(sample["order"].to_numpy()))
        if distinct_texts
        else sample
    )


def _labelled_sizes(docs: DataFrame, labels: DataFrame, *more: Column) -> DataFrame:
    return (
        docs.select(
            "doc_id", row_bytes("text").alias("size"), xxhash64("text").alias("hash")
        )
        .unionByName(labels.select("doc_id", "label"), allowMissingColumns=True)
        .groupBy("doc_id")
        .agg(
            F.max("label").alias("label"),
            count("size").alias("n_rows"),
            F.sum("size").alias("n_bytes"),
            *more,
        )
        .dropna()
    )


def _distinct_sizes(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return document sizes deduplicated by text and label, keeping the smallest ``doc_id``."""
    digest = F.sum(col("hash").cast("decimal(20)")).alias("digest")
    return (
        _labelled_sizes(docs, labels, digest)
        .groupBy("digest", "label", "n_rows", "n_bytes")
        .agg(F.min("doc_id").alias("doc_id"))
        .drop("digest")
    )


def _draw_sample(labelled: DataFrame, limits: SampleLimits) -> pa.Table:
    classes = labelled.groupBy("label").agg(count("*").alias("class_size"))
    sizes = classes.limit(MAX_CLASSES + 1).toArrow()
    if len(sizes) > MAX_CLASSES:
        raise ValueError(f"the labels have more than {MAX_CLASSES} distinct values")
    # Expected rank of a document within its shuffled class. Sorting by it interleaves the classes.
    rank = pmod(xxhash64("doc_id"), lit(2**53)) / 2**53 * col("class_size")
    sample = (
        labelled.filter(4 * col("n_rows") <= limits.max_rows)
        .filter(4 * col("n_bytes") <= limits.max_bytes)
        .join(
            broadcast(labelled.sparkSession.createDataFrame(sizes, classes.schema)),
            "label",
        )
        .filter(rank < limits.max_rows)
        .orderBy(rank, "doc_id")
        .limit(limits.max_rows)
        .toArrow()
    )
    row_mask = np.cumsum(sample["n_rows"].to_numpy()) <= limits.max_rows
    sample = sample.filter(
        row_mask & (np.cumsum(sample["n_bytes"].to_numpy()) <= limits.max_bytes)
    )
    _, class_idx = np.unique(sample["label"].to_numpy(), return_inverse=True)
    weights = sample["class_size"].to_numpy() / np.bincount(class_idx)[class_idx]
    weights *= len(weights) / max(weights.sum(), 1)
    return sample.select(["doc_id", "label"]).append_column("weight", pa.array(weights))
