"""Connected components by alternating large-star and small-star (Kiveris et al., 2014).

Both steps need only each node's minimum neighbour. The minimum is partially aggregated before the
shuffle, and adaptive query execution splits skewed join partitions, so no task holds all
neighbours of a high-degree node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shelfcast.llm.staging import Store
from shelfcast.operators.joins import left_join_lookup


def connected_components(pairs_df: DataFrame, store: Store) -> DataFrame:
    """Return ``node`` and ``component`` for the undirected edges in ``pairs_df`` (a, b).

    Each component is identified by its smallest node, which has no output row. Self-loops,
    duplicate edges and edges with a null endpoint are ignored. Iterates until every component is
    a star, materializing each iteration with ``store``.
    """
    valid_df = pairs_df.filter(col("a") != col("b"))
    edges_df = store(
        valid_df.select(greatest("a", "b").alias("high"), least("a", "b").alias("low"))
    )
    while not _is_star_forest(edges_df):
        edges_df = store(_small_star(_large_star(edges_df)))
    return edges_df.toDF("node", "component")


def _min_neighbours(edges_df: DataFrame, node_col: str) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low")).toDF(node_col, "smallest")


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    joined_df = left_join_lookup(edges_df, _min_neighbours(edges_df, "low"), ["low"])
    return joined_df.select("high", coalesce("smallest", "low").alias("low"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    joined_df = left_join_lookup(edges_df, _min_neighbours(edges_df, "high"), ["high"])
    new_high = when(col("low") == col("smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints_df = edges_df.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("n")
    )
    return degrees_df.filter((col("is_high") == 1) & (col("n") > 1)).count() == 0
