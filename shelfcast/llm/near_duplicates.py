"""Cluster near-duplicate documents without enumerating all pairs within a cluster.

1. Deduplicate documents by shingle set, so exact duplicates add no further cost.
2. Assign documents that match in a band of their MinHash signatures to the same LSH bucket.
3. Prune the large buckets caused by widely shared passages. A document with too many shingles that
   occur in no other large-bucket member cannot be similar to any of them, so it is dropped there.
4. Pick each bucket's most central member as its leader. Documents with the same leader form a
   candidate group. Comparing each with the leader resolves nearly all groups.
5. In the remaining groups, compare members of different components tile by tile. A tile emits only
   the edges that merge two components. Bucket and group sizes are never capped.

Each comparison checks the signatures first and then the full sets, so there are no false positives.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    col,
    count,
    every,
    explode,
    explode_outer,
    expr,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    pmod,
    size,
    struct,
    when,
    xxhash64,
    zip_with,
)

from shelfcast.llm.arrays import (
    factorize,
    from_lists,
    counts_to_offsets,
    concat_ranges,
    reduce_rows,
    run_starts,
)
from shelfcast.llm.components import connected_components
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.staging import (
    Store,
    scratch_tables,
    split_by_bloom_filter,
    materialize,
)
from shelfcast.operators.joins import left_join_lookup
from shelfcast.schemas import BIGINT, build_schema

# At or above this size, pruning a bucket is cheaper than comparing its members.
_LARGE_BUCKET_THRESHOLD = 32
# Target weight for each side of a tile, and for a task's whole group of small tiles.
_TILE_WEIGHT = 2**20
# Fixed per-document overhead, added to the shingle count to give its weight.
_ROW_WEIGHT = 1024
# Join key that identifies a text even when several texts share a doc_id.
_TEXT_KEY = ["doc_id", "text_hash"]


def near_duplicate_groups(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` per (doc_id, text) row.

    ``component_id`` is the smallest id in the connected component, and ``kept`` flags that document.
    Null texts and texts without words match nothing. Rows with a null id are kept and have no
    component. Rows that share an id count as one document, with the edges of all their texts.
    """
    texts = docs.select(
        col("doc_id").cast("long"), xxhash64("text").alias("text_hash"), "text"
    )
    with scratch_tables(docs.sparkSession, "near-duplicates") as store:
        sketched = texts.select(*_TEXT_KEY, minhash.sketch("text").alias("sketch"))
        sketches = store(sketched.select(*_TEXT_KEY, "sketch.*"))
        valid_sketches = sketches.filter(
            col("doc_id").isNotNull() & (col("n_shingles") > 0)
        )
        representatives = store(_set_representatives(valid_sketches))
        clustered = _with_component(
            representatives, _cluster_sets(texts, representatives, minhash, store)
        )
        components = connected_components(
            _edges_to_min_ids(valid_sketches, clustered), store
        )
        groups = _with_component(sketches, components, "doc_id").select(
            "doc_id",
            "n_shingles",
            col("component").alias("component_id"),
            col("component").eqNullSafe(col("doc_id")).alias("kept"),
        )
        return materialize(groups, "duplicate-groups")


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows kept by ``near_duplicate_groups``, with all columns, deduplicated by id.

    Among rows that share an id, one whose text sorts first is kept. Only rows that pass a Bloom
    filter of the affected ids are shuffled.
    """
    id_stats = near_duplicate_groups(docs, minhash).groupBy("doc_id")
    id_stats = id_stats.agg(every("kept").alias("kept"), count("*").alias("n_rows"))
    duplicate_ids = materialize(
        id_stats.filter(~col("kept") | (col("n_rows") > 1)), "duplicate-ids"
    )
    candidates, unaffected = split_by_bloom_filter(docs, duplicate_ids, "doc_id")
    retained = candidates.join(
        duplicate_ids.filter(~col("kept")), "doc_id", "left_anti"
    )
    deduplicated = retained.groupBy("doc_id").agg(
        min_by(struct("*"), struct("text")).alias("row")
    )
    return unaffected.unionByName(deduplicated.select("row.*"))


def _set_representatives(sketches: DataFrame) -> DataFrame:
    """Return a signature and text key per distinct set. Store the result for a stable ``set_id``."""
    min_key = F.min(struct(*_TEXT_KEY))
    signature = any_value("signature")
    return (
        sketches.groupBy("fingerprint")
        .agg(min_key.alias("first"), signature.alias("signature"))
        .select("fingerprint", "signature", "first.*")
        .withColumn("set_id", monotonically_increasing_id())
    )


def _edges_to_min_ids(sketches: DataFrame, representatives: DataFrame) -> DataFrame:
    """Return edges (a, b) from each document to the smallest id in its set's ``component``."""
    min_ids = representatives.groupBy("component").agg(F.min("doc_id").alias("b"))
    targets = left_join_lookup(
        representatives.select("fingerprint", "component"), min_ids, ["component"]
    )
    sources = sketches.select("fingerprint", col("doc_id").alias("a"))
    return left_join_lookup(sources, targets.drop("component"), ["fingerprint"])


def _cluster_sets(
    texts: DataFrame, representatives: DataFrame, minhash: MinHash, store: Store
) -> DataFrame:
    """Return the connected components (node, component) of the distinct sets, by ``set_id``."""
    bucket = explode_outer(minhash.buckets("signature")).alias("bucket")
    banded = representatives.select("set_id", bucket)
    bucket_sizes = banded.groupBy("bucket").agg(count("*").alias("size"))
    shared_buckets = store(bucket_sizes.filter(col("size") > 1))
    members = store(
        split_by_bloom_filter(banded, shared_buckets, "bucket")[0].join(
            shared_buckets, "bucket"
        )
    )

    # The text that the near duplicates derive from is in the largest bucket of most bands.
    set_stats = members.groupBy("set_id").agg(
        F.sum("size").alias("centrality"),
        (F.max("size") >= _LARGE_BUCKET_THRESHOLD).alias("in_crowd"),
    )
    candidates = store(
        representatives.select("set_id", *_TEXT_KEY).join(set_stats, "set_id")
    )
    sets = store(
        split_by_bloom_filter(texts, candidates, "doc_id")[0]
        .dropDuplicates(_TEXT_KEY)
        .join(candidates, _TEXT_KEY)
        .withColumn("set", minhash.shingle_set("text"))
        .select(*set_stats.columns, "set.*")
    )
    groups = store(
        _candidate_groups(store(_prune_large_buckets(members, sets, minhash)))
    )

    components = connected_components(
        _edges_to_leaders(groups, sets, minhash, store), store
    )
    unresolved = store(_unresolved_members(_with_component(groups, components)))
    n_tiles = col("n_strips") + col("n_columns")
    (total_weight,) = unresolved.agg(F.sum(n_tiles * col("weight"))).first()
    if not total_weight:
        return components
    unresolved_sets = unresolved.join(
        sets.select("set_id", "signature", "shingles"), "set_id"
    )
    edges = _edges_in_tiles(unresolved_sets, total_weight // _TILE_WEIGHT + 1, minhash)
    return _merge_components(components, edges, store)


def _with_component(
    df: DataFrame, components: DataFrame, node_col: str = "set_id"
) -> DataFrame:
    labelled = left_join_lookup(df, components.toDF(node_col, "component"), [node_col])
    return labelled.withColumn("component", coalesce("component", node_col))


def _merge_components(
    components: DataFrame, edges: DataFrame, store: Store
) -> DataFrame:
    """Update the components with new edges (a, b), first mapping ``b`` to its component's root."""
    edges_to_roots = _with_component(
        edges.filter(col("a") != col("b")), components, "b"
    )
    return connected_components(
        components.union(edges_to_roots.select("a", "component")).toDF("a", "b"), store
    )


def _prune_large_buckets(
    members: DataFrame, sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Drop large-bucket members that miss the threshold even if all non-unique shingles match."""
    unique_counts = (
        sets.filter("in_crowd")
        .select("set_id", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(count("*").alias("n_docs"), F.min("set_id").alias("set_id"))
        .filter(col("n_docs") == 1)
        .groupBy("set_id")
        .agg(count("*").alias("n_private"))
    )
    set_stats = sets.select("set_id", "centrality", "n_shingles").join(
        unique_counts, "set_id", "left"
    )
    n_unique = coalesce(
        when(col("size") >= _LARGE_BUCKET_THRESHOLD, col("n_private")), lit(0)
    )
    max_overlap = col("n_shingles") - n_unique
    return (
        members.join(set_stats, "set_id")
        .filter(minhash.are_alike(max_overlap, max_overlap, col("n_shingles")))
        .select("bucket", "set_id", "centrality", "n_shingles")
    )


def _candidate_groups(members: DataFrame) -> DataFrame:
    """Return one row per document and ``leader``, regardless of how many buckets they share."""
    leader = min_by("set_id", struct(-col("centrality"), "set_id"))
    with_leader = left_join_lookup(
        members, members.groupBy("bucket").agg(leader.alias("leader")), ["bucket"]
    )
    weight = (col("n_shingles") + _ROW_WEIGHT).alias("weight")
    return (
        with_leader.filter("set_id <> leader")
        .select("leader", "set_id", weight)
        .distinct()
    )


def _edges_to_leaders(
    groups: DataFrame, sets: DataFrame, minhash: MinHash, store: Store
) -> DataFrame:
    """Return edges (a, b). Sets are shuffled only for pairs that pass the signature check."""

    def join_both_sides(pairs: DataFrame, lookup: DataFrame, column: str) -> DataFrame:
        side = lookup.select("set_id", column)
        return pairs.join(side.toDF("a", "left"), "a").join(
            side.toDF("b", "right"), "b"
        )

    agreement = size(
        array_remove(zip_with("left", "right", lambda x, y: x == y), False)
    )
    with_signatures = join_both_sides(
        groups.select("set_id", "leader").toDF("a", "b"), sets, "signature"
    )
    candidates = store(
        with_signatures.filter(agreement >= minhash.min_agreement).select("a", "b")
    )
    candidate_sets, _ = split_by_bloom_filter(
        sets, candidates.select(explode(array("a", "b")).alias("set_id")), "set_id"
    )
    sizes = (
        size(s).cast("long")
        for s in (array_intersect("left", "right"), "left", "right")
    )
    return (
        join_both_sides(candidates, candidate_sets, "shingles")
        .filter(minhash.are_alike(*sizes))
        .select("a", "b")
    )


def _unresolved_members(groups: DataFrame) -> DataFrame:
    """Return members of groups that span multiple components, with their tile grid's dimensions.

    The grid's strips (rows) hold the members outside the group's largest component, and its columns
    hold all members. A very large cluster with a few outliers therefore needs only one strip.
    """
    component_weights = groups.groupBy("leader", "component").agg(
        F.sum("weight").alias("weight")
    )
    grids = component_weights.groupBy("leader").agg(
        max_by("component", struct("weight", "component")).alias("largest"),
        ceil((F.sum("weight") - F.max("weight")) / _TILE_WEIGHT).alias("n_strips"),
        ceil(F.sum("weight") / _TILE_WEIGHT).alias("width"),
    )
    unresolved = left_join_lookup(groups, grids, ["leader"]).filter(col("n_strips") > 0)
    n_columns = when(col("component") != col("largest"), col("width")).otherwise(0)
    return unresolved.withColumn("n_columns", n_columns).drop("largest")


def _edges_in_tiles(members: DataFrame, n_groups: int, minhash: MinHash) -> DataFrame:
    """Find edges per tile, replicating each member down a column and outliers also along a strip."""
    position = col("place")
    set_hash = xxhash64("set_id")
    strip = when(position < 0, pmod(set_hash, "n_strips")).otherwise(position)
    column = when(position < 0, -1 - position).otherwise(pmod(set_hash, "width"))
    tile = xxhash64("leader", strip, column)

    def find_edges(table: pa.Table) -> pa.Table:
        edges = np.array(list(_spanning_edges(table, minhash)), np.int64).reshape(-1, 2)
        return pa.table({"a": edges[:, 0], "b": edges[:, 1]})

    return (
        members.withColumn("place", explode(expr("sequence(-n_columns, n_strips - 1)")))
        .select(tile.alias("tile"), "place", "component", "signature", "shingles")
        .withColumn("group", pmod("tile", lit(n_groups)))
        .groupBy("group")
        .applyInArrow(find_edges, build_schema(a=BIGINT, b=BIGINT))
    )


def _spanning_edges(table: pa.Table, minhash: MinHash) -> Iterator[tuple[int, int]]:
    """Compare the two sides of each tile, merging components as soon as an edge connects them."""
    tile = table["tile"].to_numpy()
    position = table["place"].to_numpy()
    component_ids, component = np.unique(
        table["component"].to_numpy(), return_inverse=True
    )
    signatures = from_lists(table["signature"])[0].reshape(len(table), -1)
    hashes, offsets = from_lists(table["shingles"])
    (distinct, shingles), sizes = factorize(hashes), np.diff(offsets)
    last_seen_row = np.full(len(distinct), -1, np.int32)
    min_agreement = minhash.min_agreement

    by_tile = np.argsort(tile)
    for tile_rows in np.split(by_tile, run_starts(tile[by_tile])[1:]):
        for row in tile_rows[position[tile_rows] < 0]:
            candidates = tile_rows[
                (position[tile_rows] >= 0) & (component[tile_rows] != component[row])
            ]
            candidates = candidates[
                (signatures[candidates] == signatures[row]).sum(axis=1) >= min_agreement
            ]
            if not len(candidates):
                continue
            last_seen_row[shingles[offsets[row] : offsets[row + 1]]] = row
            is_shared = (
                last_seen_row[
                    shingles[concat_ranges(offsets[candidates], sizes[candidates])]
                ]
                == row
            )
            n_shared = reduce_rows(is_shared, counts_to_offsets(sizes[candidates]))
            matches = candidates[
                minhash.are_alike(n_shared, sizes[row], sizes[candidates])
            ]
            root, *to_merge = np.unique(component[[row, *matches]])
            for other in to_merge:
                component[component == other] = root
                yield component_ids[other], component_ids[root]
