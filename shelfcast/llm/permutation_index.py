"""Nearest neighbour search by inner product, using a permutation index (Amato and Savino, 2008).

Each vector is represented by a ranking of its nearest pivots, and is added with its rank to each
pivot's posting list. A query scans the posting lists of its own nearest pivots to compute
Spearman's footrule distance to every vector's ranking. The closest fraction is reranked exactly.

Vectors are hash-partitioned by id into shards of bounded size, so neither popular pivots nor
heavily duplicated vectors cause skew. Every block of queries is searched against every shard.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    count,
    desc,
    exists,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)
from pyspark.sql.types import ArrayType, ShortType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.functions.columns import all_finite, array_max_abs
from shelfcast.llm.arrays import from_lists, counts_to_offsets, to_lists
from shelfcast.llm.staging import materialize
from shelfcast.schemas import BIGINT, DOUBLE, DOUBLE_ARRAY, build_schema

_SEARCH_RESULTS = build_schema(
    query_id=BIGINT, vec_id=BIGINT, score=DOUBLE, depth=DOUBLE
)
_VECTOR_BATCH_SIZE = 1024


@dataclass(frozen=True)
class IndexSettings:
    """``n_pivots`` vectors are sampled as pivots; each vector is indexed by its ``prefix`` nearest.

    A shard holds about ``shard_numbers`` vector components and postings, and a query block about
    ``block_queries`` queries.
    """

    n_pivots: int = 2048
    prefix: int = 80
    shard_numbers: int = 2**21
    block_queries: int = 512

    def __post_init__(self) -> None:
        if not 0 < self.n_pivots < 2**15 or self.prefix < 1:
            raise ValueError(f"impossible settings: {self}")


@dataclass(frozen=True)
class PermutationIndex:
    """``rows`` (vec_id, embedding, order) holds every valid vector with its nearest pivots."""

    rows: DataFrame
    pivots: np.ndarray
    n_shards: int
    settings: IndexSettings

    def search(self, queries: DataFrame, k: int, share: float) -> DataFrame:
        """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's top ``k`` hits.

        ``queries`` has the same columns as the indexed table and is filtered the same way. A query
        never matches its own id. ``share`` is the fraction of each shard to rerank, extended to
        include ties and to fill ``k``; 1 gives an exact search. Score ties go to the smaller id.
        """
        results = self._visit(filter_valid_vectors(queries), k, share)
        return results.select("query_id", "rank", "vec_id", "score")

    def neighbour_depths(
        self, queries: DataFrame, k: int, max_queries: int = 256
    ) -> np.ndarray:
        """Return the shard fraction ranked ahead of each true neighbour, for a sample of queries.

        True neighbours are found by brute force. A search returns those whose depth is below its
        ``share``, so its recall is ``(depths < share).mean()``.
        """
        sample = (
            filter_valid_vectors(queries)
            .orderBy(xxhash64("vec_id", lit(1)))
            .limit(max_queries)
        )
        return (
            self._visit(sample, k, share=1)
            .select("depth")
            .toArrow()["depth"]
            .to_numpy()
        )

    def share_for_recall(
        self, queries: DataFrame, k: int, recall: float = 0.96
    ) -> float:
        """Return the smallest ``share`` that achieves ``recall`` on a sample of the queries."""
        depths = self.neighbour_depths(queries, k)
        return (
            math.nextafter(np.quantile(depths, recall, method="higher"), 1)
            if len(depths)
            else 1
        )

    def _visit(self, queries: DataFrame, k: int, share: float) -> DataFrame:
        n_pivots, dimensions = self.pivots.shape
        n_blocks = queries.count() // self.settings.block_queries + 1
        counts = {"shard": self.n_shards, "block": n_blocks}

        def partition_and_replicate(
            df: DataFrame, partition_col: str, replica_col: str
        ) -> GroupedData:
            partition_id = pmod(xxhash64("vec_id"), lit(counts[partition_col])).cast(
                "int"
            )
            replica_id = explode(sequence(lit(0), lit(counts[replica_col] - 1)))
            return df.select(
                "*", partition_id.alias(partition_col), replica_id.alias(replica_col)
            ).groupBy(*counts)

        def search_shard(vectors: pa.Table, block: pa.Table) -> pa.Table:
            if not len(vectors) or not len(block):
                return to_arrow_schema(_SEARCH_RESULTS).empty_table()
            shard = _Shard(*_unpack(vectors, dimensions), n_pivots)
            query_hits = [
                shard.search(q, k, share)
                for q in map(_Query, *_unpack(block, dimensions))
            ]
            return pa.table(
                {
                    n: np.concatenate([hits[n] for hits in query_hits])
                    for n in _SEARCH_RESULTS.names
                }
            )

        shards = partition_and_replicate(self.rows, "shard", "block")
        blocks = partition_and_replicate(
            _with_pivot_order(queries, self.pivots, self.settings.prefix),
            "block",
            "shard",
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        results = shards.cogroup(blocks).applyInArrow(search_shard, _SEARCH_RESULTS)
        return results.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= k
        )


def filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Return the valid (vec_id, embedding) rows, deduplicated by id.

    Drops null ids and vectors that are null, empty or all zero, or contain a null, NaN or infinity.
    Among vectors that share an id, the smallest is kept. Short vectors are treated as zero-padded.
    """
    df = vectors.select(col("vec_id").cast("long"), col("embedding").cast(DOUBLE_ARRAY))
    max_abs = array_max_abs("embedding")
    is_valid = (
        all_finite(max_abs) & (max_abs > 0) & ~exists("embedding", lambda x: x.isNull())
    )
    valid_vectors = df.where(col("vec_id").isNotNull() & is_valid)
    return valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))


def build_index(
    vectors: DataFrame, settings: IndexSettings = IndexSettings()
) -> PermutationIndex:
    """Index every vector that passes ``filter_valid_vectors``.

    Only the pivots are sampled. An empty index returns no neighbours.
    """
    valid_vectors = filter_valid_vectors(vectors)
    n_rows, dimensions = valid_vectors.agg(count("*"), F.max(size("embedding"))).first()
    sample = (
        valid_vectors.orderBy(xxhash64("vec_id", lit(0)))
        .limit(settings.n_pivots)
        .toArrow()
    )
    pivots = np.unique(
        _unit_vectors(_to_matrix(sample["embedding"], dimensions or 1)), axis=0
    )
    n_shards = (
        n_rows * (pivots.shape[1] + settings.prefix) // settings.shard_numbers + 1
    )
    indexed = materialize(
        _with_pivot_order(valid_vectors, pivots, settings.prefix), "permutation-index"
    )
    return PermutationIndex(indexed, pivots, n_shards, settings)


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, dimensions: int) -> np.ndarray:
    values, offsets = from_lists(embeddings)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), lengths.max(initial=dimensions)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :dimensions]


def _unit_vectors(matrix: np.ndarray) -> np.ndarray:
    """L2-normalise the rows and cast to float32, which is precise enough for ranking pivots."""
    norms = np.hypot.reduce(np.abs(matrix), axis=1, keepdims=True)
    return (matrix / np.where(norms > 0, norms, 1)).astype(np.float32)


def _with_pivot_order(df: DataFrame, pivots: np.ndarray, prefix: int) -> DataFrame:
    length = min(prefix, (len(pivots) + 1) // 2)

    def find_nearest_pivots(embeddings: pa.Array) -> pa.Array:
        orders = [np.empty((0, length), np.int64)]
        for start in range(0, len(embeddings) if length else 0, _VECTOR_BATCH_SIZE):
            batch = _to_matrix(
                embeddings.slice(start, _VECTOR_BATCH_SIZE), pivots.shape[1]
            )
            distances = -_unit_vectors(batch) @ pivots.T
            nearest = np.argpartition(distances, length - 1)[:, :length]
            order = np.argsort(np.take_along_axis(distances, nearest, axis=1))
            orders.append(np.take_along_axis(nearest, order, axis=1))
        offsets = np.arange(len(embeddings) + 1) * length
        return to_lists(np.vstack(orders).ravel().astype(np.int16), offsets)

    order_udf = arrow_udf(find_nearest_pivots, ArrayType(ShortType()))
    return df.withColumn("order", order_udf("embedding"))


def _unpack(
    table: pa.Table, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    orders = from_lists(table["order"])[0].reshape(len(table), -1)
    return (
        table["vec_id"].to_numpy(),
        _to_matrix(table["embedding"], dimensions),
        orders,
    )


@dataclass(frozen=True)
class _Query:
    vec_id: int
    vector: np.ndarray
    order: np.ndarray


class _Shard:
    """A shard's vectors, with a posting list per pivot of rows and weights (``length - rank``)."""

    def __init__(
        self, ids: np.ndarray, vectors: np.ndarray, orders: np.ndarray, n_pivots: int
    ) -> None:
        self._ids = ids
        self._vectors = vectors
        self._length = orders.shape[1]
        rows, ranks = np.divmod(np.argsort(orders.ravel(), kind="stable"), self._length)
        splits = counts_to_offsets(np.bincount(orders.ravel(), minlength=n_pivots))[
            1:-1
        ]
        self._rows, self._leads = np.split(rows, splits), np.split(
            float(self._length) - ranks, splits
        )

    def footrule(self, order: np.ndarray) -> np.ndarray:
        """Return each vector's footrule distance from ``order``; missing pivots rank at ``length``.

        Rankings with no pivot in common are ``length * (length + 1)`` apart. Each shared pivot
        subtracts twice the smaller of its two weights (``length - rank``).
        """
        rows = np.concatenate([self._rows[pivot] for pivot in order])
        weights = [
            np.minimum(self._leads[p], self._length - rank)
            for rank, p in enumerate(order)
        ]
        overlap = np.bincount(rows, np.concatenate(weights), len(self._ids))
        return self._length * (self._length + 1) - 2 * overlap

    def search(self, query: _Query, k: int, share: float) -> dict[str, np.ndarray]:
        distances = self.footrule(query.order)
        sorted_distances = np.sort(distances.astype(np.int32))
        cutoff = min(
            max(math.ceil(share * len(sorted_distances)), k), len(sorted_distances) - 1
        )
        rows = np.flatnonzero(
            (distances <= sorted_distances[cutoff]) & (self._ids != query.vec_id)
        )
        # Score row by row, not with a matrix product, so identical vectors get identical scores.
        scores = np.einsum("ij,j->i", self._vectors.take(rows, axis=0), query.vector)
        min_score = np.sort(scores)[-k:].min(initial=np.inf)
        rows = rows[scores >= min_score]
        scores = scores[scores >= min_score]
        top_k = np.lexsort((self._ids[rows], -scores))[:k]
        return {
            "query_id": np.full(len(top_k), query.vec_id),
            "vec_id": self._ids[rows[top_k]],
            "score": scores[top_k],
            "depth": np.searchsorted(
                sorted_distances, distances[rows[top_k]].astype(np.int32)
            )
            / len(sorted_distances),
        }
