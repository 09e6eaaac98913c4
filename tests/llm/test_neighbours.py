"""Test the permutation index against brute-force nearest neighbour search."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.permutation_index import IndexSettings, _Shard, build_index
from tests.llm.corpus import read_input_table, table, with_clashing_columns

VECTORS_SCHEMA = "vec_id BIGINT, embedding ARRAY<FLOAT>"


def brute_force_knn(
    vectors: dict[int, list], query_ids, k: int
) -> list[tuple[int, int, int]]:
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(float)
    neighbours = []
    for query_id in query_ids:
        ranked = ids[np.lexsort((ids, -(matrix * matrix[ids == query_id]).sum(axis=1)))]
        neighbours += [
            (query_id, *hit) for hit in enumerate(ranked[ranked != query_id][:k], 1)
        ]
    return sorted(neighbours)


def recall(actual: list, expected: list) -> float:
    return len({(r[0], r[2]) for r in actual} & {(r[0], r[2]) for r in expected}) / len(
        expected
    )


def test_inverted_index_computes_spearman_footrule():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(12)[:5] for _ in range(40)])
    ranks = np.full((40, 12), 5)
    np.put_along_axis(ranks, permutations, np.arange(5), axis=1)
    distances = _Shard(np.arange(40), np.ones((40, 1)), permutations, 12).footrule(
        permutations[0]
    )
    np.testing.assert_array_equal(distances, np.abs(ranks - ranks[0]).sum(axis=1))


def test_small_candidate_fraction_reaches_calibrated_recall(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(4000, 24)) * rng.uniform(0.8, 1.2, (4000, 1))
    vectors = dict(enumerate(matrix.tolist()))
    vectors_df = table(spark, vectors.items(), VECTORS_SCHEMA)
    index = build_index(
        vectors_df, IndexSettings(shard_numbers=150_000, block_queries=60)
    )
    queries_df = vectors_df.filter("vec_id % 40 = 0")
    candidate_fraction = index.share_for_recall(queries_df, k=10)
    actual = index.search(queries_df, 10, candidate_fraction).collect()
    assert index.n_shards == 3 and candidate_fraction < 0.1
    assert 0.96 <= recall(actual, brute_force_knn(vectors, range(0, 4000, 40), 10)) < 1


def test_search_skips_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = {n: [1.0, 0.5, 0.1] for n in range(-20, 20)}
    valid |= {40: [-1.0, 2.0, 0.0], 41: [3.0, 0.0, 0.0]}
    invalid = [
        None,
        [],
        [0.0] * 3,
        [1.0, None, 1.0],
        [math.nan, 1.0, 1.0],
        [1.0, -math.inf, 1.0],
    ]
    rows = [
        *(valid | {41: [3.0]}).items(),
        (0, valid[0]),
        (None, [9.0] * 3),
        *enumerate(invalid, 100),
    ]
    vectors_df = with_clashing_columns(table(spark, rows, VECTORS_SCHEMA))
    index = build_index(vectors_df, IndexSettings(shard_numbers=1000))
    for k in (5, 100):
        actual = index.search(vectors_df, k, share=1).drop("score").collect()
        assert sorted(actual) == brute_force_knn(valid, valid, k)


def test_search_on_input_embeddings_has_high_recall_and_exact_scores(spark, data_dir):
    columns = read_input_table(data_dir, "embeddings").to_pydict()
    vectors = dict(zip(columns["vec_id"], columns["embedding"]))
    actual = queries.nearest_neighbours(spark, data_dir).collect()
    expected = brute_force_knn(vectors, [n for n in vectors if n % 20 == 0], 20)
    assert len(actual) == len(expected) and recall(actual, expected) >= 0.9
    for row in actual:
        assert row.score == pytest.approx(
            np.dot(vectors[row.query_id], vectors[row.vec_id]), 1e-12
        )
