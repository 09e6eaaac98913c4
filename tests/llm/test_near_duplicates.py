"""Test near-duplicate grouping against brute-force pairwise comparison."""

from __future__ import annotations

import itertools
import random

import duckdb
import pyarrow as pa

from shelfcast.llm import near_duplicates, queries, queries_sql
from shelfcast.llm.components import connected_components
from shelfcast.llm.minhash import MinHash
from shelfcast.llm.staging import scratch_tables
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    read_input_table,
    table,
    with_clashing_columns,
    words,
)


def reference_connected_components(nodes, edges) -> dict[int, int]:
    groups = {node: {node} for node in nodes}
    for a, b in edges:
        if groups[a] is not groups[b]:
            groups.update(dict.fromkeys(merged := groups[a] | groups[b], merged))
    return {node: min(group) for node, group in groups.items()}


def brute_force_duplicate_groups(texts: list[str | None], size: int) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    shingle_sets = [
        {tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, bool(w)))}
        for w in tokenized
    ]
    pairs = itertools.combinations(enumerate(shingle_sets), 2)
    edges = [
        (i, j) for (i, a), (j, b) in pairs if a and 100 * len(a & b) >= 80 * len(a | b)
    ]
    component = reference_connected_components(range(len(texts)), edges)
    return [
        (n, len(shingles), component[n], component[n] == n)
        for n, shingles in enumerate(shingle_sets)
    ]


def make_adversarial_corpus() -> list[str | None]:
    rng = random.Random(0)

    def replace_words(original: list[str], n_edits: int) -> list[str]:
        positions = set(rng.sample(range(len(original)), n_edits))
        return [
            f"new{rng.random()}" if n in positions else word
            for n, word in enumerate(original)
        ]

    original = words(rng, 100)
    shared_prefix = words(rng, 60)
    long_text = words(rng, 400)
    texts = [replace_words(original, rng.randint(1, 14)) for _ in range(150)]
    texts += [shared_prefix + words(rng, rng.randint(4, 40)) for _ in range(150)]
    texts += [replace_words(text, 1) for text in texts[150:170]]
    texts += [long_text[start : start + 100] for start in range(0, 300, 10)]
    texts += [
        long_text[:6],
        long_text[:5],
        long_text[:4],
        ["One"],
        ["oNE"],
        ["É"],
        ["é"],
    ]
    texts += [["same", "words"]] * 100
    texts = [*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS]
    rng.shuffle(texts)
    return texts


def test_large_clusters_chains_and_borderline_pairs_match_brute_force(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "_TILE_WEIGHT", 20_000)
    texts = make_adversarial_corpus()
    rows = [*enumerate(texts), (0, texts[0]), (None, "same words")]
    docs = with_clashing_columns(table(spark, rows, "doc_id INT, text STRING"))
    actual = near_duplicates.near_duplicate_groups(
        docs, MinHash(shingle_words=2)
    ).collect()
    expected = brute_force_duplicate_groups(texts, 2)
    assert [row for row in actual if row.doc_id is None] == [(None, 1, None, True)]
    assert sorted(row for row in actual if row.doc_id is not None) == [
        expected[0],
        *expected,
    ]


def test_id_with_multiple_texts_is_matched_on_each_text(spark):
    rng = random.Random(2)
    first, second, other = sorted(" ".join(words(rng, 200)) for _ in range(3))
    rows = [
        (1, second),
        (1, first),
        (2, second),
        (3, f"{second} ta"),
        (4, f"{first} ko"),
    ]
    docs = table(spark, [*rows, (5, other)], "doc_id BIGINT, text STRING")
    assert sorted(near_duplicates.drop_near_duplicates(docs).collect()) == [
        (1, first),
        (5, other),
    ]


def test_duplicate_groups_match_reference_sql(spark, data_dir):
    with duckdb.connect() as connection:
        connection.register("documents", read_input_table(data_dir, "documents"))
        expected = pa.table(connection.sql(queries_sql.DUPLICATE_GROUPS).arrow())
    assert_same_rows(queries.duplicate_groups(spark, data_dir), expected)


def test_connected_components_handles_paths_stars_and_degenerate_edges(spark):
    rng = random.Random(1)
    path = rng.sample(range(-20, 20), 40)
    edges = [
        *itertools.pairwise(path),
        *((999, n) for n in range(100, 400)),
        (50, 51),
        (51, 50),
        (60, 60),
    ]
    component = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with scratch_tables(spark, "test") as write_scratch:
        actual = connected_components(
            table(spark, [*edges, (None, 1)], "a BIGINT, b BIGINT"), write_scratch
        )
        assert sorted(actual.collect()) == sorted(
            row for row in component.items() if row[0] != row[1]
        )


def test_signature_length_meets_target_false_negative_rate():
    minhash = MinHash()
    assert (1 - 0.8**minhash.rows_per_band) ** minhash.n_bands < minhash.miss_chance
    assert 0.6 < minhash.min_agreement / minhash.n_hashes < 0.67
