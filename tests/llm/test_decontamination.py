"""Test decontamination against a dynamic-programming edit distance. Edited items are synthetic."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm import queries
from shelfcast.llm.decontamination import (
    MatchSettings,
    find_contamination,
    min_edit_distance,
)
from tests.llm import corpus

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def reference_edit_distance(pattern: str, text: str) -> int:
    code_points = np.array(list(map(ord, text)))
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for char in pattern:
        row = np.append(
            row[0] + 1, np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(char)))
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return int(row.min())


def plain(text: str | None) -> str:
    return re.sub(r"[\W_]+", " ", f" {text or ''} ".casefold())


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(text))
        n_deleted, inserted = rng.choice([(1, ""), (0, "q"), (1, "q")])
        text = text[:pos] + inserted + text[pos + n_deleted :]
    return text


@settings(deadline=None, derandomize=True)
@given(st.text("abc", max_size=90), st.text("abc", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert min_edit_distance(pattern, text) == reference_edit_distance(pattern, text)


@pytest.mark.parametrize("percent, block_bytes", [(0, 2**20), (10, 600), (25, 2**20)])
def test_finds_exactly_the_items_within_edit_threshold(spark, percent, block_bytes):
    rng = random.Random(percent)
    items = [
        corpus.generate_text(rng, n, lang) for n in (1, 3) for lang in ("aa", "cc")
    ] + ["Große Maße"]
    variants = [
        apply_random_edits(rng, item, len(item) * n // 100)
        for item in items
        for n in range(36)
    ]
    texts = [
        f"{corpus.generate_text(rng, n % 2)} {variant} {corpus.generate_text(rng, n % 3)}"
        for n, variant in enumerate(variants)
    ]
    texts += [
        " -- ".join(items).upper(),
        items[2][:90],
        items[2][90:],
        *corpus.EDGE_CASE_TEXTS[:-1],
    ]
    expected = [
        (doc_id, item_id, distance)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate([*items, items[0]])
        if (distance := reference_edit_distance(plain(item), plain(text)))
        <= (len(plain(item)) - 2) * percent // 100
    ]
    benchmark = corpus.table(
        spark, enumerate([*items, items[0], None, "", "?!"]), ITEMS_SCHEMA
    )
    docs = corpus.with_clashing_columns(corpus.make_documents_df(spark, texts))
    matches = find_contamination(docs, benchmark, MatchSettings(percent, block_bytes))
    assert sorted(matches.collect()) == expected and len(expected) >= 12


def test_finds_item_at_end_of_long_text_with_many_partial_matches(spark):
    item = "again and again and again it rains until the river leaves its bed"
    docs = corpus.make_documents_df(
        spark, [corpus.EDGE_CASE_TEXTS[-1], f"{corpus.EDGE_CASE_TEXTS[-1]} {item}"]
    )
    benchmark = corpus.table(spark, [(None, item)], ITEMS_SCHEMA)
    assert find_contamination(docs, benchmark).collect() == [(1, None, 0)]


def test_flags_input_documents_containing_benchmark_items(spark, data_dir):
    items = list(
        map(plain, corpus.read_input_table(data_dir, "benchmark")["text"].to_pylist())
    )
    docs = corpus.read_input_table(data_dir, "documents").to_pylist()
    rows = queries.contaminated_documents(spark, data_dir).collect()
    texts = {doc["doc_id"]: plain(doc["text"]) for doc in docs}
    exact_match_ids = {
        doc_id for doc_id, text in texts.items() if any(item in text for item in items)
    }
    assert len(rows) == len(docs) and exact_match_ids == {
        row.doc_id for row in rows if row.distance == 0
    }
    assert sum(row.contaminated for row in rows) < 1.2 * len(exact_match_ids)
