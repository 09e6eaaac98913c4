"""Test the sampler against exact probabilities and the scores against reference token counts."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from shelfcast.llm import seating
from shelfcast.llm.language_model import LanguageModelSettings, fit_language_model
from shelfcast.llm.parcels import unpack
from shelfcast.llm.seating import PitmanYorParams
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    table,
    with_clashing_columns,
)

# Exercise multiple shards and chunks, and words both with and without a short code.
SMALL_MODEL_SETTINGS = LanguageModelSettings(
    burn_in=0, n_samples=2, shard_bytes=60_000, n_short_codes=5
)
WORDS = [f"w{n}" for n in range(30)]


def generate_markov_text(rng: random.Random) -> str:
    """Generate text with two possible successors per word, which a unigram model cannot capture."""
    states = itertools.accumulate([rng.randrange(30), *rng.choices((1, 7), k=60)])
    return " ".join(WORDS[state % 30] for state in states)


def reference_tokenize(text: str | None) -> list[bytes | None]:
    return [*(text or "").encode().lower().split(), None]


TRAINING_TEXTS = [
    *(generate_markov_text(random.Random(n % 290)) for n in range(300)),
    *EDGE_CASE_TEXTS,
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_language_model(
        with_clashing_columns(make_documents_df(spark, TRAINING_TEXTS)),
        SMALL_MODEL_SETTINGS,
    )


def enumerate_seatings(n_customers: int) -> list[list[int]]:
    """Return the table sizes for every Chinese restaurant process seating of distinct customers."""
    if n_customers == 0:
        return [[]]
    return [
        [size + (table_idx == chosen_idx) for table_idx, size in enumerate(sizes)]
        + [1] * (chosen_idx == len(sizes))
        for sizes in enumerate_seatings(n_customers - 1)
        for chosen_idx in range(len(sizes) + 1)
    ]


def sample_table_counts(
    discount: float, n_customers: int, rate: float, n_samples: int
) -> np.ndarray:
    args = np.full(n_samples, n_customers), np.full(n_samples, math.log(rate))
    return PitmanYorParams(discount, 1.0).draw_tables(*args, np.random.default_rng(0))


@pytest.mark.parametrize("discount, rate", [(0.2, 0.5), (0.8, 0.3), (0.5, 6.0)])
def test_sampled_table_counts_match_exact_distribution(discount, rate):
    weights = np.zeros(7)
    for sizes in enumerate_seatings(6):
        seating_weight = math.prod(
            n - discount for size in sizes for n in range(1, size)
        )
        weights[len(sizes)] += rate ** len(sizes) * seating_weight
    frequencies = (
        np.bincount(sample_table_counts(discount, 6, rate, 50_000), minlength=7)
        / 50_000
    )
    np.testing.assert_allclose(frequencies, weights / weights.sum(), atol=0.01)


@pytest.mark.parametrize("rate", [1e-9, 0.5, 20.0, 500.0, 1e5, 1e12])
@pytest.mark.parametrize("discount", [0.3, 0.85])
def test_large_count_approximation_matches_tabulated_distribution(
    monkeypatch, discount, rate
):
    approximate = sample_table_counts(discount, seating.TABULATED + 1, rate, 4000)
    monkeypatch.setattr(seating, "TABULATED", seating.TABULATED + 1)
    exact = sample_table_counts(discount, seating.TABULATED, rate, 4000)
    assert approximate.mean() == pytest.approx(
        exact.mean(), abs=0.1 * exact.std() + 0.05
    )
    assert approximate.std() == pytest.approx(exact.std(), rel=0.1, abs=0.05)


def test_counts_and_unigram_baseline_are_exact_and_bigrams_lower_perplexity(
    spark, model
):
    counts = Counter(
        token for text in TRAINING_TEXTS for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    texts = [
        generate_markov_text(random.Random(-1000)),
        "W1 never seen w2",
        *EDGE_CASE_TEXTS,
    ]
    rows = [*enumerate(texts), (None, texts[0]), (0, texts[0]), (-(2**63), "")]
    scores = model.score(table(spark, rows, "doc_id BIGINT, text STRING")).collect()
    assert model.n_training_tokens == counts.total()
    assert Counter(row.doc_id for row in scores) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in scores:
        token_counts = [
            counts[token] for token in reference_tokenize(dict(rows)[row.doc_id])
        ]
        assert (row.n_tokens, row.n_known) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row.base_score == pytest.approx(
            np.log10((np.array(token_counts) + 0.1) / smoothed_total).sum()
        )
        assert -math.inf < row.score < 0
        assert row.doc_id != 0 or row.perplexity < 3


def test_context_table_counts_match_parent_customer_counts(model):
    pairs = unpack(model.pairs.toArrow()["records"].combine_chunks(), 4)
    words = unpack(model.words.toArrow()["records"].combine_chunks(), 8)
    context, next_word, customers, tables = pairs.T
    assert ((2 <= tables) & (tables <= 2 * customers)).all() and (tables % 2).any()
    for word, count, *seatings in words:
        context_tables, parent_customers, parent_tables = np.reshape(seatings, (2, 3)).T
        assert (
            count
            == customers[context == word].sum()
            == customers[next_word == word].sum()
        )
        assert context_tables.sum() == tables[context == word].sum()
        assert parent_customers.sum() == tables[next_word == word].sum()
        assert ((1 <= parent_tables) & (parent_tables <= parent_customers)).all()


def test_corpus_with_unique_seating_matches_closed_form_probability(spark):
    settings = replace(SMALL_MODEL_SETTINGS, n_samples=1, discount=0.5, strength=2.0)
    model = fit_language_model(make_documents_df(spark, ["a b c"]), settings)
    # Each of the four tokens has its own table in the parent, and each context has one customer.
    p_unknown = (2 + 0.5 * 4) / (2 + 4) / 5
    p_known = (1 - 0.5) / (2 + 4) + p_unknown
    assert 4 * p_known + p_unknown == pytest.approx(1)
    backoff = (2 + 0.5) / (2 + 1)
    p_bigram = (1 - 0.5) / (2 + 1) + backoff * p_known
    scores = (
        model.score(make_documents_df(spark, ["a b c", "a c z"]))
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        p_bigram**4,
        p_bigram * backoff * p_known * backoff * p_unknown * p_known,
    ]
    assert [10**row.score for row in scores] == pytest.approx(expected)
