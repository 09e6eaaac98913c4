"""Test the toxicity, quality and language classifiers on held-out texts and edge cases.

The toxic phrases and low-quality texts are synthetic.
"""

from __future__ import annotations

import random

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.additive_model import BoostingSettings, fit_additive_model
from shelfcast.llm.language_id import fit_language_identifier
from shelfcast.llm.quality import FEATURES, fit_quality
from shelfcast.llm.sampling import SampleLimits
from shelfcast.llm.toxicity import ToxicitySettings, fit_toxicity
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    evaluate_on_texts,
    read_input_table,
    generate_text,
    table,
    with_clashing_columns,
    words,
)

LABELS_SCHEMA = "doc_id BIGINT, label INT"
LANGUAGES = ("aa", "bb", "cc")


def make_edge_case_training_set(spark, texts: list[str], labels: list[int]):
    """Build training data with edge-case texts, duplicates, null IDs, and null or orphan labels."""
    docs = make_documents_df(spark, [*texts, *EDGE_CASE_TEXTS])
    docs = docs.union(
        table(spark, [(None, "no id"), (0, texts[0])], "doc_id BIGINT, text STRING")
    )
    edge_case_labels = [
        (len(texts), 0),
        (len(texts) + 1, None),
        (None, 1),
        (-5, 1),
        (0, labels[0]),
    ]
    return map(
        with_clashing_columns,
        (docs, table(spark, [*enumerate(labels), *edge_case_labels], LABELS_SCHEMA)),
    )


def generate_toxic_phrase(rng: random.Random) -> str:
    return " ".join(
        [*words(rng, 3), rng.choice(["grobnik", "Zwölfnase"]), *words(rng, 1)]
    )


def test_locates_toxic_sentences_from_document_level_labels(spark):
    rng = random.Random(0)
    labels = [n % 4 == 0 for n in range(200)]
    texts = [
        f"{generate_text(rng, 3)} {generate_toxic_phrase(rng) * is_toxic}. {generate_text(rng, 3)}"
        for is_toxic in labels
    ]
    model = fit_toxicity(
        *make_edge_case_training_set(spark, texts, list(map(int, labels)))
    )

    first = generate_toxic_phrase(rng)
    second = generate_toxic_phrase(rng).upper()
    toxic = [
        f"😀 é. {first}! {generate_text(rng, 2)}\n{second}",
        f"{generate_text(rng, 5000)} {first}.",
    ]
    non_toxic = [generate_text(rng, 4), generate_text(rng, 5000), *EDGE_CASE_TEXTS]
    predictions = evaluate_on_texts(spark, [*toxic, *non_toxic], model.assess("text"))
    flagged_spans = [
        [text[s.start : s.end] for s in pred.offending]
        for text, pred in zip(toxic, predictions)
    ]
    assert flagged_spans == [[first, second], [first]]
    non_toxic_probability = np.prod(
        [1 - sentence.score for sentence in predictions[0].offending]
    )
    assert predictions[0].score == pytest.approx(1 - non_toxic_probability, abs=1e-3)
    assert all(0 <= pred.score < 0.5 and not pred.offending for pred in predictions[2:])


def generate_comments(rng: random.Random, labels: list[int]) -> list[str]:
    return [
        f"{generate_text(rng, 3)} {generate_toxic_phrase(rng) * is_toxic}. {generate_text(rng, 3)}"
        for is_toxic in labels
    ]


@pytest.mark.parametrize("n_exact, n_near", [(300, 0), (200, 200)])
def test_toxicity_model_is_robust_to_duplicates_of_long_toxic_text(
    spark, n_exact, n_near
):
    rng, labels = random.Random(4), [1, 0, 0, 0] * 50
    long_toxic_text = f"{generate_text(rng, 600, 'cc')} Snarfwit."
    duplicates = [long_toxic_text] * n_exact + [
        f"{long_toxic_text} {generate_text(rng, 1, 'cc')}" for _ in range(n_near)
    ]
    texts = generate_comments(rng, labels) + duplicates
    model = fit_toxicity(
        *make_edge_case_training_set(spark, texts, labels + [1] * len(duplicates))
    )
    predictions = evaluate_on_texts(
        spark, generate_comments(rng, labels), model.assess("text")
    )
    assert [int(pred.score >= 0.5) for pred in predictions] == labels


def test_deduplicates_texts_before_sampling(spark):
    rng, labels = random.Random(5), [1, 0, 0, 0] * 25
    texts = generate_comments(rng, labels)
    settings = ToxicitySettings(sample=SampleLimits(max_rows=120, max_bytes=2**20))
    baseline_model = fit_toxicity(
        make_documents_df(spark, texts),
        table(spark, enumerate(labels), LABELS_SCHEMA),
        settings,
    )

    docs = make_documents_df(spark, texts + texts[:1] * 300).union(
        make_documents_df(spark, texts[:2])
    )
    model_with_duplicates = fit_toxicity(
        docs, table(spark, enumerate(labels + [1] * 300), LABELS_SCHEMA), settings
    )
    np.testing.assert_array_equal(model_with_duplicates.cues, baseline_model.cues)
    np.testing.assert_allclose(model_with_duplicates.weights, baseline_model.weights)


def generate_quality_sample(rng: random.Random, variant: int) -> str:
    text = generate_text(rng, rng.randint(3, 9))
    return [text, text.upper(), text.replace(" ", " ### "), f"{text[:9]} " * 40][
        variant
    ]


def test_quality_model_learns_from_document_level_statistics(spark):
    rng = random.Random(1)
    variants = [0, 1, 0, 2, 0, 3] * 30
    texts = [generate_quality_sample(rng, variant) for variant in variants]
    labels = [int(v == 0) for v in variants]
    model = fit_quality(*make_edge_case_training_set(spark, texts, labels))
    scores = evaluate_on_texts(
        spark,
        [*(generate_quality_sample(rng, v) for v in variants), *EDGE_CASE_TEXTS],
        model.score("text"),
    )
    assert [int(score >= 0.5) for score in scores[: len(variants)]] == labels
    assert all(0 < score < 1 for score in scores)
    assert scores[len(variants)] == scores[len(variants) + 1]
    assert {(name,) for name in FEATURES} < model.tables().keys()


def test_detects_pairwise_interaction_without_main_effects():
    features = np.random.default_rng(2).uniform(-1, 1, (4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(float)

    def fit_and_evaluate(n_pairs: int):
        settings = BoostingSettings(pairs=n_pairs)
        model = fit_additive_model(
            features[:3000], labels[:3000], np.ones(3000), settings
        )
        return (
            model,
            ((model.probabilities(features[3000:]) > 0.5) == labels[3000:]).mean(),
        )

    model, accuracy = fit_and_evaluate(1)
    assert (
        model.terms[-1].features == (1, 3)
        and accuracy > 0.9
        and fit_and_evaluate(0)[1] < 0.6
    )


def test_identifies_languages_with_sparse_weights_and_calibrated_scores(spark):
    rng, langs = random.Random(3), LANGUAGES * 500
    # Randomize 20% of the language labels, leaving about 87% of all labels correct.
    noisy_labels = [
        rng.choice(LANGUAGES) if rng.random() < 0.2 else lang for lang in langs
    ]
    rows = [
        (n, generate_text(rng, 2, lang), label)
        for n, (lang, label) in enumerate(zip(langs, noisy_labels))
    ]
    rows += [
        rows[0],
        (None, "no id", "aa"),
        (-1, "unstated", None),
        (-2, None, "dd"),
        (-3, "12", "dd"),
    ]
    docs = table(spark, rows, "doc_id BIGINT, text STRING, lang STRING")
    model = fit_language_identifier(with_clashing_columns(docs))
    assert model.languages == LANGUAGES and (model.weights == 0).any()

    held_out = [generate_text(rng, 2, lang) for lang in langs[:90]]
    mixed_language_text = generate_text(rng, 5, "aa") + generate_text(rng, 5000, "cc")
    predictions = evaluate_on_texts(
        spark, [*held_out, mixed_language_text, *EDGE_CASE_TEXTS], model.predict("text")
    )
    assert [row.lang for row in predictions[:91]] == [*langs[:90], "cc"]
    assert np.mean([row.score for row in predictions[:90]]) == pytest.approx(
        0.87, abs=0.06
    )
    for text, row in zip(EDGE_CASE_TEXTS, predictions[91:]):
        has_letter = any(map(str.isalpha, text or ""))
        assert (
            row.lang in LANGUAGES and 0 < row.score <= 1
            if has_letter
            else row == ("und", 0)
        )


def test_models_trained_on_empty_tables_return_neutral_predictions(spark):
    docs = table(spark, [], "doc_id BIGINT, text STRING, lang STRING")
    labels = table(spark, [], LABELS_SCHEMA)
    language_identifier = fit_language_identifier(docs)
    assert (
        evaluate_on_texts(spark, ["word"], fit_toxicity(docs, labels).assess("text"))[
            0
        ].score
        < 0.05
    )
    assert evaluate_on_texts(
        spark, ["word"], fit_quality(docs, labels).score("text")
    ) == [0.5]
    assert evaluate_on_texts(spark, ["word"], language_identifier.predict("text")) == [
        ("und", 0)
    ]
    assert evaluate_on_texts(
        spark, ["word", "1", None], language_identifier.accepts("text")
    ) == [True, False, False]


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.toxicity_scores, "toxic", 0.9),
        (queries.quality_scores, "quality", 0.95),
    ],
)
def test_predicts_held_out_labels_on_input_documents(
    spark, data_dir, query, label, least
):
    predictions = query(spark, data_dir).toArrow().to_pandas()
    assert sorted(predictions.doc_id) == sorted(
        read_input_table(data_dir, "documents")["doc_id"].to_pylist()
    )
    held_out = predictions[predictions.held_out].merge(
        read_input_table(data_dir, "labels").to_pandas()
    )
    accuracy = (held_out.predicted == held_out[label]).mean()
    assert (
        accuracy >= least
        and accuracy > held_out[label].value_counts(normalize=True).max()
    )


def test_predicts_held_out_languages_on_input_documents(spark, data_dir):
    predictions = queries.document_languages(spark, data_dir).toArrow().to_pandas()
    held_out = predictions[predictions.held_out].merge(
        read_input_table(data_dir, "documents").to_pandas()
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.97
