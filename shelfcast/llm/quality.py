"""An interpretable quality classifier: an additive model over simple text statistics."""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from shelfcast.llm.additive_model import (
    AdditiveModel,
    BoostingSettings,
    Term,
    fit_additive_model,
)
from shelfcast.llm.arrays import (
    from_lists,
    row_indices,
    reduce_rows,
    run_starts,
    to_lists,
    true_spans,
)
from shelfcast.llm.sampling import SampleLimits, sample_features
from shelfcast.llm.text import (
    CharacterMap,
    hash_spans,
    map_texts,
    shingles,
    split_words,
    wrap_texts,
    utf8_bytes,
)
from shelfcast.schemas import DOUBLE, DOUBLE_ARRAY

_PUNCTUATION = {"stop": ".?。？", "exclamation": "!！", "pause": ",;:'\"()-，、"}
_KINDS = ("letter", "capital", "digit", "space", *_PUNCTUATION, "symbol", "control")

FEATURES = (
    *(f"{kind}_share" for kind in _KINDS),
    "n_words",
    "mean_word_bytes",
    "short_word_share",
    "long_word_share",
    "distinct_word_share",
    "top_word_share",
    "distinct_pair_share",
    "top_pair_share",
    "distinct_phrase_share",
    "mean_line_bytes",
    "distinct_line_share",
)

_SHORT_WORD_BYTES = 3
_LONG_WORD_BYTES = 16
_PHRASE_WORDS = 5


@dataclass(frozen=True)
class QualityModel:
    model: AdditiveModel

    def score(self, text: Column | str) -> Column:
        """Return the probability that each full text is of good quality.

        All features are 0 for a null or empty text.
        """
        return map_texts(text, self._score, DOUBLE)

    def tables(self) -> dict[tuple[str, ...], Term]:
        """Return the logit contribution of each feature and each selected pairwise interaction."""
        return {
            tuple(FEATURES[f] for f in term.features): term for term in self.model.terms
        }

    def _score(self, texts: pa.Array) -> pa.Array:
        return pa.array(self.model.probabilities(text_features(texts)))


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(max_rows=30_000, max_bytes=2**30),
    settings: BoostingSettings = BoostingSettings(),
) -> QualityModel:
    """Fit on a bounded sample of ``docs`` (doc_id, text) with ``labels`` (doc_id, label: 1 = good).

    See ``sample_features`` for how null and duplicate labels are handled. With no labels, every
    score is 0.5.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        return to_lists(
            text_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
        )

    sample = sample_features(
        docs, labels, lambda t: map_texts(t, extract_features, DOUBLE_ARRAY), limits
    )
    features = from_lists(sample["features"])[0].reshape(-1, len(FEATURES))
    is_good = (sample["label"].to_numpy() > 0).astype(float)
    return QualityModel(
        fit_additive_model(features, is_good, sample["weight"].to_numpy(), settings)
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Ratios with a zero denominator are 0."""
    features = (
        _character_features(texts) | _word_features(texts) | _line_features(texts)
    )
    return np.column_stack([features[name] for name in FEATURES])


def _classify_char(character: str) -> int:
    category = unicodedata.category(character)
    if character.isspace():
        kind = "space"
    elif category[0] in "LM":
        kind = "capital" if category == "Lu" else "letter"
    else:
        fallback = {"N": "digit", "C": "control"}.get(category[0], "symbol")
        kind = next(
            (name for name, marks in _PUNCTUATION.items() if character in marks),
            fallback,
        )
    return _KINDS.index(kind)


_CHARACTER_KINDS = CharacterMap(_classify_char)


def _divide_by_length(totals: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return totals / np.maximum(np.diff(offsets), 1)


def _diversity_ratios(
    hashes: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct-value ratio and the relative frequency of its most common value."""
    keys = np.sort(
        row_indices(np.diff(offsets)) << 40 | (hashes >> np.uint64(24)).astype(np.int64)
    )
    starts = run_starts(keys)
    bounds = np.searchsorted(starts, offsets)
    max_counts = reduce_rows(np.diff(starts, append=len(keys)), bounds, np.maximum)
    return _divide_by_length(np.diff(bounds), offsets), _divide_by_length(
        max_counts, offsets
    )


def _character_features(texts: pa.Array) -> dict[str, np.ndarray]:
    kinds, offsets = _CHARACTER_KINDS(texts)
    bins = np.repeat(np.arange(len(texts)) * len(_KINDS), np.diff(offsets)) + kinds
    counts = np.bincount(bins, minlength=len(texts) * len(_KINDS)).reshape(
        -1, len(_KINDS)
    )
    return {
        f"{kind}_share": _divide_by_length(count, offsets)
        for kind, count in zip(_KINDS, counts.T)
    }


def _word_features(texts: pa.Array) -> dict[str, np.ndarray]:
    words = split_words(texts)
    distinct_words, top_word = _diversity_ratios(words.hashes, words.offsets)
    distinct_bigrams, top_bigram = _diversity_ratios(*shingles(words, 2))

    def mean(values: np.ndarray) -> np.ndarray:
        return _divide_by_length(reduce_rows(values, words.offsets), words.offsets)

    return {
        "n_words": np.diff(words.offsets),
        "mean_word_bytes": mean(words.lengths),
        "short_word_share": mean(words.lengths <= _SHORT_WORD_BYTES),
        "long_word_share": mean(words.lengths >= _LONG_WORD_BYTES),
        "distinct_word_share": distinct_words,
        "top_word_share": top_word,
        "distinct_pair_share": distinct_bigrams,
        "top_pair_share": top_bigram,
        "distinct_phrase_share": _diversity_ratios(*shingles(words, _PHRASE_WORDS))[0],
    }


def _line_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, bounds = utf8_bytes(wrap_texts(texts, "", "\n"))
    starts, ends = true_spans(data != ord("\n"))
    offsets = np.searchsorted(starts, bounds)
    return {
        "mean_line_bytes": _divide_by_length(
            reduce_rows(ends - starts, offsets), offsets
        ),
        "distinct_line_share": _diversity_ratios(
            hash_spans(data, starts, ends - starts), offsets
        )[0],
    }
