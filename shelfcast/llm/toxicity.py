"""Sentence-level toxicity scoring, trained on document labels with multiple-instance learning.

A document is a bag of sentences, and is toxic if any sentence is. Each sentence gets a logistic
score ``p`` from its words and their stems, and the document's score is their leaky noisy-or,
``1 - (1 - leak) * prod(1 - p)``. Training on document labels learns the sentence scores, which
then identify the offending sentences (Maron and Lozano-Perez, 1998).
"""

from __future__ import annotations

import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import ArrayType

from shelfcast.llm.arrays import (
    from_lists,
    list_lengths,
    counts_to_offsets,
    row_indices,
    reduce_rows,
    run_starts,
    sigmoid,
    to_lists,
    to_structs,
    true_spans,
)
from shelfcast.llm.sampling import SampleLimits, sample_features
from shelfcast.llm.text import SPACE, CharacterMap, hash_spans, map_texts, wrap_texts
from shelfcast.schemas import DOUBLE, INT, build_schema

SENTENCE = build_schema(start=INT, end=INT, score=DOUBLE)
TOXICITY_RESULT = build_schema(score=DOUBLE, offending=ArrayType(SENTENCE))

_FEATURE_BITS = 22
_STEM_LENGTHS = (4, 6)
_FEATURES_PER_WORD = 1 + len(_STEM_LENGTHS)
_SENTENCE_END = ord("\n")
_SENTENCE_ENDINGS = ".!?\n\r…。！？؟।"

# Adam's decay rates (beta1, beta2) for the moving averages of the gradient and its square.
_MEAN_DECAY, _SQUARE_DECAY = 0.9, 0.99


@dataclass(frozen=True)
class ToxicitySettings:
    """Training settings for the toxicity model.

    ``sample`` limits the training data. A word or stem gets a weight if it occurs in multiple toxic
    documents, and at a higher rate than in non-toxic ones. The ``l1`` penalty shrinks uninformative
    weights to zero.
    """

    sample: SampleLimits = SampleLimits(max_rows=20_000, max_bytes=24 * 2**20)
    l1: float = 0.25
    steps: int = 150
    learning_rate: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    """A noisy-or toxicity classifier over selected hashed features (``cues``).

    A sentence's logit is ``bias`` plus the weights of its cues; ``leak`` is also a logit. Sentences
    without cues score zero, so that length alone never makes a text toxic.
    """

    cues: np.ndarray
    weights: np.ndarray
    bias: float
    leak: float

    def assess(self, text: Column | str, threshold: float = 0.5) -> Column:
        """Return a ``TOXICITY_RESULT`` with each text's ``score`` and ``offending`` sentences.

        If the score reaches ``threshold``, ``offending`` lists the highest-scoring sentence and all
        that score at least half as much. Spans run from the start of the first word to the end of
        the last, in code points. A null or empty text has no sentences, so its score is the leak
        probability.
        """
        return map_texts(
            text, lambda texts: self._assess(texts, threshold), TOXICITY_RESULT
        )

    def _assess(self, texts: pa.Array, threshold: float) -> pa.Array:
        bags = _split_sentences(texts)
        sentence_idx, cue_idx = _find_cues(
            bags.features, bags.feature_offsets, self.cues
        )
        weight_sums = np.bincount(sentence_idx, self.weights[cue_idx], len(bags.starts))
        logits = np.where(weight_sums > 0, self.bias + weight_sums, -np.inf)
        scores = -np.expm1(-_hazard(logits, self.leak, bags.offsets))
        probs = sigmoid(logits)
        cutoffs = np.where(
            scores >= threshold, reduce_rows(probs, bags.offsets, np.maximum) / 2, 2
        )
        flagged = np.flatnonzero(probs >= np.repeat(cutoffs, np.diff(bags.offsets)))
        spans = to_structs(
            start=bags.starts[flagged], end=bags.ends[flagged], score=probs[flagged]
        )
        offending = to_lists(spans, np.searchsorted(flagged, bags.offsets))
        return to_structs(score=scores, offending=offending)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model on ``docs`` (doc_id, text) and ``labels`` (doc_id, label: 1 for toxic, else 0).

    Documents are deduplicated by text and label. See ``sample_features`` for how null and repeated
    labels are handled. With no toxic examples, the model has no cues and scores every text near
    zero.
    """

    def extract_features(texts: pa.Array) -> pa.Array:
        bags = _split_sentences(texts)
        return to_lists(to_lists(bags.features, bags.feature_offsets), bags.offsets)

    def featurize(text: str) -> Column:
        return map_texts(text, extract_features, ArrayType(ArrayType(INT)))

    sample = sample_features(
        docs, labels, featurize, settings.sample, distinct_texts=True
    )
    return _fit(sample, settings)


@dataclass(frozen=True)
class _SentenceFeatures:
    """Per-sentence spans and features, with per-text offsets into the sentences."""

    starts: np.ndarray
    ends: np.ndarray
    features: np.ndarray
    feature_offsets: np.ndarray
    offsets: np.ndarray


def _char_to_byte(character: str) -> int:
    """Map a character to one byte for hashing. Non-ASCII word characters share values above 127."""
    if character in _SENTENCE_ENDINGS:
        return _SENTENCE_END
    if unicodedata.category(character)[0] not in "LMN":
        return SPACE
    code_point = ord(character.lower()[0])
    return code_point if code_point < 128 else 128 + code_point % 127


_BYTES = CharacterMap(_char_to_byte)


def _split_sentences(texts: pa.Array) -> _SentenceFeatures:
    mapped, char_offsets = _BYTES(wrap_texts(texts, "", "\n"))
    data = mapped.astype(np.uint8)
    starts, ends = true_spans(data > SPACE)
    lengths = ends - starts
    stems = [
        ~hash_spans(data, starts, np.minimum(lengths, n)) * n for n in _STEM_LENGTHS
    ]
    hashes = np.column_stack([hash_spans(data, starts, lengths), *stems])
    features = (hashes.ravel() >> np.uint64(64 - _FEATURE_BITS)).astype(np.int32)

    boundaries = np.append(
        0, np.searchsorted(starts, np.flatnonzero(data == _SENTENCE_END))
    )
    word_offsets = boundaries[run_starts(boundaries)]
    span_start = starts[word_offsets[:-1]]
    span_end = ends[word_offsets[1:] - 1]
    offsets = np.searchsorted(span_start, char_offsets)
    base = np.repeat(char_offsets[:-1], np.diff(offsets))
    feature_offsets = word_offsets * _FEATURES_PER_WORD
    return _SentenceFeatures(
        span_start - base, span_end - base, features, feature_offsets, offsets
    )


def _find_cues(
    features: np.ndarray, feature_offsets: np.ndarray, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sentence index and cue index of each cue occurrence. ``cues`` must be sorted."""
    is_cue = np.zeros(2**_FEATURE_BITS, bool)
    is_cue[cues] = True
    idx = np.flatnonzero(is_cue[features])
    return np.searchsorted(feature_offsets, idx, "right") - 1, np.searchsorted(
        cues, features[idx]
    )


def _hazard(logits: np.ndarray, leak: float, offsets: np.ndarray) -> np.ndarray:
    """Compute the noisy-or in log space, returning ``-log P(non-toxic)`` for each document."""
    return np.logaddexp(0, leak) + reduce_rows(np.logaddexp(0, logits), offsets)


def _select_cues(
    features: np.ndarray, offsets: np.ndarray, is_toxic: np.ndarray
) -> np.ndarray:
    """Return the sorted features overrepresented in toxic documents and present in at least two."""
    counts = np.zeros((2, 2**_FEATURE_BITS), np.int32)
    for start, end, label in zip(offsets[:-1], offsets[1:], is_toxic.astype(int)):
        counts[label, features[start:end]] += 1
    candidates = np.flatnonzero(counts[1])
    doc_freq = counts[:, candidates]
    toxic_prior = (is_toxic.sum() + 1) / (len(is_toxic) + 2)
    return candidates[
        (doc_freq[1] > doc_freq.sum(axis=0) * toxic_prior) & (doc_freq[1] > 1)
    ]


def _fit(sample: pa.Table, settings: ToxicitySettings) -> ToxicityModel:
    """Maximize the likelihood with Adam. Weights stay non-negative, so no word lowers a score."""
    is_toxic = sample["label"].to_numpy() > 0
    sample_weight = sample["weight"].to_numpy()
    n_sentences = list_lengths(sample["features"])
    features, feature_offsets = from_lists(pc.list_flatten(sample["features"]))
    offsets = counts_to_offsets(n_sentences)
    doc_idx = row_indices(n_sentences)
    cues = _select_cues(features, feature_offsets[offsets], is_toxic)
    sentence_idx, cue_idx = _find_cues(features, feature_offsets, cues)

    def compute_gradient(bias: float, leak: float, weights: np.ndarray) -> np.ndarray:
        logits = bias + np.bincount(sentence_idx, weights[cue_idx], len(doc_idx))
        hazard = _hazard(logits, leak, offsets)
        grad_hazard = sample_weight * np.where(
            is_toxic, np.exp(-hazard) / np.expm1(-hazard), 1
        )
        grad_logit = grad_hazard[doc_idx] * sigmoid(logits)
        grad_weight = (
            np.bincount(cue_idx, grad_logit[sentence_idx], len(cues)) + settings.l1
        )
        return np.concatenate(
            [[grad_logit.sum(), grad_hazard.sum() * sigmoid(leak)], grad_weight]
        )

    params = np.concatenate([[-7.0, -4.0], np.zeros(len(cues))])
    first_moment = np.zeros_like(params)
    second_moment = np.zeros_like(params)
    for step in range(1, settings.steps + 1):
        grad = compute_gradient(params[0], params[1], params[2:])
        first_moment += (1 - _MEAN_DECAY) * (grad - first_moment)
        second_moment += (1 - _SQUARE_DECAY) * (grad**2 - second_moment)
        scale = np.sqrt(second_moment / (1 - _SQUARE_DECAY**step)) + 1e-8
        params -= (
            settings.learning_rate * first_moment / (1 - _MEAN_DECAY**step) / scale
        )
        params[2:] = np.maximum(params[2:], 0)
    is_active = params[2:] > 0
    return ToxicityModel(cues[is_active], params[2:][is_active], params[0], params[1])
