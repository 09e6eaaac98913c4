"""Language identification by sparse multinomial logistic regression on character n-grams.

Each text is an L2-normalized TF-IDF vector of hashed n-grams. Spark computes document frequencies
over all labelled texts. The weights are trained on a bounded sample using
follow-the-regularised-leader (FTRL) with an elastic-net penalty (McMahan et al., 2013), which
leaves most of them at exactly zero. Part of the sample is held out to fit the softmax temperature.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from shelfcast.llm.arrays import reduce_rows, run_starts, to_structs
from shelfcast.llm.sampling import SampleLimits, sample_features
from shelfcast.llm.text import (
    SPACE,
    CharacterMap,
    map_texts,
    limit_arrow_batch_size,
    release_memory,
    text_slices,
    whole_text,
)
from shelfcast.schemas import BIGINT, DOUBLE, STRING, build_schema

UNDETERMINED = "und"
PREDICTION = build_schema(lang=STRING, score=DOUBLE)

_LETTER = r"\p{L}"
_MAX_NGRAM_SIZE = 3
# The hash bucket and the text's index within its slice are packed into one 32-bit sort key.
_BUCKET_BITS = 18
_N_BUCKETS = 2**_BUCKET_BITS
_NO_NGRAM = 2**32 - 1
_HASH_FACTOR = np.uint32(0x9E3779B1)

_CALIBRATION_STRIDE = 5
_TEMPERATURES = np.geomspace(1 / 16, 16, 161)


@dataclass(frozen=True)
class LanguageSettings:
    """``sample`` limits the training set. A weight's learning rate is ``alpha / (beta + sqrt(n))``,
    where ``n`` is the sum of its squared gradients; ``l1`` and ``l2`` are elastic-net penalties.
    """

    sample: SampleLimits = SampleLimits(max_rows=20_000, max_bytes=16 * 2**20)
    alpha: float = 0.5
    beta: float = 1.0
    l1: float = 0.05
    l2: float = 0.1
    epochs: int = 2


@dataclass(frozen=True)
class _SparseVectors:
    """Sparse vectors in CSR format: flat arrays of bucket indices and values, plus row offsets."""

    buckets: np.ndarray
    values: np.ndarray
    offsets: np.ndarray


@dataclass(frozen=True)
class LanguageIdentifier:
    """Fitted model. ``weights`` is ``buckets`` by ``languages``; other buckets have zero weight."""

    languages: tuple[str, ...]
    idf: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def predict(self, text: Column | str) -> Column:
        """Return a ``PREDICTION`` of each full text's most likely language and its probability.

        Ties go to the language that sorts first. Returns 'und' with a score of 0 if the text is
        null or has no letters, or if the model has no languages.
        """
        return map_texts(text, self._predict, PREDICTION)

    def accepts(self, text: Column | str, min_score: float = 0.4) -> Column:
        """Return whether a text has letters and its top language scores at least ``min_score``.

        A model with no languages cannot score texts, so it accepts any text that has a letter.
        """
        if not self.languages:
            return whole_text(text).rlike(_LETTER)
        prediction = self.predict(text)
        return (prediction["lang"] != UNDETERMINED) & (prediction["score"] >= min_score)

    def _predict(self, texts: pa.Array) -> pa.Array:
        lang_idx = np.full(len(texts), len(self.languages))
        score = np.zeros(len(texts))
        if self.languages:
            has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
                zero_copy_only=False
            )
            probs = _softmax(self._logits(_tf_idf(texts, self.idf))[has_letter])
            lang_idx[has_letter], score[has_letter] = probs.argmax(axis=1), probs.max(
                axis=1
            )
        return to_structs(
            lang=pa.array([*self.languages, UNDETERMINED]).take(lang_idx), score=score
        )

    def _logits(self, vectors: _SparseVectors) -> np.ndarray:
        rows = np.full(_N_BUCKETS, -1, np.int32)
        rows[self.buckets] = np.arange(len(self.buckets))
        rows = rows[vectors.buckets]
        active_idx = np.flatnonzero(rows >= 0)
        rows, values = rows[active_idx], vectors.values[active_idx].astype(np.float64)
        offsets = np.searchsorted(active_idx, vectors.offsets)
        sums = [
            reduce_rows(column[rows] * values, offsets) for column in self.weights.T
        ]
        return np.column_stack(sums) / self.temperature


def fit_language_identifier(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageIdentifier:
    """Fit on ``docs`` (doc_id, text, lang), ignoring rows with no language label or no letters.

    Rows are not deduplicated. Training uses 2 MB of memory per language in addition to the sample.
    """
    labelled_df = docs.select("doc_id", "text", col("lang").alias("label"))
    labelled_df = labelled_df.filter(col("label") != UNDETERMINED)
    valid_df = labelled_df.filter(col("text").rlike(_LETTER))
    idf = _inverse_document_frequencies(valid_df)
    model = _fit(
        sample_features(valid_df, labelled_df, whole_text, settings.sample),
        idf,
        settings,
    )
    release_memory()
    return model


def _normalize_letter(character: str) -> int:
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else SPACE
    )


_LETTERS = CharacterMap(_normalize_letter)


def _count_ngrams(texts: pa.Array) -> _SparseVectors:
    """Count each text's n-grams per hash bucket, treating each run of non-letters as one space."""
    code_points, offsets = _LETTERS.squeezed(texts)
    code_points = code_points.view(np.uint32)
    row_start_keys = np.arange(len(texts) + 1, dtype=np.uint32) << _BUCKET_BITS
    row_prefixes = np.repeat(row_start_keys[:-1], np.diff(offsets))
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    keys_by_size = []
    for shift in range(_MAX_NGRAM_SIZE):
        hashes = (hashes[:-1] + code_points[shift:]) * _HASH_FACTOR
        keys = row_prefixes[shift:] | hashes >> (32 - _BUCKET_BITS)
        keys[row_prefixes[shift:] != row_prefixes[: len(keys)]] = _NO_NGRAM
        keys_by_size.append(keys)
    keys = np.concatenate(keys_by_size)
    keys.sort()
    keys = keys[: np.searchsorted(keys, row_start_keys[-1])]
    starts = run_starts(keys)
    distinct_keys = keys[starts]
    counts = np.diff(starts, append=len(keys))
    buckets = (distinct_keys % _N_BUCKETS).astype(np.int32)
    return _SparseVectors(
        buckets, counts, np.searchsorted(distinct_keys, row_start_keys)
    )


def _tf_idf(texts: pa.Array, idf: np.ndarray) -> _SparseVectors:
    counts = _count_ngrams(texts)
    values = (1 + np.log(counts.values, dtype=np.float32)) * idf[counts.buckets]
    norms = np.sqrt(reduce_rows(values * values, counts.offsets))
    return replace(counts, values=values / np.repeat(norms, np.diff(counts.offsets)))


def _inverse_document_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute smoothed IDF from per-task bucket counts. An extra last entry counts documents."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_N_BUCKETS + 1, np.int64)
        for batch in batches:
            counts[-1] += len(batch)
            for texts in text_slices(batch["text"]):
                np.add.at(counts, _count_ngrams(texts).buckets, 1)
        nonzero_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "n_texts": counts[nonzero_buckets]}
        )

    limit_arrow_batch_size()
    totals = (
        docs.select(whole_text("text").alias("text"))
        .mapInArrow(count_partition, build_schema(bucket=BIGINT, n_texts=BIGINT))
        .groupBy("bucket")
        .agg(F.sum("n_texts").alias("n_texts"))
        .toArrow()
    )
    frequencies = np.ones(_N_BUCKETS + 1)
    frequencies[totals["bucket"].to_numpy()] += totals["n_texts"].to_numpy()
    return (1 + np.log(frequencies[-1] / frequencies[:-1])).astype(np.float32)


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


def _fit(
    sample: pa.Table, idf: np.ndarray, settings: LanguageSettings
) -> LanguageIdentifier:
    """Train and calibrate. The sample stays as text, as a short text's vector is much larger."""
    languages, labels = np.unique(sample["label"].to_numpy(), return_inverse=True)
    is_holdout = np.zeros(len(labels), bool)
    for label in range(len(languages)):
        label_rows = np.flatnonzero(labels == label)
        is_holdout[label_rows[_CALIBRATION_STRIDE - 1 :: _CALIBRATION_STRIDE]] = True
    train, holdout = (
        sample["features"].filter(m).combine_chunks() for m in (~is_holdout, is_holdout)
    )

    weights = _fit_ftrl(train, labels[~is_holdout], len(languages), idf, settings)
    buckets = np.flatnonzero(weights.any(axis=1))
    model = LanguageIdentifier(tuple(languages), idf, buckets, weights[buckets])
    if not is_holdout.any():
        return model
    logits = np.vstack(
        [model._logits(_tf_idf(texts, idf)) for texts in text_slices(holdout)]
    )
    temperature = _fit_temperature(
        logits, labels[is_holdout], sample["weight"].to_numpy()[is_holdout]
    )
    return replace(model, temperature=temperature)


def _iter_vectors(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    for text_slice in text_slices(texts):
        vectors = _tf_idf(text_slice, idf)
        boundaries = vectors.offsets[1:-1]
        yield from zip(
            np.split(vectors.buckets, boundaries), np.split(vectors.values, boundaries)
        )


def _fit_ftrl(
    texts: pa.Array,
    labels: np.ndarray,
    n_languages: int,
    idf: np.ndarray,
    settings: LanguageSettings,
) -> np.ndarray:
    """Run FTRL-Proximal. Each weight derives from two accumulators and is 0 while ``|z| <= l1``."""
    z = np.zeros((_N_BUCKETS, n_languages), np.float32)
    grad_sq_sum = np.zeros_like(z)

    def compute_weights(buckets: np.ndarray | slice) -> np.ndarray:
        denominator = (
            settings.beta + np.sqrt(grad_sq_sum[buckets])
        ) / settings.alpha + settings.l2
        bucket_z = z[buckets]
        return (bucket_z.clip(-settings.l1, settings.l1) - bucket_z) / denominator

    for _ in range(settings.epochs):
        for (buckets, values), label in zip(_iter_vectors(texts, idf), labels):
            weights = compute_weights(buckets)
            old_sq_sum = grad_sq_sum[buckets]
            error = _softmax(values @ weights)
            error[label] -= 1
            gradient = np.outer(values, error)
            grad_sq_sum[buckets] = new_sq_sum = old_sq_sum + gradient**2
            sigma = (np.sqrt(new_sq_sum) - np.sqrt(old_sq_sum)) / settings.alpha
            z[buckets] += gradient - sigma * weights
    return compute_weights(slice(None))


def _fit_temperature(
    logits: np.ndarray, labels: np.ndarray, weights: np.ndarray
) -> float:
    """Minimize log loss. Label smoothing keeps the temperature above 0 on an error-free sample."""
    n_rows, n_languages = logits.shape
    targets = (n_rows * np.eye(n_languages)[labels] + 1) / (n_rows + n_languages)

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return weights @ (
            np.logaddexp.reduce(scaled, axis=1) - (targets * scaled).sum(axis=1)
        )

    return float(min(_TEMPERATURES, key=log_loss))
