"""MinHash signatures and LSH bands of word shingles (Broder, 1997; Indyk and Motwani, 1998)."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, BinaryType, ShortType

from shelfcast.llm.arrays import mix64, reduce_rows, run_starts, to_lists, to_structs
from shelfcast.llm.text import map_texts, shingles, split_words
from shelfcast.schemas import BIGINT, build_schema

_SIGNED = build_schema(n_shingles=BIGINT, signature=ArrayType(ShortType()))
SKETCH = build_schema(_SIGNED, fingerprint=BinaryType())
SHINGLE_SET = build_schema(_SIGNED, shingles=ArrayType(BIGINT))


@dataclass(frozen=True)
class MinHash:
    """Detects near-duplicates: texts whose shingle sets have Jaccard similarity >= ``percent``.

    The signature is sized so that LSH banding misses a pair exactly at the threshold with
    probability below ``miss_chance``. The signature agreement check has the same bound.
    """

    shingle_words: int = 5
    percent: int = 80
    rows_per_band: int = 5
    miss_chance: float = 1e-6

    def __post_init__(self) -> None:
        if (
            min(self.shingle_words, self.rows_per_band) < 1
            or not 0 < self.percent < 100
        ):
            raise ValueError(f"impossible settings: {self}")

    @property
    def n_bands(self) -> int:
        band_match_prob = (self.percent / 100) ** self.rows_per_band
        return math.ceil(math.log(self.miss_chance) / math.log1p(-band_match_prob))

    @property
    def n_hashes(self) -> int:
        return self.n_bands * self.rows_per_band

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching signature positions to qualify for an exact set comparison."""
        n, p = self.n_hashes, self.percent / 100
        log_binom = np.array([math.log(math.comb(n, k)) for k in range(n)])
        pmf = np.exp(
            log_binom + np.arange(n) * math.log(p / (1 - p)) + n * math.log1p(-p)
        )
        return int((pmf.cumsum() <= self.miss_chance).sum())

    def sketch(self, text: Column | str) -> Column:
        """Return each full text's ``SKETCH``. Equal shingle sets share a 128-bit fingerprint."""

        def compute_sketches(texts: pa.Array) -> pa.Array:
            hashes, offsets = self._sets(texts)
            fingerprints = [
                xxhash.xxh128_digest(row) for row in np.split(hashes, offsets[1:-1])
            ]
            return to_structs(
                **self._signed(hashes, offsets), fingerprint=pa.array(fingerprints)
            )

        return map_texts(text, compute_sketches, SKETCH)

    def shingle_set(self, text: Column | str) -> Column:
        """Return each full text's ``SHINGLE_SET``, with every shingle as a 64-bit hash."""

        def compute_shingle_sets(texts: pa.Array) -> pa.Array:
            hashes, offsets = self._sets(texts)
            shingle_lists = to_lists(hashes.view(np.int64), offsets)
            return to_structs(**self._signed(hashes, offsets), shingles=shingle_lists)

        return map_texts(text, compute_shingle_sets, SHINGLE_SET)

    def buckets(self, signature_col: str) -> Column:
        """Return an array with the LSH bucket key of each band."""
        rows = self.rows_per_band
        bands = range(self.n_bands)
        keys = (
            f"xxhash64({b}, slice({signature_col}, {b * rows + 1}, {rows}))"
            for b in bands
        )
        return expr(f"array({', '.join(keys)})")

    def are_alike(self, n_shared, n_left, n_right):
        """Check the Jaccard threshold given intersection and set sizes, as columns or arrays."""
        return 100 * n_shared >= self.percent * (n_left + n_right - n_shared)

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, offsets = shingles(split_words(texts), self.shingle_words)
        for row in np.split(hashes, offsets[1:-1]):
            row.sort()
        is_first = np.zeros(len(hashes) + 1, bool)
        is_first[run_starts(hashes)] = is_first[offsets] = True
        first_idx = np.flatnonzero(is_first)
        return hashes[first_idx[:-1]], np.searchsorted(first_idx, offsets)

    def _signed(
        self, hashes: np.ndarray, offsets: np.ndarray
    ) -> dict[str, np.ndarray | pa.Array]:
        """Compute signatures: minima of universal hashes ``a * x + b`` mod 2^32, 16 bits each."""
        multipliers, increments = (
            mix64(np.arange(1, 2 * self.n_hashes + 1)).astype(np.uint32).reshape(2, -1)
        )
        keys = mix64(hashes).astype(np.uint32)
        hashed, min_hashes = np.empty_like(keys), []
        for multiplier, increment in zip(multipliers | 1, increments):
            np.multiply(keys, multiplier, out=hashed)
            hashed += increment
            min_hashes.append(reduce_rows(hashed, offsets, np.minimum))
        signatures = mix64(np.column_stack(min_hashes).ravel()).astype(np.int16)
        signature = to_lists(signatures, np.arange(len(offsets)) * self.n_hashes)
        return {"n_shingles": np.diff(offsets), "signature": signature}
