"""Test vectorized text and record operations against plain Python."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfcast.llm.arrays import batch_slices
from shelfcast.llm.parcels import pack, unpack
from shelfcast.llm.text import CharacterMap, shingles, split_words

deterministic_settings = settings(deadline=None, derandomize=True)
words = st.sampled_from(
    ["a", "A", "é", "É", "\x00", "12345678", "123456789", " ", "\n", "\x0b", "\xa0"]
)
texts_strategy = st.lists(
    st.lists(words, max_size=14).map("".join), min_size=1, max_size=6
)


@deterministic_settings
@given(texts_strategy, st.integers(1, 5))
def test_shingle_hashes_are_equal_iff_words_are_equal(texts, size):
    hashes, offsets = shingles(split_words(pa.array(["skipped", *texts])[1:]), size)
    tokenized = [text.encode().lower().split() for text in texts]
    ngrams = [
        [tuple(w[i : i + size]) for i in range(max(len(w) - size + 1, bool(w)))]
        for w in tokenized
    ]
    assert np.diff(offsets).tolist() == list(map(len, ngrams))
    flat_ngrams = sum(ngrams, [])
    assert (
        len(set(flat_ngrams)) == len(set(hashes)) == len(set(zip(flat_ngrams, hashes)))
    )


@deterministic_settings
@given(texts_strategy)
def test_collapses_whitespace_and_pads_each_text(texts):
    whitespace_map = CharacterMap(lambda c: 32 if c.isspace() else ord(c))
    code_points, offsets = whitespace_map.squeezed(pa.array(texts))
    normalized = [
        "".join(map(chr, segment)) for segment in np.split(code_points, offsets[1:-1])
    ]
    assert normalized == [re.sub(r"\s+", " ", f" {text} ") for text in texts]


@deterministic_settings
@given(st.lists(st.tuples(st.integers(-(2**63), 2**63 - 1), st.integers(0, 300))))
def test_pack_unpack_round_trip(rows):
    records = np.array(rows, np.int64).reshape(-1, 2)
    packed = pack(records, np.array([0, len(rows) // 2, len(rows)]))
    np.testing.assert_array_equal(unpack(packed, 2), records)
    np.testing.assert_array_equal(unpack(packed[1:], 2), records[len(rows) // 2 :])


def test_oversized_row_gets_its_own_slice():
    slices = batch_slices(np.array([4, 6, 1, 99, 5, 5]), budget=10)
    assert [(batch.start, batch.stop) for batch in slices] == [
        (0, 2),
        (2, 3),
        (3, 4),
        (4, 6),
    ]
