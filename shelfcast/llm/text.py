"""Arrow UDF helpers and conversion of text to NumPy arrays of bytes, code points and word hashes.

Each task processes its texts in fixed-size slices. Texts are never split, so memory use is bounded
by the slice size or the longest text, whichever is larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    octet_length,
)
from pyspark.sql.types import DataType
from pyspark.sql.pandas.types import to_arrow_type

from shelfcast.llm.arrays import (
    mix64,
    counts_to_offsets,
    concat_ranges,
    reduce_rows,
    batch_slices,
    true_spans,
)

SPACE = ord(" ")

# Small enough for a slice's working arrays to fit in the CPU cache.
SLICE_BYTES = 2**18
# Per-row overhead added to the text size, so that a slice of empty texts is also bounded.
ROW_BYTES = 64

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 8_000_000

# Masks that keep the first 0 to 8 bytes of a little-endian integer.
_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def whole_text(text: Column | str) -> Column:
    """Sanitize text by replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return coalesce(make_valid_utf8(text), lit(""))


def row_bytes(text: Column | str) -> Column:
    """Estimate a row's size for memory limits: its text bytes plus a fixed overhead."""
    return coalesce(octet_length(text), lit(0)).cast("long") + ROW_BYTES


def limit_arrow_batch_size() -> None:
    """Cap Arrow batches at 8 MB for the rest of the session, unless a limit is already configured.

    Spark's default is 64 MB, and each task holds several copies of a batch off-heap.
    """
    conf = SparkSession.active().conf
    if conf.get(_BATCH_BYTES_SETTING, None) is None:
        conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory to the OS so that reused workers don't stay at peak usage."""
    for pool in (pa.default_memory_pool(), pa.system_memory_pool()):
        pool.release_unused()


def map_texts(
    text: Column | str,
    transform: Callable[[pa.Array], pa.Array],
    return_type: DataType,
    slice_bytes: int = SLICE_BYTES,
) -> Column:
    """Apply ``transform`` to sanitized text in an Arrow UDF, one slice of rows at a time."""
    limit_arrow_batch_size()
    arrow_type = to_arrow_type(return_type)

    def transform_batch(texts: pa.Array) -> pa.Array:
        chunks = [
            transform(chunk).cast(arrow_type)
            for chunk in text_slices(texts, slice_bytes)
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return arrow_udf(transform_batch, return_type)(whole_text(text))


def row_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    return batch_slices(pc.binary_length(texts).to_numpy() + ROW_BYTES, slice_bytes)


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[pa.Array]:
    return (texts[rows].cast(pa.string()) for rows in row_slices(texts, slice_bytes))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes (zero-copy) and offsets of a string or binary array that has no nulls."""
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    binary = texts.cast(pa.large_binary())
    _, offsets_buffer, data = binary.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(binary) + 1, binary.offset * 8
    )
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets. The inverse of ``utf8_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def wrap_texts(texts: pa.Array, prefix: str, suffix: str) -> pa.Array:
    return pc.binary_join_element_wise(prefix, texts, suffix, "")


class CharacterMap:
    """Maps characters to integers, caching the mapping function's result for each character."""

    def __init__(self, map_fn: Callable[[str], int]) -> None:
        self._rule = map_fn
        self._table = np.empty(0, np.int32)

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the mapped value of each code point, and per-text offsets into those values."""
        codes = np.frombuffer(
            str(utf8_bytes(texts)[0], "utf-8").encode("utf-32-le"), np.uint32
        )
        pad_width = int(codes.max(initial=0)) + 1 - len(self._table)
        if pad_width > 0:
            self._table = np.pad(self._table, (0, pad_width), constant_values=-1)
        mapped = self._table.take(codes)
        if mapped.min(initial=0) < 0:
            uncached = np.unique(codes[mapped < 0])
            self._table[uncached] = [self._rule(chr(code)) for code in uncached]
            mapped = self._table.take(codes)
        return mapped, counts_to_offsets(pc.utf8_length(texts).to_numpy())

    def squeezed(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Pad each text with a space on both sides, map it, and collapse runs of ``SPACE``."""
        mapped, offsets = self(wrap_texts(texts, " ", " "))
        is_space = mapped == SPACE
        is_repeat = np.zeros(len(mapped), bool)
        np.logical_and(is_space[1:], is_space[:-1], out=is_repeat[1:])
        is_repeat[offsets[:-1]] = False
        return mapped[~is_repeat], offsets - np.searchsorted(
            np.flatnonzero(is_repeat), offsets
        )


@dataclass(frozen=True)
class Words:
    """Tokenized texts: a 64-bit hash and byte length per word, and per-text offsets."""

    hashes: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    data, offsets = utf8_bytes(wrap_texts(pc.ascii_lower(texts), "", " "))
    starts, ends = true_spans(
        (data != SPACE) & ((data < ord("\t")) | (data > ord("\r")))
    )
    lengths = ends - starts
    return Words(
        hash_spans(data, starts, lengths), lengths, np.searchsorted(starts, offsets)
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span, in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
    hashes = mix64(blocks[starts] & _BYTE_MASKS.take(lengths, mode="clip"))
    long_spans = np.flatnonzero(lengths > 8)
    n_tail_blocks = (lengths[long_spans] - 1) // 8
    span = np.repeat(long_spans, n_tail_blocks)
    offsets = 8 * concat_ranges(1, n_tail_blocks)
    tail = blocks[starts[span] + offsets] & _BYTE_MASKS.take(
        lengths[span] - offsets, mode="clip"
    )
    hashes[long_spans] += reduce_rows(
        mix64(tail ^ mix64(offsets)), counts_to_offsets(n_tail_blocks)
    )
    return mix64(hashes + lengths.astype(np.uint64))


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each text's ``size``-word shingles, in order, and per-text offsets.

    A text with fewer than ``size`` words yields one shingle of all its words, or none if it has
    no words.
    """
    n_words = np.diff(words.offsets)
    counts = np.maximum(n_words - size + 1, np.minimum(n_words, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    text_lengths = np.repeat(n_words, counts)
    hashes = words.hashes[starts]
    for i in range(1, size):
        hashes = mix64(hashes) + words.hashes.take(starts + i, mode="clip") * (
            i < text_lengths
        )
    return hashes, counts_to_offsets(counts)
