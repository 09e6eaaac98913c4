"""Detect benchmark contamination using approximate string matching with a pigeonhole filter.

An item that allows ``k`` edits is split into ``k + 1`` pieces, so any match contains at least one
piece exactly. An Aho-Corasick automaton finds all pieces in a single scan. Each hit is verified
with Myers' bit-parallel edit distance (1999), first on a group of adjacent pieces and then on the
whole item. The group check adds no false negatives: in any match, some group has fewer edits than
it has pieces.

Texts are lowercased and runs of non-alphanumeric characters collapsed to a space before matching.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, inline, md5
from pyspark.sql.types import ArrayType
from pyspark.sql.pandas.types import to_arrow_type

from shelfcast.llm.arrays import (
    factorize,
    counts_to_offsets,
    row_indices,
    concat_ranges,
    run_starts,
    batch_slices,
)
from shelfcast.llm.staging import split_by_bloom_filter, materialize
from shelfcast.llm.text import SPACE, CharacterMap, map_texts, row_bytes, whole_text
from shelfcast.schemas import BIGINT, INT, build_schema

MATCHES = ArrayType(build_schema(distance=INT, item_id=BIGINT))

_PIECES_PER_GROUP = 3
_WORD_BITS = 64
# The group check buckets code points modulo this value. Collisions only add false positives.
_CHARACTER_CLASSES = 64
_HIT_BATCH_SIZE = 2**14
_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class MatchSettings:
    """Matching options. An item allows ``error_percent`` edits per 100 characters, rounded down.

    The benchmark is sent to tasks in blocks of at most ``block_bytes``; a larger item gets its own
    block. Each block costs one scan of the documents and about 80 times its size in task memory.
    """

    error_percent: int = 10
    block_bytes: int = 2**21

    def __post_init__(self) -> None:
        if not 0 <= self.error_percent < 50:
            raise ValueError("error_percent must be at least 0 and under 50")


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Return ``doc_id``, ``item_id`` and ``distance`` for each matching document-item pair.

    Reads ``docs_df`` (doc_id, text) and ``benchmark_df`` (item_id, text). ``distance`` is the
    minimum edit distance between the item and any substring of the text. Items without letters or
    digits never match, nor do null or empty texts. Ids pass through, including nulls, and duplicate
    rows in either table produce duplicate matches. Document text is not shuffled.
    """

    def scan_documents(block: _Block) -> DataFrame:
        matches_df = docs_df.select("doc_id", inline(block.matches("text")))
        return materialize(
            matches_df.select("doc_id", "item_id", "distance"), "contamination"
        )

    return reduce(
        lambda acc, df: acc.union(df),
        map(scan_documents, _iter_blocks(benchmark_df, settings)),
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    settings: MatchSettings = MatchSettings(),
) -> DataFrame:
    """Drop rows of ``docs_df`` whose text matches a benchmark item, preserving all columns.

    The join key is a hash of the text, so null and duplicate ids do not affect the result.
    """
    join_key = "_" * max(map(len, docs_df.columns)) + "digest"
    keyed_df = docs_df.withColumn(join_key, md5(whole_text("text")))
    texts_df = keyed_df.select(col(join_key).alias("doc_id"), "text")
    contaminated_df = (
        find_contamination(texts_df, benchmark_df, settings)
        .select("doc_id")
        .distinct()
        .toDF(join_key)
    )
    candidates_df, clean_df = split_by_bloom_filter(keyed_df, contaminated_df, join_key)
    false_positives_df = candidates_df.join(contaminated_df, join_key, "left_anti")
    return clean_df.drop(join_key).union(false_positives_df.drop(join_key))


def _iter_blocks(benchmark_df: DataFrame, settings: MatchSettings) -> Iterator[_Block]:
    """Stream items to the driver in blocks. Always yields at least one block, possibly empty."""
    items_df = benchmark_df.select(
        col("item_id").cast("long"), whole_text("text").alias("text")
    )
    sized_df = items_df.withColumn("size", row_bytes("text"))
    total_bytes = sized_df.agg(F.sum("size")).first()[0] or 0
    ids, texts, buffered_bytes = [], [], 0
    for item in sized_df.repartition(
        total_bytes // settings.block_bytes + 1
    ).toLocalIterator():
        if ids and buffered_bytes + item.size > settings.block_bytes:
            yield _Block(ids, texts, settings.error_percent)
            ids, texts, buffered_bytes = [], [], 0
        ids.append(item.item_id)
        texts.append(item.text)
        buffered_bytes += item.size
    yield _Block(ids, texts, settings.error_percent)


def _normalize_char(character: str) -> int:
    is_word_char = unicodedata.category(character)[0] in "LMN"
    return ord(character.casefold()[0]) if is_word_char else SPACE


_NORMALIZATION_MAP = CharacterMap(_normalize_char)


def _normalize(texts: pa.Array) -> tuple[str, np.ndarray, np.ndarray]:
    """Normalize, space-pad and concatenate texts. Return the string, code points and offsets."""
    code_points, offsets = _NORMALIZATION_MAP.squeezed(
        pc.replace_substring(texts, "ß", "ss")
    )
    return str(code_points, "utf-32-le"), code_points, offsets


def _myers_step(match_mask, v_plus, v_minus):
    """Advance Myers' algorithm by one column, on Python integers or arrays of 64-bit words.

    ``v_plus`` and ``v_minus`` flag the rows whose distance is one more or one less than the row
    above. Returns these vertical deltas for the next column, followed by the horizontal deltas.
    """
    vertical = match_mask | v_minus
    horizontal = (((match_mask & v_plus) + v_plus) ^ v_plus) | match_mask
    h_plus = v_minus | ~(horizontal | v_plus)
    h_minus = v_plus & horizontal
    shifted = h_plus << 1
    return (h_minus << 1) | ~(vertical | shifted), shifted & vertical, h_plus, h_minus


def min_edit_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    char_masks = {}
    for i, char in enumerate(pattern):
        char_masks[char] = char_masks.get(char, 0) | 1 << i
    last_bit = len(pattern) - 1
    full_mask = 2 ** len(pattern) - 1
    v_plus, v_minus = full_mask, 0
    min_distance = distance = len(pattern)
    for char in text:
        if not min_distance:
            break
        v_plus, v_minus, h_plus, h_minus = _myers_step(
            char_masks.get(char, 0), v_plus & full_mask, v_minus
        )
        distance += (h_plus >> last_bit & 1) - (h_minus >> last_bit & 1)
        min_distance = min(min_distance, distance)
    return min_distance


class _Block:
    """Benchmark items indexed by piece and piece group. Offsets refer to the concatenated items."""

    def __init__(
        self, ids: Sequence[int], texts: Sequence[str], error_percent: int
    ) -> None:
        self._ids = ids
        self._text, code_points, self._offsets = _normalize(
            pa.array(texts, pa.string())
        )
        lengths = np.diff(self._offsets)
        self._budgets = np.maximum(lengths - 2, 0) * error_percent // 100
        n_pieces = np.where(lengths > 2, self._budgets + 1, 0)

        self._item = item = row_indices(n_pieces)
        piece_index = concat_ranges(0, n_pieces)
        starts = self._offsets[item] + piece_index * lengths[item] // n_pieces[item]
        self._ends = (
            self._offsets[item] + (piece_index + 1) * lengths[item] // n_pieces[item]
        )
        self._index_pieces(starts)

        n_groups = -(-n_pieces // _PIECES_PER_GROUP)
        self._group = (
            counts_to_offsets(n_groups)[item]
            + piece_index * n_groups[item] // n_pieces[item]
        )
        self._index_groups(starts, code_points)

    def matches(self, text: Column | str) -> Column:
        return map_texts(text, self._match, MATCHES, _SLICE_BYTES)

    def _index_pieces(self, starts: np.ndarray) -> None:
        """Build the Aho-Corasick automaton with one entry per distinct piece."""
        pieces = [self._text[start:end] for start, end in zip(starts, self._ends)]
        unique_pieces, entry_ids = factorize(pa.array(pieces, pa.string()))
        self._by_entry = np.argsort(entry_ids, kind="stable")
        self._entry_offsets = counts_to_offsets(np.bincount(entry_ids))
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for entry_id, piece in enumerate(unique_pieces.tolist()):
            self._automaton.add_word(piece, entry_id)
        self._automaton.make_automaton()

    def _index_groups(self, starts: np.ndarray, code_points: np.ndarray) -> None:
        """Build character bitmasks for each group, truncated to fit one machine word."""
        first_pieces = run_starts(self._group)
        self._group_budgets = np.diff(first_pieces, append=len(starts)) - 1
        self._group_starts = starts[first_pieces]
        lengths = self._ends[first_pieces + self._group_budgets] - self._group_starts
        self._group_lengths = lengths = np.minimum(lengths, _WORD_BITS)
        char_classes = (
            code_points[concat_ranges(self._group_starts, lengths)] % _CHARACTER_CLASSES
        )
        self._group_bits = np.zeros(len(first_pieces) * _CHARACTER_CLASSES, np.uint64)
        bits = np.uint64(1) << concat_ranges(0, lengths).astype(np.uint64)
        np.bitwise_or.at(
            self._group_bits,
            row_indices(lengths) * _CHARACTER_CLASSES + char_classes,
            bits,
        )

    def _match(self, texts: pa.Array) -> pa.Array:
        text, code_points, text_offsets = _normalize(texts)
        char_classes = (code_points % _CHARACTER_CLASSES).astype(np.uint8)
        min_distances = [{} for _ in range(len(texts))]
        for ends, pieces in self._hits(text):
            # Offset that aligns the concatenated item text with each hit.
            shifts = ends - self._ends[pieces]
            is_candidate = self._groups_match(char_classes, shifts, self._group[pieces])
            rows = np.searchsorted(text_offsets, ends[is_candidate]) - 1
            items = self._item[pieces[is_candidate]]
            for row, item, start, end in self._windows(
                rows, items, shifts[is_candidate]
            ):
                best_distance = min_distances[row].get(item, self._budgets[item] + 1)
                pattern = self._text[self._offsets[item] : self._offsets[item + 1]]
                window = text[
                    max(start, text_offsets[row]) : min(end, text_offsets[row + 1])
                ]
                if (
                    best_distance
                    and (distance := min_edit_distance(pattern, window)) < best_distance
                ):
                    min_distances[row][item] = distance
        matches = [
            [(distance, self._ids[item]) for item, distance in by_item.items()]
            for by_item in min_distances
        ]
        return pa.array(matches, to_arrow_type(MATCHES))

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end offsets and piece indices of all exact piece matches in bounded batches."""
        hits = chain.from_iterable(
            self._automaton.iter(text) if len(self._item) else ()
        )
        while len(batch := np.fromiter(islice(hits, 2 * _HIT_BATCH_SIZE), np.int64)):
            ends = batch[0::2] + 1
            entry_starts = self._entry_offsets[batch[1::2]]
            counts = self._entry_offsets[batch[1::2] + 1] - entry_starts
            for hit_slice in batch_slices(counts, _HIT_BATCH_SIZE):
                pieces = self._by_entry[
                    concat_ranges(entry_starts[hit_slice], counts[hit_slice])
                ]
                yield np.repeat(ends[hit_slice], counts[hit_slice]), pieces

    def _groups_match(
        self, char_classes: np.ndarray, shifts: np.ndarray, groups: np.ndarray
    ) -> np.ndarray:
        """Check each hit's group with vectorized Myers' algorithm, one machine word per hit."""
        max_edits = self._group_budgets[groups]
        lengths = self._group_lengths[groups]
        starts = shifts + self._group_starts[groups] - max_edits
        mask_offsets = groups * _CHARACTER_CLASSES
        last_bit = (lengths - 1).astype(np.uint64)
        v_plus = ~np.zeros_like(last_bit)
        v_minus = np.zeros_like(last_bit)
        min_distance = distance = last_bit + 1
        for column in range((lengths + 2 * max_edits).max()):
            match_mask = self._group_bits[
                mask_offsets + char_classes.take(starts + column, mode="clip")
            ]
            v_plus, v_minus, h_plus, h_minus = _myers_step(match_mask, v_plus, v_minus)
            distance = distance + (h_plus >> last_bit & 1) - (h_minus >> last_bit & 1)
            min_distance = np.minimum(min_distance, distance)
        return min_distance <= max_edits

    def _windows(
        self, rows: np.ndarray, items: np.ndarray, shifts: np.ndarray
    ) -> list[list[int]]:
        """Return candidate match windows around the hits, merging overlaps per text and item."""
        starts = shifts + self._offsets[items] - self._budgets[items]
        ends = shifts + self._offsets[items + 1] + self._budgets[items]
        merged = []
        for window in np.unique(
            np.column_stack([rows, items, starts, ends]), axis=0
        ).tolist():
            if merged and merged[-1][:2] == window[:2] and window[2] <= merged[-1][3]:
                merged[-1][3] = window[3]
            else:
                merged.append(window)
        return merged
