"""Apply byte-pair encoding (BPE) merges to words, using a contiguous array of ranks per word.

Each word is a row of tokens, with a parallel row holding the merge rank of each adjacent pair. Each
step finds the leftmost minimum rank, merges that pair, and recomputes the two neighbouring ranks.
Words with the same token count are processed together as one matrix, then batched with the words
that are one token shorter.
"""

from __future__ import annotations

import heapq
from collections.abc import Sequence

import numpy as np
import pandas as pd

from shelfcast.llm.arrays import counts_to_offsets, concat_ranges

# Scanning is quadratic in word length, so longer words use an equivalent heap-based algorithm.
SHORT_WORD = 128


class MergeTable:
    """Ranked merges of two token ids into a third. For duplicate pairs, the last entry is used."""

    def __init__(self, merges: Sequence[tuple[int, int, int]], vocab_size: int) -> None:
        left, right, merged = np.array(merges, np.int64).reshape(-1, 3).T
        # Sentinel id that never merges. It terminates every row so that each token has a successor.
        self._edge = vocab_size
        pairs = pd.Index(self._key(left, right))
        is_last = ~pairs.duplicated(keep="last")
        self._pairs = pairs[is_last]
        self._merged = merged[is_last].astype(np.int32)
        self._no_merge = len(self._pairs)

    def apply(
        self, ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge each word's byte-level token ids until no merge applies."""
        ids, lengths = ids.copy(), np.diff(offsets)
        n_tokens = self._merge_short_words(ids, offsets)
        long_words = np.flatnonzero(lengths > SHORT_WORD)
        ranks = dict(zip(self._pairs, range(self._no_merge))) if len(long_words) else {}
        for word in long_words:
            tokens = self._merge_long_word(
                ids[offsets[word] : offsets[word + 1]].tolist(), ranks
            )
            ids[offsets[word] : offsets[word] + len(tokens)], n_tokens[word] = (
                tokens,
                len(tokens),
            )
        return ids[concat_ranges(offsets[:-1], n_tokens)], counts_to_offsets(n_tokens)

    def _key(self, left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
        return left * (self._edge + 1) + right

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(self._key(left.astype(np.int64), right).ravel())
        return (
            np.where(ranks < 0, self._no_merge, ranks)
            .astype(np.int32)
            .reshape(left.shape)
        )

    def _merge_short_words(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Overwrite the start of each short word with its merged tokens and return their counts."""
        lengths = np.diff(offsets)
        n_tokens = np.zeros_like(lengths)
        max_width = int(lengths[lengths <= SHORT_WORD].max(initial=0))
        words = np.empty(0, np.int64)
        tokens = ranks = np.empty((0, max_width + 1), np.int32)
        for width in range(max_width, 0, -1):
            new_words = np.flatnonzero(lengths == width)
            new_tokens = np.full((len(new_words), width + 1), self._edge, np.int32)
            new_tokens[:, :width] = ids[offsets[new_words, None] + np.arange(width)]
            words = np.concatenate([words, new_words])
            tokens = np.vstack([tokens, new_tokens])
            ranks = np.vstack(
                [ranks, self._ranks(new_tokens, np.roll(new_tokens, -1, axis=1))]
            )

            pos = ranks.argmin(axis=1)
            min_ranks = ranks[np.arange(len(pos)), pos]
            done = min_ranks == self._no_merge
            ids[offsets[words[done], None] + np.arange(width)] = tokens[done, :width]
            n_tokens[words[done]] = width

            keep_mask = (np.arange(width + 1) != pos[:, None] + 1) & ~done[:, None]
            tokens = tokens[keep_mask].reshape(-1, width)
            ranks = ranks[keep_mask].reshape(-1, width)
            words = words[~done]
            pos = pos[~done]
            merged = self._merged[min_ranks[~done]]
            rows = np.arange(len(words))
            tokens[rows, pos] = merged
            ranks[rows, pos] = self._ranks(merged, tokens[rows, pos + 1])
            ranks[rows, pos - 1] = self._ranks(tokens[rows, pos - 1], merged)
        return n_tokens

    def _merge_long_word(self, ids: list[int], ranks: dict[int, int]) -> list[int]:
        tokens = [self._edge, *ids, self._edge]
        prev_pos = list(range(-1, len(tokens) - 1))
        next_pos = list(range(1, len(tokens) + 1))

        def get_rank(pos: int) -> int:
            return ranks.get(
                self._key(tokens[pos], tokens[next_pos[pos]]), self._no_merge
            )

        heap = sorted((get_rank(pos), pos) for pos in range(len(tokens) - 1))
        while heap[0][0] < self._no_merge:
            rank, pos = heapq.heappop(heap)
            if rank == get_rank(pos):
                removed_pos = next_pos[pos]
                tokens[pos], tokens[removed_pos] = int(self._merged[rank]), self._edge
                next_pos[pos], prev_pos[next_pos[removed_pos]] = (
                    next_pos[removed_pos],
                    pos,
                )
                for changed_pos in (prev_pos[pos], pos):
                    heapq.heappush(heap, (get_rank(changed_pos), changed_pos))
        return [token for token in tokens if token != self._edge]
