"""Convert conversations to token ids and a loss mask by applying a chat template at token level.

Roles and texts are encoded independently, and the markers between them are inserted as reserved
ids that no text can produce. No token spans a boundary, so the mask can be derived from segment
lengths alone. Control strings within a text are also escaped, which keeps the decoded text
unambiguous.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    floor,
    length,
    lit,
    octet_length,
    sort_array,
    struct,
)
from pyspark.sql.types import ArrayType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.llm.arrays import (
    from_lists,
    list_lengths,
    counts_to_offsets,
    concat_ranges,
    reduce_rows,
    batch_slices,
    to_lists,
    to_structs,
    true_spans,
)
from shelfcast.llm.bpe import IDS, Vocabulary
from shelfcast.llm.text import row_bytes, whole_text
from shelfcast.schemas import BIGINT, BOOLEAN, STRING, build_schema
from shelfcast.tasks import map_rows

_PART_KEY = build_schema(conv_id=BIGINT, section=BIGINT, part=BIGINT)
SEQUENCES = build_schema(_PART_KEY, ids=IDS, loss_mask=ArrayType(BOOLEAN))
TRANSCRIPTS = build_schema(
    _PART_KEY,
    turns=ArrayType(build_schema(role=STRING, text=STRING)),
    loss_text=STRING,
    formatted=STRING,
)
DIGESTS = build_schema(
    conv_id=BIGINT,
    n_turns=BIGINT,
    turns_sha256=STRING,
    loss_chars=BIGINT,
    loss_sha256=STRING,
    formatted_chars=BIGINT,
)

_SLICE_SIZE = 2**21


@dataclass(frozen=True)
class ChatTemplate:
    """Layout of a turn: ``role_mark``, role, ``text_mark``, text, ``end_mark``.

    The loss mask covers the texts of ``learned_roles``, plus their end markers if ``learn_end``.
    """

    role_mark: str = "[INST]"
    text_mark: str = "[/INST]"
    end_mark: str = "</s>"
    learned_roles: tuple[str, ...] = ("assistant",)
    learn_end: bool = False


class ChatFormat:
    """Apply a chat template with a lossless vocabulary, reserving the next three ids as markers."""

    def __init__(
        self, vocabulary: Vocabulary, template: ChatTemplate = ChatTemplate()
    ) -> None:
        self._vocabulary = vocabulary
        self._template = template
        self._marks = (template.role_mark, template.text_mark, template.end_mark)
        controls = (*self._marks, *vocabulary.special_ids)
        heads = {c[:1] for c in controls}
        tails = set("".join(c[1:] for c in controls))
        if not vocabulary.is_lossless:
            raise ValueError(
                "the vocabulary does not decode to the text that it encoded"
            )
        if min(map(len, controls)) < 2 or heads & tails or "\\" in heads | tails:
            raise ValueError(
                f"these control strings can't be escaped reversibly: {controls}"
            )
        # Match just after the first character of a control string, at any level of escaping.
        lookarounds = "|".join(
            rf"(?<={re.escape(c[0])})(?=\\*{re.escape(c[1:])})" for c in controls
        )
        pattern = f"([{re.escape(''.join(sorted(heads)))}])(?:{lookarounds})"
        self._to_escape = re.compile(pattern)
        self._to_unescape = re.compile(rf"{pattern}\\")

    def escape(self, text: str) -> str:
        """Insert an additional backslash after the first character of each control string."""
        return self._to_escape.sub(r"\1\\", text)

    def unescape(self, text: str) -> str:
        return self._to_unescape.sub(r"\1", text)

    def assemble(
        self, turns: DataFrame, section_turns: int = 1024, part_bytes: int = 2**20
    ) -> DataFrame:
        """Build ``SEQUENCES`` rows from ``turns`` (conv_id, turn, role, text) with one shuffle.

        Each conversation produces one row unless it is very long. Turn numbers are bucketed into
        sections of ``section_turns`` that are distributed across tasks, and each section is split
        at turn boundaries into parts of about ``part_bytes``. Concatenating the rows by section
        and part gives the full conversation.

        Null roles and texts are treated as empty. Turns are ordered by ``turn`` (nulls last), then
        by role and text. Duplicate rows are kept. Rows with a null conv_id form one conversation.
        """
        turn = coalesce(col("turn").cast("long"), lit(2**63 - 1))
        sectioned_df = turns.select(
            col("conv_id").cast("long"),
            floor(turn / section_turns).alias("section"),
            turn.alias("turn"),
            whole_text("role").alias("role"),
            whole_text("text").alias("text"),
        )
        size = row_bytes("text") + octet_length("role")
        window = Window.partitionBy("conv_id", "section").orderBy(
            "turn", "role", "text"
        )
        running_size = F.sum(size).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        parts_df = (
            sectioned_df.withColumn("part", floor((running_size - size) / part_bytes))
            .groupBy(*_PART_KEY.names)
            .agg(
                F.sum(size).alias("size"),
                sort_array(collect_list(struct("turn", "role", "text"))).alias("turns"),
            )
        )
        return _map_parts(parts_df, self._splice, SEQUENCES)

    def read_back(self, sequences_df: DataFrame) -> DataFrame:
        """Decode assembled sequences into ``TRANSCRIPTS`` rows using only their ids and masks.

        ``turns`` and ``loss_text`` are unescaped; ``formatted`` is the full text including markers.
        """
        sized_df = sequences_df.select(*SEQUENCES.names, F.size("ids").alias("size"))
        return _map_parts(sized_df, self._take_apart, TRANSCRIPTS)

    def _splice(self, parts: pa.RecordBatch) -> list[pa.Array]:
        turns = parts["turns"].flatten()
        role_ids, role_offsets = self._encode(turns.field("role"))
        text_ids, text_offsets = self._encode(turns.field("text"))
        # Five segments per turn: marker, role, marker, text, marker.
        lengths = np.ones((len(turns), 5), np.int64)
        lengths[:, 1], lengths[:, 3] = np.diff(role_offsets), np.diff(text_offsets)
        starts = counts_to_offsets(lengths.ravel())[:-1].reshape(lengths.shape)

        ids = np.empty(lengths.sum(), np.int32)
        ids[starts[:, ::2]] = self._vocabulary.size + np.arange(len(self._marks))
        ids[concat_ranges(starts[:, 1], lengths[:, 1])] = role_ids
        ids[concat_ranges(starts[:, 3], lengths[:, 3])] = text_ids

        loss_roles = pa.array(self._template.learned_roles, pa.string())
        loss_starts = starts[
            pc.is_in(turns.field("role"), loss_roles).to_numpy(zero_copy_only=False)
        ]
        mask_deltas = np.zeros(len(ids) + 1, np.int8)
        mask_deltas[loss_starts[:, 3]] += 1
        mask_deltas[loss_starts[:, 4] + self._template.learn_end] -= 1
        mask = np.cumsum(mask_deltas[:-1], dtype=np.int8) > 0

        n_ids = reduce_rows(
            lengths.sum(axis=1), counts_to_offsets(list_lengths(parts["turns"]))
        )
        return [
            to_lists(ids, counts_to_offsets(n_ids)),
            to_lists(mask, counts_to_offsets(n_ids)),
        ]

    def _take_apart(self, sequences: pa.RecordBatch) -> list[pa.Array]:
        ids, offsets = from_lists(sequences["ids"])
        is_marker = ids >= self._vocabulary.size
        role_pos, text_pos, end_pos = (
            np.flatnonzero(is_marker).reshape(-1, len(self._marks)).T
        )
        roles = self._decode(ids, role_pos + 1, text_pos)
        texts = self._decode(ids, text_pos + 1, end_pos)
        turns = to_structs(role=self._unescaped(roles), text=self._unescaped(texts))
        role_mark, text_mark, end_mark = self._marks
        formatted = pc.binary_join_element_wise(
            role_mark, roles, text_mark, texts, end_mark, ""
        )

        mask = sequences["loss_mask"].flatten().to_numpy(zero_copy_only=False)
        starts, ends = true_spans(mask & ~is_marker)
        loss_texts = self._unescaped(self._decode(ids, starts, ends))
        turn_offsets = np.searchsorted(role_pos, offsets)
        return [
            to_lists(turns, turn_offsets),
            pc.binary_join(to_lists(loss_texts, np.searchsorted(starts, offsets)), ""),
            pc.binary_join(to_lists(formatted, turn_offsets), ""),
        ]

    def _encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        escaped = pa.array(list(map(self.escape, texts.tolist())), pa.string())
        return from_lists(self._vocabulary.encode(escaped))

    def _decode(
        self, ids: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Array:
        lengths = ends - starts
        return self._vocabulary.decode(
            to_lists(ids[concat_ranges(starts, lengths)], counts_to_offsets(lengths))
        )

    def _unescaped(self, texts: pa.Array) -> pa.Array:
        return pa.array(list(map(self.unescape, texts.tolist())), pa.string())


def transcript_digests(transcripts_df: DataFrame) -> DataFrame:
    """Compute one ``DIGESTS`` row per conversation for validation against the source data.

    ``turns_sha256`` hashes each turn as role, newline, text, newline. Partial SHA-256 hashes can't
    be merged, so a conversation's parts are streamed through one task in order, without buffering.
    """

    def compute_digests(rows: Iterator[dict]) -> Iterator[dict]:
        for conv_id, parts in groupby(rows, itemgetter("conv_id")):
            turns_hash = hashlib.sha256()
            loss_hash = hashlib.sha256()
            totals = {
                "conv_id": conv_id,
                "n_turns": 0,
                "loss_chars": 0,
                "formatted_chars": 0,
            }
            for part in parts:
                turns_hash.update(
                    "".join(
                        f"{t['role']}\n{t['text']}\n" for t in part["turns"]
                    ).encode()
                )
                loss_hash.update(part["loss_text"].encode())
                totals["n_turns"] += len(part["turns"])
                totals["loss_chars"] += len(part["loss_text"])
                totals["formatted_chars"] += part["n_chars"]
            yield totals | {
                "turns_sha256": turns_hash.hexdigest(),
                "loss_sha256": loss_hash.hexdigest(),
            }

    n_chars = length("formatted").alias("n_chars")
    parts_df = transcripts_df.select(
        *_PART_KEY.names, "turns", "loss_text", n_chars
    ).repartition("conv_id")
    return map_rows(
        parts_df.sortWithinPartitions(*_PART_KEY.names), compute_digests, DIGESTS
    )


def _map_parts(
    parts_df: DataFrame,
    transform: Callable[[pa.RecordBatch], list[pa.Array]],
    schema: StructType,
) -> DataFrame:
    """Apply ``transform`` in slices bounded by the ``size`` column, preserving the key columns."""
    arrow_schema = to_arrow_schema(schema)

    def transform_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in batch_slices(batch["size"].to_numpy(), _SLICE_SIZE):
                columns = batch[rows].select(_PART_KEY.names).columns + transform(
                    batch[rows]
                )
                yield pa.record_batch(columns, arrow_schema)

    return parts_df.mapInArrow(transform_batches, schema)
