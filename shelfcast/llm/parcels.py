"""Shuffle integer records as packed binary messages, for tables with one row per token.

As a Spark row, a record of three small integers costs about 36 bytes and a microsecond at every
step. In a message, which batches all records from one sender to one shard, it takes about five
bytes. Spark shuffles and stores the messages; NumPy processes one shard at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import BinaryType, StructType
from pyspark.sql.pandas.types import to_arrow_schema

from shelfcast.llm.arrays import factorize, mix64, counts_to_offsets, run_starts
from shelfcast.llm.text import to_binary, utf8_bytes
from shelfcast.schemas import BIGINT, STRING, build_schema

# ``n`` is the message's record count. In a row without records, it is a partial total instead.
MESSAGES = build_schema(
    topic=STRING, shard=BIGINT, sender=BIGINT, n=BIGINT, records=BinaryType()
)
_ARROW_MESSAGES = to_arrow_schema(MESSAGES)


def pack(records: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Encode runs of records as LEB128 varints: seven data bits and a continuation bit per byte."""
    remaining = records.astype(np.uint64, copy=False).ravel()
    sizes = np.ones(len(remaining), np.uint8)
    for bits in range(7, int(remaining.max(initial=0)).bit_length(), 7):
        sizes += remaining >= np.uint64(2**bits)
    starts = counts_to_offsets(sizes)
    data = np.empty(starts[-1], np.uint8)
    positions = starts[:-1]
    while len(positions):
        data[positions] = remaining.astype(np.uint8) | 128
        continued = np.flatnonzero(remaining > 127)
        positions = positions[continued] + 1
        remaining = remaining[continued] >> np.uint64(7)
    data[starts[1:] - 1] &= 127
    return to_binary(data, starts[offsets * records.shape[1]])


def unpack(packed: pa.Array, width: int) -> np.ndarray:
    """Decode the records of all runs into a matrix with ``width`` columns."""
    data, _ = utf8_bytes(packed)
    positions = np.flatnonzero(data < 128)
    values = data[positions].astype(np.int64)
    pending = np.flatnonzero(data[positions - 1] > 127)
    positions = positions[pending] - 1
    while len(pending):
        values[pending] = values[pending] << 7 | data[positions] & 127
        continued = np.flatnonzero(data[positions - 1] > 127)
        pending = pending[continued]
        positions = positions[continued] - 1
    return values.reshape(-1, width)


def key_hashes(keys: np.ndarray) -> np.ndarray:
    """Return a 64-bit hash per key row, which is used in place of the row in all comparisons."""
    hashes = mix64(keys[:, 0] + 1)
    for column in keys.T[1:]:
        hashes = mix64(hashes + column.astype(np.uint64))
    return hashes


class ShardedKeys:
    """Distinct key rows, sorted by shard. ``places`` maps each input key to its index in ``rows``."""

    def __init__(self, keys: np.ndarray, n_shards: int) -> None:
        hashes, codes = factorize(key_hashes(keys))
        shards = (hashes.to_numpy() % np.uint64(n_shards)).astype(
            np.min_scalar_type(n_shards)
        )
        order = np.argsort(shards, kind="stable")
        inverse_order = np.empty(len(order), np.int32)
        source_rows = np.empty(len(order), np.int32)
        inverse_order[order], source_rows[codes] = np.arange(len(order)), np.arange(
            len(keys)
        )
        self.rows = keys.take(source_rows[order], axis=0)
        self.places = inverse_order[codes]
        self._shards = shards[order]

    def sums(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum ``values`` per distinct key, or count occurrences if no values are given."""
        return np.bincount(self.places, values, len(self.rows)).astype(np.int64)

    def send(self, topic: str, sender: int, *values: np.ndarray) -> pa.RecordBatch:
        """Build messages that route each distinct key and its values to the key's shard."""
        offsets = np.append(run_starts(self._shards), len(self.rows))
        records = np.column_stack([self.rows, *values])
        return _build_message_batch(
            topic, self._shards[offsets[:-1]], sender, records, offsets
        )


@dataclass(frozen=True)
class Inbox:
    """The messages received by one shard, sorted by sender."""

    shard: int
    parcels: pa.Table

    def read(self, topic: str, width: int) -> np.ndarray:
        """Decode a topic's records. Replies to ``ShardedKeys.send`` align with the keys' ``rows``."""
        return unpack(self._about(topic)["records"].combine_chunks(), width)

    def keep(self, topic: str, *columns: np.ndarray) -> pa.RecordBatch:
        return keep(topic, self.shard, *columns)

    def reply(
        self, request_topic: str, topic: str, *columns: np.ndarray
    ) -> pa.RecordBatch:
        """Build replies to the senders, with one record per record received on ``request_topic``."""
        requests = self._about(request_topic)
        senders = requests["sender"].to_numpy()
        offsets = counts_to_offsets(requests["n"].to_numpy())
        return _build_message_batch(
            topic, senders, self.shard, np.column_stack(columns), offsets
        )

    def _about(self, topic: str) -> pa.Table:
        return self.parcels.filter(pc.field("topic") == topic)


def keep(topic: str, shard: int, *columns: np.ndarray) -> pa.RecordBatch:
    """Build a single message from a shard to itself."""
    records = np.column_stack(columns)
    return _build_message_batch(
        topic, np.array([shard]), shard, records, np.array([0, len(records)])
    )


def emit_totals(*totals: int) -> pa.RecordBatch:
    """Emit a shard's partial totals, to be summed by ``collect_totals``."""
    rows = [
        {"topic": "totals", "sender": index, "n": int(n)}
        for index, n in enumerate(totals)
    ]
    return pa.RecordBatch.from_pylist(rows, _ARROW_MESSAGES)


def collect_totals(messages: DataFrame, n_totals: int) -> list[int]:
    sums = dict(
        filter_by_topic(messages, "totals").groupBy("sender").sum("n").collect()
    )
    return [sums.get(index, 0) for index in range(n_totals)]


def filter_by_topic(messages: DataFrame, *topics: str) -> DataFrame:
    return messages.where(col("topic").isin(*topics))


def deliver(
    handler: Callable[[Inbox], Iterable[pa.RecordBatch]],
    *message_dfs: DataFrame,
    schema: StructType = MESSAGES,
) -> DataFrame:
    """Shuffle messages to their shards, apply ``handler`` to each inbox, and return its output."""
    arrow_schema = to_arrow_schema(schema)
    messages = message_dfs[0]
    for df in message_dfs[1:]:
        messages = messages.unionByName(df)

    def process_shard(table: pa.Table) -> pa.Table:
        inbox = Inbox(table["shard"][0].as_py(), table.sort_by("sender"))
        return pa.Table.from_batches(handler(inbox), arrow_schema)

    return messages.groupBy("shard").applyInArrow(process_shard, schema)


def lookup_values(keys: np.ndarray, records: np.ndarray) -> np.ndarray:
    """Match keys to the records' leading columns and return the rest, or zeros if unmatched."""
    width = keys.shape[1]
    indices = pc.index_in(key_hashes(keys), pa.array(key_hashes(records[:, :width])))
    values = np.vstack(
        [records[:, width:], np.zeros(records.shape[1] - width, np.int64)]
    )
    return values.take(indices.fill_null(len(records)).to_numpy(), axis=0)


def _build_message_batch(
    topic: str,
    shards: np.ndarray,
    sender: int,
    records: np.ndarray,
    offsets: np.ndarray,
) -> pa.RecordBatch:
    topics = pa.repeat(topic, len(shards))
    senders = np.full(len(shards), sender, np.int64)
    columns = [
        topics,
        shards.astype(np.int64),
        senders,
        np.diff(offsets),
        pack(records, offsets),
    ]
    return pa.record_batch(columns, _ARROW_MESSAGES)
