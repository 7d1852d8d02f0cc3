"""Shuffle integer columns between blocks as compressed messages.

Shuffling one row per token would move many times the size of the text. Instead, a block sends one
row to each block it has data for, as in blocked matrix factorization. Responses preserve the order
of their requests, so keys are only sent in one direction.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from feedgauge.llm.arrays import run_starts
from feedgauge.llm.steps import store_with_metrics

MESSAGE_SCHEMA = (
    "kind string, recipient bigint, sender bigint, payload binary, totals array<bigint>"
)
MAX_TOTALS = 4
_OVERFLOW_MARKER = 2**24 - 1
_ARROW_TYPES = (pa.string(), pa.int64(), pa.int64(), pa.binary(), pa.list_(pa.int64()))


class BlockMessage(NamedTuple):
    """Equal-length integer columns for one block, plus `totals` to sum across all messages."""

    kind: str
    recipient: int
    columns: Sequence[np.ndarray]
    totals: Sequence[int] = ()


class Inbox:
    """The messages received by one `block`, grouped by kind and sorted by sender."""

    def __init__(self, rows: pa.Table) -> None:
        self.block: int = rows["recipient"][0].as_py()
        self._parcels: dict[str, list[tuple[int, bytes]]] = defaultdict(list)
        column_values = (
            rows[name].to_pylist() for name in ("kind", "sender", "payload")
        )
        for kind, sender, payload in sorted(zip(*column_values)):
            self._parcels[kind].append((sender, payload))

    def read(self, kind: str, num_columns: int) -> np.ndarray:
        """Decode and concatenate the columns of all messages of the given kind."""
        decoded = [
            _decode_payload(payload, num_columns) for _, payload in self._parcels[kind]
        ]
        return np.hstack([np.empty((num_columns, 0), np.int64), *decoded])

    def answer(
        self, request_kind: str, response_kind: str, columns: Sequence[np.ndarray]
    ) -> Iterator[BlockMessage]:
        """Reply to each request with its slice of `columns`, which must be aligned with `read`."""
        start = 0
        for sender, payload in self._parcels[request_kind]:
            end = start + _payload_row_count(payload)
            yield BlockMessage(
                response_kind, sender, [column[start:end] for column in columns]
            )
            start = end

    def answers(
        self, kind: str, num_columns: int, recipients: np.ndarray
    ) -> np.ndarray:
        """Read the responses from `recipients`, restoring the row order before partitioning."""
        responses = np.empty((num_columns, len(recipients)), np.int64)
        responses[:, argsort_by_recipient(recipients)] = self.read(kind, num_columns)
        return responses


def argsort_by_recipient(recipients: np.ndarray) -> np.ndarray:
    """Return stable sort indices by recipient, downcasting so NumPy can use radix sort."""
    downcast = recipients.astype(np.min_scalar_type(recipients.max(initial=0)))
    return np.argsort(downcast, kind="stable")


def partition_by_recipient(
    kind: str, recipients: np.ndarray, columns: Sequence[np.ndarray]
) -> Iterator[BlockMessage]:
    """Split the columns into one message per recipient, preserving row order."""
    order = argsort_by_recipient(recipients)
    for start, end in pairwise([*run_starts(recipients[order]), len(order)]):
        indices = order[start:end]
        yield BlockMessage(
            kind, int(recipients[indices[0]]), [column[indices] for column in columns]
        )


def to_arrow_table(sender: int, messages: Iterable[BlockMessage]) -> pa.Table:
    """Serialize messages to an Arrow table with `MESSAGE_SCHEMA`."""
    compressor = zstandard.ZstdCompressor(level=1)
    rows = [
        (
            kind,
            recipient,
            sender,
            _encode_payload(columns, compressor),
            [int(total) for total in totals],
        )
        for kind, recipient, columns, totals in messages
    ]
    arrays = [
        pa.array([row[index] for row in rows], arrow_type)
        for index, arrow_type in enumerate(_ARROW_TYPES)
    ]
    return pa.table(arrays, ["kind", "recipient", "sender", "payload", "totals"])


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Return the messages of the given kinds."""
    return messages.filter(F.col("kind").isin(*kinds))


def group_by_recipient(*message_dfs: DataFrame) -> GroupedData:
    """Union the messages from several steps and group them by recipient."""
    return reduce(DataFrame.unionByName, message_dfs).groupBy("recipient")


def run_superstep(
    handler: Callable[[Inbox], Iterable[BlockMessage]], *message_dfs: DataFrame
) -> tuple[DataFrame, list[int]]:
    """Run `handler` on each inbox and return the materialized outgoing messages and totals."""

    def process_inbox(rows: pa.Table) -> pa.Table:
        inbox = Inbox(rows)
        return to_arrow_table(inbox.block, handler(inbox))

    total_aggs = {
        f"total{index}": F.sum(F.get("totals", index)) for index in range(MAX_TOTALS)
    }
    outgoing, totals = store_with_metrics(
        group_by_recipient(*message_dfs).applyInArrow(process_inbox, MESSAGE_SCHEMA),
        **total_aggs,
    )
    return outgoing, [totals[name] or 0 for name in total_aggs]


def _encode_payload(
    columns: Sequence[np.ndarray], compressor: zstandard.ZstdCompressor
) -> bytes:
    """Compress each column's three low byte planes separately; append overflow values in full."""
    values = np.array(columns, "<i8").view("<u8")
    clamped = np.minimum(values, _OVERFLOW_MARKER).astype(np.uint32)
    segments = [
        (column >> shift).astype(np.uint8).tobytes()
        for column in clamped
        for shift in (0, 8, 16)
    ]
    segments.append(values[values >= _OVERFLOW_MARKER].tobytes())
    stream = compressor.compressobj(sum(map(len, segments)))
    chunks = [values.shape[1].to_bytes(8)]
    for segment in segments:
        chunks += [
            stream.compress(segment),
            stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
        ]
    return b"".join([*chunks, stream.flush()])


def _decode_payload(payload: bytes, num_columns: int) -> np.ndarray:
    data = zstandard.decompress(payload[8:])
    num_rows = _payload_row_count(payload)
    byte_planes = np.frombuffer(data, np.uint8, 3 * num_columns * num_rows).reshape(
        num_columns, 3, num_rows
    )
    values = sum(byte_planes[:, byte].astype(np.int64) << 8 * byte for byte in range(3))
    values[values == _OVERFLOW_MARKER] = np.frombuffer(data[byte_planes.size :], "<i8")
    return values


def _payload_row_count(payload: bytes) -> int:
    return int.from_bytes(payload[:8])
