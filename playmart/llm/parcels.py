"""Shuffle integer key-value pairs in compressed messages, as one Spark row per pair would exceed the corpus size.

A message is one row holding sorted keys and their values. Keys are delta-encoded, and both keys and values are stored
as byte planes (one compressed array per byte position). This takes about three bytes per pair, versus twenty for a row.
Messages keyed by words are encoded by `ngrams`.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.tasks import map_batches
from playmart.operators.frames import shuffle_partitions

_BYTE_PLANES_TYPE = pa.list_(pa.binary())
_ARROW_SCHEMA = pa.schema(
    {
        "address": pa.int64(),
        "kind": pa.int8(),
        "sender": pa.int64(),
        "keys": _BYTE_PLANES_TYPE,
        "values": _BYTE_PLANES_TYPE,
    }
)
MESSAGE_SCHEMA = from_arrow_schema(_ARROW_SCHEMA)

_DECODE_BATCH_SIZE = 64


def encode_byte_planes(numbers: np.ndarray) -> list[bytes]:
    width = max(1, (int(numbers.max()).bit_length() + 7) // 8)
    byte_matrix = numbers.astype("<i8").view(np.uint8).reshape(-1, 8)
    compressor = zstandard.ZstdCompressor(level=1)
    return [compressor.compress(byte_matrix[:, i].tobytes()) for i in range(width)]


def decode_byte_planes(planes: list[bytes]) -> np.ndarray:
    decompressor = zstandard.ZstdDecompressor()
    columns = [
        np.frombuffer(decompressor.decompress(plane), np.uint8) for plane in planes
    ]
    byte_matrix = np.zeros((len(columns[0]), 8), np.uint8)
    for i, column in enumerate(columns):
        byte_matrix[:, i] = column
    return byte_matrix.view("<i8").ravel()


class Message(NamedTuple):
    """A compressed batch of key-value pairs. Messages are delivered grouped by `address` and sorted by `kind`."""

    address: int
    kind: int
    sender: int
    keys: list[bytes]
    values: list[bytes]

    @classmethod
    def of(
        cls,
        address: int,
        kind: int,
        keys: np.ndarray,
        values: np.ndarray,
        sender: int = 0,
    ) -> Message:
        """Encode one or more key-value pairs of non-negative integers."""
        return cls(
            address,
            kind,
            sender,
            encode_byte_planes(np.diff(keys, prepend=0)),
            encode_byte_planes(values),
        )

    def opened(self) -> tuple[np.ndarray, np.ndarray]:
        return np.cumsum(decode_byte_planes(self.keys)), decode_byte_planes(self.values)


def as_batch(messages: Iterable[Message]) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [message._asdict() for message in messages], _ARROW_SCHEMA
    )


def from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[Message]:
    for batch in batches:
        for start in range(0, len(batch), _DECODE_BATCH_SIZE):
            yield from (
                Message(**row)
                for row in batch.slice(start, _DECODE_BATCH_SIZE).to_pylist()
            )


def shuffle_and_apply(
    messages: DataFrame,
    handler: Callable[[int, Iterator[Message]], Iterator[pa.RecordBatch]],
    schema: StructType = MESSAGE_SCHEMA,
    max_tasks: int | None = None,
) -> DataFrame:
    """Shuffle messages by address and stream each group through `handler`. Consecutive addresses go to different tasks.

    Even an empty partition invokes a Python worker; set `max_tasks` to limit that overhead.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for address, group in groupby(from_batches(batches), attrgetter("address")):
            yield from handler(address, group)

    num_partitions = shuffle_partitions(messages.sparkSession)
    num_partitions = min(num_partitions, max_tasks or num_partitions)
    partitioned = messages.repartitionById(
        num_partitions, pmod("address", lit(num_partitions)).cast("int")
    )
    return map_batches(
        partitioned.sortWithinPartitions("address", "kind"), process_partition, schema
    )


def sum_by_sorted_key(
    keys: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct keys and the sum of values per key. `keys` must be sorted in ascending order."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(values, starts)


def sum_messages_by_key(messages: Iterable[Message]) -> tuple[np.ndarray, np.ndarray]:
    """Sum message values by key. Memory use scales with the number of distinct keys, not the number of messages."""

    def merge_parts(
        parts: list[tuple[np.ndarray, np.ndarray]],
    ) -> tuple[np.ndarray, np.ndarray]:
        keys, values = map(np.concatenate, zip(*parts, strict=True))
        order = np.argsort(keys, kind="stable")
        return sum_by_sorted_key(keys[order], values[order])

    parts, num_buffered = [(np.zeros(0, np.int64), np.zeros(0, np.int64))], 0
    for message in messages:
        parts.append(message.opened())
        num_buffered += len(parts[-1][0])
        if num_buffered > max(len(parts[0][0]), 2**16):
            parts, num_buffered = [merge_parts(parts)], 0
    return merge_parts(parts)
