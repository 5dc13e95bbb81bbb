"""Shuffle small records as batched messages, with one row per sender and receiver instead of one row per record.

A language model shuffles one record per distinct bigram, which as individual rows would be several times the size of
the corpus. Records are keyed by a uniform 64-bit hash, and each shard owns an equal key range. Senders pre-aggregate
their records by key, so a hot key produces only one record per sender.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.pandas.types import from_arrow_schema

from quitanda.llm.arrays import is_run_start, split_batches_by_key
from quitanda.llm.workspace import get_shuffle_partitions

MESSAGE_SCHEMA = pa.schema(
    {
        "kind": pa.string(),
        "receiver": pa.int64(),
        "sender": pa.int64(),
        "is_packed": pa.bool_(),
        "data": pa.binary(),
        "totals": pa.list_(pa.float64()),
    }
)
# Sender id for messages that a shard sends to itself. These are delivered before all other messages.
SELF = -1
# With very many shards, messages hold fewer records than this and are not worth compressing. They are instead sliced
# from the array in a single operation, which keeps the cost linear in the number of records.
MIN_PACKED_RECORDS = 128

Batches = Iterator[pa.RecordBatch]


def pack(records: np.ndarray) -> bytes:
    """Compress an array, first grouping bytes by position because small numbers are mostly zero bytes."""
    byte_planes = (
        np.ascontiguousarray(records)
        .view(np.uint8)
        .reshape(len(records), records.itemsize)
        .T.flatten()
    )
    return len(byte_planes).to_bytes(8) + pa.compress(byte_planes, "zstd", asbytes=True)


def unpack(payload: pa.BinaryScalar, dtype: np.dtype) -> np.ndarray:
    """Decompress an array serialised by ``pack``."""
    packed = payload.as_buffer()
    byte_planes = np.frombuffer(
        pa.decompress(packed[8:], int.from_bytes(packed[:8].to_pybytes()), "zstd"),
        np.uint8,
    )
    return byte_planes.reshape(dtype.itemsize, -1).T.flatten().view(dtype)


def _build_messages(
    kind: str,
    receivers: Sequence[int],
    sender: int,
    is_packed: bool,
    payloads: Sequence,
    totals: list | None = None,
) -> pa.RecordBatch:
    common_fields = {
        "kind": kind,
        "sender": sender,
        "is_packed": is_packed,
        "totals": totals,
    }
    columns = {
        name: pa.repeat(
            pa.scalar(value, MESSAGE_SCHEMA.field(name).type), len(payloads)
        )
        for name, value in common_fields.items()
    }
    return pa.record_batch(
        {"receiver": receivers, "data": payloads, **columns}, schema=MESSAGE_SCHEMA
    )


def kept(
    kind: str,
    shard: int,
    records: np.ndarray,
    totals: list | None = None,
    sender: int = SELF,
) -> pa.RecordBatch:
    """Build a message from a shard to itself, with optional ``totals`` for ``sum_totals`` to aggregate."""
    return _build_messages(kind, [shard], sender, True, [pack(records)], totals)


def route_by_receiver(
    kind: str, sender: int, receivers: np.ndarray, records: np.ndarray
) -> pa.RecordBatch:
    """Build one message for each run of consecutive records with the same receiver."""
    run_starts = np.flatnonzero(is_run_start(receivers))
    is_packed = len(records) > MIN_PACKED_RECORDS * len(run_starts)
    if is_packed:
        payloads = [pack(run) for run in np.split(records, run_starts[1:])]
    else:
        offsets = (np.append(run_starts, len(records)) * records.itemsize).astype(
            np.int32
        )
        payloads = pa.Array.from_buffers(
            pa.binary(),
            len(run_starts),
            [None, *map(pa.py_buffer, (offsets, records.tobytes()))],
        )
    return _build_messages(
        kind, receivers[run_starts].astype(np.int64), sender, is_packed, payloads
    )


def route_by_key(
    kind: str, sender: int, keys: np.ndarray, records: np.ndarray, num_shards: int
) -> pa.RecordBatch:
    """Route records to the shards that own their sorted ``keys``. Responses concatenated by sender keep this order."""
    return route_by_receiver(
        kind, sender, (keys >> 32) * np.uint64(num_shards) >> 32, records
    )


def _read_payloads(
    messages: pa.RecordBatch, dtype: np.dtype
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the raw record bytes and each record's sender. The messages must be all packed or all unpacked."""
    payloads = messages["data"]
    senders = messages["sender"].to_numpy()
    if messages["is_packed"][0].as_py():
        for payload, sender in zip(payloads, senders):
            records = unpack(payload, dtype)
            yield records.view(np.uint8), np.broadcast_to(sender, len(records))
    else:
        offsets = np.frombuffer(
            payloads.buffers()[1], np.int32, len(payloads) + 1, 4 * payloads.offset
        )
        record_bytes = np.frombuffer(payloads.buffers()[2], np.uint8)[
            offsets[0] : offsets[-1]
        ]
        yield record_bytes, np.repeat(senders, np.diff(offsets) // dtype.itemsize)


class Inbox:
    """Messages received by one shard, grouped by kind and ordered by sender."""

    def __init__(self, messages: Iterable[pa.RecordBatch]):
        self._by_kind = defaultdict(list)
        for batch in messages:
            kinds, is_packed = (
                batch[name].to_numpy(zero_copy_only=False)
                for name in ("kind", "is_packed")
            )
            for start, end in pairwise(
                [
                    *np.flatnonzero(is_run_start(kinds) | is_run_start(is_packed)),
                    len(batch),
                ]
            ):
                self._by_kind[kinds[start]].append(batch[start:end])

    def with_senders(self, kind: str, dtype: np.dtype) -> tuple[np.ndarray, np.ndarray]:
        """Consume all messages of the given kind and return their records and each record's sender."""
        parts = [
            part
            for messages in self._by_kind.pop(kind, [])
            for part in _read_payloads(messages, dtype)
        ]
        record_bytes, senders = zip(
            (np.empty(0, np.uint8), np.empty(0, np.int64)), *parts
        )
        return np.concatenate(record_bytes).view(dtype), np.concatenate(senders)

    def records(self, kind: str, dtype: np.dtype) -> np.ndarray:
        """Consume all messages of the given kind and return their records."""
        return self.with_senders(kind, dtype)[0]


def shuffle_and_apply(
    messages: DataFrame,
    handler: Callable[[int, Batches], Batches],
    output_schema: pa.Schema = MESSAGE_SCHEMA,
) -> DataFrame:
    """Shuffle messages and call ``handler`` with each receiver and its message stream, ordered by kind and sender."""

    def process_partition(batches: Batches) -> Batches:
        for receiver, receiver_batches in groupby(
            split_batches_by_key(batches, "receiver"), itemgetter(0)
        ):
            yield from handler(receiver, map(itemgetter(1), receiver_batches))

    # Receivers are few and large, so assign them round-robin. Hash partitioning would cause heavy skew.
    num_partitions = get_shuffle_partitions(messages.sparkSession)
    partition_id = expr(
        f"int(pmod(receiver % {2**32} + hash(receiver div {2**32}), {num_partitions}))"
    )
    partitioned = messages.select(MESSAGE_SCHEMA.names).repartitionById(
        num_partitions, partition_id
    )
    sorted_messages = partitioned.sortWithinPartitions(
        "receiver", col("sender") != SELF, "kind", "sender"
    )
    return sorted_messages.mapInArrow(
        process_partition, from_arrow_schema(output_schema)
    )


def filter_by_kind(messages: DataFrame, *kinds: str) -> DataFrame:
    """Return the messages of the given kinds."""
    return messages.where(col("kind").isin(*kinds))


def sum_totals(messages: DataFrame, num_totals: int) -> list[float]:
    """Sum each of the first ``num_totals`` elements of ``totals`` across all messages that have them."""
    return list(
        messages.selectExpr(
            *(f"coalesce(sum(totals[{i}]), 0D)" for i in range(num_totals))
        ).first()
    )
