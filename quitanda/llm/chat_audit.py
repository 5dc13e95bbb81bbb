"""Parse and checksum formatted conversations to verify that formatting neither dropped nor introduced content."""

from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_join, col, expr, length, size
from pyspark.sql.pandas.types import from_arrow_schema

from quitanda.llm.chat_template import extract_trained_texts, parse_turns
from quitanda.llm.words import split_text_batches
from quitanda.operators.relational import with_column_computed_once

_DIGEST_SCHEMA = pa.schema(
    {
        "conv_id": pa.int64(),
        "n_turns": pa.int64(),
        "turns_sha256": pa.string(),
        "loss_chars": pa.int64(),
        "loss_sha256": pa.string(),
        "formatted_chars": pa.int64(),
    }
)


def digest_conversations(formatted: DataFrame) -> DataFrame:
    """Return one digest row per ``conv_id`` in the output of ``format_chats``, using only its text and loss spans.

    ``n_turns`` is the turn count, and ``turns_sha256`` hashes each turn's role and text, both followed by a newline.
    ``loss_chars`` and ``loss_sha256`` are the length and hash of the unescaped text under the loss mask, and
    ``formatted_chars`` is the total formatted length. The parts of a conversation are streamed in ``part`` order.
    """
    parsed = with_column_computed_once(
        formatted.where("formatted IS NOT NULL"), "turns", parse_turns(col("formatted"))
    )
    parts = parsed.select(
        col("conv_id").cast("long"),
        "part",
        size("turns").alias("n_turns"),
        expr(
            r"array_join(transform(turns, turn -> concat(turn.role, '\n', turn.text, '\n')), '') AS text"
        ),
        array_join(
            extract_trained_texts(col("formatted"), col("loss_spans")), ""
        ).alias("trained"),
        length("formatted").alias("chars"),
    )
    sorted_parts = parts.repartition("conv_id").sortWithinPartitions("conv_id", "part")
    return sorted_parts.mapInArrow(_digest_partition, from_arrow_schema(_DIGEST_SCHEMA))


def _digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parts = (
        part for batch in split_text_batches(batches) for part in batch.to_pylist()
    )
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    for rows in batched(digests, 10_000):
        yield pa.record_batch(list(zip(*rows)), schema=_DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterable[dict]) -> tuple:
    turns_hash, loss_hash = sha256(), sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        turns_hash.update(part["text"].encode())
        loss_hash.update(part["trained"].encode())
        n_turns += part["n_turns"]
        loss_chars += len(part["trained"])
        formatted_chars += part["chars"]
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
