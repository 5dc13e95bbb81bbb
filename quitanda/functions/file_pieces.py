"""The sequential step of reading a CSV file: compute its checksum and split it into chunks at record boundaries."""

import re
from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby

import pyarrow as pa

CHUNK_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "piece": pa.int32(),
        "content": pa.binary(),
        "sha256": pa.string(),
    }
)

_BYTE_ORDER_MARK = b"\xef\xbb\xbf"
_ENDS_INSIDE_QUOTES = re.compile(
    rb'(?:(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+,)*+"(?:[^"]++|"")*+'
)


def cut_files(
    batches: Iterator[pa.RecordBatch], piece_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split files into standalone CSV chunks of about ``piece_bytes`` bytes.

    Input rows hold ``file_path``, ``size`` and ``line``, in file order. Every chunk starts with the file's header, and
    the last chunk includes the checksum of the whole file.
    """
    rows = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for (path, size), lines in groupby(rows, lambda row: row[:2]):
        for chunk_idx, (content, checksum) in enumerate(
            _pieces((row[2] for row in lines), size, piece_bytes)
        ):
            yield pa.record_batch(
                [[path], [chunk_idx], [content], [checksum]], schema=CHUNK_SCHEMA
            )


def _pieces(
    lines: Iterator[bytes], size: int, piece_bytes: int
) -> Iterator[tuple[bytes, str | None]]:
    """Yield ``(content, checksum)`` for each chunk of one file. The checksum is None until the last chunk.

    Spark's line reader strips the byte order mark and trailing newline, so their presence is inferred from ``size``.
    """
    digests = {b"": sha256(), _BYTE_ORDER_MARK: sha256(_BYTE_ORDER_MARK)}
    header = b""
    prefix = b""
    buffer = bytearray()
    in_quotes = False
    for line in lines:
        if not in_quotes and not header and buffer.strip(b"\r\n"):
            header = bytes(buffer)
        if not in_quotes and header and len(buffer) >= piece_bytes:
            for digest in digests.values():
                digest.update(buffer)
            yield prefix + buffer, None
            prefix = header
            size = size - len(buffer)
            buffer = bytearray()
        buffer += line + b"\n"
        if b'"' in line:
            in_quotes = bool(_ENDS_INSIDE_QUOTES.fullmatch(b'"' * in_quotes + line))
    bom = _BYTE_ORDER_MARK if size > len(buffer) else b""
    del buffer[size - len(bom) :]
    digests[bom].update(buffer)
    yield (prefix or bom) + buffer, digests[bom].hexdigest()
