"""Tokenise and hash batches of texts without creating a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quitanda.llm.arrays import (
    sizes_to_offsets,
    is_run_start,
    mix64,
    expand_group_indices,
)

# Sentinel that precedes the first word of each text.
START_TOKEN = np.uint64(1)


def _build_byte_classes(separators: str, marks: str = "") -> bytes:
    return bytes(
        0 if chr(byte) in separators else 2 if chr(byte) in marks else 1
        for byte in range(256)
    )


# Tokenisation modes. Each maps every byte to a class; a word is a run of bytes of the same non-zero class.
SPLIT_ON_WHITESPACE = _build_byte_classes(string.whitespace)
DROP_PUNCTUATION = _build_byte_classes(string.whitespace + string.punctuation)
ISOLATE_PUNCTUATION = _build_byte_classes(string.whitespace, marks=string.punctuation)

_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class HashedWords(NamedTuple):
    """64-bit word hashes for a batch of texts. Text ``i`` corresponds to ``hashes[bounds[i] : bounds[i + 1]]``."""

    hashes: np.ndarray
    bounds: np.ndarray

    def texts(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    def previous(self) -> np.ndarray:
        """Return the hash of each word's predecessor, or ``START_TOKEN`` for the first word of a text."""
        previous_hashes = np.roll(self.hashes, 1)
        previous_hashes[self.bounds[self.bounds < len(previous_hashes)]] = START_TOKEN
        return previous_hashes

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values by text."""
        return np.bincount(self.texts(), values, len(self.bounds) - 1).astype(
            np.float64
        )


def hash_words(texts: pa.Array, byte_classes: bytes) -> HashedWords:
    """Split each text into words of any length and hash them. Null texts produce no words."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offset_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    data = data_buffer[offsets[0] : offsets[-1]].to_pybytes()
    offsets = offsets - offsets[0]

    classes = np.frombuffer(data.translate(byte_classes) + b"\0", np.uint8)
    is_boundary = is_run_start(classes)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    word_run_idx = np.flatnonzero(classes[boundaries] != 0)
    starts = boundaries[word_run_idx]
    return HashedWords(
        _hash_slices(data, starts, boundaries[word_run_idx + 1] - starts),
        np.searchsorted(starts, offsets),
    )


def _hash_slices(data: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash slices of ``data`` in 8-byte chunks. Most words fit in the first chunk."""
    uint64_windows = np.ndarray(len(data) + 1, "<u8", data + bytes(8), strides=(1,))
    hashes = mix64(
        uint64_windows[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    long_word_idx = np.flatnonzero(lengths > 8)
    word_idx, chunk_idx = expand_group_indices((lengths[long_word_idx] - 1) // 8)
    word_idx = long_word_idx[word_idx]
    chunk_offsets = 8 * (chunk_idx + 1)
    chunks = (
        uint64_windows[starts[word_idx] + chunk_offsets]
        & _LOW_BYTE_MASKS[np.minimum(lengths[word_idx] - chunk_offsets, 8)]
    )
    np.add.at(hashes, word_idx, mix64(chunks ^ mix64(chunk_offsets.view(np.uint64))))
    return hashes


def split_text_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 1 << 20
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``target_bytes`` in the ``text`` column, to bound task memory.

    Texts are never split, so a slice can exceed the target by up to one text.
    """
    for batch in batches:
        offsets = sizes_to_offsets(
            pc.fill_null(pc.binary_length(batch["text"]), 0).to_numpy()
        )[:-1]
        for start, end in pairwise(
            [*np.flatnonzero(is_run_start(offsets // target_bytes)), len(batch)]
        ):
            yield batch.slice(start, end - start)
