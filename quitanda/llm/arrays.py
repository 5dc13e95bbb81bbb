"""Array helpers for processing Arrow batches on executors."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 1 << 64))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer, to unsigned 64-bit values."""
    values = values ^ (values >> 30)
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> 27
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> 31
    return values


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two hashes into one order-sensitive hash."""
    return mix64(first * GOLDEN_GAMMA + second)


class RollingHash:
    """Karp-Rabin rolling hash over a token sequence, taking constant time per window for any window length."""

    def __init__(self, tokens: np.ndarray):
        self._sums = np.append(
            np.uint64(0),
            np.cumsum(tokens * np.cumprod(np.full(len(tokens), GOLDEN_GAMMA))),
        )
        self._shifts = np.cumprod(np.full(len(tokens), _GOLDEN_GAMMA_INVERSE))

    def windows(self, length: int) -> np.ndarray:
        """Return the hash of every full sliding window of ``length`` tokens."""
        sums = self._sums[length:] - self._sums[:-length]
        return sums * self._shifts[: len(sums)]


def sizes_to_offsets(sizes: np.ndarray | list[int]) -> np.ndarray:
    """Convert consecutive group sizes to start offsets, followed by the end offset of the last group."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def expand_group_indices(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's group index and position within its group, given consecutive group sizes."""
    group_idx = np.repeat(np.arange(len(sizes)), sizes)
    return group_idx, np.arange(len(group_idx)) - sizes_to_offsets(sizes)[group_idx]


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_unique(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. For integers, sorting is much faster than ``np.unique``."""
    values = np.sort(values)
    return values[is_run_start(values)]


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the indices that sort uniformly distributed hashes.

    Sorting values is several times faster than ``np.argsort``, so each hash's index is packed into its low bits.
    A stable sort then reorders, in one pass, the rare hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    order = (
        np.sort(hashes & ~index_mask | np.arange(len(hashes), dtype=np.uint64))
        & index_mask
    ).view(np.int64)
    return order[np.argsort(hashes[order], kind="stable")]


def factorize_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct hashes and the index of each input hash among them."""
    order = argsort_hashes(hashes)
    codes = np.empty(len(hashes), np.int32)
    sorted_hashes = hashes[order]
    is_start = is_run_start(sorted_hashes)
    codes[order] = np.cumsum(is_start, dtype=np.int32) - 1
    return sorted_hashes[is_start], codes


def lists_to_matrix(lists: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert one or more equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def to_int64_list_array(offsets: np.ndarray, values: np.ndarray) -> pa.Array:
    """Build an ``ARRAY<LONG>`` column from list offsets and signed or unsigned 64-bit values."""
    return pa.ListArray.from_arrays(offsets, values.view(np.int64))


def split_batches_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, pa.RecordBatch]]:
    """Split batches wherever the integer ``key`` column changes, yielding ``(key value, slice)`` pairs."""
    for batch in batches:
        values = batch[key].to_numpy()
        for start, end in pairwise([*np.flatnonzero(is_run_start(values)), len(batch)]):
            yield int(values[start]), batch.slice(start, end - start)


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.Table]:
    """Yield one table per group from a partition sorted by an integer key.

    With many small groups this is much cheaper than ``applyInArrow``, which sends each group as a separate batch.
    """
    for _, slices in groupby(split_batches_by_key(batches, key), itemgetter(0)):
        yield pa.Table.from_batches(map(itemgetter(1), slices))
