"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993), for one pair of token sequences."""

from bisect import bisect_left
from collections import defaultdict, deque

import numpy as np

from quitanda.llm.arrays import RollingHash, sizes_to_offsets


class _TokenSequence:
    def __init__(self, tokens: np.ndarray):
        self.hashes = RollingHash(tokens)
        self.marked = np.zeros(len(tokens), bool)

    def free_windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offsets and hashes of the windows that contain no marked tokens."""
        marked_before = sizes_to_offsets(self.marked)
        starts = np.flatnonzero(marked_before[length:] == marked_before[:-length])
        return starts, self.hashes.windows(length)[starts]


def find_greedy_tiles(
    pattern: np.ndarray, text: np.ndarray, min_match: int
) -> list[tuple[int, int, int]]:
    """Return the tiles of two token hash sequences as ``(pattern_start, text_start, length)`` tuples.

    The longest matches between unmarked tokens are marked first, from left to right, until no match of at least
    ``min_match`` tokens remains. Tiles never overlap and may appear in a different order in each sequence.
    """
    pattern_seq = _TokenSequence(pattern)
    text_seq = _TokenSequence(text)

    def has_no_match(length: int) -> bool:
        return set(pattern_seq.free_windows(length)[1].tolist()).isdisjoint(
            text_seq.free_windows(length)[1].tolist()
        )

    tiles = []
    lengths = range(min_match, min(len(pattern), len(text)) + 1)
    while lengths := lengths[: bisect_left(lengths, True, key=has_no_match)]:
        length, lengths = lengths[-1], lengths[:-1]
        starts_by_hash = defaultdict(deque)
        for text_start, window_hash in zip(*text_seq.free_windows(length)):
            starts_by_hash[window_hash].append(text_start)
        for pattern_start, window_hash in zip(*pattern_seq.free_windows(length)):
            pattern_slice = slice(pattern_start, pattern_start + length)
            while (
                starts_by_hash[window_hash]
                and not pattern_seq.marked[pattern_slice].any()
            ):
                text_slice = slice(
                    text_start := starts_by_hash[window_hash].popleft(),
                    text_start + length,
                )
                if not text_seq.marked[text_slice].any() and np.array_equal(
                    pattern[pattern_slice], text[text_slice]
                ):
                    pattern_seq.marked[pattern_slice] = text_seq.marked[text_slice] = (
                        True
                    )
                    tiles.append((int(pattern_start), int(text_start), length))
    return tiles
