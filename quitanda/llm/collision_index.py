"""Query-aware collision counting over one block of vectors (Huang et al., "Query-Aware Locality-Sensitive Hashing
for Approximate Nearest Neighbor Search", 2015).

Each hash function is a single random projection, stored as a sorted array. A vector collides with a query if its
projection falls in a window centred on the query's projection. Widening the windows replaces rehashing at a larger
radius (virtual rehashing), and only newly covered entries are counted. Candidates that reach the collision threshold
are verified by computing their exact distance.
"""

from math import ceil, sqrt
from statistics import NormalDist

import numpy as np

# Half-width of the query window, as a multiple of the search radius.
RADIUS_FACTOR = 1.5
# Lower and upper bounds on the radius growth factor per iteration.
SLOWEST_GROWTH, FASTEST_GROWTH = 1.1, 8.0


def collision_threshold(num_projections: int, miss_rate: float) -> int:
    """Return the highest collision threshold that misses a vector at the radius with probability about ``miss_rate``."""
    collision_prob = 2 * NormalDist().cdf(RADIUS_FACTOR) - 1
    stddev = sqrt(num_projections * collision_prob * (1 - collision_prob))
    return max(
        1,
        ceil(
            num_projections * collision_prob
            + NormalDist().inv_cdf(miss_rate) * stddev
            - 0.5
        ),
    )


class CollisionIndex:
    """An approximate nearest neighbour index over the sorted random projections of a block of vectors."""

    def __init__(
        self, vectors: np.ndarray, num_projections: int, miss_rate: float, seed: int
    ):
        self._vectors = vectors
        self._directions = np.random.default_rng(seed).standard_normal(
            (num_projections, vectors.shape[1])
        )
        self._threshold = collision_threshold(num_projections, miss_rate)
        projected = self._directions @ vectors.T
        order = np.argsort(projected, axis=1)
        self._members = order.ravel()
        # Complex numbers sort by real part first, so one searchsorted call finds a position in every projection array.
        self._arrays = np.arange(num_projections)
        self._places = (
            self._arrays[:, None] + 1j * np.take_along_axis(projected, order, axis=1)
        ).ravel()
        self._first_radius = max(
            np.median(np.abs(np.diff(projected))) / 64 if len(vectors) > 1 else 0,
            1e-300,
        )
        self._rounding = 1e-12 * np.median(np.abs(projected))

    def search(
        self, query: np.ndarray, k: int, excluded_rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the row indices and distances of the ``k`` nearest vectors found, and the number of vectors verified.

        ``excluded_rows`` are skipped, and ties are broken by lowest row index. The search stops once ``k`` verified
        vectors lie within the radius, so each true neighbour is missed with probability at most ``miss_rate``.
        """
        centres = self._directions @ query
        low = high = np.searchsorted(self._places, self._arrays + 1j * centres)
        collisions = np.zeros(len(self._vectors), np.int64)
        collisions[excluded_rows] = -len(centres)
        k = min(k, len(collisions) - len(excluded_rows))
        distances = np.full(len(collisions), np.inf)
        verified = np.zeros(len(collisions), bool)
        radius = max(self._first_radius, self._rounding)
        while k:
            new_low = np.searchsorted(
                self._places, self._arrays + 1j * (centres - RADIUS_FACTOR * radius)
            )
            new_high = np.searchsorted(
                self._places,
                self._arrays + 1j * (centres + RADIUS_FACTOR * radius),
                "right",
            )
            new_ranges = zip(
                [*new_low.tolist(), *high.tolist()], [*low.tolist(), *new_high.tolist()]
            )
            entries = np.concatenate(
                [self._members[start:end] for start, end in new_ranges]
            )
            collisions += np.bincount(entries, minlength=len(collisions))
            low, high = new_low, new_high

            candidates = np.flatnonzero((collisions >= self._threshold) & ~verified)
            distances[candidates], verified[candidates] = (
                np.sqrt(np.square(self._vectors[candidates] - query).sum(axis=1)),
                True,
            )
            kth_distance = np.partition(distances, k - 1)[k - 1]
            if kth_distance <= radius or verified.sum() + len(excluded_rows) == len(
                verified
            ):
                break
            radius = min(
                kth_distance, radius * self._growth(np.partition(collisions, -k)[-k])
            )
        verified_rows = np.flatnonzero(verified)
        nearest = verified_rows[np.argsort(distances[verified_rows], kind="stable")[:k]]
        return nearest, distances[nearest], len(verified_rows)

    def _growth(self, collisions: int) -> float:
        """Estimate a vector's distance in radii from its collision count, clamped to the growth factor bounds."""
        collision_rate = (collisions + 0.5) / (len(self._arrays) + 1)
        return min(
            max(
                RADIUS_FACTOR / NormalDist().inv_cdf((1 + collision_rate) / 2),
                SLOWEST_GROWTH,
            ),
            FASTEST_GROWTH,
        )
