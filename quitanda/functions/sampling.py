"""Deterministic hash-based sampling."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

_HASH_BUCKETS = 1_000_000


def is_sampled(fraction: float, seed: int, *keys: str) -> Column:
    """Return true for about ``fraction`` of the keys. Hashing keeps the sample stable across reruns and retries."""
    return expr(
        f"pmod(xxhash64({seed}L, {', '.join(keys)}), {_HASH_BUCKETS}) < {round(fraction * _HASH_BUCKETS)}"
    )
