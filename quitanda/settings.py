"""Tunable parameters of the recommenders and the streaming jobs."""

import json
from dataclasses import dataclass


@dataclass(frozen=True)
class RecommenderSettings:
    """Parameters for the popularity and sentiment recommenders and their evaluation."""

    list_length: int = 10
    # The sentiment model's candidate pool size, as a multiple of list_length.
    pool_factor: int = 3
    popularity_weight: float = 0.6
    sentiment_weight: float = 0.4
    # Minimum number of distinct products a customer needs for one to be held out.
    holdout_min_products: int = 2
    seed: int = 42
    # Stored recommendations get one lookup partition per this many bytes of the customer table.
    part_bytes: int = 32 << 20

    def __post_init__(self):
        if self.list_length < 1 or self.pool_factor < 1:
            raise ValueError("list_length and pool_factor must be at least 1")
        if self.popularity_weight < 0 or self.sentiment_weight < 0:
            raise ValueError("Blend weights must not be negative")
        if self.holdout_min_products < 2:
            raise ValueError(
                "holdout_min_products must be at least 2, or a person would be left without history"
            )


@dataclass(frozen=True)
class FactorSettings:
    """Parameters for ALS matrix factorisation."""

    factors: int = 10
    iterations: int = 10
    regularisation: float = 0.1
    seed: int = 42
    # Customers with fewer distinct products provide too little co-purchase signal.
    min_products: int = 3
    test_share: float = 0.2
    list_length: int = 10
    # Approximate number of ratings a task processes at once. Bounds memory use without affecting the model.
    block_ratings: int = 200_000

    def __post_init__(self):
        if min(self.factors, self.iterations, self.list_length, self.block_ratings) < 1:
            raise ValueError(
                "factors, iterations, list_length and block_ratings must be at least 1"
            )
        if self.regularisation <= 0:
            raise ValueError(
                "regularisation must be positive, or an id with few ratings has no unique solution"
            )
        if not 0 <= self.test_share < 1:
            raise ValueError("test_share must be at least 0 and below 1")

    @property
    def name(self) -> str:
        return f"ALS rank={self.factors} regParam={self.regularisation}"

    @property
    def parameters(self) -> str:
        """The parameters used to build a saved model or export, as JSON."""
        param_names = (
            "factors",
            "iterations",
            "regularisation",
            "seed",
            "min_products",
            "list_length",
        )
        return json.dumps({name: getattr(self, name) for name in param_names})


@dataclass(frozen=True)
class StreamSettings:
    """File ingestion settings for the streaming jobs."""

    # Limits the work lost to an interruption, including during a large backfill.
    files_per_batch: int = 2_000
    # Interval at which the job polls for new files until stopped. If 0, it returns once it has caught up.
    poll_seconds: int = 0
    # Order lookup tables get one partition per this many source bytes. A batch reads only its orders' partitions.
    part_bytes: int = 64 << 20
