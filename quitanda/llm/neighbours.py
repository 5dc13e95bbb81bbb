"""Approximate nearest neighbour search by collision counting.

Vectors and queries are each hash-partitioned into bounded-size blocks. Every query block searches the index of every
vector block, and Spark merges the per-block top-k results. All vectors are indexed, nothing is broadcast or fitted,
and a heavily duplicated vector is spread across all blocks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import ceil, count

from quitanda.llm.arrays import lists_to_matrix
from quitanda.llm.collision_index import CollisionIndex
from quitanda.llm.workspace import Workspace, get_shuffle_partitions
from quitanda.operators.ranking import top_n_per_group
from quitanda.operators.relational import lookup

_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_IS_VALID_VECTOR_SQL = (
    "exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('Infinity'))"
)


@dataclass(frozen=True)
class SearchSettings:
    """Parameters for the nearest neighbour search."""

    neighbours: int = 10
    # More projections separate near and far vectors better, leaving fewer candidates to verify.
    projections: int = 96
    # Probability of missing a true neighbour at the top-k boundary. Closer neighbours are missed less often.
    miss_rate: float = 0.03
    # Number of vectors and queries that one task holds in memory.
    block_vectors: int = 8_192
    block_queries: int = 8_192
    seed: int = 42

    def __post_init__(self):
        if (
            min(
                self.neighbours,
                self.projections,
                self.block_vectors,
                self.block_queries,
            )
            < 1
        ):
            raise ValueError(
                "neighbours, projections and the block sizes must be at least 1"
            )
        if not 0 < self.miss_rate <= 0.5:
            raise ValueError("miss_rate must be above 0 and at most 0.5")


DEFAULTS = SearchSettings()


def find_nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, settings: SearchSettings = DEFAULTS
) -> DataFrame:
    """Return each query's neighbours as ``query_id``, ``rank``, ``vec_id`` and ``score`` (exact Euclidean distance).

    Both inputs need ``vec_id`` and ``embedding`` columns. Each query searches the vectors of the same dimension,
    excluding its own id, and returns all of them if there are fewer than requested. Ties are broken by smallest id.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros, or has a null or non-finite
    component. For duplicate ids, the lexicographically smallest vector is used. Other columns are ignored. If either
    input is empty, the result is empty.
    """
    spark = vectors.sparkSession
    vectors = _filter_valid_vectors(vectors)
    queries = _filter_valid_vectors(queries)
    block_counts = vectors.groupBy("length").agg(
        ceil(count("*") / settings.block_vectors).alias("blocks")
    )
    batch_counts = queries.groupBy("length").agg(
        ceil(count("*") / settings.block_queries).alias("batches")
    )
    with Workspace(spark) as workspace:
        layout = workspace.keep(block_counts.join(batch_counts, "length"))

    def replicate_and_group(
        df: DataFrame,
        bucket_col: str,
        bucket_count_col: str,
        replica_col: str,
        replica_count_col: str,
    ):
        replicated = lookup(df, layout, "length").selectExpr(
            *df.columns,
            f"pmod(xxhash64(vec_id), {bucket_count_col}) AS {bucket_col}",
            f"explode(sequence(0L, {replica_count_col} - 1)) AS {replica_col}",
        )
        # Each cogroup is small but compute-heavy, so adaptive query execution must not coalesce the partitions.
        group_keys = ["length", "block", "batch"]
        return replicated.repartition(
            get_shuffle_partitions(spark), *group_keys
        ).groupBy(*group_keys)

    cogrouped = replicate_and_group(
        queries, "batch", "batches", "block", "blocks"
    ).cogroup(replicate_and_group(vectors, "block", "blocks", "batch", "batches"))
    candidates = cogrouped.applyInArrow(
        lambda query_batch, block: _search_block(query_batch, block, settings),
        "query_id LONG, vec_id LONG, score DOUBLE",
    )
    nearest = top_n_per_group(
        candidates, ["query_id"], ["score", "vec_id"], settings.neighbours
    )
    return nearest.select("query_id", "rank", "vec_id", "score")


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.selectExpr(
        "bigint(vec_id) AS vec_id", "embedding AS vector", "size(embedding) AS length"
    )
    return vectors.filter(f"vec_id IS NOT NULL AND {_IS_VALID_VECTOR_SQL}")


def _deduplicate_vectors(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct ids in ascending order and the lexicographically smallest vector for each."""
    ids = table["vec_id"].to_numpy()
    vectors = lists_to_matrix(table["vector"]).astype(np.float64)
    sort_order = np.lexsort([*vectors.T[::-1], ids])
    unique_ids, first_indices = np.unique(ids[sort_order], return_index=True)
    return unique_ids, vectors[sort_order[first_indices]]


def _search_block(
    queries: pa.Table, block: pa.Table, settings: SearchSettings
) -> pa.Table:
    if not queries.num_rows or not block.num_rows:
        return _NEIGHBOUR_SCHEMA.empty_table()
    ids, vectors = _deduplicate_vectors(block)
    index = CollisionIndex(
        vectors, settings.projections, settings.miss_rate, settings.seed
    )
    results = []
    for query_id, query in zip(*_deduplicate_vectors(queries)):
        neighbour_indices, distances, _ = index.search(
            query, settings.neighbours, np.flatnonzero(ids == query_id)
        )
        results.append(
            (
                np.full(len(neighbour_indices), query_id),
                ids[neighbour_indices],
                distances,
            )
        )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)], schema=_NEIGHBOUR_SCHEMA
    )
