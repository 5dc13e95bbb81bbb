import math

import numpy as np
import pyarrow as pa
import pytest

from quitanda.llm import jobs
from quitanda.llm.collision_index import CollisionIndex
from quitanda.llm.neighbours import DEFAULTS, SearchSettings, find_nearest_neighbours
from tests.llm.corpus import make_df, read_table_rows, with_conflicting_columns
from tests.support.tables import rows


def make_embeddings_df(spark, vectors):
    return make_df(spark, vectors, vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def compute_recall(
    results: list[tuple], vectors: dict[int, list[float]], query_ids: list[int]
) -> float:
    """Return recall@10, asserting that scores are exact distances and ranked in ascending order."""
    hits = 0
    for query_id in query_ids:
        distances = {
            vec_id: math.dist(vectors[query_id], vector)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        }
        _, ranks, neighbour_ids, scores = zip(
            *(row for row in results if row[0] == query_id)
        )
        assert ranks == tuple(range(1, 11)) and list(scores) == sorted(scores)
        assert scores == pytest.approx(
            [distances[vec_id] for vec_id in neighbour_ids], rel=1e-12
        )
        hits += len(set(neighbour_ids) & set(sorted(distances, key=distances.get)[:10]))
    return hits / (10 * len(query_ids))


def test_job_meets_recall_target(spark, large_dir):
    vectors = dict(read_table_rows(large_dir, "embeddings", "vec_id", "embedding"))
    query_ids = [i for i in vectors if i % 100 == 0]
    results = rows(jobs.embedding_neighbours(spark, large_dir))
    assert (
        len(results) == 10 * len(query_ids)
        and compute_recall(results, vectors, query_ids) >= 0.95
    )


def test_recall_on_multiscale_clusters_across_blocks(spark):
    rng = np.random.default_rng(1)
    clusters = [
        100 * rng.normal(size=16) + scale * rng.normal(size=(400, 16))
        for scale in (0.01, 1, 50)
    ]
    vectors = dict(enumerate(np.vstack(clusters).astype(np.float32).tolist()))
    embeddings_df = make_embeddings_df(spark, vectors.items())
    settings = SearchSettings(block_vectors=250, block_queries=10)
    results = rows(
        find_nearest_neighbours(
            embeddings_df, embeddings_df.filter("vec_id % 50 = 0"), settings
        )
    )
    assert compute_recall(results, vectors, list(range(0, 1_200, 50))) >= 0.95


def test_search_verifies_only_a_small_fraction_of_block():
    vectors = np.random.default_rng(2).normal(size=(5_000, 16))
    index = CollisionIndex(
        vectors, DEFAULTS.projections, DEFAULTS.miss_rate, DEFAULTS.seed
    )
    assert (
        np.mean(
            [index.search(vectors[row], 10, np.array([row]))[2] for row in range(30)]
        )
        < 250
    )


def test_breaks_ties_between_duplicate_vectors_by_smallest_id(spark):
    embeddings_df = make_embeddings_df(
        spark, [(i, [1.0, 2.0] if i % 3 else [float(i), 9.0]) for i in range(300)]
    )
    result_df = find_nearest_neighbours(
        embeddings_df,
        embeddings_df.filter("vec_id = 4"),
        SearchSettings(neighbours=4, block_vectors=100),
    )
    assert rows(result_df) == [
        (4, 1, 1, 0.0),
        (4, 2, 2, 0.0),
        (4, 3, 5, 0.0),
        (4, 4, 7, 0.0),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (1, [4.0, 4.0]),
        (1, [4.0, 4.0]),
        (2, [1.0, 1.0]),
        (2, [7.0, 7.0]),
        (3, [1.0, 0.0, 0.0]),
    ]
    embeddings_df = with_conflicting_columns(
        make_embeddings_df(
            spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(invalid_vectors, 10)]
        )
    )
    queries_df = embeddings_df.filter("vec_id IS NULL OR vec_id NOT IN (1, 2)")
    assert rows(find_nearest_neighbours(embeddings_df, queries_df)) == [
        (0, 1, 2, 1.0),
        (0, 2, 1, 5.0),
    ]
    empty_df = make_embeddings_df(spark, [])
    assert (
        find_nearest_neighbours(embeddings_df, empty_df).count()
        == find_nearest_neighbours(empty_df, embeddings_df).count()
        == 0
    )
