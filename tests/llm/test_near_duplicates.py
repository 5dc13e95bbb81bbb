import random
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from quitanda.llm import jobs
from quitanda.llm.components import connected_components
from quitanda.llm.hamming_index import SignatureLayout, find_candidate_blocks
from quitanda.llm.near_duplicates import NearDuplicateSettings, group_near_duplicates
from quitanda.llm.workspace import Workspace
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_edge_case_rows,
    random_text,
    read_table_rows,
    with_conflicting_columns,
    tokenise,
)
from tests.support.tables import rows

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "kept")


def brute_force_near_duplicates(
    docs: list[tuple[int, str]], shingle_size: int
) -> list[tuple]:
    shingles = {}
    for doc_id, text in sorted(docs):
        words = tokenise(text)
        shingles[doc_id] = {
            hash(tuple(words[i : i + shingle_size]))
            for i in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    roots = {doc_id: doc_id for doc_id in shingles}
    for (id_a, shingles_a), (id_b, shingles_b) in combinations(shingles.items(), 2):
        sizes = sorted([len(shingles_a), len(shingles_b)])
        if (
            shingles_a
            and 5 * sizes[0] >= 4 * sizes[1]
            and 9 * len(shingles_a & shingles_b) >= 4 * sum(sizes)
        ):
            min_root, max_root = sorted([roots[id_a], roots[id_b]])
            roots = {
                doc_id: min_root if root == max_root else root
                for doc_id, root in roots.items()
            }
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    ]


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = random_text(rng, 1)
    return " ".join(words)


@pytest.mark.parametrize("size, block_size", [(2, 5), (5, 256)])
def test_groups_match_brute_force_near_threshold(spark, size, block_size):
    rng = random.Random(size)
    texts = ["one", "ONE", "one two", "Éa", "éa"]
    edits_per_step = 10 // size
    for _ in range(6):
        original = random_text(rng, 100)
        texts += [
            original,
            original.upper(),
            *(
                apply_random_edits(rng, original, rng.randint(1, edits_per_step + 2))
                for _ in range(25)
            ),
        ]
    # Build a chain in which only consecutive texts are near-duplicates.
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], edits_per_step))
    docs = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    result_df = group_near_duplicates(
        make_documents_df(spark, docs),
        NearDuplicateSettings(size, block_size=block_size),
    )
    assert rows(result_df, *RESULT_COLUMNS) == brute_force_near_duplicates(docs, size)


def test_similarity_threshold_is_inclusive(spark):
    docs = [(1, "a b c d e f"), (2, "a b c d e"), (3, "p q r s t"), (4, "p q r s")]
    result_df = group_near_duplicates(
        make_documents_df(spark, docs), NearDuplicateSettings(shingle_words=2)
    )
    assert rows(result_df, *RESULT_COLUMNS) == [
        (1, 5, 1, True),
        (2, 4, 1, False),
        (3, 4, 3, True),
        (4, 3, 4, True),
    ]


@pytest.mark.parametrize("errors", [0, 1, 2])
def test_hamming_join_finds_exactly_the_pairs_within_radius(spark, errors):
    layout = SignatureLayout(
        chunks=3, chunk_values=5, chunk_errors=errors, bits=errors + 1
    )
    values = np.zeros((90, 3, 8), np.uint8)
    values[:, :, :5] = np.random.default_rng(errors).integers(0, 2 + errors, (90, 3, 5))
    signature_rows = enumerate(values.view("<i8")[:, :, 0].tolist())
    nodes_df = make_df(
        spark, signature_rows, node=pa.int64(), signature=pa.list_(pa.int64())
    )
    with Workspace(spark) as workspace:
        cluster_exprs = (
            "greatest(node, 30) AS cluster",
            "if(node <= 30, 31, 1) AS cluster_size",
        )
        clustered_df = nodes_df.selectExpr("*", *cluster_exprs, "node AS block")
        actual = rows(
            find_candidate_blocks(clustered_df, layout, 8, workspace),
            "node",
            "other_block",
        )
    distances = (values[:, None] != values[None]).sum(axis=(2, 3))
    expected = {
        (a, b)
        for a, b in np.argwhere(distances <= layout.radius).tolist()
        if max(a, 30) != max(b, 30)
    }
    assert expected and set(actual) == expected


def test_connected_components_on_long_shuffled_path(spark):
    path = random.Random(1).sample(range(300), 300)
    edges = [sorted(pair, reverse=True) for pair in [*pairwise(path), (500, 400)]]
    with Workspace(spark) as workspace:
        actual = rows(
            connected_components(
                make_df(spark, edges, node=pa.int64(), parent=pa.int64()), workspace
            )
        )
    assert actual == [*((node, 0) for node in range(1, 300)), (500, 400)]


def test_handles_edge_case_rows_and_empty_input(spark):
    long_text = make_edge_case_rows()[3][1]
    null_id_text = make_edge_case_rows()[-1][1]
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark,
            [*make_edge_case_rows(), (9006, long_text + " more"), (9007, null_id_text)],
        )
    )
    assert rows(group_near_duplicates(docs_df), *RESULT_COLUMNS) == [
        (None, 10, 9007, False),
        *((blank_id, 0, blank_id, True) for blank_id in (9001, 9002, 9003)),
        (9004, 39_997, 9004, True),
        (9005, 26, 9005, True),
        (9006, 39_998, 9004, False),
        (9007, 10, 9007, True),
    ]
    assert group_near_duplicates(make_documents_df(spark, [])).count() == 0


def test_rejects_threshold_too_low_for_signature_radius():
    assert NearDuplicateSettings().miss_chance < 2e-5
    with pytest.raises(ValueError, match="radius"):
        NearDuplicateSettings(min_percent=60)


def test_job_matches_brute_force(spark, sample_dir):
    expected = brute_force_near_duplicates(
        read_table_rows(sample_dir, "documents", "doc_id", "text"), 2
    )
    assert rows(jobs.near_duplicate_groups(spark, sample_dir)) == expected
