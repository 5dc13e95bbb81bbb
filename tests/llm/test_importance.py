import random

import numpy as np
import pyarrow as pa
import pytest

from quitanda.llm import jobs
from quitanda.llm.importance import (
    ImportanceSettings,
    estimate_good_share,
    select_target_docs,
    resample,
)
from quitanda.llm.tables import read_table
from tests.llm.corpus import (
    make_documents_df,
    make_df,
    make_edge_case_rows,
    with_conflicting_columns,
)
from tests.support.tables import rows


def test_sampling_generalises_to_held_out_labels(spark, large_dir):
    docs_df, labels_df = (
        read_table(spark, large_dir, name) for name in ("documents", "labels")
    )
    decisions_df = jobs.sample_by_labels(docs_df, labels_df.where("doc_id % 2 = 0"))
    held_out_df = decisions_df.join(
        labels_df.where("doc_id % 2 = 1"), "doc_id"
    ).selectExpr("quality", "int(kept) AS kept")
    keep_rate_by_quality = dict(held_out_df.groupBy("quality").avg("kept").collect())
    assert keep_rate_by_quality[1] > 0.98 and keep_rate_by_quality[0] < 0.15


def test_sampling_is_weighted_by_likelihood_ratio(spark):
    raw_df = make_documents_df(spark, enumerate(["apple", "brick"] * 20_000))
    target_df = make_documents_df(
        spark, enumerate(["apple", "apple", "apple", "brick"] * 10_000)
    )
    result_pdf = (
        resample(raw_df, target_df, 0.05, ImportanceSettings(bucket_bits=6))
        .toPandas()
        .sort_values("doc_id")
    )
    # Each text has two features: its unigram and its start-of-text bigram.
    assert result_pdf.log_weight[:2].tolist() == pytest.approx(
        2 * np.log([1.5, 0.5]), abs=0.01
    )
    assert result_pdf.kept.sum() == 2_000 and sorted(result_pdf.draw) == list(
        range(1, 40_001)
    )
    assert result_pdf.sort_values("draw").sample_key.is_monotonic_decreasing
    assert result_pdf.kept[::2].sum() / 2_000 == pytest.approx(0.9, abs=0.025)


def test_sampling_is_independent_of_partitioning(spark):
    rng = random.Random(1)
    docs_df = make_documents_df(
        spark, [(i, " ".join(rng.choices("abcdef", k=5))) for i in range(300)]
    )
    target_df = docs_df.where("doc_id < 50")
    baseline, repartitioned = (
        rows(resample(df, target_df, 0.3), "doc_id", "draw")
        for df in (docs_df, docs_df.repartition(7))
    )
    assert baseline == repartitioned


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    empty_df = make_documents_df(spark, [])
    weights = dict(
        rows(
            resample(docs_df, docs_df.where("doc_id = 9005"), 0.5),
            "doc_id",
            "log_weight",
        )
    )
    assert weights.keys() == dict(make_edge_case_rows()).keys()
    assert weights[9001] == weights[9002] == weights[9003] == 0 < weights[9005]
    empty_target_result = rows(resample(docs_df, empty_df, 0.5), "kept", "log_weight")
    assert empty_target_result == [
        (is_kept, pytest.approx(0, abs=1e-9)) for is_kept in [False] * 3 + [True] * 3
    ]
    assert resample(empty_df, docs_df, 0.5).count() == 0


def test_handles_null_unmatched_or_missing_labels_and_caps_target_size(spark):
    docs_df = make_documents_df(spark, [(i, "text") for i in range(6)])
    labels_df = make_df(
        spark,
        [(0, 1), (1, 1), (2, 1), (3, 0), (4, None), (77, 0)],
        doc_id=pa.int64(),
        quality=pa.int32(),
    )
    assert estimate_good_share(docs_df, labels_df, margin=0) == 0.75
    assert estimate_good_share(docs_df, labels_df.limit(0)) == 1
    assert (
        select_target_docs(
            docs_df, labels_df, ImportanceSettings(max_target_docs=2)
        ).count()
        == 2
    )
