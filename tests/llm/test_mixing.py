from collections import Counter

import pytest

from quitanda.llm import jobs
from quitanda.llm.mixing import (
    MixSettings,
    interleave,
    shares_to_weights,
    compute_temperature_weights,
)
from quitanda.llm.tables import read_table
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    find_python_operators,
    with_conflicting_columns,
)
from tests.support.tables import rows


def make_documents_by_source(spark, doc_counts: dict):
    sources = [source for source, count in doc_counts.items() for _ in range(count)]
    return make_documents_df(
        spark, [(doc_id, "text", "en", source) for doc_id, source in enumerate(sources)]
    )


def reference_edf_schedule(
    weights: dict[str, int], block_counts: dict[str, int]
) -> list[str]:
    """Return the earliest-deadline-first (EDF) source order, stopping when the next source is exhausted."""
    total_weight = sum(weights.values())
    scheduled_counts = Counter()
    schedule = []
    while True:
        eligible_sources = [
            source
            for source in weights
            if scheduled_counts[source] * total_weight // weights[source]
            <= len(schedule)
        ]
        next_source = min(
            eligible_sources,
            key=lambda s: (
                -(-(scheduled_counts[s] + 1) * total_weight // weights[s]),
                -weights[s],
                s,
            ),
        )
        if scheduled_counts[next_source] == block_counts[next_source]:
            return schedule
        scheduled_counts[next_source] += 1
        schedule.append(next_source)


@pytest.mark.parametrize(
    "weights",
    [
        {"a": 5, "b": 3, "c": 2},
        {"hot": 301, "warm": 97, "cool": 97, **{f"s{i}": 1 + i % 7 for i in range(40)}},
    ],
)
def test_schedule_matches_edf_and_stays_within_one_block_of_target(
    spark, stored_python_steps, weights
):
    total_weight = sum(weights.values())
    doc_counts = {source: 7 * weight + 5 for source, weight in weights.items()}
    result_df = interleave(
        make_documents_by_source(spark, doc_counts),
        shares_to_weights(spark, weights),
        MixSettings(2, negligible_share=0),
    )
    ordered_rows = result_df.orderBy("position").collect()
    assert (
        len({row.position for row in ordered_rows})
        == len({row.doc_id for row in ordered_rows})
        == sum(doc_counts.values())
    )
    assert all(row.release <= row.slot < row.deadline for row in ordered_rows)
    schedule = {row.slot: row.source for row in ordered_rows if row.in_mixture}
    assert schedule == dict(
        enumerate(
            reference_edf_schedule(
                weights,
                {source: (count + 1) // 2 for source, count in doc_counts.items()},
            )
        )
    )
    scheduled_counts = Counter()
    for slot, source in schedule.items():
        scheduled_counts[source] += 1
        assert all(
            abs(scheduled_counts[s] * total_weight - weights[s] * (slot + 1))
            < total_weight
            for s in weights
        )
    assert stored_python_steps + find_python_operators(result_df) == []


def test_positions_are_independent_of_partitioning(spark, configure):
    docs_df = make_documents_by_source(spark, {"a": 400, "b": 100, "c": 25})
    assert rows(compute_temperature_weights(docs_df)) == [
        ("a", 100),
        ("b", 50),
        ("c", 25),
    ]
    expected = rows(interleave(docs_df, compute_temperature_weights(docs_df)))
    configure({"spark.sql.shuffle.partitions": "37"})
    assert (
        rows(interleave(docs_df.repartition(5), compute_temperature_weights(docs_df)))
        == expected
    )


def test_negligible_source_does_not_truncate_mixture(spark):
    docs_df = make_documents_by_source(spark, {"a": 8_000, "b": 8_000, "stray": 1})
    assert (
        interleave(docs_df, compute_temperature_weights(docs_df))
        .filter("in_mixture")
        .count()
        == 16_001
    )


def test_many_negligible_sources_do_not_truncate_mixture(spark):
    docs_df = make_documents_by_source(
        spark, {"large": 8_000, **{f"stray{i}": 1 for i in range(16)}}
    )
    assert (
        interleave(docs_df, compute_temperature_weights(docs_df))
        .filter("in_mixture")
        .count()
        == 8_016
    )


def test_handles_unweighted_sources_and_unmatched_weights(spark):
    weights_df = shares_to_weights(spark, {"a": 0.25, "zero": 0, "absent": 0.75})
    assert rows(weights_df) == [("a", 1), ("absent", 3), ("zero", 0)]
    result_df = interleave(
        make_documents_by_source(spark, {"a": 2, "zero": 1, "unnamed": 1}), weights_df
    )
    assert rows(result_df, "source", "target_share", "position", "in_mixture") == [
        ("a", 1.0, 0, True),
        ("a", 1.0, 1, True),
        ("unnamed", 0.0, None, False),
        ("zero", 0.0, None, False),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = with_conflicting_columns(make_documents_df(spark, make_edge_case_rows()))
    empty_df = make_documents_df(spark, [])
    result_df = interleave(docs_df, compute_temperature_weights(docs_df))
    assert rows(result_df, "position", "source", "bucket", "in_mixture") == [
        (position, None, "mine", True) for position in range(7)
    ]
    assert rows(result_df, "doc_id", "text") == rows(docs_df, "doc_id", "text")
    assert interleave(empty_df, compute_temperature_weights(empty_df)).count() == 0


def test_job_assigns_each_document_a_unique_position(spark, sample_dir):
    result_df = jobs.source_mixture(spark, sample_dir)
    docs_df = read_table(spark, sample_dir, "documents")
    assert rows(result_df, *docs_df.columns) == rows(docs_df)
    assert len(set(rows(result_df, "position"))) == docs_df.count()
