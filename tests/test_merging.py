"""Tests for finding the small subset of stored rows affected by upserting a delivery."""

import pytest

from quitanda.operators import imports, relational
from quitanda.sources.schemas import TRANSLATION
from tests.support.tables import rows


def count_shuffled_rows(plan):
    """Return the total number of shuffle records written by the Exchange nodes of an executed plan."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return count_shuffled_rows(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return count_shuffled_rows(plan.plan())
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if plan.nodeName() == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.mark.parametrize("words, most", [(relational.FILTER_WORDS, 210), (2, 2_000)])
def test_bloom_filter_split_keeps_all_rows_and_matches_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr(relational, "FILTER_WORDS", words)
    df = spark.range(2_000, numPartitions=2).selectExpr(
        "id", "nullif(string(id % 1000), '999') AS name"
    )
    candidates, unmatched = map(
        rows, relational.split_by_bloom_filter(df, df.filter("id < 100"), "name")
    )
    assert sorted(candidates + unmatched) == rows(df)
    assert (
        all(row_id % 1_000 >= 100 for row_id, _ in unmatched)
        and len(candidates) <= most
    )


def test_upsert_without_broadcast_does_not_shuffle_stored_table(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    name_col, english_col = TRANSLATION.columns
    null_version = f"CAST(NULL AS {imports.VERSION_TYPE}) AS version"
    newer_version = f"CAST(struct(timestamp'2019-01-01', 'a.csv', 0, 0) AS {imports.VERSION_TYPE}) AS version"
    stored_df = spark.range(20_000).selectExpr(
        f"string(id) AS {name_col}",
        f"'0' AS {english_col}",
        null_version,
        "'first' AS part",
    )
    incoming_df = spark.range(3).selectExpr(
        f"string(id * 10000) AS {name_col}",
        f"string(id) AS {english_col}",
        newer_version,
    )
    upserts_df = imports.get_rows_to_upsert(incoming_df, stored_df, TRANSLATION)
    expected = [
        ("0", ["first"], False),
        ("10000", ["first"], True),
        ("20000", None, True),
    ]
    assert rows(upserts_df, name_col, "old_parts", "is_change") == expected
    assert (
        0 < count_shuffled_rows(upserts_df._jdf.queryExecution().executedPlan()) < 100
    )
