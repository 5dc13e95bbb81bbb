from pyspark.sql.functions import desc

from quitanda.operators import ranking
from tests.support.tables import rows


def test_top_n_breaks_ties_by_name_and_sorts_nulls_last(spark):
    scores = spark.createDataFrame(
        [("b", 2), (None, 2), ("a", None), ("B", 2), ("c", 3)], "name STRING, score INT"
    )
    top_scores = ranking.top_n(scores, ranking.descending_order("score", "name"), 4)
    assert rows(top_scores, "rank", "name") == [(1, "c"), (2, "B"), (3, "b"), (4, None)]


def test_row_numbers_are_consecutive_across_partitions(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    members = spark.range(3000).selectExpr(
        "if(id < 10, 'small', 'large') AS team", "id"
    )
    numbered = ranking.with_row_numbers(members, ["team"], [desc("id")], "place")
    assert rows(numbered, "id", "place") == [
        (n, 10 - n if n < 10 else 3000 - n) for n in range(3000)
    ]


def test_dense_ids_are_independent_of_row_order_and_partitioning(spark):
    ids = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 'person', 'product') AS kind", "string(id) AS source_id"
    )
    indexed_rows = rows(ranking.with_dense_ids(ids))
    assert indexed_rows == rows(
        ranking.with_dense_ids(ids.orderBy(desc("source_id")).repartition(5))
    )
    for kind, count in (("person", 3000), ("product", 6000)):
        assert sorted(
            dense_id for row_kind, _, dense_id in indexed_rows if row_kind == kind
        ) == list(range(1, count + 1))
