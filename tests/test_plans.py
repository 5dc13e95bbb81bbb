"""Test the physical plan properties that the jobs need to scale to large datasets."""

import re

import pytest

from quitanda.operators import fact, order_updates
from quitanda.operators.ranking import top_n_per_group
from quitanda.operators.relational import lookup
from quitanda.plans import (
    analytics,
    curated,
    dashboard,
    evaluation,
    line_jobs,
    quality,
    recommendations,
    sentiment,
)
from quitanda.sources.scratch import materialise
from quitanda.sources.shop import Shop
from tests.support.tables import add_file, rows, write_shop

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode="simple"):
        df.explain(mode)
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return capture_plan


def test_scans_use_predicate_pushdown_and_column_pruning(spark, tiny_dir, plan_of):
    plan = plan_of(analytics.monthly_gmv(spark, tiny_dir), "formatted")
    assert "EqualTo(order_status,delivered)" in plan
    assert (
        "ReadSchema: struct<order_id:string,price:string,freight_value:string>" in plan
    )
    assert (
        "ReadSchema: struct<order_id:string,order_status:string,order_purchase_timestamp:string>"
        in plan
    )


@pytest.mark.parametrize(
    "job",
    [
        analytics.best_reviewed_categories,
        analytics.review_score_distribution,
        curated.join_cardinality_audit,
        dashboard.overview_kpis,
        quality.revenue_reconciliation,
        line_jobs.raw_line_counters,
        sentiment.sentiment_coverage,
        recommendations.cold_start_recommendations,
        evaluation.holdout_hits,
    ],
)
def test_plans_avoid_python_udfs_cartesian_joins_and_forced_broadcasts(
    spark, tiny_dir, configure, plan_of, job
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    assert not re.findall("Python|Cartesian|Broadcast", plan_of(job(spark, tiny_dir)))


def test_skew_join_applies_between_aggregations_on_the_join_key(
    spark, configure, plan_of
):
    configure(SKEW_JOIN_CONF)
    lines = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 10 = 0, id, 1) AS order_id", "id AS amount"
    )
    joined = lookup(lines, lines.groupBy("order_id").count(), "order_id")
    totals = joined.groupBy("order_id", "count").sum("amount")
    assert rows(totals)[1] == (1, 54_000, sum(n for n in range(60_000) if n % 10))
    assert "skew=true" in plan_of(totals)


def test_top_n_per_group_limits_rows_before_the_shuffle(spark, plan_of):
    top_rows = top_n_per_group(
        spark.range(100, numPartitions=4).selectExpr("id % 3 AS team", "id"),
        ["team"],
        ["id"],
        5,
    )
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_of(top_rows))


def test_score_filter_does_not_recompute_sentiment(spark, tiny_dir, plan_of):
    plan = plan_of(sentiment.sentiment_by_month_and_lateness(spark, tiny_dir))
    assert plan.count("translate(review_comment_message") == 1


def test_fact_table_uses_skew_joins_on_order_and_product_keys(
    spark, tmp_path, configure, plan_of
):
    configure(SKEW_JOIN_CONF | {"spark.sql.shuffle.partitions": "32"})
    orders = [
        {"order_id": f"o{n}", "order_purchase_timestamp": "2018-01-01 10:00:00"}
        for n in range(9_000)
    ]
    write_shop(
        tmp_path,
        shop_orders=orders,
        shop_products=[{"product_id": f"p{n}"} for n in range(9_000)],
    )
    for file_index in range(8):
        lines = [
            (f"o{n * (n % 3 != 0)}", f"p{n * (n % 3 != 1)}", f"{n + 1}.{file_index}")
            for n in range(9_000)
        ]
        add_file(
            tmp_path,
            "order_items",
            [dict(zip(("order_id", "product_id", "price"), line)) for line in lines],
        )
    fact_df = fact.select_fact_columns(curated.join_order_lines(Shop(spark, tmp_path)))
    assert len(fact_df.collect()) == 72_000
    skew_joins = "".join(
        line for line in plan_of(fact_df).splitlines() if "skew=true" in line
    )
    assert "order_id" in skew_joins and "product_id" in skew_joins


def test_purchases_with_sentiment_scans_order_lines_once(
    spark, tiny_dir, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    purchases = recommendations.get_purchases_with_sentiment(Shop(spark, tiny_dir))
    purchases.collect()
    assert len(re.findall(r"FileScan.*freight_value", plan_of(purchases))) == 1


def test_small_update_batch_does_not_shuffle_existing_orders(
    spark, tiny_dir, large_dir, configure, plan_of
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "100k"})
    updates = materialise(
        order_updates.get_latest_versions(Shop(spark, tiny_dir).landing_files)
    )
    updates_to_apply = order_updates.get_updates_to_apply(
        updates, order_updates.with_initial_version(Shop(spark, large_dir).orders)
    )
    assert re.search(r"BroadcastHashJoin.*LeftSemi", plan_of(updates_to_apply))
