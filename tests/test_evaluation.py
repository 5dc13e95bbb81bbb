import hashlib
from collections import Counter, defaultdict

import pytest

from quitanda.operators import holdout
from quitanda.plans import evaluation, evaluation_sql
from quitanda.settings import RecommenderSettings
from tests.support.tables import (
    assert_tables_equal,
    get_single_row,
    rows,
    run_duckdb_query,
    write_shop,
)


@pytest.fixture(scope="module")
def split(awkward):
    """Split delivered lines in plain Python into training and held-out (customer, order, product) tuples."""
    unique_ids = {
        customer["customer_id"]: customer["customer_unique_id"]
        for customer in awkward["shop_customers"]
    }
    delivered_orders = [
        order
        for order in awkward["shop_orders"]
        if order["order_status"] == "delivered"
    ]
    customer_by_order = {
        order["order_id"]: unique_ids.get(order["customer_id"])
        for order in delivered_orders
    }
    items = [(item["order_id"], item["product_id"]) for item in awkward["order_items"]]
    lines = [
        (customer_by_order[order], order, product)
        for order, product in items
        if order in customer_by_order
    ]
    product_hashes = defaultdict(set)
    for customer, _, product in lines:
        product_hashes[customer].add(
            (hashlib.md5(f"42|{customer}|{product}".encode()).hexdigest(), product)
        )
    held_out = {
        (customer, min(hashes)[1])
        for customer, hashes in product_hashes.items()
        if customer is not None and len(hashes) > 1
    }
    return [line for line in lines if line[::2] not in held_out], [
        line for line in lines if line[::2] in held_out
    ]


def test_split_writes_training_lines_and_reviews(
    spark, awkward, awkward_dir, store, split
):
    training_lines, held_out_lines = split
    evaluation.holdout_split(spark, awkward_dir, store.folder)
    lines_df = store.load("holdout/training_lines")
    assert Counter(
        rows(lines_df, "customer_unique_id", "order_id", "product_id")
    ) == Counter(training_lines)
    held_out_orders = {order for _, order, _ in held_out_lines}
    reviews = sorted(
        (row["review_id"], row["order_id"]) for row in awkward["order_reviews"]
    )
    training_reviews = [
        (review, order) for review, order in reviews if order not in held_out_orders
    ]
    assert (
        rows(store.load("holdout/training_reviews"), "review_id", "order_id")
        == training_reviews
    )


def test_hits_are_independent_of_held_out_reviews_and_row_order(
    spark, awkward, awkward_dir, tmp_path, split
):
    held_out_orders = {order for _, order, _ in split[1]}
    # A synthetic positive review that would boost the held-out products if it leaked into training.
    positive_review = {"review_comment_message": "otimo bom"}
    modified = {name: table[::-1] for name, table in awkward.items()}
    modified["order_reviews"] = [
        row | positive_review if row["order_id"] in held_out_orders else row
        for row in modified["order_reviews"]
    ]
    hits_df = evaluation.holdout_hits(spark, write_shop(tmp_path, **modified))
    assert_tables_equal(
        hits_df, run_duckdb_query(evaluation_sql.HOLDOUT_HITS, awkward_dir)
    )


def test_audit_detects_data_leakage(spark):
    schema = "customer_unique_id STRING, order_id STRING, product_id STRING"
    held_out_df = spark.createDataFrame(
        [("twice", "o1", "kettle"), ("once", "o3", "mug")], schema
    )
    training_df = spark.createDataFrame(
        [("twice", "o2", "kettle"), (None, "o4", "mug")], schema
    )
    reviews_df = spark.createDataFrame(
        [("o1",), ("o1",), ("o2",), ("o3",)], "order_id STRING"
    )
    audit = get_single_row(
        holdout.audit_leakage(
            held_out_df, training_df, reviews_df, reviews_df.filter("order_id != 'o3'")
        )
    )
    assert (
        audit["leaked_pairs"],
        audit["leaked_reviews"],
        audit["persons_without_history"],
    ) == (1, 2, 1)


def test_evaluation_writes_metrics_and_logs_split_sizes(
    spark, awkward_dir, store, caplog
):
    caplog.set_level("INFO", "quitanda")
    metrics_df = evaluation.recommender_evaluation(spark, awkward_dir, store.folder)
    assert rows(
        spark.read.json(store.path("metrics/recommenders")), "model", "hits"
    ) == rows(metrics_df, "model", "hits")
    (sizes,) = run_duckdb_query(evaluation_sql.LEAKAGE_AUDIT, awkward_dir).to_pylist()
    names = ("training_lines", "removed_lines", "training_reviews", "removed_reviews")
    assert "  ".join(f"{name}={sizes[name]}" for name in names) in caplog.text


def test_f1_and_gains_use_rounded_hit_rates(spark):
    hit_rates_df = spark.createDataFrame(
        [
            ("old", 3000, 187, 0.0623),
            ("new", 3000, 196, 0.0653),
            ("useless", 3000, 0, 0.0),
        ],
        "model STRING, eligible_customers BIGINT, hits BIGINT, hit_rate DOUBLE",
    )
    assert rows(
        holdout.with_ranking_metrics(hit_rates_df, 10),
        "model",
        "precision",
        "recall",
        "f1",
    ) == [
        ("new", 0.0065, 0.0653, 0.0118),
        ("old", 0.0062, 0.0623, 0.0113),
        ("useless", 0.0, 0.0, 0.0),
    ]
    assert rows(
        holdout.compare_hit_rates(hit_rates_df, "old", "new"), "gain_points", "gain_pct"
    ) == [(0.3, 4.8)]
    assert rows(
        holdout.compare_hit_rates(hit_rates_df, "new", "old"), "gain_points", "gain_pct"
    ) == [(-0.3, -4.6)]
    assert rows(
        holdout.compare_hit_rates(hit_rates_df, "useless", "new"),
        "gain_points",
        "gain_pct",
    ) == [(6.53, 0.0)]


def test_split_views_do_not_reshuffle_lines(spark, configure, capsys):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lines_df = spark.range(7).selectExpr(
        "string(id div 3) AS customer_unique_id", "string(id) AS product_id"
    )
    holdout_split = holdout.LeaveOneOutSplit.of(
        lines_df.selectExpr("*", "'toys' AS category"), RecommenderSettings()
    )
    for view_df, expected_count in (
        (holdout_split.training_lines, 5),
        (holdout_split.removed_lines, 2),
        (holdout_split.visible_history, 4),
    ):
        assert len(view_df.collect()) == expected_count
        view_df.explain()
        assert "Exchange" not in capsys.readouterr().out
