from collections import Counter

import pytest

from quitanda.operators import baskets, documents, scores, walks
from quitanda.operators.recommenders import (
    POPULARITY_MODEL,
    SCORE_COLUMNS,
    SENTIMENT_MODEL,
)
from quitanda.plans import recommendations, recommendations_sql, sentiment_sql
from quitanda.plans.sentiment import PRODUCT_SENTIMENT_PATH
from quitanda.settings import RecommenderSettings
from quitanda.sources.keyed import HashPartitionedTable
from quitanda.sources.shop import MissingSourceError
from quitanda.sources.store import Store
from tests.support.tables import assert_tables_equal, rows, run_duckdb_query, write_shop


@pytest.fixture(scope="module")
def served(spark, tiny_dir, awkward_dir, tmp_path_factory):
    """Return a store and its recommendation documents after overwriting an earlier run on a different dataset."""
    store = Store(spark, tmp_path_factory.mktemp("served"))
    recommendations.recommendation_documents(spark, tiny_dir, store.folder)
    return store, recommendations.recommendation_documents(
        spark, awkward_dir, store.folder
    )


def test_documents_contain_recommendations_for_each_model(served, awkward_dir):
    _, stored_docs = served
    baseline = documents.explode_entries(
        stored_docs.where(stored_docs.model == POPULARITY_MODEL)
    )
    assert_tables_equal(
        baseline.drop(*SCORE_COLUMNS),
        run_duckdb_query(recommendations_sql.BASELINE_RECOMMENDATIONS, awkward_dir),
    )
    assert set(rows(baseline, *SCORE_COLUMNS)) == {(None, None, None)}
    blended = documents.explode_entries(
        stored_docs.where(stored_docs.model == SENTIMENT_MODEL)
    )
    assert_tables_equal(
        blended,
        run_duckdb_query(recommendations_sql.SENTIMENT_RECOMMENDATIONS, awkward_dir),
    )


def test_documents_have_unique_keys_consecutive_ranks_and_one_timestamp(served):
    stored_docs = served[1].collect()
    assert len(
        {(document.customer_unique_id, document.model) for document in stored_docs}
    ) == len(stored_docs)
    assert len({document.generated_at for document in stored_docs}) == 1
    for document in stored_docs:
        assert [entry.rank for entry in document.recommendations] == list(
            range(1, document.n_recommendations + 1)
        )


def test_writes_csv_export_and_product_sentiment(served, awkward_dir):
    store, _ = served
    schema = "customer_unique_id STRING, product_id STRING, rank INT, score DOUBLE"
    exported = store.load_csv("exports/recommendations", schema)
    expected = run_duckdb_query(
        recommendations_sql.SENTIMENT_RECOMMENDATIONS, awkward_dir
    )
    assert_tables_equal(exported, expected.select(exported.columns))
    assert_tables_equal(
        store.load(PRODUCT_SENTIMENT_PATH),
        run_duckdb_query(sentiment_sql.PRODUCT_SENTIMENT, awkward_dir),
    )


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (
            recommendations.recommendation_lookup,
            recommendations_sql.FREQUENT_BUYER_LIST,
        ),
        (
            recommendations.most_recommended_products,
            recommendations_sql.MOST_RECOMMENDED_PRODUCTS,
        ),
        (
            recommendations.recommendation_list_stats,
            recommendations_sql.LIST_STATISTICS,
        ),
        (recommendations.product_audience, recommendations_sql.PRODUCT_AUDIENCE),
    ],
    ids=["lookup", "most_recommended", "list_stats", "audience"],
)
def test_queries_do_not_recompute_recommendations(
    spark, served, awkward_dir, monkeypatch, job, statement
):
    monkeypatch.delattr(walks, "walk")
    assert_tables_equal(
        job(spark, awkward_dir, served[0].folder),
        run_duckdb_query(statement, awkward_dir),
    )


def test_unknown_customers_and_products_return_no_rows(spark, served, awkward_dir):
    store_dir = served[0].folder
    assert recommendations.recommendation_lookup(
        spark, awkward_dir, store_dir, person="o'nobody"
    ).isEmpty()
    assert recommendations.product_audience(
        spark, awkward_dir, store_dir, product_id="o'nothing"
    ).isEmpty()


def test_lookups_read_one_partition_and_reflect_reruns(
    spark, tiny_dir, awkward_dir, store, monkeypatch
):
    index = recommendations.recommendation_index(spark, awkward_dir, store.folder)
    entry_columns = ["customer_unique_id", "product_id", "rank", "score"]
    expected_entries = run_duckdb_query(
        recommendations_sql.SENTIMENT_RECOMMENDATIONS, awkward_dir
    )
    assert_tables_equal(
        index.select(entry_columns), expected_entries.select(entry_columns)
    )
    tables = {
        "person_part": HashPartitionedTable(
            store,
            recommendations.COLLECTION_PATHS[SENTIMENT_MODEL],
            "customer_unique_id",
        ),
        "product_part": HashPartitionedTable(
            store, recommendations.PRODUCT_INDEX_PATH, "product_id"
        ),
    }
    for (partition_column, table), key in zip(tables.items(), entry_columns):
        key_partitions = rows(index.select(key, partition_column).distinct())
        assert (
            len(dict(key_partitions)) == len(key_partitions)
            and max(Counter(dict(key_partitions).values()).values())
            < len(key_partitions) / 4
        )
        for value, partition in key_partitions[:2] + key_partitions[-2:]:
            matches = table.lookup(value)
            assert {path.split("/")[-2] for path in matches.inputFiles()} == {
                f"part={partition}"
            }
            assert set(rows(matches, key)) == {(value,)}

    recommendations.recommendation_documents(spark, tiny_dir, store.folder)
    expected = run_duckdb_query(recommendations_sql.PRODUCT_AUDIENCE, tiny_dir)
    monkeypatch.delattr(recommendations, "stored_documents")
    product_id = expected["product_id"][0].as_py()
    assert_tables_equal(
        recommendations.product_audience(spark, tiny_dir, store.folder, product_id),
        expected,
    )
    assert recommendations.product_audience(
        spark, tiny_dir, store.folder, "nothing"
    ).isEmpty()


def test_coverage_counts_only_catalogue_products(spark, tmp_path):
    sold_products = ["lamp", "unlisted", "unlisted too"]
    shop_dir = write_shop(
        tmp_path,
        shop_orders=[
            {"order_id": name, "customer_id": name, "order_status": "delivered"}
            for name in sold_products
        ],
        shop_customers=[
            {"customer_id": name, "customer_unique_id": name} for name in sold_products
        ],
        order_items=[{"order_id": name, "product_id": name} for name in sold_products],
        shop_products=[{"product_id": "lamp"}, {"product_id": "never sold"}],
    )
    metrics = (
        "recommended_products",
        "unlisted_products",
        "effective_products",
        "catalogue_products",
        "coverage_pct",
    )
    assert (
        rows(recommendations.recommendation_coverage(spark, shop_dir), *metrics)
        == [(1, 2, 3.0, 2, 50.0)] * 2
    )


def test_copurchases_avoid_pair_explosion_for_large_orders(spark):
    bulk_order = spark.range(100_000).selectExpr(
        "'bulk' AS order_id", "format_string('%05d', id) AS product_id"
    )
    small_orders = spark.createDataFrame(
        [("a", "77777"), ("a", "99999"), ("a", "99999"), ("b", "99999"), ("b", "new")]
    )
    copurchases = (
        baskets.find_top_copurchases(bulk_order.union(small_orders), 2)
        .toPandas()
        .set_index(["product_id", "rank"])
        .sort_index()
    )
    assert len(copurchases) == 200_001
    assert copurchases.loc["77777"].values.tolist() == [
        ["99999", 2, 1.0, 1.0],
        ["00000", 1, 0.5, 1.5],
    ]
    assert copurchases.loc["00000"].partner_id.tolist() == ["00001", "00002"]


def test_list_length_and_weights_are_configurable(spark, tiny_dir):
    settings = RecommenderSettings(
        list_length=3, popularity_weight=0.0, sentiment_weight=1.0
    )
    entries = recommendations.sentiment_recommendations(
        spark, tiny_dir, settings
    ).collect()
    assert {entry.rank for entry in entries} == {1, 2, 3}
    assert all(entry.score == entry.sentiment_score for entry in entries)


@pytest.mark.parametrize(
    "wrong",
    [{"list_length": 0}, {"sentiment_weight": -0.1}, {"holdout_min_products": 1}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError, match="must"):
        RecommenderSettings(**wrong)


def test_missing_source_error_includes_table_name(spark, tmp_path):
    with pytest.raises(MissingSourceError, match="shop_orders"):
        recommendations.recommendation_documents(spark, tmp_path)


def test_normalises_popularity_over_sold_and_sentiment_over_reviewed_products(spark):
    product_metrics = [
        ("cheapest", 100, 1, 0.0, 0),
        ("dearest", 20_100, 1, 0.5, 2),
        ("on_a_half", 103, 1, 1.0, 1),
        ("unsold", 0, 0, -1.0, 4),
    ]
    schema = "product_id STRING, revenue_cents BIGINT, orders BIGINT, sentiment_score DOUBLE, review_count BIGINT"
    components = scores.filter_recommendable(
        scores.with_score_components(spark.createDataFrame(product_metrics, schema))
    )
    assert rows(
        components,
        "product_id",
        "popularity_norm",
        "sentiment_norm",
        "confidence",
        "sentiment_part",
    ) == [
        ("cheapest", 0.0, 0.5, 0.0, 0.5),
        ("dearest", 1.0, 0.75, 0.5, 0.625),
        ("on_a_half", 0.0001, 1.0, 0.25, 0.625),
    ]
