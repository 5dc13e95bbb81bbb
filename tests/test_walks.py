import random

import pytest
from pyspark.sql.functions import col

from quitanda.operators import shelves, walks
from quitanda.operators.shelves import RankingSpec
from tests.support import plain
from tests.support.tables import rows

PRODUCTS_SCHEMA = "product_id STRING, category STRING, quality DOUBLE, sold BIGINT"
HISTORY_SCHEMA = "person STRING, product_id STRING, category STRING"
CATEGORY_SIZES = {
    "": 1,
    "A": 3,
    "b": 12,
    "c": 29,
    "d": 31,
    "e": 64,
    "f": 65,
    "overall": 5,
    "é": 200,
}


def rankings(length):
    return [
        RankingSpec("first", col("quality"), col("sold"), length, by_merit=False),
        RankingSpec("best", col("quality"), col("sold"), 3 * length, by_merit=True),
    ]


def random_market(seed):
    """Generate products with many ranking ties, and a purchase history for each customer.

    Histories range from empty to the full catalogue and contain either random or top-ranked products.
    """
    rng = random.Random(seed)
    categories = [
        category for category, size in CATEGORY_SIZES.items() for _ in range(size)
    ]
    rng.shuffle(categories)
    products = [
        (f"p{n}", category, rng.randint(-3, 6) / 2, rng.randint(0, 2))
        for n, category in enumerate(categories)
    ]
    ranked_products = sorted(products, key=lambda row: (-row[2], -row[3], row[0]))
    purchases = {
        "nothing": set(),
        "everything": {row[0] for row in products},
        "nearly": {row[0] for row in products[4:]},
    }
    for customer_index in range(400):
        preferred_categories = rng.sample(
            list(CATEGORY_SIZES), rng.choice([1, 1, 2, 3, 9])
        )
        candidates = [
            product
            for product, category, *_ in ranked_products
            if category in preferred_categories
        ]
        count = min(len(candidates), rng.choice([1, 2, 5, 30, 34, 35, 54, 55, 64, 150]))
        purchases[f"u{customer_index}"] = set(
            rng.choice([candidates[:count], rng.sample(candidates, count)])
        )
    return products, purchases


@pytest.mark.parametrize("length", [1, 10, 25])
def test_recommendations_match_brute_force_reference(spark, monkeypatch, length):
    monkeypatch.setattr(walks, "STRETCH_PLACES", 50)
    products, purchases = random_market(seed=length)
    categories = {row[0]: row[1] for row in products}
    scores = {row[0]: row[2] for row in products}
    history = [
        (customer, product, categories.get(product))
        for customer, purchased in purchases.items()
        for product in purchased or [None]
    ]
    recommendations_df = walks.walk(
        spark.createDataFrame(history + history[::5], HISTORY_SCHEMA),
        spark.createDataFrame(products, PRODUCTS_SCHEMA),
        rankings(length),
        length,
        doubled=2 * col("merit"),
    )

    expected = []
    for customer, purchased in purchases.items():
        for ranking in rankings(length):
            recommended = plain.reference_recommendations(
                purchased, products, ranking.pool, ranking.by_merit, length
            )
            entries = [
                (rank, product, 2 * scores[product])
                for rank, product in enumerate(recommended, start=1)
            ]
            expected.append((customer, ranking.name, entries))
    assert sorted(recommendations_df.collect()) == sorted(expected)


def test_empty_catalogue_yields_empty_recommendations_for_all_customers(spark):
    history_df = spark.createDataFrame(
        [("buyer", "gone", "toys"), ("newcomer", None, None)], HISTORY_SCHEMA
    )
    recommendations_df = walks.walk(
        history_df, spark.createDataFrame([], PRODUCTS_SCHEMA), rankings(3)[:1], 3
    )
    assert rows(recommendations_df) == [
        ("buyer", "first", []),
        ("newcomer", "first", []),
    ]


def test_cold_start_recommends_each_product_once_for_small_catalogue(spark):
    products_df = spark.createDataFrame(
        [("a", "toys", 1.0, 1), ("b", "tools", 2.0, 1)], PRODUCTS_SCHEMA
    )
    history_df = spark.createDataFrame([("newcomer", None, None)], HISTORY_SCHEMA)
    assert walks.walk(
        history_df, products_df, rankings(3)[1:], 3
    ).first().recommendations == [(1, "b"), (2, "a")]
    result_df = shelves.build_cold_start_recommendations(
        history_df.select("person"), products_df, rankings(3)[1:], 3
    )
    assert rows(result_df) == [
        ("newcomer", "best", 1, "b"),
        ("newcomer", "best", 2, "a"),
    ]
