import numpy as np
import pytest

from quitanda.functions import block_search
from quitanda.operators import factor_search


def vectors(spark, matrix, id_column):
    factor_rows = [(str(index), row.tolist()) for index, row in enumerate(matrix)]
    return spark.createDataFrame(
        factor_rows, f"{id_column} STRING, factors ARRAY<FLOAT>"
    )


@pytest.mark.parametrize(
    "block_products, equal_norms",
    [(1000, False), (300, False), (290, False), (150, False), (7, False), (20, True)],
)
def test_search_matches_brute_force(spark, monkeypatch, block_products, equal_norms):
    monkeypatch.setattr(factor_search, "GROUP_PERSONS", 25)
    rng = np.random.default_rng(block_products)
    user_factors = rng.exponential(size=(60, 4)).astype("f4")
    item_factors = rng.exponential(size=(300, 4)).astype("f4")
    item_factors /= (
        np.linalg.norm(item_factors, axis=1, keepdims=True) if equal_norms else 1
    )
    user_factors[0], item_factors[:20], item_factors[20:40] = 0, 0, item_factors[40]
    is_purchased = rng.random((60, 300)) < rng.choice([0, 0.02, 0.9], size=(60, 1))
    is_purchased[1], is_purchased[2] = True, np.arange(300) >= 3
    pairs = [(str(user), str(item)) for user, item in np.argwhere(is_purchased)]
    purchases_df = spark.createDataFrame(
        [*pairs, *pairs[::3], ("5", "unrated")], "person STRING, product_id STRING"
    )

    users_df = vectors(spark, user_factors, "person")
    items_df = vectors(spark, item_factors, "product_id")
    recommendations = sorted(
        factor_search.recommend_top_products(
            users_df, items_df, purchases_df, 10, block_products
        ).collect()
    )

    all_scores = user_factors.astype(float) @ item_factors.astype(float).T
    for user, scores in enumerate(all_scores):
        user_rows = [row for row in recommendations if row.person == str(user)]
        item_ids = [int(row.product_id) for row in user_rows]
        expected_scores = sorted(scores[~is_purchased[user]], reverse=True)[:10]
        assert [row.rank for row in user_rows] == list(
            range(1, len(expected_scores) + 1)
        )
        assert [row.score for row in user_rows] == pytest.approx(expected_scores)
        assert list(scores[item_ids]) == pytest.approx(expected_scores)
        assert (
            len(set(item_ids)) == len(item_ids)
            and not is_purchased[user, item_ids].any()
        )


def test_cell_join_skips_purchases_of_users_with_final_recommendations(
    spark, monkeypatch
):
    joined_rows = []
    original_lookup = factor_search.lookup

    def lookup_spy(many, one, keys, how="inner"):
        if keys == "product_id" and "cell" in one.columns:
            joined_rows.extend(many.collect())
        return original_lookup(many, one, keys, how)

    monkeypatch.setattr(factor_search, "lookup", lookup_spy)
    user_factors = np.array([[0.0, 1]] + [[1, 0]] * 50)
    item_factors = np.array([[9.0, 0], [8, 0], [0, 2], [0, 1]])
    purchases_df = spark.range(51).selectExpr(
        "string(id) AS person", "'2' AS product_id"
    )
    users_df = vectors(spark, user_factors, "person")
    items_df = vectors(spark, item_factors, "product_id")
    recommendations = (
        factor_search.recommend_top_products(users_df, items_df, purchases_df, 1, 2)
        .select("person", "product_id")
        .collect()
    )
    assert sorted(recommendations) == sorted(
        (str(user), "0" if user else "3") for user in range(51)
    )
    assert joined_rows == [("0", "2")]


def test_search_prunes_most_products_even_with_equal_norms():
    rng = np.random.default_rng(1)
    user_factors = rng.exponential(size=(200, 4))
    item_factors = rng.exponential(size=(16_000, 4))
    item_factors /= np.linalg.norm(item_factors, axis=1, keepdims=True)
    top_scores, _, scored_pair_count = block_search.search(
        user_factors, item_factors, np.full(200, -np.inf), np.empty(0, int), 10
    )
    assert top_scores == pytest.approx(-np.sort(-user_factors @ item_factors.T)[:, :10])
    assert scored_pair_count < 0.2 * 200 * 16_000
