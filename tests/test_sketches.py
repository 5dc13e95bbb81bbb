from collections import Counter, defaultdict

import pytest

from quitanda.operators import customers, sketches
from quitanda.plans import analytics
from quitanda.sources.shop import Shop
from tests.support.tables import rows


@pytest.fixture(params=["large_dir", "awkward_dir", "empty_dir"])
def shop(request, spark):
    return Shop(spark, request.getfixturevalue(request.param))


def get_order_values(shop, key_col, value_col):
    """Return non-null `value_col` values grouped by `key_col` for delivered orders with a matching customer."""
    groups = defaultdict(list)
    for row in (
        customers.get_customer_orders(shop.orders, shop.customers)
        .select(key_col, value_col)
        .dropna(subset=value_col)
        .collect()
    ):
        groups[row[0]].append(row[1])
    return groups


def test_buyer_estimates_are_within_five_percent(spark, shop):
    buyers_by_month = get_order_values(shop, "purchase_month", "customer_unique_id")
    buyers_by_month.pop(None, None)
    buyers_by_month["all"] = [
        buyer_id for buyer_ids in buyers_by_month.values() for buyer_id in buyer_ids
    ]
    assert rows(analytics.approx_distinct_buyers(spark, shop.folder)) == [
        (month, len(buyer_ids), pytest.approx(len(set(buyer_ids)), rel=0.05, abs=2))
        for month, buyer_ids in sorted(buyers_by_month.items())
    ]


def test_delivery_percentile_rank_error_is_within_one_percent(spark, shop):
    days_by_state = get_order_values(shop, "customer_state", "delivery_days")
    estimates = analytics.approx_delivery_percentiles(spark, shop.folder).collect()
    assert Counter(row.customer_state for row in estimates) == Counter(
        days_by_state.keys()
    )
    for state, order_count, *percentiles in estimates:
        days = days_by_state[state]
        assert order_count == len(days)
        for quantile, estimate in zip((0.5, 0.9, 0.99), percentiles):
            assert estimate in days
            assert sum(day < estimate for day in days) / order_count <= quantile + 0.01
            assert sum(day <= estimate for day in days) / order_count >= quantile - 0.01


def assert_frequent_items(estimates, values):
    counts, total = Counter(values), len(values)
    assert {value for value, count in counts.items() if count >= 0.005 * total} <= {
        row[0] for row in estimates
    }
    for value, estimate, reported_total in estimates:
        assert reported_total == total
        assert counts[value] >= 0.004 * total
        assert abs(estimate - counts[value]) <= 0.001 * total


def test_frequent_product_estimates_are_within_error_bound(spark, shop):
    estimates = analytics.approx_frequent_products(spark, shop.folder).collect()
    assert_frequent_items(
        estimates, [product for (product,) in rows(shop.items.select("product_id"))]
    )


def test_merged_sketches_retain_early_frequent_values_after_a_long_tail(spark):
    is_early = "id % 50000 < 5000"
    df = spark.range(300_000, numPartitions=6).selectExpr(
        f"string(if({is_early}, -1 - id % 20, id)) AS value"
    )
    estimates = sketches.estimate_frequent_values(
        df, "value", share=0.005, error=0.001
    ).collect()
    assert len(estimates) == 20
    assert_frequent_items(estimates, df.toArrow()["value"].to_pylist())
