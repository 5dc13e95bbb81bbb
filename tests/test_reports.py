"""Check hand-calculated metrics on a synthetic three-order dataset designed to distinguish similar definitions."""

from decimal import Decimal

import pytest

from quitanda.plans import analytics, curated, dashboard, quality
from quitanda.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    TRANSLATION,
)
from tests.support.tables import get_single_row, rows, write_shop

RECORDS = {
    ORDERS.table: [
        (
            "late",
            "c1",
            "delivered",
            "2018-01-31 23:59:59",
            None,
            None,
            "2018-02-01 00:00:01",
            "2018-02-01 00:00:00",
        ),
        (
            "exact",
            "c2",
            "delivered",
            "2018-01-10 08:00:00",
            None,
            None,
            "2018-01-15 00:00:00",
            "2018-01-15 00:00:00",
        ),
        ("padded", "c3", " delivered ", "2018-01-20 08:00:00"),
    ],
    ITEMS.table: [
        ("late", "1", "lamp", "s", None, "10.00", "1.00"),
        ("late", "1", "lamp", "s", None, "10.00", "1.00"),
        ("late", "2", "rug", "s", None, "20.00", "2.00"),
        ("exact", "1", "unlisted", "s", None, "50.00", "5.00"),
        ("exact", "2", "gift", "s", None, "0.00", "1.00"),
        ("padded", "1", "lamp", "s", None, "7.00", "0.00"),
    ],
    PAYMENTS.table: [
        ("late", "10", "voucher", "9", "4.00"),
        ("late", "9", "credit_card", "10", "40.00"),
        ("exact", "1", "boleto", "1", "56.00"),
    ],
    REVIEWS.table: [
        ("r1", "late", "1"),
        ("r2", "late", "2"),
        ("r3", "late", "2"),
        ("r4", "exact", "5"),
    ],
    CUSTOMERS.table: [
        ("c1", "twice", None, None, "SP"),
        ("c2", "twice", None, None, "SP"),
        ("c3", "once"),
    ],
    PRODUCTS.table: [("lamp", " casa "), ("rug", "tapetes"), ("gift", " ")],
    TRANSLATION.table: [("casa", "home")],
}


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    entities = (ORDERS, ITEMS, PAYMENTS, REVIEWS, CUSTOMERS, PRODUCTS, TRANSLATION)
    tables = {
        entity.table: [dict(zip(entity.columns, row)) for row in RECORDS[entity.table]]
        for entity in entities
    }
    return write_shop(tmp_path_factory.mktemp("shop"), **tables)


def test_revenue_differs_between_sale_definitions(spark, shop):
    assert rows(analytics.monthly_gmv(spark, shop)) == [
        ("2018-01", 2, 5, Decimal("100.00"))
    ]
    by_month = quality.revenue_reconciliation(spark, shop).filter("dimension = 'month'")
    assert rows(by_month) == [("month", "2018-01", 100, 106, 6, False)]


def test_average_order_value_definitions(spark, shop):
    assert (
        get_single_row(analytics.top_states(spark, shop))["avg_order_value"] == 100 / 2
    )
    assert (
        get_single_row(dashboard.state_revenue_labelled(spark, shop))["avg_order_value"]
        == 100 / 5
    )
    assert (
        get_single_row(curated.monthly_order_value(spark, shop))["avg_order_value"]
        == (3 * 44 + 56) / 4
    )


def test_delivery_metrics_by_order_line_and_elapsed_time(spark, shop):
    metrics = ("avg_delivery_days", "late_pct")
    assert rows(analytics.delivery_by_state(spark, shop, min_orders=1), *metrics) == [
        (3.0, 50.0)
    ]
    assert rows(curated.late_lines_by_state(spark, shop, min_orders=1), *metrics) == [
        (2.0, 150.0)
    ]
    assert rows(
        dashboard.delivery_performance_labelled(spark, shop, min_orders=1), *metrics
    ) == [(1.6, 150.0)]
    assert analytics.delivery_by_state(spark, shop, min_orders=2).isEmpty()


def test_payment_sequence_and_instalments_compare_numerically(spark, shop):
    assert rows(curated.order_payment_summary(spark, shop)) == [
        ("exact", Decimal("56.00"), "boleto", 1),
        ("late", Decimal("44.00"), "credit_card", 10),
    ]


def test_categories_fall_back_to_portuguese_and_then_to_unknown(spark, shop):
    assert rows(
        dashboard.category_stats(spark, shop),
        "rank",
        "category",
        "revenue",
        "avg_review",
    ) == [
        (1, "unknown", 56, 5.0),
        (2, "home", 22, 1.67),
        (3, "tapetes", 22, 1.67),
    ]
    assert (
        dict(rows(analytics.top_categories(spark, shop), "category", "revenue"))[
            "unknown"
        ]
        == 1
    )


def test_review_joins_fan_out_lines_only_where_intended(spark, shop):
    category_scores = analytics.best_reviewed_categories(spark, shop, min_pairs=3)
    assert rows(category_scores) == [("home", 1.67, 6)]
    assert rows(curated.review_score_by_lateness(spark, shop)) == [
        ("late", 3, 1.67),
        ("on_time", 1, 5.0),
    ]
    assert rows(
        analytics.seller_scorecard(spark, shop), "items", "orders", "avg_review"
    ) == [(5, 2, 3.34)]


def test_repeat_customers_are_identified_by_customer_unique_id(spark, shop):
    assert rows(analytics.repeat_customer_rate(spark, shop)) == [(1, 1, 100.0)]


def test_deduplication_is_idempotent(spark, shop, out):
    first_run = quality.duplicate_row_removal(spark, shop, out).filter(
        "table_name = 'order_items'"
    )
    second_run = quality.duplicate_row_removal(spark, out / "deduplicated").filter(
        "table_name = 'order_items'"
    )
    assert rows(first_run.union(second_run)) == [
        ("order_items", 5, 5, 0),
        ("order_items", 6, 5, 1),
    ]
