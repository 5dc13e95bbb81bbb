"""Standard business reports computed from the source tables.

A sale is any line of an order whose status is exactly ``delivered``, and its revenue is price plus
freight. Duplicate source rows are counted, not deduplicated.
"""

from pyspark.sql import DataFrame, SparkSession

from quitanda.operators import cleaning, customers, delivery, reviews, sales, sketches
from quitanda.operators.ranking import descending_order
from quitanda.operators.sales import Sales
from quitanda.sources.shop import Shop


def monthly_gmv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders, items and gross merchandise value per purchase month (null for undated orders)."""
    shop = Shop(spark, data_dir)
    return sales.by_month(Sales.warehouse(shop.orders, shop.items).per_order()).orderBy(
        "purchase_month"
    )


def top_categories(spark: SparkSession, data_dir: str, count: int = 15) -> DataFrame:
    """Return the top categories by delivered revenue, excluding products missing from the catalogue."""
    shop = Shop(spark, data_dir)
    lines = Sales.warehouse(shop.orders, shop.items).per_line()
    categories = sales.by_category(
        lines, cleaning.resolve_product_categories(shop.products, shop.translation)
    )
    return categories.orderBy(*descending_order("revenue", "category")).limit(count)


def top_categories_per_month(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Return each month's top categories by delivered revenue, to show how the ranking changes over time."""
    shop = Shop(spark, data_dir)
    lines = Sales.warehouse(shop.orders, shop.items).per_line()
    categories = cleaning.resolve_product_categories(shop.products, shop.translation)
    return sales.get_top_categories_per_month(lines, categories, count)


def top_states(spark: SparkSession, data_dir: str, count: int = 12) -> DataFrame:
    """Return the top customer states by delivered revenue, with their average order value."""
    shop = Shop(spark, data_dir)
    orders = (
        Sales.warehouse(shop.orders, shop.items)
        .with_customers(shop.customers)
        .per_order()
    )
    return (
        sales.aggregate_by_state(orders)
        .orderBy(*descending_order("revenue", "customer_state"))
        .limit(count)
    )


def zip_revenue_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders and revenue per customer zip code prefix, with coordinates for mapping."""
    shop = Shop(spark, data_dir)
    orders = (
        Sales.warehouse(shop.orders, shop.items)
        .with_customers(shop.customers)
        .per_order()
    )
    return sales.aggregate_by_zip(orders, shop.geolocation)


def seller_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue, late orders and mean review score per seller. Multi-seller orders count once per seller."""
    shop = Shop(spark, data_dir)
    return sales.aggregate_by_seller(
        Sales.warehouse(shop.orders, shop.items).with_reviews(shop.reviews),
        shop.sellers,
    )


def payment_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transactions, value and instalments per payment type, flagging the undefined type that charts exclude."""
    return sales.aggregate_by_payment_type(Shop(spark, data_dir).payments)


def delivery_by_state(
    spark: SparkSession,
    data_dir: str,
    count: int = 12,
    min_orders: int = delivery.MIN_STATE_ORDERS,
) -> DataFrame:
    """Return the states with the highest late delivery rate, among those with more than ``min_orders`` deliveries."""
    shop = Shop(spark, data_dir)
    states = delivery.summarize_orders_by_state(
        customers.get_customer_orders(shop.orders, shop.customers), min_orders
    )
    return states.orderBy(*descending_order("late_pct", "customer_state")).limit(count)


def repeat_customer_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of unique customers with more than one delivered order."""
    shop = Shop(spark, data_dir)
    return customers.compute_repeat_rate(
        customers.get_customer_orders(shop.orders, shop.customers)
    )


def repeat_purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention for each cohort, defined by first purchase month.

    The overall repeat rate mixes older customers with those who have had no time to return; cohorts separate them.
    """
    shop = Shop(spark, data_dir)
    return customers.build_cohorts(
        customers.get_customer_orders(shop.orders, shop.customers)
    )


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number and percentage of reviews per star rating."""
    return reviews.compute_score_distribution(Shop(spark, data_dir).reviews).orderBy(
        "review_score"
    )


def best_reviewed_categories(
    spark: SparkSession, data_dir: str, count: int = 15, min_pairs: int = 300
) -> DataFrame:
    """Return the top categories by mean review score, among those with more than ``min_pairs`` line-review pairs."""
    shop = Shop(spark, data_dir)
    categories = cleaning.resolve_product_categories(shop.products, shop.translation)
    eligible = reviews.aggregate_by_category(
        shop.items, shop.reviews, categories
    ).filter(f"items_reviewed > {min_pairs}")
    return eligible.orderBy(*descending_order("avg_review_score", "category")).limit(
        count
    )


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers per month and overall (``all``), typically within one percent."""
    shop = Shop(spark, data_dir)
    return sketches.estimate_distinct_buyers(
        customers.get_customer_orders(shop.orders, shop.customers)
    )


def approx_delivery_percentiles(
    spark: SparkSession, data_dir: str, rank_error: float = 0.001
) -> DataFrame:
    """Estimate median and tail delivery days per state, with a relative rank error of at most ``rank_error``."""
    shop = Shop(spark, data_dir)
    return delivery.compute_percentiles(
        customers.get_customer_orders(shop.orders, shop.customers), rank_error
    )


def approx_frequent_products(
    spark: SparkSession, data_dir: str, share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find products in at least ``share`` of all order lines, with counts accurate to ``error * total_lines``."""
    frequent = sketches.estimate_frequent_values(
        Shop(spark, data_dir).items, "product_id", share, error
    )
    return frequent.toDF("product_id", "estimated_lines", "total_lines")
