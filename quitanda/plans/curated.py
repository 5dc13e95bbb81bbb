"""The curated layer: cleaned orders and order lines, the fact table that joins them, and reports built on it.

The curated rules are stricter than the warehouse's: a line must have a positive price, its order must have a
purchase timestamp, and statuses are trimmed. Reports read the fact table stored in ``out_dir``. If it is missing,
they apply the same rules to just the source tables they need, which gives identical results.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from quitanda.concurrency import run_concurrently
from quitanda.functions.arithmetic import cents_to_decimal
from quitanda.operators import cleaning, delivery, fact, quality, reviews, sales
from quitanda.operators.cleaning import IS_DELIVERED
from quitanda.operators.ranking import descending_order
from quitanda.operators.relational import split_by_bloom_filter
from quitanda.operators.sales import Sales
from quitanda.reporting import log_summary
from quitanda.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    TRANSLATION,
    Entity,
)
from quitanda.sources.shop import Shop
from quitanda.sources.store import Store, read_stored_output

FACT_TABLE = "curated_fact"
FACT_SOURCES = (ORDERS, ITEMS, CUSTOMERS, PRODUCTS, TRANSLATION, PAYMENTS, REVIEWS)


class FactRowCountError(RuntimeError):
    """Raised when the fact table joins duplicate or drop order lines."""


def join_order_lines(shop: Shop, orders: DataFrame | None = None) -> DataFrame:
    """Join the valid lines of ``orders`` (default: all orders) to customers, payments, reviews and categories."""
    categories = cleaning.resolve_product_categories(shop.products, shop.translation)
    curated_sales = Sales.curated(orders or shop.orders, shop.items)
    return fact.enrich_lines(
        curated_sales, shop.customers, shop.payments, shop.reviews, categories
    )


def join_order_lines_for_subset(shop: Shop, orders: DataFrame) -> DataFrame:
    """Like ``join_order_lines``, for a small subset of orders. Bloom filters prune the inputs before the joins."""
    items, payments, order_reviews = (
        split_by_bloom_filter(df, orders, "order_id")[0]
        for df in (shop.items, shop.payments, shop.reviews)
    )
    customers, _ = split_by_bloom_filter(shop.customers, orders, "customer_id")
    categories = cleaning.resolve_product_categories(shop.products, shop.translation)
    return fact.enrich_lines(
        Sales.curated(orders, items), customers, payments, order_reviews, categories
    )


def write_and_validate_fact(
    shop: Shop, write_fact: Callable[[], DataFrame]
) -> DataFrame:
    """Call ``write_fact`` and raise unless the stored table it returns has one row per valid order line."""
    sources = {entity.table: shop.table(entity.table) for entity in FACT_SOURCES}
    fact_df, _, (line_counts,) = run_concurrently(
        shop.spark,
        write_fact,
        lambda: log_summary("Source tables", quality.count_table_rows(sources)),
        lambda: log_summary(
            "Order lines", fact.count_line_outcomes(shop.orders, shop.items)
        ),
    )
    row_count = fact_df.count()
    if row_count != line_counts.kept_rows:
        raise FactRowCountError(
            f"The fact has {row_count} rows for {line_counts.kept_rows} kept order lines"
        )
    return fact_df


def _get_fact_orders(shop: Shop, out_dir: str | None, join_entity: Entity) -> DataFrame:
    """Return curated sales at order grain, including at least the columns derived from ``join_entity``."""
    if fact_df := read_stored_output(shop.spark, out_dir, FACT_TABLE, fact.FACT_SCHEMA):
        return fact.fact_to_orders(fact_df)
    curated_sales = Sales.curated(shop.orders, shop.items)
    if join_entity is PAYMENTS:
        return curated_sales.with_payments(shop.payments).per_order()
    if join_entity is REVIEWS:
        return curated_sales.with_reviews(shop.reviews).per_order()
    return curated_sales.with_customers(shop.customers, "left").per_order()


def _aggregate_delivered_categories(shop: Shop, out_dir: str | None) -> DataFrame:
    if fact_df := read_stored_output(shop.spark, out_dir, FACT_TABLE, fact.FACT_SCHEMA):
        return sales.aggregate_categories_with_reviews(
            fact.fact_to_lines(fact_df).filter(IS_DELIVERED)
        )
    lines = (
        Sales.curated(shop.orders, shop.items)
        .delivered()
        .with_reviews(shop.reviews)
        .per_line()
    )
    categories = cleaning.resolve_product_categories(shop.products, shop.translation)
    return sales.aggregate_categories_with_reviews(
        sales.aggregate_products_with_reviews(lines, categories)
    )


def curated_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write one row per valid order line, with its customer, category, payment and review, partitioned by month.

    The job fails if the stored row count differs from the number of valid lines, for example when a
    source has duplicate values in a key that should be unique.
    """
    shop = Shop(spark, data_dir)
    fact_df = fact.select_fact_columns(join_order_lines(shop))
    return write_and_validate_fact(
        shop,
        lambda: Store(spark, out_dir).save_partitioned(
            FACT_TABLE, fact_df, "purchase_month"
        ),
    )


def join_cardinality_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile order lines with the fact table, counting dropped lines by reason and unmatched join keys."""
    shop = Shop(spark, data_dir)
    return fact.audit_cardinality(
        fact.count_line_outcomes(shop.orders, shop.items), join_order_lines(shop)
    )


def clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders that have a purchase timestamp, with UTC timestamps, month, delivery days and a late flag."""
    return cleaning.get_timestamped_orders(Shop(spark, data_dir).orders)


def clean_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order lines that have a positive price, with decimal amounts and line revenue."""
    return cleaning.get_priced_lines(Shop(spark, data_dir).items).select(
        "order_id",
        "order_item_id",
        "product_id",
        "seller_id",
        cents_to_decimal("price_cents", digits=12).alias("price"),
        cents_to_decimal("freight_cents", digits=12).alias("freight_value"),
        cents_to_decimal("revenue_cents").alias("line_revenue"),
    )


def product_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each product's reporting category: the English name, falling back to Portuguese, then ``unknown``."""
    shop = Shop(spark, data_dir)
    return cleaning.resolve_product_categories(shop.products, shop.translation)


def order_payment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's total paid, first payment type by sequence number, and maximum number of instalments."""
    return cleaning.aggregate_payments_by_order(Shop(spark, data_dir).payments).select(
        "order_id",
        cents_to_decimal("paid_cents").alias("order_value"),
        "payment_type",
        "installments",
    )


def order_review_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's review count and mean score, ignoring unparseable scores."""
    return cleaning.aggregate_reviews_by_order(Shop(spark, data_dir).reviews).select(
        "order_id", "reviews", expr("review_hundredths / 100 AS avg_review_score")
    )


def monthly_order_value(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the delivered order count, GMV and line-weighted mean payment total per purchase month."""
    orders = _get_fact_orders(Shop(spark, data_dir), out_dir, PAYMENTS).filter(
        IS_DELIVERED
    )
    return sales.aggregate_with_payments(orders, "purchase_month").withColumnRenamed(
        "revenue", "gmv"
    )


def revenue_by_payment_type(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return order count, revenue and line-weighted mean payment total by first payment type, for all statuses."""
    return sales.aggregate_with_payments(
        _get_fact_orders(Shop(spark, data_dir), out_dir, PAYMENTS), "payment_type"
    )


def category_summary_export(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export delivered items, revenue and mean review score per category as CSV, sorted by descending revenue."""
    sort_columns = descending_order("revenue", "category")
    categories = _aggregate_delivered_categories(
        Shop(spark, data_dir), out_dir
    ).orderBy(*sort_columns)
    exported_df = Store(spark, out_dir).save_csv("category_summary", categories)
    log_summary("Leading categories", exported_df.orderBy(*sort_columns).limit(10))
    return exported_df


def curated_top_states(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, count: int = 10
) -> DataFrame:
    """Return the top customer states by delivered revenue. Unmatched customers are grouped under a null state."""
    orders = _get_fact_orders(Shop(spark, data_dir), out_dir, CUSTOMERS).filter(
        IS_DELIVERED
    )
    return (
        sales.aggregate_by_state(orders)
        .drop("avg_order_value")
        .orderBy(*descending_order("revenue", "customer_state"))
        .limit(count)
    )


def late_lines_by_state(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = 10,
    min_orders: int = delivery.MIN_STATE_ORDERS,
) -> DataFrame:
    """Return the top states by late lines per order, among those with more than ``min_orders`` deliveries."""
    orders = _get_fact_orders(Shop(spark, data_dir), out_dir, CUSTOMERS).filter(
        IS_DELIVERED
    )
    return (
        delivery.summarize_lines_by_state(orders, min_orders)
        .orderBy(*descending_order("late_pct", "customer_state"))
        .limit(count)
    )


def review_score_by_lateness(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compare the mean review score of order lines delivered late and on time."""
    return reviews.aggregate_by_lateness(
        _get_fact_orders(Shop(spark, data_dir), out_dir, REVIEWS)
    )
