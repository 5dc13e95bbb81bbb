"""Typed views of the source tables, and aggregations to one row per order or product.

Money is stored as integer cents and an order's mean review score as hundredths of a star, so all sums are
exact. The views expose more columns than any single report needs; Spark prunes the unused ones.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, trim

from quitanda.functions import parsing
from quitanda.functions.arithmetic import divide_half_up
from quitanda.operators.relational import lookup
from quitanda.sources.schemas import ORDERS, ColumnType

IS_DELIVERED = "order_status = 'delivered'"
UNKNOWN = "unknown"


def parse_orders(orders: DataFrame) -> DataFrame:
    """Add wall-clock timestamps, the purchase month, the delivery time in calendar days, and a late-delivery flag."""
    parsed = orders.withColumns(
        {
            "purchased_at": parsing.clock_time("order_purchase_timestamp"),
            "delivered_at": parsing.clock_time("order_delivered_customer_date"),
            "promised_at": parsing.clock_time("order_estimated_delivery_date"),
            "purchase_month": parsing.month("order_purchase_timestamp"),
        }
    )
    return parsed.selectExpr(
        "*",
        "datediff(delivered_at, purchased_at) AS delivery_days",
        "if(delivered_at > promised_at, 1, 0) AS is_late",
    )


def get_delivered_orders(orders: DataFrame) -> DataFrame:
    """Return the warehouse view of sales: parsed orders whose status is exactly ``delivered``."""
    return parse_orders(orders.filter(IS_DELIVERED))


def get_dated_orders(orders: DataFrame) -> DataFrame:
    """Return the curated view: parsed orders of any status that have a purchase timestamp, with the status trimmed."""
    return (
        parse_orders(orders)
        .filter("purchased_at IS NOT NULL")
        .withColumn("order_status", trim("order_status"))
    )


def get_timestamped_orders(orders: DataFrame) -> DataFrame:
    """Return dated orders for external consumers, with all five time columns converted to UTC timestamps."""
    timestamp_cols = {
        column: parsing.utc_time(column)
        for column, column_type in ORDERS.columns.items()
        if column_type is ColumnType.TIME
    }
    derived_cols = [
        "year(purchased_at) AS purchase_year",
        "purchase_month",
        "delivery_days",
        "is_late",
    ]
    return (
        get_dated_orders(orders)
        .withColumns(timestamp_cols)
        .selectExpr(*ORDERS.columns, *derived_cols)
    )


def parse_order_lines(items: DataFrame) -> DataFrame:
    """Parse order lines with amounts in cents. Revenue is price plus freight, or null if either fails to parse."""
    parsed = items.withColumns(
        {
            "order_item_id": parsing.whole("order_item_id"),
            "price_cents": parsing.cents("price"),
            "freight_cents": parsing.cents("freight_value"),
        }
    )
    id_cols = ["order_id", "order_item_id", "product_id", "seller_id"]
    return parsed.selectExpr(
        *id_cols,
        "price_cents",
        "freight_cents",
        "price_cents + freight_cents AS revenue_cents",
    )


def get_priced_lines(items: DataFrame) -> DataFrame:
    """Return the curated view of order lines: only those with a positive price."""
    return parse_order_lines(items).filter("price_cents > 0")


def aggregate_lines(order_lines: DataFrame, *keys: str) -> DataFrame:
    """Aggregate parsed order lines by ``keys`` into an ``items`` count and total amounts.

    ``priced_items`` and ``valued_items`` count the lines with a non-null price and revenue, respectively.
    ``worth_cents`` is the total revenue with negative and unparseable values treated as zero.
    """
    return order_lines.groupBy(*keys).agg(
        expr("count(*) AS items"),
        expr("count(price_cents) AS priced_items"),
        expr("sum(price_cents) AS price_cents"),
        expr("count(revenue_cents) AS valued_items"),
        expr("sum(revenue_cents) AS revenue_cents"),
        expr("sum(greatest(revenue_cents, 0)) AS worth_cents"),
    )


def aggregate_payments_by_order(payments: DataFrame) -> DataFrame:
    """Return the total paid, first payment type, maximum instalment count and payment count for each order."""
    parsed = payments.withColumns(
        {
            "sequence": parsing.whole("payment_sequential"),
            "installments": parsing.whole("payment_installments"),
            "paid_cents": parsing.cents("payment_value"),
        }
    )
    first_payment = expr(
        "min(struct(sequence IS NULL, sequence, payment_type IS NULL, payment_type))"
    )
    return parsed.groupBy("order_id").agg(
        F.sum("paid_cents").alias("paid_cents"),
        first_payment["payment_type"].alias("payment_type"),
        F.max("installments").alias("installments"),
        count("*").alias("payments"),
    )


def aggregate_reviews_by_order(reviews: DataFrame) -> DataFrame:
    """Return each order's review count, and the count, sum and mean of its parseable scores."""
    parsed = reviews.withColumn("stars", parsing.whole("review_score"))
    return parsed.groupBy("order_id").agg(
        count("*").alias("reviews"),
        count("stars").alias("starred_reviews"),
        F.sum("stars").alias("total_stars"),
        divide_half_up("100 * sum(stars)", "count(stars)").alias("review_hundredths"),
    )


def resolve_product_categories(
    products: DataFrame, translation: DataFrame
) -> DataFrame:
    """Resolve each product's ``category`` to its English name, falling back to Portuguese and then ``unknown``."""
    trimmed = products.selectExpr(
        "product_id", "nullif(trim(product_category_name), '') AS product_category_name"
    )
    return lookup(trimmed, translation, "product_category_name", "left").selectExpr(
        "product_id",
        f"coalesce(product_category_name_english, product_category_name, '{UNKNOWN}') AS category",
    )


def with_category(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category`` by ``product_id``. Products missing from the catalogue are ``unknown``, not dropped."""
    joined = lookup(df, categories, "product_id", "left")
    return joined.withColumn("category", expr(f"coalesce(category, '{UNKNOWN}')"))
