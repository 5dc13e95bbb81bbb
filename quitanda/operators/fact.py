"""The curated fact table: one row per valid order line, denormalised for reporting."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from quitanda.functions.arithmetic import cents_to_decimal
from quitanda.operators import cleaning
from quitanda.operators.relational import lookup, combine_summaries
from quitanda.operators.sales import Sales

FACT_SCHEMA = """
    order_id STRING, order_item_id INT, order_status STRING, customer_unique_id STRING, customer_state STRING,
    product_id STRING, category STRING, seller_id STRING, price DECIMAL(12, 2), freight_value DECIMAL(12, 2),
    line_revenue DECIMAL(18, 2), order_value DECIMAL(18, 2), payment_type STRING, avg_review_score DOUBLE,
    purchase_month STRING, delivery_days INT, is_late INT
"""
_ORDER_COLUMNS = (
    "order_status",
    "purchase_month",
    "delivery_days",
    "is_late",
    "customer_state",
    "payment_type",
    "paid_cents",
    "review_hundredths",
)


def enrich_lines(
    sales: Sales,
    customers: DataFrame,
    payments: DataFrame,
    reviews: DataFrame,
    categories: DataFrame,
) -> DataFrame:
    """Left-join categories, payments, reviews and customers onto the curated order lines.

    Payments, reviews and customers are joined at order level, where there are fewer rows, and categories are
    joined while the lines are still narrow. Only the final join produces wide rows.
    """
    categorised = Sales(
        sales.orders, lookup(sales.lines, categories, "product_id", "left")
    )
    return (
        categorised.with_payments(payments)
        .with_reviews(reviews)
        .with_customers(customers, "left")
        .per_line()
    )


def select_fact_columns(enriched_lines: DataFrame) -> DataFrame:
    """Project ``enrich_lines`` output onto the published fact table schema."""
    return enriched_lines.select(
        "order_id",
        "order_item_id",
        "order_status",
        "customer_unique_id",
        "customer_state",
        "product_id",
        expr(f"coalesce(category, '{cleaning.UNKNOWN}') AS category"),
        "seller_id",
        cents_to_decimal("price_cents", digits=12).alias("price"),
        cents_to_decimal("freight_cents", digits=12).alias("freight_value"),
        cents_to_decimal("revenue_cents").alias("line_revenue"),
        cents_to_decimal("paid_cents").alias("order_value"),
        "payment_type",
        expr("review_hundredths / 100 AS avg_review_score"),
        "purchase_month",
        "delivery_days",
        "is_late",
    )


def fact_to_lines(fact_table: DataFrame) -> DataFrame:
    """Add integer measures to the stored fact rows so that reports can aggregate them exactly."""
    return fact_table.selectExpr(
        "*",
        "1 AS items",
        "bigint(100 * line_revenue) AS revenue_cents",
        "bigint(100 * order_value) AS paid_cents",
        "int(avg_review_score IS NOT NULL) AS reviewed_items",
        "bigint(rint(100 * avg_review_score)) AS review_hundredths",
    )


def fact_to_orders(fact_table: DataFrame) -> DataFrame:
    """Aggregate the stored fact table to order-level sales with payment, review and customer columns."""
    per_order = fact_to_lines(fact_table).groupBy("order_id", *_ORDER_COLUMNS)
    return per_order.agg(
        count("*").alias("items"), F.sum("revenue_cents").alias("revenue_cents")
    )


def count_line_outcomes(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return one row counting all lines, valid lines, and dropped lines by their first failed check.

    The counts are computed independently of the fact table's joins so that the two can be reconciled.
    """
    per_order = (
        cleaning.parse_order_lines(items)
        .groupBy("order_id")
        .agg(count("*").alias("lines"), expr("count_if(price_cents > 0) AS priced"))
    )
    known_orders = (
        cleaning.parse_orders(orders)
        .groupBy("order_id")
        .agg(expr("any(purchased_at IS NOT NULL) AS dated"))
    )
    return per_order.join(known_orders, "order_id", "left").selectExpr(
        "coalesce(sum(lines), 0) AS item_rows",
        "coalesce(sum(lines - priced), 0) AS bad_price_rows",
        "coalesce(sum(priced) FILTER (WHERE dated IS NULL), 0) AS orphan_rows",
        "coalesce(sum(priced) FILTER (WHERE NOT dated), 0) AS undated_rows",
        "coalesce(sum(priced) FILTER (WHERE dated), 0) AS kept_rows",
    )


def audit_cardinality(
    outcome_counts: DataFrame, enriched_lines: DataFrame
) -> DataFrame:
    """Return one row that reconciles ``count_line_outcomes`` with ``enrich_lines`` and counts unmatched lines."""
    fact_counts = enriched_lines.selectExpr(
        "count(*) AS fact_rows",
        "count_if(customer_unique_id IS NULL) AS without_customer",
        "count_if(category IS NULL) AS without_product",
        "count_if(payments IS NULL) AS without_payment",
        "count_if(reviews IS NULL) AS without_review",
    )
    return combine_summaries(outcome_counts, fact_counts).selectExpr(
        "item_rows",
        "bad_price_rows",
        "orphan_rows",
        "undated_rows",
        "fact_rows",
        "fact_rows + bad_price_rows + orphan_rows + undated_rows = item_rows AS balanced",
        "without_customer",
        "without_product",
        "without_payment",
        "without_review",
    )
