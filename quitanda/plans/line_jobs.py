"""Compute preliminary metrics directly from the raw lines of landing files and write them as TSV."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quitanda.concurrency import run_concurrently
from quitanda.functions.arithmetic import cents_to_decimal
from quitanda.operators import raw_lines
from quitanda.operators.ranking import descending_order, top_n
from quitanda.reporting import log_summary
from quitanda.sources.schemas import ITEMS, ORDERS
from quitanda.sources.scratch import materialise, releasing_scratch
from quitanda.sources.shop import Shop
from quitanda.sources.store import Store

TOP_PRODUCTS_LIMIT = 15


def _sum_counters(aggregates: DataFrame, counter_names: Sequence[str]) -> DataFrame:
    return aggregates.selectExpr(
        *(
            f"coalesce(sum(lines) FILTER (WHERE counter = '{name}'), 0) AS {name}"
            for name in counter_names
        )
    )


def _aggregate_item_lines(shop: Shop) -> DataFrame:
    return raw_lines.aggregate_with_counters(
        raw_lines.parse_item_lines(shop.landing_files), "product_id", "revenue_cents"
    )


def _get_product_revenue(aggregates: DataFrame) -> DataFrame:
    return aggregates.filter("counter = 'valid'").select(
        "product_id", cents_to_decimal("revenue_cents").alias("revenue")
    )


@releasing_scratch()
def revenue_by_product(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sum price and freight per product over the raw order item lines with a positive price.

    The output is hash-partitioned by product and sorted within each partition. Logs the accepted and
    rejected line counts and the top products.
    """
    aggregates = materialise(_aggregate_item_lines(Shop(spark, data_dir)))
    revenue = _get_product_revenue(aggregates)
    partitioned_revenue = revenue.repartition("product_id").sortWithinPartitions(
        "product_id"
    )
    saved_df, *_ = run_concurrently(
        spark,
        lambda: Store(spark, out_dir).save_csv(
            "revenue_by_product", partitioned_revenue, sep="\t", header=False
        ),
        lambda: log_summary(
            "Raw order item lines", _sum_counters(aggregates, raw_lines.ITEM_COUNTERS)
        ),
        lambda: log_summary(
            "Leading products",
            revenue.orderBy(*descending_order("revenue", "product_id")).limit(
                TOP_PRODUCTS_LIMIT
            ),
        ),
    )
    return saved_df


def top_raw_products(
    spark: SparkSession, data_dir: str, count: int = TOP_PRODUCTS_LIMIT
) -> DataFrame:
    """Return the top products by revenue in the raw order item lines, regardless of order status."""
    revenue = _get_product_revenue(_aggregate_item_lines(Shop(spark, data_dir)))
    return top_n(revenue, descending_order("revenue", "product_id"), count)


@releasing_scratch()
def orders_by_month(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Count the raw lines of delivered orders per purchase month, and log why the other lines were rejected."""
    lines = raw_lines.parse_order_lines(Shop(spark, data_dir).landing_files)
    aggregates = materialise(raw_lines.aggregate_with_counters(lines, "purchase_month"))
    monthly_counts = aggregates.filter("counter = 'valid'").selectExpr(
        "purchase_month", "lines AS orders"
    )
    sorted_counts = monthly_counts.orderBy("purchase_month")
    saved_df, _ = run_concurrently(
        spark,
        lambda: Store(spark, out_dir).save_csv(
            "orders_by_month", sorted_counts, sep="\t", header=False
        ),
        lambda: log_summary(
            "Raw order lines", _sum_counters(aggregates, raw_lines.ORDER_COUNTERS)
        ),
    )
    return saved_df


def payment_totals(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute the count, sum and average of raw payments per type, skipping negative and unparseable values."""
    totals = raw_lines.aggregate_payments(Shop(spark, data_dir).landing_files)
    return Store(spark, out_dir).save_csv(
        "payment_totals", totals, sep="\t", header=False
    )


def raw_line_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw order and order item lines by validation status."""
    files = Shop(spark, data_dir).landing_files
    items = raw_lines.parse_item_lines(files).selectExpr(
        f"'{ITEMS.name}' AS entity", "counter"
    )
    orders = raw_lines.parse_order_lines(files).selectExpr(
        f"'{ORDERS.name}' AS entity", "counter"
    )
    return (
        items.union(orders)
        .groupBy("entity", "counter")
        .agg(F.count("*").alias("line_count"))
    )
