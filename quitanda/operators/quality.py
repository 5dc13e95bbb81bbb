"""Data quality checks for source tables and derived metrics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, count_if, expr, lit, struct

from quitanda.functions import parsing
from quitanda.functions.arithmetic import cents_to_decimal
from quitanda.operators import cleaning
from quitanda.operators.relational import lookup, union_by_name
from quitanda.operators.sales import Sales
from quitanda.sources.schemas import Entity, ColumnType

_PARSERS = {
    ColumnType.TIME: parsing.clock_time,
    ColumnType.AMOUNT: parsing.cents,
    ColumnType.WHOLE: parsing.whole,
    ColumnType.DEGREES: parsing.degrees,
}


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each named table."""
    return union_by_name(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def profile_columns(df: DataFrame, entity: Entity) -> DataFrame:
    """Count null, blank and unparseable values for every schema column in a single pass."""

    def build_column_stats(column: str, column_type: ColumnType) -> Column:
        parsed_count = (
            count(_PARSERS[column_type](column))
            if column_type in _PARSERS
            else expr("CAST(NULL AS BIGINT)")
        )
        return struct(
            lit(column), count(column), count_if(parsing.is_blank(column)), parsed_count
        )

    column_stats = array(
        *(
            build_column_stats(column, column_type)
            for column, column_type in entity.columns.items()
        )
    )
    return (
        df.agg(count("*").alias("row_count"), column_stats.alias("columns"))
        .selectExpr(
            "row_count",
            "inline(columns) AS (column_name, present, blank_values, readable)",
        )
        .selectExpr(
            f"'{entity.table}' AS table_name",
            "column_name",
            "row_count",
            "row_count - present AS null_values",
            "blank_values",
            "coalesce(present - blank_values - readable, 0) AS unreadable_values",
        )
    )


def count_non_null_values(df: DataFrame, entity: Entity) -> DataFrame:
    """Return the table's row count and the non-null count of every schema column."""
    counts_sql = ", ".join(f"'{column}', count({column})" for column in entity.columns)
    return (
        df.selectExpr("count(*) AS row_count", f"map({counts_sql}) AS filled")
        .selectExpr(
            f"'{entity.name}' AS entity",
            "explode(filled) AS (column_name, filled_values)",
            "row_count",
        )
        .select("entity", "column_name", "row_count", "filled_values")
    )


def deduplicate_with_counts(df: DataFrame) -> DataFrame:
    """Deduplicate rows, counting occurrences in ``copies``. Duplicates are partially aggregated before the shuffle."""
    return df.groupBy(*df.columns).agg(count("*").alias("copies"))


def reconcile_revenue(
    orders: DataFrame, items: DataFrame, customers: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compare delivered revenue under the warehouse and curated definitions by month, category and state.

    Both definitions and all three dimensions are computed in one pass over the order lines. Category revenue is
    pre-aggregated per product, so only those totals are joined to the catalogue.
    """
    candidate_sales = Sales(
        cleaning.parse_orders(orders.filter("trim(order_status) = 'delivered'")),
        cleaning.parse_order_lines(items),
    )
    member_revenue = (
        candidate_sales.with_customers(customers, "left")
        .per_line()
        .selectExpr(
            "revenue_cents",
            "(purchase_month IS NOT NULL AND price_cents > 0) IS TRUE AS in_curated",
            f"""stack(3,
                'month', purchase_month, NULL, {cleaning.IS_DELIVERED},
                'state', customer_state, NULL, {cleaning.IS_DELIVERED} AND customer_unique_id IS NOT NULL,
                'category', NULL, product_id, {cleaning.IS_DELIVERED}
            ) AS (dimension, member, product_id, in_warehouse)""",
        )
        .groupBy("dimension", "member", "product_id", "in_warehouse", "in_curated")
        .agg(F.sum("revenue_cents").alias("revenue_cents"))
    )
    enriched = lookup(member_revenue, categories, "product_id", "left").selectExpr(
        "dimension",
        f"coalesce(member, category, '{cleaning.UNKNOWN}') AS member",
        "in_warehouse AND (dimension != 'category' OR category IS NOT NULL) AS in_warehouse",
        "in_curated",
        "coalesce(revenue_cents, 0) AS revenue_cents",
    )
    totals = (
        enriched.filter("in_warehouse OR in_curated")
        .groupBy("dimension", "member")
        .agg(
            expr("sum(if(in_warehouse, revenue_cents, 0)) AS warehouse"),
            expr("sum(if(in_curated, revenue_cents, 0)) AS curated"),
        )
    )
    return totals.select(
        "dimension",
        "member",
        cents_to_decimal("warehouse").alias("warehouse_revenue"),
        cents_to_decimal("curated").alias("curated_revenue"),
        cents_to_decimal("curated - warehouse").alias("difference"),
        expr("curated = warehouse AS agrees"),
    )


def reconcile_payments(items: DataFrame, payments: DataFrame) -> DataFrame:
    """Compare each order's billed and paid amounts, returning order counts and totals per ``outcome``."""
    billed = cleaning.parse_order_lines(items).selectExpr(
        "order_id", "revenue_cents AS billed"
    )
    paid = payments.select("order_id", parsing.cents("payment_value").alias("paid"))
    per_order = union_by_name([billed, paid]).groupBy("order_id")
    totals = per_order.agg(
        F.sum("billed").alias("billed"),
        F.sum("paid").alias("paid"),
        expr("any(billed IS NULL AND paid IS NULL) AS has_unreadable"),
    )
    outcome_sql = """CASE
        WHEN has_unreadable THEN 'unreadable_amount'
        WHEN billed IS NULL THEN 'without_lines'
        WHEN paid IS NULL THEN 'without_payment'
        WHEN paid < billed THEN 'underpaid'
        WHEN paid > billed THEN 'overpaid'
        ELSE 'settled'
    END AS outcome"""
    return totals.groupBy(expr(outcome_sql)).agg(
        count("*").alias("orders"),
        cents_to_decimal("sum(billed)").alias("billed"),
        cents_to_decimal("sum(paid)").alias("paid"),
    )
