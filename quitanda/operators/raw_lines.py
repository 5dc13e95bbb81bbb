"""Compute quick metrics directly from raw CSV lines, before the clean layer exists.

Lines are split on every comma, ignoring quoting. This is sufficient for entities without free text, and a
line that fails to parse is counted as rejected instead of failing the job.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, expr, split

from quitanda.functions import csv_text, parsing
from quitanda.functions.arithmetic import mean_of_hundredths, cents_to_decimal
from quitanda.operators.cleaning import UNKNOWN
from quitanda.operators.relational import with_column_computed_once
from quitanda.sources.schemas import ITEMS, ORDERS, PAYMENTS, Entity

ITEM_COUNTERS = ("valid", "header", "malformed", "non_positive_price")
ORDER_COUNTERS = ("valid", "header", "malformed", "non_delivered", "missing_timestamp")


def _split_lines(files: DataFrame, entity: Entity) -> DataFrame:
    """Split each non-blank line of the entity's files into columns. ``is_short`` flags lines with too few fields."""
    lines = files.filter(f"entity = '{entity.name}'").select(
        explode(csv_text.split_physical_lines("content")).alias("line")
    )
    with_fields = with_column_computed_once(
        lines.filter("trim(line) != ''"), "fields", split("line", ",")
    )
    column_exprs = {
        column: csv_text.trim_and_unquote(f"get(fields, {index})")
        for index, column in enumerate(entity.columns)
    }
    return with_fields.withColumns(
        {**column_exprs, "is_short": expr(f"size(fields) < {len(entity.columns)}")}
    )


def parse_item_lines(files: DataFrame) -> DataFrame:
    """Parse each raw order item line into its validation status (``counter``), product and revenue."""
    parsed = _split_lines(files, ITEMS).withColumns(
        {
            "price_cents": parsing.cents("price"),
            "freight_cents": parsing.cents("freight_value"),
        }
    )
    return parsed.selectExpr(
        """CASE
            WHEN is_short THEN 'malformed'
            WHEN order_id = 'order_id' THEN 'header'
            WHEN price_cents IS NULL OR freight_cents IS NULL THEN 'malformed'
            WHEN price_cents <= 0 THEN 'non_positive_price'
            ELSE 'valid'
        END AS counter""",
        "product_id",
        "price_cents + freight_cents AS revenue_cents",
    )


def parse_order_lines(files: DataFrame) -> DataFrame:
    """Parse each raw line of the order files into its validation status (``counter``) and purchase month."""
    parsed = _split_lines(files, ORDERS).withColumns(
        {
            "is_undated": parsing.is_blank("order_purchase_timestamp"),
            "purchase_month": parsing.month("order_purchase_timestamp"),
        }
    )
    return parsed.selectExpr(
        """CASE
            WHEN is_short THEN 'malformed'
            WHEN order_id = 'order_id' THEN 'header'
            WHEN order_status != 'delivered' THEN 'non_delivered'
            WHEN is_undated THEN 'missing_timestamp'
            WHEN purchase_month IS NULL THEN 'malformed'
            ELSE 'valid'
        END AS counter""",
        "purchase_month",
    )


def aggregate_with_counters(lines: DataFrame, key: str, *measures: str) -> DataFrame:
    """Count lines and sum their measures, grouping valid lines by ``key`` and rejected lines by counter.

    A single aggregation produces both the job's result and its counters. Unlike accumulators, these counters stay
    exact when tasks are retried.
    """
    grouped = lines.groupBy(
        "counter", expr(f"if(counter = 'valid', {key}, NULL) AS {key}")
    )
    return grouped.agg(
        count("*").alias("lines"),
        *(F.sum(measure).alias(measure) for measure in measures),
    )


def aggregate_payments(files: DataFrame) -> DataFrame:
    """Compute the count, total and mean of non-negative payments per payment type from raw lines."""
    valid_lines = _split_lines(files, PAYMENTS).filter(
        "NOT is_short AND order_id != 'order_id'"
    )
    payments = with_column_computed_once(
        valid_lines, "paid_cents", parsing.cents("payment_value")
    ).filter("paid_cents >= 0")
    return payments.groupBy(
        expr(f"if(payment_type = '', '{UNKNOWN}', payment_type) AS payment_type")
    ).agg(
        count("*").alias("transactions"),
        cents_to_decimal("sum(paid_cents)").alias("total_value"),
        mean_of_hundredths("sum(paid_cents)", "count(*)").alias("avg_value"),
    )
