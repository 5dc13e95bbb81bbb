"""SQL equivalents of the ``quality`` jobs."""

from quitanda.plans.shared_sql import SOURCE_CTES, amount, degrees, time, whole
from quitanda.sources.schemas import ENTITIES, ColumnType

_PARSERS = {
    ColumnType.TEXT: str,
    ColumnType.TIME: time,
    ColumnType.AMOUNT: amount,
    ColumnType.WHOLE: whole,
    ColumnType.DEGREES: degrees,
}

SOURCE_ROW_COUNTS = " UNION ALL ".join(
    f"SELECT '{entity.table}' AS table_name, count(*) AS row_count FROM {entity.table}"
    for entity in ENTITIES
)

NULL_PROFILE = " UNION ALL ".join(
    rf"""
    SELECT '{entity.table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
        count(*) FILTER (value IS NULL) AS null_values,
        count(*) FILTER (trim(value, ' ') IN ('', '\N')) AS blank_values,
        count(*) FILTER (trim(value, ' ') NOT IN ('', '\N') AND {_PARSERS[column_type]("value")} IS NULL) AS unreadable_values
    FROM (SELECT {column} AS value FROM {entity.table})"""
    for entity in ENTITIES
    for column, column_type in entity.columns.items()
)

REVENUE_RECONCILIATION = f"""WITH {SOURCE_CTES},
sides AS (
    SELECT *, true AS is_curated FROM fact WHERE order_status = 'delivered' UNION ALL SELECT *, false FROM sold
),
members AS (
    SELECT 'month' AS dimension, purchase_month AS name, * FROM sides
    UNION ALL SELECT 'category', category, * FROM sides WHERE is_curated OR listed_as IS NOT NULL
    UNION ALL SELECT 'state', customer_state, * FROM sides WHERE is_curated OR customer_unique_id IS NOT NULL
)
SELECT dimension, coalesce(name, 'unknown') AS member,
    coalesce(sum(line_revenue) FILTER (NOT is_curated), 0)::DECIMAL(18, 2) AS warehouse_revenue,
    coalesce(sum(line_revenue) FILTER (is_curated), 0)::DECIMAL(18, 2) AS curated_revenue,
    (curated_revenue - warehouse_revenue)::DECIMAL(18, 2) AS difference, difference = 0 AS agrees
FROM members GROUP BY dimension, member"""

PAYMENT_RECONCILIATION = f"""WITH {SOURCE_CTES},
bills AS (SELECT order_id, sum(line_revenue) AS bill FROM typed_lines GROUP BY order_id),
unreadable AS (
    SELECT order_id FROM typed_lines WHERE line_revenue IS NULL
    UNION SELECT order_id FROM typed_payments WHERE paid IS NULL
)
SELECT CASE WHEN order_id IN (FROM unreadable) THEN 'unreadable_amount' WHEN bill IS NULL THEN 'without_lines'
        WHEN order_value IS NULL THEN 'without_payment' WHEN order_value = bill THEN 'settled'
        ELSE if(order_value < bill, 'underpaid', 'overpaid') END AS outcome,
    count(*) AS orders, sum(bill)::DECIMAL(18, 2) AS billed, sum(order_value)::DECIMAL(18, 2) AS paid
FROM bills FULL JOIN paid_orders USING (order_id) GROUP BY outcome"""

DUPLICATE_COUNTS = " UNION ALL ".join(
    f"""
    SELECT '{table}' AS table_name, coalesce(sum(copies), 0)::BIGINT AS rows_in, count(*) AS rows_out,
        count(*) FILTER (copies > 1) AS repeated_rows
    FROM (SELECT *, count(*) AS copies FROM {table} GROUP BY ALL)"""
    for table in ("order_items", "order_payments", "order_reviews", "geolocation")
)
