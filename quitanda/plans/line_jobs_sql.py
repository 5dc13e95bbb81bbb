"""SQL equivalents of the jobs in ``line_jobs``."""

from quitanda.plans.shared_sql import amount, mean, time

_LINE_CTES = rf"""
raw_lines AS (
    SELECT entity, unnest(regexp_split_to_array(regexp_replace(content, '^\x{{FEFF}}', ''), '\r\n|\r|\n')) AS line
    FROM landing_files
),
split_lines AS (
    SELECT entity, [trim(regexp_replace(trim(f, ' '), '^"(.*)"$', '\1'), ' ') FOR f IN string_split(line, ',')] AS f
    FROM raw_lines WHERE trim(line, ' ') != ''
),
item_lines AS (
    SELECT entity, f[3] AS product_id, {amount("f[6]")} AS price, {amount("f[7]")} AS freight,
        CASE WHEN len(f) < 7 THEN 'malformed' WHEN f[1] = 'order_id' THEN 'header'
            WHEN price + freight IS NULL THEN 'malformed' WHEN price <= 0 THEN 'non_positive_price'
            ELSE 'valid' END AS counter
    FROM split_lines WHERE entity = 'order_items'
),
order_lines AS (
    SELECT entity, strftime({time("f[4]")}, '%Y-%m') AS purchase_month,
        CASE WHEN len(f) < 8 THEN 'malformed' WHEN f[1] = 'order_id' THEN 'header'
            WHEN f[3] != 'delivered' THEN 'non_delivered' WHEN f[4] IN ('', '\N') THEN 'missing_timestamp'
            WHEN purchase_month IS NULL THEN 'malformed' ELSE 'valid' END AS counter
    FROM split_lines WHERE entity = 'orders'
),
payment_lines AS (
    SELECT coalesce(nullif(f[3], ''), 'unknown') AS payment_type, {amount("f[5]")} AS paid
    FROM split_lines WHERE entity = 'payments' AND f[1] != 'order_id'
)"""

REVENUE_BY_PRODUCT = f"""WITH {_LINE_CTES}
SELECT product_id, sum(price + freight)::DECIMAL(18, 2) AS revenue
FROM item_lines WHERE counter = 'valid' GROUP BY product_id"""

TOP_RAW_PRODUCTS = f"""
SELECT *, row_number() OVER (ORDER BY revenue DESC, product_id)::INTEGER AS rank
FROM ({REVENUE_BY_PRODUCT}) QUALIFY rank <= 15"""

ORDERS_BY_MONTH = f"""WITH {_LINE_CTES}
SELECT purchase_month, count(*) AS orders FROM order_lines WHERE counter = 'valid' GROUP BY purchase_month"""

PAYMENT_TOTALS = f"""WITH {_LINE_CTES}
SELECT payment_type, count(*) AS transactions, sum(paid)::DECIMAL(18, 2) AS total_value, {mean("paid", 2)} AS avg_value
FROM payment_lines WHERE paid >= 0 GROUP BY payment_type"""

RAW_LINE_COUNTERS = f"""WITH {_LINE_CTES}
SELECT entity, counter, count(*) AS line_count
FROM (SELECT entity, counter FROM item_lines UNION ALL SELECT entity, counter FROM order_lines) GROUP BY ALL"""
