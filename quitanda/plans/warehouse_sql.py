"""Reference SQL queries for the ``warehouse`` jobs."""

from quitanda.plans.landing_sql import RECORD_CTES, entity_columns_sql
from quitanda.plans.shared_sql import SOURCE_CTES, time
from quitanda.sources.schemas import ORDERS

DELIVERED_ORDERS = f"""WITH {SOURCE_CTES}
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_delivered_customer_date,
    order_estimated_delivery_date, purchase_month AS purchase_year_month
FROM typed_orders WHERE order_status = 'delivered' AND purchased_at IS NOT NULL"""

PARTITION_SIZES = f"SELECT purchase_year_month, count(*) AS orders FROM ({DELIVERED_ORDERS}) GROUP BY ALL"

PURCHASE_HOURS = f"""WITH {SOURCE_CTES}
SELECT hour(purchased_at)::INTEGER AS purchase_hour, count(*) AS orders
FROM typed_orders WHERE order_status = 'delivered' AND purchase_month BETWEEN '2017-01' AND '2018-08'
GROUP BY purchase_hour"""

MERGED_ORDERS = f"""WITH {RECORD_CTES},
updates AS (
    SELECT {entity_columns_sql(ORDERS, "fields")} FROM records
    WHERE entity = 'orders' AND len(fields) = 8 AND fields[1] NOT IN ('', 'order_id')
    QUALIFY row_number() OVER (PARTITION BY fields[1] ORDER BY landed_at DESC, file_path DESC, position DESC) = 1
),
merged AS (
    SELECT *, 'kept' AS change FROM shop_orders ANTI JOIN updates USING (order_id)
    UNION ALL SELECT *, 'updated' FROM updates SEMI JOIN shop_orders USING (order_id)
    UNION ALL SELECT *, 'inserted' FROM updates ANTI JOIN shop_orders USING (order_id)
)
SELECT order_id, order_status, order_delivered_customer_date,
    strftime({time("order_purchase_timestamp")}, '%Y-%m') AS purchase_month, change
FROM merged"""
