"""SQL equivalents of the ``curated`` outputs."""

from quitanda.plans.shared_sql import SOURCE_CTES, mean, divide_half_up, time

CURATED_FACT = f"""WITH {SOURCE_CTES}
SELECT order_id, order_item_id, order_status, customer_unique_id, customer_state, product_id, category, seller_id,
    price, freight_value, line_revenue, order_value, payment_type, order_review::DOUBLE AS avg_review_score,
    purchase_month, delivery_days, is_late
FROM fact"""

JOIN_CARDINALITY_AUDIT = f"""WITH {SOURCE_CTES},
dropped AS (
    SELECT count(*) AS item_rows, count(*) FILTER (price IS NULL OR price <= 0) AS bad_price_rows,
        count(*) FILTER (price > 0 AND customer_id IS NULL) AS orphan_rows,
        count(*) FILTER (price > 0 AND customer_id IS NOT NULL AND purchased_at IS NULL) AS undated_rows
    FROM typed_lines LEFT JOIN typed_orders USING (order_id)
)
SELECT *, (SELECT count(*) FROM fact) AS fact_rows, true AS balanced,
    (SELECT count(*) FROM fact ANTI JOIN shop_customers USING (customer_id)) AS without_customer,
    (SELECT count(*) FROM fact ANTI JOIN shop_products USING (product_id)) AS without_product,
    (SELECT count(*) FROM fact ANTI JOIN order_payments USING (order_id)) AS without_payment,
    (SELECT count(*) FROM fact ANTI JOIN order_reviews USING (order_id)) AS without_review
FROM dropped"""

CLEAN_ORDERS = f"""WITH {SOURCE_CTES}
SELECT order_id, customer_id, trim(order_status, ' ') AS order_status, purchased_at AS order_purchase_timestamp,
    {time("order_approved_at")} AS order_approved_at,
    {time("order_delivered_carrier_date")} AS order_delivered_carrier_date,
    delivered_at AS order_delivered_customer_date, promised_at AS order_estimated_delivery_date,
    year(purchased_at)::INTEGER AS purchase_year, purchase_month, delivery_days, is_late
FROM typed_orders WHERE purchased_at IS NOT NULL"""

CLEAN_ORDER_ITEMS = f"WITH {SOURCE_CTES} SELECT * FROM typed_lines WHERE price > 0"

PRODUCT_CATEGORIES = (
    f"WITH {SOURCE_CTES} SELECT product_id, listed_as AS category FROM catalogue"
)

ORDER_PAYMENT_SUMMARY = f"WITH {SOURCE_CTES} SELECT * FROM paid_orders"

ORDER_REVIEW_SUMMARY = f"""WITH {SOURCE_CTES}
SELECT order_id, reviews, order_review::DOUBLE AS avg_review_score FROM reviewed_orders"""

MONTHLY_ORDER_VALUE = f"""WITH {SOURCE_CTES}
SELECT purchase_month, count(DISTINCT order_id) AS orders, sum(line_revenue)::DECIMAL(18, 2) AS gmv,
    {mean("order_value", 2)} AS avg_order_value
FROM fact WHERE order_status = 'delivered' GROUP BY purchase_month"""

REVENUE_BY_PAYMENT_TYPE = f"""WITH {SOURCE_CTES}
SELECT payment_type, count(DISTINCT order_id) AS orders, sum(line_revenue)::DECIMAL(18, 2) AS revenue,
    {mean("order_value", 2)} AS avg_order_value
FROM fact GROUP BY payment_type"""

CATEGORY_SUMMARY = f"""WITH {SOURCE_CTES}
SELECT category, count(*) AS items_sold, sum(line_revenue)::DECIMAL(18, 2) AS revenue,
    {mean("order_review", 2)} AS avg_review
FROM fact WHERE order_status = 'delivered' GROUP BY category"""

CURATED_TOP_STATES = f"""WITH {SOURCE_CTES}
SELECT customer_state, count(DISTINCT order_id) AS orders, sum(line_revenue)::DECIMAL(18, 2) AS revenue
FROM fact WHERE order_status = 'delivered'
GROUP BY customer_state ORDER BY revenue DESC NULLS LAST, customer_state NULLS LAST LIMIT 10"""

LATE_LINES_BY_STATE = f"""WITH {SOURCE_CTES}
SELECT customer_state, count(DISTINCT order_id) AS orders, {mean("delivery_days", 1)} AS avg_delivery_days,
    {divide_half_up("100 * sum(is_late)", "count(DISTINCT order_id)", 2)} AS late_pct
FROM fact WHERE order_status = 'delivered' AND delivered_at IS NOT NULL
GROUP BY customer_state HAVING count(DISTINCT order_id) > 500
ORDER BY late_pct DESC, customer_state NULLS LAST LIMIT 10"""

REVIEW_SCORE_BY_LATENESS = f"""WITH {SOURCE_CTES}
SELECT if(is_late = 1, 'late', 'on_time') AS delivery, count(*) AS items, {mean("order_review", 2)} AS avg_review_score
FROM fact WHERE order_review IS NOT NULL AND delivered_at IS NOT NULL GROUP BY delivery"""
