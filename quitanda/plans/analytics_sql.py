"""Reference SQL queries for the ``analytics`` jobs."""

from quitanda.plans.shared_sql import (
    SOURCE_CTES,
    degrees,
    mean,
    divide_half_up,
    zip_code,
)

MONTHLY_GMV = f"""WITH {SOURCE_CTES}
SELECT purchase_month, count(DISTINCT order_id) AS orders, count(*) AS items, sum(line_revenue)::DECIMAL(18, 2) AS gmv
FROM sold GROUP BY purchase_month"""

TOP_CATEGORIES = f"""WITH {SOURCE_CTES}
SELECT category, count(*) AS items_sold, sum(line_revenue)::DECIMAL(18, 2) AS revenue,
    {mean("price", 2)} AS avg_item_price
FROM sold WHERE listed_as IS NOT NULL GROUP BY category ORDER BY revenue DESC NULLS LAST, category LIMIT 15"""

TOP_CATEGORIES_PER_MONTH = f"""WITH {SOURCE_CTES}
SELECT purchase_month,
    row_number() OVER (PARTITION BY purchase_month ORDER BY sum(line_revenue) DESC NULLS LAST, category)::INT AS rank,
    category, sum(line_revenue)::DECIMAL(18, 2) AS revenue
FROM sold WHERE listed_as IS NOT NULL AND purchase_month IS NOT NULL
GROUP BY purchase_month, category QUALIFY rank <= 5"""

TOP_STATES = f"""WITH {SOURCE_CTES}
SELECT customer_state, count(DISTINCT order_id) AS orders, sum(line_revenue)::DECIMAL(18, 2) AS revenue,
    {divide_half_up("sum(line_revenue)", "count(DISTINCT order_id)", 2)} AS avg_order_value
FROM sold WHERE customer_unique_id IS NOT NULL
GROUP BY customer_state ORDER BY revenue DESC NULLS LAST, customer_state NULLS LAST LIMIT 12"""

ZIP_REVENUE_MAP = f"""WITH {SOURCE_CTES},
points AS (
    SELECT DISTINCT {zip_code("geolocation_zip_code_prefix")} AS zip,
        {degrees("geolocation_lat")} AS lat, {degrees("geolocation_lng")} AS lng
    FROM geolocation
),
centres AS (
    SELECT zip, count(*) AS points, sum(lat)::TEXT::DOUBLE / count(*) AS lat, sum(lng)::TEXT::DOUBLE / count(*) AS lng
    FROM points WHERE lat IS NOT NULL AND lng IS NOT NULL GROUP BY zip
),
areas AS (
    SELECT {zip_code("customer_zip_code_prefix")} AS zip, count(DISTINCT order_id) AS orders,
        sum(line_revenue)::DECIMAL(18, 2) AS revenue
    FROM sold GROUP BY zip
)
SELECT zip, orders, revenue, coalesce(points, 0) AS points, lat, lng
FROM areas LEFT JOIN centres USING (zip) WHERE zip IS NOT NULL"""

SELLER_SCORECARD = f"""WITH {SOURCE_CTES},
volumes AS (SELECT seller_id, count(*) AS items, sum(line_revenue)::DECIMAL(18, 2) AS revenue FROM sold GROUP BY ALL),
service AS (
    SELECT seller_id, count(*) AS orders, sum(is_late)::BIGINT AS late_orders, {mean("order_review", 2)} AS avg_review
    FROM (SELECT DISTINCT seller_id, order_id, is_late, order_review FROM sold) GROUP BY seller_id
)
SELECT seller_id, seller_state, items, orders, revenue, late_orders, avg_review
FROM volumes JOIN service USING (seller_id) LEFT JOIN shop_sellers USING (seller_id)"""

PAYMENT_MIX = f"""WITH {SOURCE_CTES}
SELECT payment_type, count(*) AS transactions, sum(paid)::DECIMAL(18, 2) AS total_value, {mean("paid", 2)} AS avg_value,
    {mean("installments", 2)} AS avg_installments, payment_type IS DISTINCT FROM 'not_defined' AS charted
FROM typed_payments GROUP BY payment_type"""

DELIVERY_BY_STATE = f"""WITH {SOURCE_CTES}
SELECT customer_state, count(*) AS delivered_orders, {mean("delivery_days", 1)} AS avg_delivery_days,
    sum(is_late)::BIGINT AS late_orders, {mean("100 * is_late", 2)} AS late_pct
FROM typed_orders WHERE order_status = 'delivered' AND delivered_at IS NOT NULL AND customer_unique_id IS NOT NULL
GROUP BY customer_state HAVING count(*) > 500 ORDER BY late_pct DESC, customer_state NULLS LAST LIMIT 12"""

REPEAT_CUSTOMER_RATE = f"""WITH {SOURCE_CTES},
persons AS (
    SELECT count(DISTINCT order_id) AS orders FROM typed_orders
    WHERE order_status = 'delivered' AND customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
SELECT count(*) AS total_customers, count(*) FILTER (orders > 1) AS repeat_customers,
    coalesce({mean("if(orders > 1, 100, 0)", 2)}, 0) AS repeat_rate_pct
FROM persons"""

REPEAT_PURCHASE_COHORTS = f"""WITH {SOURCE_CTES},
visits AS (
    SELECT customer_unique_id AS person, purchase_month, min(purchase_month) OVER (PARTITION BY person) AS cohort_month
    FROM typed_orders WHERE order_status = 'delivered' AND person IS NOT NULL AND purchase_month IS NOT NULL
),
sizes AS (SELECT cohort_month, count(DISTINCT person) AS cohort_size FROM visits GROUP BY cohort_month)
SELECT cohort_month, purchase_month, count(DISTINCT person) AS buyers, cohort_size,
    {divide_half_up("100 * buyers", "cohort_size", 2)} AS active_pct
FROM visits JOIN sizes USING (cohort_month) GROUP BY cohort_month, purchase_month, cohort_size"""

REVIEW_SCORE_DISTRIBUTION = f"""WITH {SOURCE_CTES}
SELECT stars AS review_score, count(*) AS reviews, {divide_half_up("100 * count(*)", "sum(count(*)) OVER ()", 2)} AS pct
FROM typed_reviews GROUP BY stars"""

BEST_REVIEWED_CATEGORIES = f"""WITH {SOURCE_CTES}
SELECT listed_as AS category, {mean("stars", 2)} AS avg_review_score, count(*) AS items_reviewed
FROM order_items JOIN typed_reviews USING (order_id) JOIN catalogue USING (product_id)
GROUP BY listed_as HAVING count(*) > 300 ORDER BY avg_review_score DESC NULLS LAST, category LIMIT 15"""
