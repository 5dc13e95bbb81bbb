"""SQL equivalents of the ``dashboard`` outputs."""

from quitanda.functions.labels import STATE_NAMES
from quitanda.plans.analytics_sql import (
    MONTHLY_GMV,
    PAYMENT_MIX,
    REPEAT_CUSTOMER_RATE,
    REVIEW_SCORE_DISTRIBUTION,
)
from quitanda.plans.recommendations_sql import LIST_STATISTICS
from quitanda.plans.shared_sql import SOURCE_CTES, mean, divide_half_up

_LABELLED_CTES = f"""{SOURCE_CTES},
labelled AS (
    SELECT *, coalesce((MAP {STATE_NAMES})[customer_state], customer_state) AS state_name,
        customer_state || ' - ' || state_name AS label,
        floor((epoch(delivered_at) - epoch(purchased_at)) / 86400)::BIGINT AS elapsed_days
    FROM sold WHERE customer_state IS NOT NULL
)"""

SALES_TREND = f"SELECT * FROM ({MONTHLY_GMV}) WHERE purchase_month >= '2017-01'"

STATE_REVENUE = f"""WITH {_LABELLED_CTES}
SELECT customer_state, state_name, label, count(DISTINCT order_id) AS orders,
    sum(line_revenue)::DECIMAL(18, 2) AS revenue, {mean("line_revenue", 2)} AS avg_order_value
FROM labelled GROUP BY customer_state, state_name, label"""

DELIVERY_PERFORMANCE = f"""WITH {_LABELLED_CTES}
SELECT customer_state, state_name, label, count(DISTINCT order_id) AS delivered_orders,
    {mean("elapsed_days", 1)} AS avg_delivery_days, sum(is_late)::BIGINT AS late_lines,
    {divide_half_up("100 * late_lines", "delivered_orders", 2)} AS late_pct
FROM labelled WHERE elapsed_days IS NOT NULL GROUP BY customer_state, state_name, label HAVING delivered_orders > 500"""

DELIVERY_INSIGHT = f"""
SELECT count(*) AS states, {mean("avg_delivery_days::DECIMAL(18, 1)", 1)} AS mean_delivery_days,
    first(customer_state ORDER BY late_pct DESC, customer_state) AS worst_state,
    first(state_name ORDER BY late_pct DESC, customer_state) AS worst_state_name,
    max(late_pct) AS worst_late_pct,
    first(avg_delivery_days ORDER BY late_pct DESC, customer_state) AS worst_delivery_days
FROM ({DELIVERY_PERFORMANCE})"""

TOP_PRODUCTS = f"""WITH {SOURCE_CTES}
SELECT product_id, row_number() OVER (ORDER BY sum(line_revenue) DESC NULLS LAST, product_id)::INTEGER AS rank,
    category, count(*) AS items_sold, sum(line_revenue)::DECIMAL(18, 2) AS revenue,
    product_id[:16] || '... (' || category || ')' AS label
FROM sold GROUP BY product_id, category QUALIFY rank <= 100"""

CATEGORY_STATS = f"""WITH {SOURCE_CTES}
SELECT category, row_number() OVER (ORDER BY sum(line_revenue) DESC NULLS LAST, category)::INTEGER AS rank,
    count(*) AS items_sold, sum(line_revenue)::DECIMAL(18, 2) AS revenue,
    coalesce({mean("order_review", 2)}, 0) AS avg_review
FROM sold GROUP BY category"""

LEADING_CATEGORIES = f"SELECT * FROM ({CATEGORY_STATS}) WHERE rank <= 5"

OVERVIEW_KPIS = f"""
SELECT * FROM (
    SELECT coalesce(sum(orders), 0)::BIGINT AS total_orders, coalesce(sum(gmv), 0)::DECIMAL(18, 2) AS total_gmv
    FROM ({MONTHLY_GMV}) WHERE purchase_month IS NOT NULL
) POSITIONAL JOIN (
    SELECT coalesce(max(category), 'N/A') AS top_category,
        coalesce(max(revenue), 0)::DECIMAL(18, 2) AS top_category_revenue
    FROM ({CATEGORY_STATS}) WHERE rank = 1
) POSITIONAL JOIN ({REPEAT_CUSTOMER_RATE}) POSITIONAL JOIN (
    SELECT coalesce(max(transactions), 0) AS undefined_transactions,
        coalesce(max(total_value), 0)::DECIMAL(18, 2) AS undefined_value
    FROM ({PAYMENT_MIX}) WHERE payment_type = 'not_defined'
)"""

_COLLECTIONS = (
    ("monthly_gmv", "gmv", f"({MONTHLY_GMV}) WHERE purchase_month IS NOT NULL"),
    ("state_revenue", "revenue", f"({STATE_REVENUE})"),
    ("delivery_performance", "delivered_orders", f"({DELIVERY_PERFORMANCE})"),
    (
        "payment_distribution",
        "total_value",
        f"({PAYMENT_MIX}) WHERE payment_type IS NOT NULL",
    ),
    ("review_distribution", "reviews", f"({REVIEW_SCORE_DISTRIBUTION})"),
    ("top_products", "revenue", f"({TOP_PRODUCTS})"),
    ("category_stats", "revenue", f"({CATEGORY_STATS})"),
    ("repeat_customers", "repeat_customers", f"({REPEAT_CUSTOMER_RATE})"),
)

COLLECTION_TOTALS = " UNION ALL ".join(f"""
    SELECT '{name}' AS collection, count(*) AS documents, coalesce(sum({control_column}), 0)::DECIMAL(18, 2) AS control_total
    FROM {from_clause}""" for name, control_column, from_clause in _COLLECTIONS)

SNAPSHOT_TOTALS = f"""
SELECT *, true AS verified FROM (
    {COLLECTION_TOTALS} UNION ALL
    SELECT 'recommendations', customers, total_recommendations::DECIMAL(18, 2)
    FROM ({LIST_STATISTICS}) WHERE model = 'nlp_sentiment_popularity'
)"""
