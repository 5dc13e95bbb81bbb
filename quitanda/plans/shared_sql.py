"""Shared expressions and CTEs for the reference SQL queries (DuckDB dialect) that cross-check the jobs.

The queries define each expected result as simply as possible. They share no logic with the Spark code and are
not intended for large datasets.
"""


def _parse_if_valid_sql(text: str, pattern: str, parse_expr: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({text}, ' '), '{pattern}') THEN {parse_expr} END"


def time(text: str) -> str:
    pattern = r"\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
    return _parse_if_valid_sql(
        text,
        pattern,
        f"if(trim({text}) >= '0001', try_cast(trim({text}) AS TIMESTAMP), NULL)",
    )


def amount(text: str) -> str:
    return _parse_if_valid_sql(
        text, r"-?\d{1,10}(\.\d\d?)?", f"try_cast({text} AS DECIMAL(12, 2))"
    )


def whole(text: str) -> str:
    return _parse_if_valid_sql(text, r"-?\d{1,9}", f"try_cast({text} AS INTEGER)")


def degrees(text: str) -> str:
    return _parse_if_valid_sql(
        text, r"-?\d{1,10}(\.\d+)?", f"try_cast({text} AS DECIMAL(28, 17))"
    )


def zip_code(text: str) -> str:
    return _parse_if_valid_sql(text, r"\d{1,5}", f"lpad(trim({text}), 5, '0')")


def divide_half_up(numerator: str, denominator: str, scale: int) -> str:
    """Build SQL for exact division, rounded half up. Both operands may have up to nine decimal places."""
    dividend, divisor = (
        f"(({operand})::DECIMAL(38, 9) * 1000000000)::HUGEINT"
        for operand in (numerator, denominator)
    )
    scaled_quotient = f"sign({dividend}) * ((2 * {10**scale} * abs({dividend}) + {divisor}) // nullif(2 * {divisor}, 0))"
    return f"(({scaled_quotient})::DOUBLE / {10**scale})"


def mean(expr: str, scale: int) -> str:
    return divide_half_up(f"sum({expr})", f"count({expr})", scale)


def round_half_up(expr: str) -> str:
    """Build SQL that rounds a double half up to ten decimal places and then to four."""
    return f"round(({expr})::DECIMAL(18, 10), 4)::DOUBLE"


# CTEs for the typed source tables and the two definitions of a sale: ``sold`` (warehouse) and ``fact`` (curated).
SOURCE_CTES = f"""
timed_orders AS (
    SELECT *, {time("order_purchase_timestamp")} AS purchased_at,
        {time("order_delivered_customer_date")} AS delivered_at,
        {time("order_estimated_delivery_date")} AS promised_at
    FROM shop_orders
),
typed_orders AS (
    SELECT *, strftime(purchased_at, '%Y-%m') AS purchase_month,
        (delivered_at::DATE - purchased_at::DATE)::INTEGER AS delivery_days,
        if(delivered_at > promised_at, 1, 0) AS is_late
    FROM timed_orders LEFT JOIN shop_customers USING (customer_id)
),
typed_lines AS (
    SELECT *, (price + freight_value)::DECIMAL(18, 2) AS line_revenue
    FROM (
        SELECT order_id, {whole("order_item_id")} AS order_item_id, product_id, seller_id,
            {amount("price")} AS price, {amount("freight_value")} AS freight_value
        FROM order_items
    )
),
typed_payments AS (
    SELECT order_id, payment_type, {whole("payment_sequential")} AS payment_number,
        {whole("payment_installments")} AS installments, {amount("payment_value")} AS paid
    FROM order_payments
),
typed_reviews AS (SELECT *, {whole("review_score")} AS stars FROM order_reviews),
catalogue AS (
    SELECT product_id,
        coalesce(product_category_name_english, nullif(trim(p.product_category_name, ' '), ''), 'unknown') AS listed_as
    FROM shop_products p
    LEFT JOIN category_translation t ON t.product_category_name = nullif(trim(p.product_category_name, ' '), '')
),
paid_orders AS (
    SELECT order_id, sum(paid)::DECIMAL(18, 2) AS order_value,
        first(payment_type ORDER BY payment_number NULLS LAST, payment_type NULLS LAST) AS payment_type,
        max(installments) AS installments
    FROM typed_payments GROUP BY order_id
),
reviewed_orders AS (
    SELECT order_id, count(*) AS reviews, {mean("stars", 2)}::DECIMAL(18, 2) AS order_review
    FROM typed_reviews GROUP BY order_id
),
ordered_lines AS (
    SELECT *, coalesce(listed_as, 'unknown') AS category
    FROM typed_lines JOIN typed_orders USING (order_id) LEFT JOIN catalogue USING (product_id)
    LEFT JOIN paid_orders USING (order_id) LEFT JOIN reviewed_orders USING (order_id)
),
sold AS (SELECT * FROM ordered_lines WHERE order_status = 'delivered'),
fact AS (
    SELECT * REPLACE (trim(order_status, ' ') AS order_status)
    FROM ordered_lines WHERE price > 0 AND purchased_at IS NOT NULL
)"""
