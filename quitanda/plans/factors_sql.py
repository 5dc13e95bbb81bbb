"""SQL equivalents of the ``factors`` jobs that do not depend on a fitted model."""

from quitanda.plans.shared_sql import SOURCE_CTES, divide_half_up

_PAIR_CTES = f"""{SOURCE_CTES},
all_pairs AS (
    SELECT customer_unique_id, product_id, count(*) AS purchases, sum(price)::DECIMAL(18, 2) AS total_spend,
        (ln(1 + purchases)::DECIMAL(18, 4) + least(total_spend * 0.01, 5))::DECIMAL(18, 4)::DOUBLE AS rating
    FROM sold WHERE price IS NOT NULL AND customer_unique_id IS NOT NULL GROUP BY customer_unique_id, product_id
),
model_pairs AS (SELECT * FROM all_pairs QUALIFY count(*) OVER (PARTITION BY customer_unique_id) >= 3)"""

RATINGS = f"WITH {_PAIR_CTES} SELECT * FROM model_pairs"

MATRIX_STATISTICS = f"WITH {_PAIR_CTES}" + " UNION ALL ".join(f"""
    SELECT '{scope}' AS scope, count(*) AS pairs, count(DISTINCT customer_unique_id) AS customers,
        count(DISTINCT product_id) AS products, coalesce({divide_half_up("pairs", "customers", 2)}, 0) AS pairs_per_customer
    FROM {scope}_pairs""" for scope in ("all", "model"))
