"""Reference SQL queries for the ``recommendations`` jobs."""

from quitanda.plans.sentiment_sql import SCORED_REVIEW_CTES, product_sentiment_ctes
from quitanda.plans.shared_sql import SOURCE_CTES, divide_half_up, round_half_up


def _min_max_scale_sql(expr: str, table: str) -> str:
    min_sql = f"(SELECT min({expr}) FROM {table})"
    max_sql = f"(SELECT max({expr}) FROM {table})"
    return divide_half_up(
        f"{expr} - {min_sql}",
        f"({max_sql} - {min_sql})::DECIMAL(30, 9) + 0.000000001",
        4,
    )


def feature_ctes(lines_table: str, reviews_table: str) -> str:
    """Build CTEs for product ``scores`` and purchase history (``owned``) from delivered lines and scored reviews."""
    return f"""{product_sentiment_ctes(reviews_table)},
    owned AS (
        SELECT DISTINCT customer_unique_id, product_id, category FROM {lines_table} WHERE customer_unique_id IS NOT NULL
    ),
    popular AS (
        SELECT product_id, category, coalesce(sum(line_revenue), 0)::DECIMAL(18, 2) AS popularity,
            count(DISTINCT order_id) AS orders
        FROM {lines_table} GROUP BY product_id, category
    ),
    norms AS (
        SELECT popular.*, {_min_max_scale_sql("popularity", "popular")} AS popularity_norm,
            coalesce({_min_max_scale_sql("sentiment_score::DECIMAL(5, 4)", "product_opinions")}, 0.5) AS sentiment_norm,
            coalesce(review_count / (SELECT max(review_count) FROM product_opinions), 0) AS confidence
        FROM popular LEFT JOIN product_opinions USING (product_id)
    ),
    scores AS (SELECT *, confidence * sentiment_norm + (1 - confidence) * 0.5 AS sentiment_part FROM norms)"""


def _blended_score_sql(popularity_percent: int) -> str:
    return round_half_up(
        f"{popularity_percent / 100} * popularity_norm + {(100 - popularity_percent) / 100} * sentiment_part"
    )


def _candidate_pools_sql(products_table: str, order_by: str, pool_size: int) -> str:
    """Build the candidate pool query for ``persons``. Only ranks up to pool size plus products owned are needed."""
    return f"""
    WITH placed AS (
        SELECT *, row_number() OVER (PARTITION BY category ORDER BY {order_by}) AS category_place,
            row_number() OVER (ORDER BY {order_by}) AS overall_place
        FROM {products_table}
    ),
    walkers AS (
        SELECT customer_unique_id, count(product_id) + {pool_size} AS reach
        FROM persons LEFT JOIN owned USING (customer_unique_id) GROUP BY customer_unique_id
    ),
    liked AS (SELECT DISTINCT customer_unique_id, category, category AS liked_category FROM owned),
    passed AS (
        SELECT customer_unique_id, placed.* FROM walkers JOIN liked USING (customer_unique_id)
        JOIN placed ON placed.category = liked.category AND category_place <= reach
        UNION SELECT customer_unique_id, placed.* FROM walkers JOIN placed ON overall_place <= reach
    )
    SELECT *, row_number() OVER (PARTITION BY customer_unique_id ORDER BY liked_category, overall_place) AS position
    FROM passed ANTI JOIN owned USING (customer_unique_id, product_id)
    LEFT JOIN liked USING (customer_unique_id, category) QUALIFY position <= {pool_size}"""


BASELINE_LISTS = f"""
SELECT customer_unique_id, position::INTEGER AS rank, product_id
FROM ({_candidate_pools_sql("popular", "popularity DESC, orders DESC, product_id", 10)})"""


def sentiment_lists_sql(popularity_percent: int = 60) -> str:
    scored_products = (
        f"(SELECT *, {_blended_score_sql(popularity_percent)} AS score FROM scores)"
    )
    return f"""
    SELECT customer_unique_id,
        row_number() OVER (PARTITION BY customer_unique_id ORDER BY score DESC, position)::INTEGER AS rank,
        product_id, score, popularity_norm AS popularity_score, {round_half_up("sentiment_part")} AS sentiment_score
    FROM ({_candidate_pools_sql(scored_products, "score DESC, product_id", 30)}) QUALIFY rank <= 10"""


# CTEs for the two model names (``models``) and their combined recommendations (``entries``).
BOTH_MODELS_CTES = f"""
models(model) AS (VALUES ('popularity_category_affinity'), ('nlp_sentiment_popularity')),
entries AS (
    SELECT *, 'popularity_category_affinity' AS model FROM ({BASELINE_LISTS})
    UNION ALL BY NAME SELECT *, 'nlp_sentiment_popularity' AS model FROM ({sentiment_lists_sql()})
)"""

_FEATURE_CTES = f"{SCORED_REVIEW_CTES}, {feature_ctes('sold', 'scored_reviews')}"
_BUYER_CTES = f"""{_FEATURE_CTES},
persons AS (SELECT DISTINCT customer_unique_id FROM owned),
served AS ({sentiment_lists_sql()})"""

CUSTOMER_PROFILES = f"""WITH {SOURCE_CTES}
SELECT customer_unique_id, count(DISTINCT product_id) AS products, list_sort(list(DISTINCT category)) AS categories,
    coalesce(sum(line_revenue), 0)::DECIMAL(18, 2) AS total_spend,
    products >= 2 AS at_least_two, products >= 3 AS at_least_three
FROM sold WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id"""

PRODUCT_SCORES = (
    f"WITH {_FEATURE_CTES} SELECT *, {_blended_score_sql(60)} AS nlp_score FROM scores"
)

BASELINE_RECOMMENDATIONS = f"WITH {_BUYER_CTES} {BASELINE_LISTS}"

SENTIMENT_RECOMMENDATIONS = f"WITH {_BUYER_CTES} SELECT * FROM served"

COLD_START_RECOMMENDATIONS = f"""WITH {_FEATURE_CTES},
persons AS (SELECT customer_unique_id FROM shop_customers EXCEPT SELECT customer_unique_id FROM sold), {BOTH_MODELS_CTES}
SELECT customer_unique_id, model, rank, product_id FROM entries"""

FREQUENT_BUYER_LIST = f"""WITH {_BUYER_CTES}
SELECT customer_unique_id, rank, product_id, category, score, popularity_score, sentiment_score
FROM served JOIN popular USING (product_id)
WHERE customer_unique_id = (
    SELECT customer_unique_id FROM sold WHERE customer_unique_id IS NOT NULL
    GROUP BY customer_unique_id ORDER BY count(DISTINCT order_id) DESC, customer_unique_id LIMIT 1
)"""

MOST_RECOMMENDED_PRODUCTS = f"""WITH {_BUYER_CTES}
SELECT product_id, row_number() OVER (ORDER BY count(*) DESC, product_id)::INTEGER AS rank, count(*) AS customers,
    category, product_id[:16] || '... (' || category || ')' AS label
FROM (SELECT product_id FROM served) JOIN popular USING (product_id) GROUP BY product_id, category QUALIFY rank <= 10"""

LIST_STATISTICS = f"""WITH {_BUYER_CTES}, {BOTH_MODELS_CTES},
counts AS (
    SELECT model, (SELECT count(*) FROM persons) AS customers, count(rank) AS total_recommendations
    FROM models LEFT JOIN entries USING (model) GROUP BY model
)
SELECT *, {divide_half_up("total_recommendations", "customers", 2)} AS avg_recommendations FROM counts"""

RECOMMENDED_PRODUCTS = f"""WITH {_BUYER_CTES}, {BOTH_MODELS_CTES}
SELECT customer_unique_id, model, coalesce(list(product_id ORDER BY rank) FILTER (rank IS NOT NULL), []) AS products
FROM (FROM persons, models) LEFT JOIN entries USING (customer_unique_id, model) GROUP BY customer_unique_id, model"""

CATALOGUE_COVERAGE = f"""WITH {_BUYER_CTES}, {BOTH_MODELS_CTES},
shares AS (
    SELECT model, product_id IN (SELECT product_id FROM shop_products) AS is_listed,
        count(*) / sum(count(*)) OVER (PARTITION BY model) AS share
    FROM entries GROUP BY model, product_id
)
SELECT model, count(*) FILTER (is_listed) AS recommended_products, count(*) FILTER (NOT is_listed) AS unlisted_products,
    {round_half_up("1 / sum(share * share)")} AS effective_products,
    (SELECT count(*) FROM shop_products) AS catalogue_products,
    {divide_half_up("100 * count(*) FILTER (is_listed)", "SELECT count(*) FROM shop_products", 2)} AS coverage_pct
FROM shares GROUP BY model"""

BOUGHT_TOGETHER = f"""WITH {SOURCE_CTES},
members AS (SELECT DISTINCT order_id, product_id FROM sold),
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members)
SELECT own.product_id,
    row_number() OVER (PARTITION BY own.product_id ORDER BY count(*) DESC, other.product_id)::INTEGER AS rank,
    other.product_id AS partner_id, count(*) AS orders_together, count(*) / own.baskets AS confidence,
    confidence / (other.baskets / (SELECT count(DISTINCT order_id) FROM members)) AS lift
FROM counted own JOIN counted other ON own.order_id = other.order_id AND own.product_id != other.product_id
GROUP BY own.product_id, other.product_id, own.baskets, other.baskets QUALIFY rank <= 10"""

PRODUCT_AUDIENCE = f"""WITH {_BUYER_CTES}
SELECT customer_unique_id, product_id, rank, score, count(*) OVER () AS audience_size FROM served
WHERE product_id = (SELECT product_id FROM served ORDER BY customer_unique_id, rank LIMIT 1)"""
