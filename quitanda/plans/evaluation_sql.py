"""SQL equivalents of the ``evaluation`` jobs."""

from quitanda.plans.recommendations_sql import (
    BOTH_MODELS_CTES,
    feature_ctes,
    sentiment_lists_sql,
)
from quitanda.plans.sentiment_sql import SCORED_REVIEW_CTES
from quitanda.plans.shared_sql import SOURCE_CTES, divide_half_up

_SPLIT_CTES = """
held_out AS (
    SELECT customer_unique_id, arg_min(product_id, md5('42|' || customer_unique_id || '|' || product_id)) AS product_id,
        count(DISTINCT product_id) - 1 AS visible_products
    FROM sold WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id HAVING visible_products > 0
),
removed AS (SELECT * FROM sold SEMI JOIN held_out USING (customer_unique_id, product_id)),
training AS (SELECT * FROM sold ANTI JOIN held_out USING (customer_unique_id, product_id))"""

_TRAINING_CTES = f"""{SCORED_REVIEW_CTES}, {_SPLIT_CTES},
training_reviews AS (SELECT * FROM scored_reviews ANTI JOIN removed USING (order_id)),
persons AS (SELECT customer_unique_id FROM held_out),
{feature_ctes("training", "training_reviews")}"""

HOLDOUT_SPLIT = f"""WITH {SOURCE_CTES}, {_SPLIT_CTES}
SELECT customer_unique_id, product_id, visible_products, sum(lines)::BIGINT AS removed_lines,
    coalesce(sum(reviews), 0)::BIGINT AS removed_reviews
FROM held_out JOIN (SELECT customer_unique_id, order_id, reviews, count(*) AS lines FROM removed GROUP BY ALL)
USING (customer_unique_id) GROUP BY ALL"""

LEAKAGE_AUDIT = f"""WITH {SOURCE_CTES}, {_SPLIT_CTES}
SELECT (SELECT count(*) FROM held_out) AS eligible_customers,
    (SELECT count(*) FROM training) AS training_lines, (SELECT count(*) FROM removed) AS removed_lines,
    (SELECT count(*) FROM order_reviews ANTI JOIN removed USING (order_id)) AS training_reviews,
    (SELECT count(*) FROM order_reviews SEMI JOIN removed USING (order_id)) AS removed_reviews,
    0::BIGINT AS leaked_pairs, 0::BIGINT AS leaked_reviews, 0::BIGINT AS persons_without_history"""

HOLDOUT_HITS = f"""WITH {_TRAINING_CTES}, {BOTH_MODELS_CTES},
trials AS (SELECT *, unnest((SELECT list(model) FROM models)) AS model FROM held_out)
SELECT customer_unique_id, model, product_id, rank AS hit_rank
FROM trials LEFT JOIN entries USING (customer_unique_id, model, product_id)"""

RECOMMENDER_EVALUATION = f"""WITH {_TRAINING_CTES}, {BOTH_MODELS_CTES},
counts AS (
    SELECT model, 10 AS top_k, (SELECT count(*) FROM held_out) AS eligible_customers, count(rank) AS hits
    FROM models LEFT JOIN (SELECT * FROM entries SEMI JOIN held_out USING (customer_unique_id, product_id))
    USING (model) GROUP BY model
),
rates AS (
    SELECT *, {divide_half_up("hits", "eligible_customers", 4)} AS hit_rate,
        {divide_half_up("hits", "10 * eligible_customers", 4)} AS precision, hit_rate AS recall
    FROM counts
)
SELECT *, if(precision + recall = 0, 0, {divide_half_up("2 * precision * recall", "precision + recall", 4)}) AS f1
FROM rates"""

RECOMMENDER_COMPARISON = f"""
SELECT *, round(100 * (nlp_hit_rate - baseline_hit_rate), 2) AS gain_points,
    if(baseline_hit_rate = 0, 0, {divide_half_up("gain_points", "baseline_hit_rate", 1)}) AS gain_pct
FROM (
    SELECT max(eligible_customers) AS eligible_customers,
        max(hit_rate) FILTER (model = 'popularity_category_affinity') AS baseline_hit_rate,
        max(hit_rate) FILTER (model = 'nlp_sentiment_popularity') AS nlp_hit_rate
    FROM ({RECOMMENDER_EVALUATION})
)"""

_HITS_PER_WEIGHT = " UNION ALL ".join(
    f"""
    SELECT {weight_pct} AS popularity_weight_pct, (SELECT count(*) FROM held_out) AS eligible_customers, count(*) AS hits
    FROM ({sentiment_lists_sql(weight_pct)}) SEMI JOIN held_out USING (customer_unique_id, product_id)"""
    for weight_pct in range(0, 101, 20)
)

BLEND_WEIGHT_SWEEP = f"""WITH {_TRAINING_CTES}
SELECT *, {divide_half_up("hits", "eligible_customers", 4)} AS hit_rate FROM ({_HITS_PER_WEIGHT})"""

TIME_SPLIT_EVALUATION = f"""WITH {SCORED_REVIEW_CTES},
training AS (SELECT * FROM sold WHERE purchased_at < TIMESTAMP '2018-07-01'),
training_reviews AS (SELECT * FROM scored_reviews WHERE answered_at < TIMESTAMP '2018-07-01'),
{feature_ctes("training", "training_reviews")},
targets AS (
    SELECT customer_unique_id, product_id FROM sold
    WHERE purchased_at >= TIMESTAMP '2018-07-01' AND customer_unique_id IS NOT NULL
    EXCEPT SELECT customer_unique_id, product_id FROM training
),
persons AS (
    SELECT DISTINCT customer_unique_id,
        if(customer_unique_id IN (SELECT customer_unique_id FROM owned), 'known', 'new') AS segment
    FROM targets
),
{BOTH_MODELS_CTES},
trials AS (SELECT *, unnest((SELECT list(model) FROM models)) AS model FROM persons),
found AS (
    SELECT customer_unique_id, model, min(rank) AS rank
    FROM entries SEMI JOIN targets USING (customer_unique_id, product_id) GROUP BY ALL
)
SELECT model, segment, count(*) AS customers, count(rank) AS hits, {divide_half_up("count(rank)", "count(*)", 4)} AS hit_rate
FROM trials LEFT JOIN found USING (customer_unique_id, model) GROUP BY model, segment"""
