"""Reference SQL for each streaming job's output once all input has been processed."""

from quitanda.plans import analytics_sql, sentiment_sql
from quitanda.plans.landing_sql import RECORD_CTES
from quitanda.plans.sentiment_sql import SCORED_REVIEW_CTES
from quitanda.plans.shared_sql import round_half_up

LOADED_FILES = f"""WITH {RECORD_CTES}
SELECT file_path, entity, count(record) AS clean_records
FROM landing_files LEFT JOIN records USING (file_path, entity) GROUP BY file_path, entity"""

MONTHLY_GMV = (
    f"SELECT * FROM ({analytics_sql.MONTHLY_GMV}) WHERE purchase_month IS NOT NULL"
)

PRODUCT_SENTIMENT = (
    f"SELECT * EXCLUDE (category) FROM ({sentiment_sql.PRODUCT_SENTIMENT})"
)

DISTINCT_REVIEWS = f"""WITH {SCORED_REVIEW_CTES}
SELECT DISTINCT review_id, order_id, answered_at, stars AS review_score, sentiment_score FROM scored_reviews"""

SENTIMENT_PER_MINUTE = f"""WITH {SCORED_REVIEW_CTES}
SELECT date_trunc('minute', answered_at) AS window_start, count(*) AS reviews,
    count(*) FILTER (sentiment_score > 0) AS positive, count(*) FILTER (sentiment_score < 0) AS negative,
    count(*) FILTER (sentiment_score = 0) AS neutral, {round_half_up("avg(sentiment_score)")} AS mean_sentiment
FROM scored_reviews WHERE answered_at IS NOT NULL AND sentiment_score IS NOT NULL GROUP BY window_start"""

SLIDING_SENTIMENT = f"""WITH {SCORED_REVIEW_CTES},
windowed AS (
    SELECT sentiment_score,
        time_bucket(INTERVAL 15 MINUTES, answered_at) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM scored_reviews WHERE answered_at IS NOT NULL AND sentiment_score IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 1 HOUR AS window_end, count(*) AS reviews,
    count(*) FILTER (sentiment_score > 0) AS positive, count(*) FILTER (sentiment_score < 0) AS negative
FROM windowed GROUP BY window_start"""

TRENDING_WORDS = f"""WITH {SCORED_REVIEW_CTES},
uses AS (SELECT answered_at::DATE AS day, unnest(list_distinct(word_list)) AS word FROM worded_reviews)
SELECT day, row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, word)::INT AS rank, word, count(*) AS reviews
FROM uses WHERE day IS NOT NULL AND length(word) >= 5 GROUP BY day, word QUALIFY rank <= 5"""
