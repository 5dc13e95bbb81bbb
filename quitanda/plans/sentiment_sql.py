"""Reference SQL queries for the ``sentiment`` jobs."""

import unicodedata

from quitanda.plans.shared_sql import (
    SOURCE_CTES,
    mean,
    divide_half_up,
    round_half_up,
    time,
)


def _fold_to_ascii(code: int) -> bytes:
    return unicodedata.normalize("NFKD", chr(code).lower()).encode("ascii", "ignore")


# DuckDB has no NFKD normalisation, so ASCII folding uses a lookup table. Values are hex-encoded to keep control
# characters and quotes out of the SQL statement.
_ASCII_FOLDING_VALUES = ", ".join(
    f"({code}, '{_fold_to_ascii(code).hex()}')"
    for code in filter(_fold_to_ascii, range(0x20000))
)

# Extends the source CTEs with ``worded_reviews`` (tokenised text) and ``scored_reviews`` (sentiment scores).
SCORED_REVIEW_CTES = rf"""{SOURCE_CTES},
remainders(code, remainder) AS (VALUES {_ASCII_FOLDING_VALUES}),
messages AS MATERIALIZED (
    SELECT coalesce(review_comment_message, '') AS message, row_number() OVER () AS message_id
    FROM order_reviews GROUP BY message
),
characters AS (
    SELECT message_id, unicode(unnest(letters)) AS code, generate_subscripts(letters, 1) AS place
    FROM (SELECT message_id, string_split(message, '') AS letters FROM messages)
),
texts AS (
    SELECT message_id, trim(regexp_replace(coalesce(folded, ''), '[^a-z0-9]+', ' ', 'g')) AS normalised_text,
        regexp_extract_all(normalised_text, '[^ ]+') AS word_list
    FROM messages LEFT JOIN (
        SELECT message_id, string_agg(decode(unhex(remainder)), '' ORDER BY place) AS folded
        FROM characters JOIN remainders USING (code) GROUP BY message_id
    ) USING (message_id)
),
tokens AS (
    SELECT message_id, place, word, word IN (SELECT term FROM sentiment_lexicon WHERE kind = 'negator') AS negates,
        CASE WHEN word IN (SELECT term FROM sentiment_lexicon WHERE kind = 'positive') THEN 1
            WHEN word IN (SELECT term FROM sentiment_lexicon WHERE kind = 'negative') THEN -1 END AS side
    FROM (SELECT message_id, unnest(word_list) AS word, generate_subscripts(word_list, 1) AS place FROM texts)
),
readings AS (
    SELECT *, coalesce(bool_or(negates) OVER two_before, false) AS is_negated FROM tokens
    WINDOW two_before AS (PARTITION BY message_id ORDER BY place ROWS BETWEEN 2 PRECEDING AND 1 PRECEDING)
),
votes AS (
    SELECT message_id, if(is_negated, -side, side) AS vote FROM readings
    UNION ALL
    SELECT message_id, -2 FROM texts JOIN sentiment_lexicon ON contains(normalised_text, term)
    WHERE kind = 'negative_phrase'
),
hits AS (
    SELECT message_id, count(*) FILTER (vote > 0)::INTEGER AS positive_hits,
        coalesce(-sum(vote) FILTER (vote < 0), 0)::INTEGER AS negative_hits
    FROM messages LEFT JOIN votes USING (message_id) GROUP BY message_id
),
worded_reviews AS (
    SELECT *, {time("review_answer_timestamp")} AS answered_at,
        regexp_matches(message, '[^\pZ\x09-\x0D\x85]') AS has_text
    FROM typed_reviews JOIN messages ON message = coalesce(review_comment_message, '') JOIN texts USING (message_id)
),
scored_reviews AS (
    SELECT *, CASE WHEN normalised_text = '' THEN NULL WHEN positive_hits + negative_hits = 0 THEN 0
        ELSE (positive_hits - negative_hits) / (positive_hits + negative_hits) END AS sentiment_score
    FROM worded_reviews JOIN hits USING (message_id)
)"""


def product_sentiment_ctes(reviews_table: str) -> str:
    """Build the CTEs that compute product sentiment (``product_opinions``) from a subset of ``scored_reviews``."""
    return f"""
    order_opinions AS (
        SELECT order_id, avg(coalesce(sentiment_score, 0)) AS opinion FROM {reviews_table} WHERE has_text GROUP BY order_id
    ),
    weighted_lines AS (
        SELECT *, coalesce(worth / nullif(sum(worth) OVER same_order, 0), 1 / count(*) OVER same_order) AS weight
        FROM (SELECT *, greatest(line_revenue, 0) AS worth FROM typed_lines) JOIN order_opinions USING (order_id)
        WINDOW same_order AS (PARTITION BY order_id)
    ),
    product_opinions AS (
        SELECT product_id, {round_half_up("coalesce(sum(weight * opinion) / nullif(sum(weight), 0), 0)")} AS sentiment_score,
            count(DISTINCT order_id) AS review_count
        FROM weighted_lines GROUP BY product_id
    )"""


NORMALISED_TEXTS = f"""WITH {SCORED_REVIEW_CTES}
SELECT review_id, order_id, normalised_text, len(word_list)::INTEGER AS words FROM worded_reviews"""

REVIEW_SENTIMENT = f"""WITH {SCORED_REVIEW_CTES}
SELECT review_id, order_id, has_text, positive_hits, negative_hits, sentiment_score FROM scored_reviews"""

SENTIMENT_SUMMARY = f"""WITH {SCORED_REVIEW_CTES}
SELECT count(*) AS reviews, count(sentiment_score) AS scored_reviews,
    {round_half_up("coalesce(avg(sentiment_score), 0)")} AS mean_sentiment
FROM scored_reviews"""

SENTIMENT_BY_STAR_SCORE = f"""WITH {SCORED_REVIEW_CTES}
SELECT stars AS review_score, count(*) AS reviews, count(sentiment_score) AS scored_reviews,
    {round_half_up("coalesce(avg(sentiment_score), 0)")} AS mean_sentiment
FROM scored_reviews GROUP BY stars"""

SENTIMENT_BY_MONTH_AND_LATENESS = f"""WITH {SCORED_REVIEW_CTES}
SELECT purchase_month, if(is_late = 1, 'late', 'on_time') AS delivery, count(*) AS reviews,
    count(*) FILTER (sentiment_score < 0) AS negative_reviews, {round_half_up("avg(sentiment_score)")} AS mean_sentiment
FROM scored_reviews JOIN typed_orders USING (order_id)
WHERE sentiment_score IS NOT NULL AND order_status = 'delivered' AND delivery_days IS NOT NULL
GROUP BY purchase_month, delivery"""

PRODUCT_SENTIMENT = f"""WITH {SCORED_REVIEW_CTES}, {product_sentiment_ctes("scored_reviews")}
SELECT product_id, coalesce(listed_as, 'unknown') AS category, sentiment_score, review_count
FROM product_opinions LEFT JOIN catalogue USING (product_id)"""

SENTIMENT_COVERAGE = f"""WITH {SCORED_REVIEW_CTES}, {product_sentiment_ctes("scored_reviews")}
SELECT * FROM (
    SELECT count(*) AS reviews, count(*) FILTER (has_text) AS reviews_with_text,
        {mean("if(has_text, 100, 0)", 1)} AS text_pct
    FROM scored_reviews
) POSITIONAL JOIN (
    SELECT count(*) AS scored_products, {mean("sentiment_score::DECIMAL(5, 4)", 4)} AS mean_sentiment,
        min(sentiment_score) AS min_sentiment, max(sentiment_score) AS max_sentiment
    FROM product_opinions
)"""

LEXICON_CANDIDATES = f"""WITH {SCORED_REVIEW_CTES},
unlisted AS (SELECT DISTINCT message_id, word FROM readings WHERE side IS NULL AND NOT negates AND NOT is_negated),
uses AS (
    SELECT word, count(*) FILTER (stars IN (4, 5)) AS high, count(*) FILTER (stars IN (1, 2)) AS low
    FROM worded_reviews JOIN unlisted USING (message_id) GROUP BY word HAVING high + low >= 10
)
SELECT if(high > low, 'positive', 'negative') AS kind, word, high + low AS reviews,
    {divide_half_up("greatest(high, low) + 1", "high + low + 2", 4)} AS agreement,
    row_number() OVER (PARTITION BY kind ORDER BY agreement DESC, word)::INTEGER AS rank
FROM uses QUALIFY rank <= 25"""
