"""Lexicon-based sentiment scoring of Portuguese reviews, and attribution of the scores to products."""

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from quitanda.functions import parsing
from quitanda.functions.arithmetic import percentage, ratio, round_stable
from quitanda.functions.folding import fold_letters, fold_ligatures
from quitanda.operators import cleaning
from quitanda.operators.ranking import descending_order, top_n_per_group
from quitanda.operators.relational import (
    with_column_computed_once,
    lookup,
    combine_summaries,
)
from quitanda.operators.reviews import DELIVERY_STATUS_EXPR

MESSAGE_COLUMN = "review_comment_message"
# Number of words after a negator whose polarity is flipped.
NEGATION_WINDOW = 2
# A negative phrase counts as this many negative words.
PHRASE_WEIGHT = 2
# The lexicon is inlined in the query plan, so its size is capped. Published lexicons have tens of thousands of terms.
LEXICON_LIMIT_SETTING = "spark.quitanda.maxLexiconTerms"
DEFAULT_LEXICON_LIMIT = 200_000


@dataclass(frozen=True)
class Lexicon:
    """Term sets for sentiment scoring. A word that is both positive and negative counts as positive."""

    positive: frozenset[str]
    negative: frozenset[str]
    negators: frozenset[str]
    negative_phrases: frozenset[str]

    @classmethod
    def from_table(cls, terms: DataFrame) -> Self:
        """Build a lexicon from ``term`` and ``kind`` rows, raising ValueError if they exceed the session's limit."""
        limit = int(
            terms.sparkSession.conf.get(
                LEXICON_LIMIT_SETTING, str(DEFAULT_LEXICON_LIMIT)
            )
        )
        rows = terms.select("term", "kind").take(limit + 1)
        if len(rows) > limit:
            raise ValueError(
                f"The sentiment lexicon has more than {limit} terms; raise {LEXICON_LIMIT_SETTING}"
            )
        kinds = ("positive", "negative", "negator", "negative_phrase")
        return cls(
            *(frozenset(row.term for row in rows if row.kind == kind) for kind in kinds)
        )


def _to_sql_literals(terms: Iterable[str]) -> str:
    """Format terms as a list of SQL literals, dropping any that cannot match normalised text."""
    return (
        ", ".join(
            f"'{term}'" for term in sorted(terms) if re.fullmatch("[a-z0-9 ]*", term)
        )
        or "string(NULL)"
    )


def _has_text(column: str) -> str:
    return rf"({column} RLIKE r'\P{{IsWhite_Space}}') IS TRUE"


def _is_negated(lexicon: Lexicon) -> str:
    """Return a SQL predicate for whether ``words[at]`` is within ``NEGATION_WINDOW`` words after a negator."""
    negators = _to_sql_literals(lexicon.negators)
    conditions = (
        f"get(words, at - {offset}) IN ({negators})"
        for offset in range(1, NEGATION_WINDOW + 1)
    )
    return f"({' OR '.join(conditions)}) IS TRUE"


def tokenise(df: DataFrame, column: str = MESSAGE_COLUMN) -> DataFrame:
    """Add ``words``, an array of lower-case, accent-free alphanumeric tokens. Null text gives an empty array."""
    if column not in df.columns:
        raise ValueError(
            f"The text column '{column}' is missing; the reviews have {', '.join(df.columns)}"
        )
    return (
        df.withColumn("words", fold_letters(column))
        .withColumn("words", fold_ligatures("words"))
        .withColumn(
            "words", expr("regexp_extract_all(coalesce(words, ''), '[a-z0-9]+', 0)")
        )
    )


def with_sentiment(
    df: DataFrame, lexicon: Lexicon, column: str = MESSAGE_COLUMN
) -> DataFrame:
    """Add ``has_text``, ``positive_hits``, ``negative_hits`` and a ``sentiment_score`` from -1 to 1.

    Each sentiment word is one hit for its polarity, which is flipped within the negation window. Each negative
    phrase found adds ``PHRASE_WEIGHT`` negative hits. The score is (positive - negative) / total hits: 0 with
    no hits, and null with no tokens. Scoring is row-wise and needs no shuffle, so it also works on streams.
    """
    polarity_sql = (
        f"CASE WHEN word IN ({_to_sql_literals(lexicon.positive)}) THEN 1"
        f" WHEN word IN ({_to_sql_literals(lexicon.negative)}) THEN -1 END"
    )
    with_polarities = tokenise(df, column).selectExpr(
        "*",
        f"array_compact(transform(words, (word, at) -> {polarity_sql} * if({_is_negated(lexicon)}, -1, 1))) AS votes",
        "array_join(words, ' ') AS normalised",
    )
    phrase_count_sql = f"size(filter(array({_to_sql_literals(lexicon.negative_phrases)}), phrase -> contains(normalised, phrase)))"
    hits = expr(f"""struct(
            size(array_remove(votes, -1)) AS positive,
            size(array_remove(votes, 1)) + {PHRASE_WEIGHT} * {phrase_count_sql} AS negative,
            size(words) > 0 AS has_words
        )""")
    score_sql = (
        "(hits.positive - hits.negative) / greatest(hits.positive + hits.negative, 1)"
    )
    return with_column_computed_once(with_polarities, "hits", hits).selectExpr(
        *df.columns,
        f"{_has_text(column)} AS has_text",
        "hits.positive AS positive_hits",
        "hits.negative AS negative_hits",
        f"if(hits.has_words, {score_sql}, NULL) AS sentiment_score",
    )


def get_scored_reviews(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Score the reviews and return those with a non-null sentiment score."""
    return with_sentiment(
        reviews.filter(f"{MESSAGE_COLUMN} IS NOT NULL"), lexicon
    ).filter("sentiment_score IS NOT NULL")


def aggregate_order_sentiment(reviews: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Return each order's count of reviews with text (``texts``) and their mean score (``opinion``).

    Text with no tokens scores 0.
    """
    scored = with_sentiment(reviews.filter(_has_text(MESSAGE_COLUMN)), lexicon)
    return scored.groupBy("order_id").agg(
        F.count("*").alias("texts"),
        expr("avg(coalesce(sentiment_score, 0)) AS opinion"),
    )


def compute_purchase_weights(
    lines: DataFrame,
    transform_orders: Callable[[DataFrame], DataFrame] = lambda orders: orders,
) -> DataFrame:
    """Aggregate lines by order and product, and add each product's ``weight`` within its order.

    The weight is the share of the order's revenue, or of its lines if the order has no revenue. ``transform_orders``
    receives one row per order and may add columns or filter rows. Order totals use an aggregation rather than a
    window, which would send all rows of an order to one task.
    """
    totals = cleaning.aggregate_lines(
        lines.filter("order_id IS NOT NULL"), "order_id", "product_id"
    )
    # The generator stops Spark from pruning columns differently in the two branches below, so they share one scan.
    purchases = totals.selectExpr("inline(array(struct(*)))")
    per_order = purchases.groupBy("order_id")
    orders = per_order.agg(
        F.sum("items").alias("order_items"), F.sum("worth_cents").alias("order_cents")
    )
    weight = expr("if(order_cents > 0, worth_cents / order_cents, items / order_items)")
    return lookup(purchases, transform_orders(orders), "order_id").withColumn(
        "weight", weight
    )


def product_sentiment_aggregates() -> list[Column]:
    """Return the ``sentiment_score`` and ``review_count`` aggregate expressions over weighted purchases."""
    weighted_mean = "try_divide(sum(weight * opinion), sum(weight) FILTER (WHERE opinion IS NOT NULL))"
    return [
        round_stable(f"coalesce({weighted_mean}, 0)").alias("sentiment_score"),
        F.count("opinion").alias("review_count"),
    ]


def aggregate_product_sentiment(
    order_sentiment: DataFrame, lines: DataFrame
) -> DataFrame:
    """Compute each product's ``sentiment_score`` and ``review_count``.

    Takes the output of ``aggregate_order_sentiment`` and parsed order lines. Reviews apply to whole orders, so
    each order's sentiment is weighted by the product's share of its revenue.
    """
    purchases = compute_purchase_weights(
        lines, lambda orders: orders.join(order_sentiment, "order_id")
    )
    return purchases.groupBy("product_id").agg(*product_sentiment_aggregates())


def summary(scored: DataFrame, *keys: Column) -> DataFrame:
    """Return the review count, scored review count and mean sentiment per group, or overall if no keys are given."""
    return scored.groupBy(*keys).agg(
        F.count("*").alias("reviews"),
        F.count("sentiment_score").alias("scored_reviews"),
        round_stable("coalesce(avg(sentiment_score), 0)").alias("mean_sentiment"),
    )


def aggregate_by_month_and_lateness(scored: DataFrame, orders: DataFrame) -> DataFrame:
    """Aggregate reviews, negative reviews and mean sentiment by the purchase month and lateness of parsed orders."""
    per_order = scored.groupBy("order_id").agg(
        F.count("*").alias("reviews"),
        expr("count_if(sentiment_score < 0) AS negative_reviews"),
        F.sum("sentiment_score").alias("score_total"),
    )
    dated_orders = orders.filter(
        "purchase_month IS NOT NULL AND delivered_at IS NOT NULL"
    )
    per_month = per_order.join(dated_orders, "order_id").groupBy(
        "purchase_month", expr(DELIVERY_STATUS_EXPR)
    )
    return per_month.agg(
        F.sum("reviews").alias("reviews"),
        F.sum("negative_reviews").alias("negative_reviews"),
        round_stable("sum(score_total) / sum(reviews)").alias("mean_sentiment"),
    )


def compute_coverage(reviews: DataFrame, product_sentiment: DataFrame) -> DataFrame:
    """Summarise review text coverage and the scores from ``aggregate_product_sentiment`` in one row."""
    text_count_sql = f"count_if({_has_text(MESSAGE_COLUMN)})"
    text_stats = reviews.agg(
        F.count("*").alias("reviews"),
        expr(f"{text_count_sql} AS reviews_with_text"),
        percentage(text_count_sql, "count(*)", places=1).alias("text_pct"),
    )
    score_stats = product_sentiment.agg(
        F.count("*").alias("scored_products"),
        ratio("sum(CAST(sentiment_score AS DECIMAL(5, 4)))", "count(*)", 4).alias(
            "mean_sentiment"
        ),
        F.min("sentiment_score").alias("min_sentiment"),
        F.max("sentiment_score").alias("max_sentiment"),
    )
    return combine_summaries(text_stats, score_stats)


def find_lexicon_candidates(
    reviews: DataFrame, lexicon: Lexicon, min_reviews: int, count: int
) -> DataFrame:
    """Return, per ``kind``, the words missing from the lexicon that best predict high or low star ratings.

    A word counts once per review that uses it without negation. Its ``agreement`` is the share of those
    reviews that match its polarity, with Laplace smoothing so that rare words do not rank first by chance.
    """
    non_neutral = reviews.withColumn("stars", parsing.whole("review_score")).filter(
        "stars IN (1, 2, 4, 5)"
    )
    non_negated_sql = (
        f"array_distinct(filter(words, (word, at) -> NOT {_is_negated(lexicon)}))"
    )
    per_word = (
        tokenise(non_neutral)
        .selectExpr("stars", f"explode({non_negated_sql}) AS word")
        .groupBy("word")
        .agg(F.count("*").alias("reviews"), expr("count_if(stars >= 4) AS pleased"))
        .filter(
            f"(word IN ({_to_sql_literals(lexicon.positive | lexicon.negative | lexicon.negators)})) IS NOT TRUE"
        )
    )
    candidates = per_word.filter(f"reviews >= {min_reviews}").select(
        expr("if(2 * pleased > reviews, 'positive', 'negative') AS kind"),
        "word",
        "reviews",
        ratio("greatest(pleased, reviews - pleased) + 1", "reviews + 2", 4).alias(
            "agreement"
        ),
    )
    return top_n_per_group(
        candidates, ["kind"], descending_order("agreement", "word"), count
    )
