"""Streaming review metrics, using each review's answer timestamp as its event time."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, expr, lit, window

from quitanda.functions import parsing
from quitanda.functions.arithmetic import round_stable
from quitanda.operators import cleaning, sentiment
from quitanda.operators.ranking import descending_order, top_n_per_group
from quitanda.operators.sentiment import MESSAGE_COLUMN, Lexicon
from quitanda.settings import StreamSettings
from quitanda.sources.batch_log import BatchLog
from quitanda.sources.keyed import PARTITION_COLUMN
from quitanda.sources.schemas import ITEMS, REVIEWS
from quitanda.sources.scratch import materialised
from quitanda.streaming.job import DEFAULTS, StreamingJob, OrderLookup
from quitanda.streaming.sinks import add_to_totals, filter_by_batch_keys, upsert

ANSWERED_AT_COLUMN = "review_answer_timestamp"
# Shorter words are mostly articles and prepositions.
MIN_WORD_LENGTH = 5


def _aggregate_sentiment_windows(
    job: StreamingJob, window_duration: str, slide: str | None = None
) -> DataFrame:
    """Maintain scored review counts by polarity and the mean sentiment score for each time window.

    Each batch updates only the month partitions it affects. Partition size is bounded by the windows in a month.
    """
    scored_df = sentiment.get_scored_reviews(
        job.arrivals(REVIEWS.table), Lexicon.from_table(job.shop.lexicon)
    )
    metrics_ddl = "reviews BIGINT, positive BIGINT, negative BIGINT, neutral BIGINT, mean_sentiment DOUBLE"
    internal_ddl = "score_total DOUBLE, batch_id BIGINT, month STRING"
    table = job.result_table(
        f"window_start TIMESTAMP, window_end TIMESTAMP, {metrics_ddl}, {internal_ddl}",
        "month",
    )
    # Derive the window's start month in UTC, regardless of the session time zone.
    month_expr = "left(string(date_from_unix_date(int(floor(unix_seconds(window.start) / 86400)))), 7) AS month"

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        events_df = batch_df.withColumn(
            "event_time", parsing.utc_time(ANSWERED_AT_COLUMN)
        )
        windowed_df = events_df.groupBy(
            window("event_time", window_duration, slide)
        ).agg(
            F.count("*").alias("reviews"),
            expr("count_if(sentiment_score > 0) AS positive"),
            expr("count_if(sentiment_score < 0) AS negative"),
            expr("count_if(sentiment_score = 0) AS neutral"),
            F.sum("sentiment_score").alias("score_total"),
        )
        window_bounds = ("window.start AS window_start", "window.end AS window_end")
        increments_df = windowed_df.selectExpr(
            *window_bounds, "* EXCEPT (window)", month_expr
        )
        key_columns = ["month", "window_start", "window_end"]
        add_to_totals(
            table,
            increments_df,
            key_columns,
            batch_id,
            mean_sentiment=round_stable("score_total / reviews"),
        )

    job.consume(scored_df.select(ANSWERED_AT_COLUMN, "sentiment_score"), process_batch)
    return table.read().drop("score_total", "batch_id", "month")


def stream_sentiment_per_minute(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StreamSettings = DEFAULTS,
) -> DataFrame:
    """Score incoming reviews and maintain counts and mean sentiment over one-minute tumbling windows."""
    job = StreamingJob("sentiment_per_minute", spark, data_dir, out_dir, settings)
    return _aggregate_sentiment_windows(job, "1 minute").drop("window_end")


def stream_sentiment_sliding(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StreamSettings = DEFAULTS,
) -> DataFrame:
    """Count positive and negative reviews in one-hour windows sliding every 15 minutes, to track sentiment shifts."""
    job = StreamingJob("sentiment_sliding", spark, data_dir, out_dir, settings)
    return _aggregate_sentiment_windows(job, "1 hour", slide="15 minutes").drop(
        "neutral", "mean_sentiment"
    )


def stream_trending_words(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StreamSettings = DEFAULTS,
    count: int = 5,
) -> DataFrame:
    """Maintain the most frequent review words per day, counting each word once per review.

    Counts for all words are stored in a log sorted by day. Each batch appends to it and re-ranks only affected days.
    """
    job = StreamingJob("trending_words", spark, data_dir, out_dir, settings)
    reviews_df = job.arrivals(REVIEWS.table).filter(f"{MESSAGE_COLUMN} IS NOT NULL")
    words_df = (
        sentiment.tokenise(
            reviews_df.withColumn("month", parsing.month(ANSWERED_AT_COLUMN))
        )
        .selectExpr(
            "month",
            f"left(trim({ANSWERED_AT_COLUMN}), 10) AS day",
            "explode(array_distinct(words)) AS word",
        )
        .filter(f"month IS NOT NULL AND length(word) >= {MIN_WORD_LENGTH}")
    )
    key_columns = ["month", "day", "word"]
    common_ddl = "word STRING, reviews BIGINT, month STRING"
    counts_log = BatchLog(
        job.store,
        f"{job.name}_counts",
        f"day STRING, {common_ddl}",
        "month",
        summed_by=key_columns,
    )
    table = job.result_table(f"day DATE, rank INT, {common_ddl}", "month")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialised(
            batch_df.groupBy(*key_columns).agg(F.count("*").alias("reviews"))
        ) as increments_df:
            counts_log.append(increments_df, batch_id)
            days = [row.day for row in increments_df.select("day").distinct().collect()]
        affected_df = counts_log.totals().filter(
            col("month").isin({day[:7] for day in days}) & col("day").isin(days)
        )
        top_words_df = top_n_per_group(
            affected_df, ["day"], descending_order("reviews", "word"), count
        )
        upsert(table, top_words_df.withColumn("day", col("day").cast("date")), ["day"])

    job.consume(words_df, process_batch)
    return table.read().drop("month")


def stream_reviews_once(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StreamSettings = DEFAULTS,
) -> DataFrame:
    """Append each review and its sentiment score exactly once, no matter how late a duplicate arrives.

    The output table serves as the deduplication state. Duplicates share the original's answer timestamp, so
    each batch is checked only against the month partitions that its reviews belong to.
    """
    job = StreamingJob("scored_reviews", spark, data_dir, out_dir, settings)
    lexicon = Lexicon.from_table(job.shop.lexicon)
    key_columns = ["review_id", "order_id"]
    schema_ddl = "review_id STRING, order_id STRING, answered_at TIMESTAMP, review_score INT, sentiment_score DOUBLE"
    reviews_log = BatchLog(
        job.store, job.name, f"{schema_ddl}, month STRING", partition="month"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        reviews_df = batch_df.withColumn(
            "month", coalesce(parsing.month(ANSWERED_AT_COLUMN), lit(cleaning.UNKNOWN))
        )
        deduped_df = reviews_df.select(
            *key_columns, "review_score", MESSAGE_COLUMN, ANSWERED_AT_COLUMN, "month"
        ).distinct()
        if batch_id > 0:
            months = [
                row.month for row in reviews_df.select("month").distinct().collect()
            ]
            deduped_df = deduped_df.join(
                reviews_log.read().filter(col("month").isin(months)),
                key_columns,
                "left_anti",
            )
        scored_df = sentiment.with_sentiment(deduped_df, lexicon).withColumns(
            {
                "answered_at": parsing.utc_time(ANSWERED_AT_COLUMN),
                "review_score": parsing.whole("review_score"),
            }
        )
        reviews_log.append(
            scored_df.select(
                *key_columns, "answered_at", "review_score", "sentiment_score", "month"
            ),
            batch_id,
        )

    job.consume(job.arrivals(REVIEWS.table), process_batch)
    return reviews_log.read().drop("month")


def _compute_sentiment_deltas(
    batch_scores_df: DataFrame, previous_scores_df: DataFrame
) -> DataFrame:
    """Return the batch's ``change`` to each order's mean sentiment, with ``is_new`` set for newly scored orders."""
    by_order = previous_scores_df.groupBy("order_id")
    previous_stats_df = by_order.agg(
        F.sum("texts").alias("old_texts"), expr("sum(total) / sum(texts) AS old_mean")
    )
    delta_expr = "(opinion - old_mean) * texts / (old_texts + texts)"
    return batch_scores_df.join(previous_stats_df, "order_id", "left").selectExpr(
        "order_id",
        "old_texts IS NULL AS is_new",
        f"coalesce({delta_expr}, opinion) AS change",
    )


def _compute_line_weights(items: DataFrame) -> DataFrame:
    return sentiment.compute_purchase_weights(cleaning.parse_order_lines(items)).select(
        "order_id", "product_id", "weight"
    )


def _compute_product_increments(
    weights_df: DataFrame, deltas_df: DataFrame
) -> DataFrame:
    by_product = weights_df.join(deltas_df, "order_id").groupBy("product_id")
    return by_product.agg(
        expr("sum(weight * change) AS weighted"),
        expr("sum(if(is_new, weight, 0)) AS weight"),
        count_if("is_new").alias("review_count"),
    )


def stream_product_sentiment(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StreamSettings = DEFAULTS,
) -> DataFrame:
    """Update product sentiment incrementally as reviews arrive, scoring each text only once.

    Scores are stored as increments to weighted sums, so each batch writes only the affected products. A subsequent
    review of an order contributes only the change in that order's mean, computed from a log of its previous scores.
    A review is attributed to the order lines that exist when the review arrives.
    """
    job = StreamingJob("product_sentiment", spark, data_dir, out_dir, settings)
    lexicon = Lexicon.from_table(job.shop.lexicon)
    weights_lookup = OrderLookup(job, ITEMS.table, _compute_line_weights)
    key_columns = [PARTITION_COLUMN, "order_id"]
    scores_ddl = (
        f"order_id STRING, texts BIGINT, total DOUBLE, {PARTITION_COLUMN} STRING"
    )
    scores_log = BatchLog(
        job.store,
        f"{job.name}_opinions",
        scores_ddl,
        PARTITION_COLUMN,
        summed_by=key_columns,
    )
    products_ddl = (
        "product_id STRING, weighted DOUBLE, weight DOUBLE, review_count BIGINT"
    )
    products_log = BatchLog(job.store, job.name, products_ddl, summed_by=["product_id"])

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        weights_lookup.refresh()
        with materialised(
            weights_lookup.with_part(
                sentiment.aggregate_order_sentiment(batch_df, lexicon)
            )
        ) as scores_df:
            weights_df, previous_df = filter_by_batch_keys(
                scores_df,
                key_columns,
                weights_lookup.read_with_part(),
                scores_log.read(),
            )
            products_log.append(
                _compute_product_increments(
                    weights_df, _compute_sentiment_deltas(scores_df, previous_df)
                ),
                batch_id,
            )
            scores_log.append(
                scores_df.withColumn("total", expr("texts * opinion")), batch_id
            )

    job.consume(job.arrivals(REVIEWS.table), process_batch)
    score = round_stable("coalesce(try_divide(weighted, weight), 0)").alias(
        "sentiment_score"
    )
    return products_log.totals().select("product_id", score, "review_count")
