"""Offline evaluation of the category recommenders.

Popularity, categories and sentiment are recomputed from training data only. All models in a run share the same
split, so their hit rates are comparable.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, to_timestamp_ntz

from quitanda.concurrency import run_concurrently
from quitanda.functions import parsing
from quitanda.operators import holdout, recommenders, scores, walks
from quitanda.operators.customers import PERSON_KEY
from quitanda.operators.holdout import LeaveOneOutSplit
from quitanda.operators.recommenders import MODELS, POPULARITY_MODEL, SENTIMENT_MODEL
from quitanda.operators.sales import Sales
from quitanda.operators.shelves import RankingSpec
from quitanda.plans.recommendations import DEFAULTS, get_purchases_with_sentiment
from quitanda.reporting import log_summary
from quitanda.settings import RecommenderSettings
from quitanda.sources.scratch import materialised, releasing_scratch
from quitanda.sources.shop import Shop
from quitanda.sources.store import Store


def _get_delivered_lines(shop: Shop) -> DataFrame:
    """Return delivered order lines with their customer key, without the recommenders' category and sentiment columns."""
    sales = Sales.warehouse(shop.orders, shop.items)
    return (
        sales.with_customers(shop.customers, "left")
        .per_line()
        .select(PERSON_KEY, *sales.lines.columns)
    )


def _get_recommendable_products(purchases: DataFrame) -> DataFrame:
    return scores.filter_recommendable(
        scores.with_score_components(scores.aggregate_product_metrics(purchases))
    )


def _build_recommendations(
    split: LeaveOneOutSplit, rankings: Sequence[RankingSpec], list_length: int
) -> DataFrame:
    return walks.walk(
        split.visible_history,
        _get_recommendable_products(split.training_evidence()),
        rankings,
        list_length,
    )


def _build_holdout_recommendations(
    shop: Shop, rankings: Sequence[RankingSpec], settings: RecommenderSettings
) -> DataFrame:
    return _build_recommendations(
        LeaveOneOutSplit.of(get_purchases_with_sentiment(shop, "order_id"), settings),
        rankings,
        settings.list_length,
    )


def holdout_split(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: RecommenderSettings = DEFAULTS,
) -> DataFrame:
    """Hold out one product per repeat customer, write the training lines and reviews, and report what was removed.

    Reviews of an order with a held-out line are also removed, since they would leak information about that product.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, out_dir)
    split = LeaveOneOutSplit.of(_get_delivered_lines(shop), settings)
    run_concurrently(
        spark,
        lambda: store.save("holdout/training_lines", split.training_lines),
        lambda: store.save(
            "holdout/training_reviews", split.without_removed_orders(shop.reviews)
        ),
    )
    return split.summary(shop.reviews)


def holdout_leakage_audit(
    spark: SparkSession, data_dir: str, settings: RecommenderSettings = DEFAULTS
) -> DataFrame:
    """Check the training lines and reviews for holdout leakage. The last three counts are zero for a valid split."""
    shop = Shop(spark, data_dir)
    split = LeaveOneOutSplit.of(
        _get_delivered_lines(shop).select(PERSON_KEY, "order_id", "product_id"),
        settings,
    )
    training_reviews = split.without_removed_orders(shop.reviews)
    return holdout.audit_leakage(
        split.removed_lines, split.training_lines, shop.reviews, training_reviews
    )


def holdout_hits(
    spark: SparkSession, data_dir: str, settings: RecommenderSettings = DEFAULTS
) -> DataFrame:
    """Return the held-out product's recommendation rank, if any, for each evaluated customer and model."""
    return holdout.compute_hit_ranks(
        _build_holdout_recommendations(
            Shop(spark, data_dir), recommenders.rankings(settings), settings
        )
    )


@releasing_scratch()
def recommender_evaluation(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: RecommenderSettings = DEFAULTS,
) -> DataFrame:
    """Compute and store hit rate, precision, recall and F1 for both models on the leave-one-out split."""
    shop = Shop(spark, data_dir)
    split = LeaveOneOutSplit.of(
        get_purchases_with_sentiment(shop, "order_id", "items"), settings
    )
    recommendations, _ = run_concurrently(
        spark,
        lambda: _build_recommendations(
            split, recommenders.rankings(settings), settings.list_length
        ),
        lambda: log_summary("Leave-one-out split", split.sizes(shop.reviews)),
    )
    metrics = holdout.with_ranking_metrics(
        holdout.compute_hit_rates(recommendations, MODELS), settings.list_length
    )
    return Store(spark, out_dir).save_json("metrics/recommenders", metrics)


def recommender_comparison(
    spark: SparkSession, data_dir: str, settings: RecommenderSettings = DEFAULTS
) -> DataFrame:
    """Return the sentiment model's hit rate lift over the baseline, in percentage points and in percent."""
    recommendations = _build_holdout_recommendations(
        Shop(spark, data_dir), recommenders.rankings(settings), settings
    )
    return holdout.compare_hit_rates(
        holdout.compute_hit_rates(recommendations, MODELS),
        POPULARITY_MODEL,
        SENTIMENT_MODEL,
    )


def blend_weight_sweep(
    spark: SparkSession,
    data_dir: str,
    percentages: Sequence[int] = (0, 20, 40, 60, 80, 100),
    settings: RecommenderSettings = DEFAULTS,
) -> DataFrame:
    """Compute the sentiment model's hit rate for each popularity weight in ``percentages``, in a single pass."""
    rankings = [
        recommenders.sentiment_ranking(
            replace(
                settings,
                popularity_weight=weight_pct / 100,
                sentiment_weight=(100 - weight_pct) / 100,
            ),
            name=str(weight_pct),
        )
        for weight_pct in sorted(set(percentages))
    ]
    recommendations = _build_holdout_recommendations(
        Shop(spark, data_dir), rankings, settings
    )
    return holdout.compute_hit_rates(
        recommendations, [ranking.name for ranking in rankings]
    ).selectExpr(
        "CAST(model AS INT) AS popularity_weight_pct",
        "eligible_customers",
        "hits",
        "hit_rate",
    )


def time_split_evaluation(
    spark: SparkSession,
    data_dir: str,
    cut: str = "2018-07-01 00:00:00",
    settings: RecommenderSettings = DEFAULTS,
) -> DataFrame:
    """Train on data from before ``cut`` and test on the products each customer first bought at or after it.

    This is closer to production use than leave-one-out, and it measures cold-start performance for new customers.
    """
    shop = Shop(spark, data_dir)
    cutoff_ts = to_timestamp_ntz(lit(cut))
    training_reviews = shop.reviews.filter(
        parsing.clock_time("review_answer_timestamp") < cutoff_ts
    )
    is_training = col("purchased_at") < cutoff_ts
    with materialised(
        get_purchases_with_sentiment(shop, "purchased_at", reviews=training_reviews)
    ) as purchases:
        products, pairs = run_concurrently(
            spark,
            lambda: _get_recommendable_products(
                purchases.withColumn("is_sold", is_training)
            ),
            lambda: holdout.build_time_split_pairs(purchases, is_training),
        )
    rankings = recommenders.rankings(settings)
    recommendations = walks.walk(
        holdout.get_segmented_history(pairs), products, rankings, settings.list_length
    )
    return holdout.compute_segment_hit_rates(recommendations, pairs)
