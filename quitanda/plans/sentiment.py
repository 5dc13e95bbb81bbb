"""Sentiment analysis jobs for review text: per-review scores, per-product scores and summaries."""

from pyspark.sql import DataFrame, SparkSession

from quitanda.concurrency import run_concurrently
from quitanda.functions import parsing
from quitanda.operators import classifier, cleaning, sentiment
from quitanda.operators.sentiment import Lexicon
from quitanda.reporting import log_summary
from quitanda.sources.schemas import REVIEWS
from quitanda.sources.scratch import materialise
from quitanda.sources.shop import Shop
from quitanda.sources.store import Store

PRODUCT_SENTIMENT_PATH = "collections/product_sentiment"


def order_opinions(shop: Shop, reviews: DataFrame | None = None) -> DataFrame:
    """Aggregate sentiment per order from ``reviews``, defaulting to all reviews."""
    return sentiment.aggregate_order_sentiment(
        shop.reviews if reviews is None else reviews, Lexicon.from_table(shop.lexicon)
    )


def store_product_sentiment(products: DataFrame, store: Store) -> DataFrame:
    """Overwrite the product sentiment collection with the products that have at least one review."""
    reviewed = products.filter("review_count > 0")
    return store.save(
        PRODUCT_SENTIMENT_PATH,
        reviewed.select("product_id", "category", "sentiment_score", "review_count"),
    )


def _compute_product_sentiment(shop: Shop) -> DataFrame:
    return sentiment.aggregate_product_sentiment(
        order_opinions(shop), cleaning.parse_order_lines(shop.items)
    )


def _score_reviews(shop: Shop) -> DataFrame:
    return sentiment.with_sentiment(shop.reviews, Lexicon.from_table(shop.lexicon))


def review_text_normalise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise each review comment to lower-case, accent-free tokens for lexicon matching."""
    return sentiment.tokenise(Shop(spark, data_dir).reviews).selectExpr(
        "review_id",
        "order_id",
        "array_join(words, ' ') AS normalised_text",
        "size(words) AS words",
    )


def review_sentiment(
    spark: SparkSession, data_dir: str, text_column: str = sentiment.MESSAGE_COLUMN
) -> DataFrame:
    """Score each review comment from -1 to 1 using sentiment terms, negation and negative phrases."""
    shop = Shop(spark, data_dir)
    scored = sentiment.with_sentiment(
        shop.as_stored(REVIEWS.table), Lexicon.from_table(shop.lexicon), text_column
    )
    return scored.select(
        "review_id",
        "order_id",
        "has_text",
        "positive_hits",
        "negative_hits",
        "sentiment_score",
    )


def sentiment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the total review count, scored review count and mean sentiment."""
    return sentiment.summary(_score_reviews(Shop(spark, data_dir)))


def sentiment_by_star_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean text sentiment per star rating, to check that the lexicon agrees with the ratings."""
    rating = parsing.whole("review_score").alias("review_score")
    return sentiment.summary(_score_reviews(Shop(spark, data_dir)), rating)


def sentiment_by_month_and_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate text sentiment by purchase month, separately for late and on-time deliveries."""
    shop = Shop(spark, data_dir)
    scored = sentiment.get_scored_reviews(
        shop.reviews, Lexicon.from_table(shop.lexicon)
    )
    return sentiment.aggregate_by_month_and_lateness(
        scored, cleaning.get_delivered_orders(shop.orders)
    )


def product_sentiment(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Store each product's mean sentiment across its reviewed orders, weighted by its share of each order."""
    shop = Shop(spark, data_dir)
    categories = cleaning.resolve_product_categories(shop.products, shop.translation)
    return store_product_sentiment(
        cleaning.with_category(_compute_product_sentiment(shop), categories),
        Store(spark, out_dir),
    )


def sentiment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count reviews with text and products with a sentiment score, and summarise the score distribution."""
    shop = Shop(spark, data_dir)
    return sentiment.compute_coverage(shop.reviews, _compute_product_sentiment(shop))


def lexicon_candidates(
    spark: SparkSession, data_dir: str, min_reviews: int = 10, count: int = 25
) -> DataFrame:
    """Suggest words missing from the lexicon that best distinguish high ratings from low ratings."""
    shop = Shop(spark, data_dir)
    return sentiment.find_lexicon_candidates(
        shop.reviews, Lexicon.from_table(shop.lexicon), min_reviews, count
    )


def review_sentiment_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_share: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Train a binary sentiment classifier on comments labelled by star rating, and classify all labelled reviews.

    Unlike the lexicon, the model learns its vocabulary from the reviews. The model is saved, and its
    accuracy, precision, recall and F1 on the held-out reviews are logged.
    """
    labelled_texts = materialise(
        classifier.build_labelled_texts(Shop(spark, data_dir).reviews, test_share, seed)
    )
    model = classifier.fit(labelled_texts.filter("NOT is_test"))
    predictions = classifier.predict(model, labelled_texts)
    run_concurrently(
        spark,
        lambda: model.write()
        .overwrite()
        .save(Store(spark, out_dir).path("models/review_classifier")),
        lambda: log_summary(
            "Review classifier on held-out reviews",
            classifier.compute_test_metrics(predictions),
        ),
    )
    return predictions
