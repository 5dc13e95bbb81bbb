"""Product popularity and sentiment scores used by the recommenders."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, count_if, expr, lit

from quitanda.functions.arithmetic import round_stable
from quitanda.operators import sentiment
from quitanda.operators.sales import Sales
from quitanda.sources.scratch import materialise_with_metrics

# Default normalised sentiment for products without reviews.
NEUTRAL_SCORE = 0.5

_SENTIMENT_UNITS = "bigint(rint(10000 * sentiment_score))"


def compute_popularity(purchases: DataFrame) -> DataFrame:
    """Aggregate categorised purchases into ``revenue_cents`` and an ``orders`` count per product."""
    return purchases.groupBy("product_id", "category").agg(
        expr("coalesce(sum(revenue_cents), 0) AS revenue_cents"),
        count("*").alias("orders"),
    )


def join_purchase_sentiment(sales: Sales, order_sentiment: DataFrame) -> DataFrame:
    """Return the weighted purchases of every order that ``is_sold`` or has an ``opinion``.

    Reviews count regardless of order status. Order columns are populated only for sold orders.
    """
    sold_orders = sales.orders.withColumn("is_sold", lit(True))

    def enrich_and_filter_orders(orders: DataFrame) -> DataFrame:
        enriched = orders.join(order_sentiment, "order_id", "left").join(
            sold_orders, "order_id", "left"
        )
        return enriched.filter("is_sold OR opinion IS NOT NULL")

    return sentiment.compute_purchase_weights(sales.lines, enrich_and_filter_orders)


def aggregate_product_metrics(
    purchases: DataFrame, keys: Sequence[str] = ("product_id", "category")
) -> DataFrame:
    """Compute popularity and sentiment in one aggregation over the output of ``join_purchase_sentiment``."""
    return purchases.groupBy(*keys).agg(
        expr("coalesce(sum(revenue_cents) FILTER (WHERE is_sold), 0) AS revenue_cents"),
        count_if("is_sold").alias("orders"),
        *sentiment.product_sentiment_aggregates(),
    )


def _min_max_scale_sql(value_sql: str, low: int | None, high: int | None) -> str:
    """Return SQL that min-max scales an integer expression to [0, 1], with four decimal places.

    The range is treated as marginally wider than it is: a constant column scales to 0, and exact halves round down.
    """
    low, high = low or 0, high or 0
    return (
        f"ceil(10000D * ({value_sql} - ({low})) / {max(high - low, 1)} - 0.5D) / 10000"
    )


def with_score_components(product_metrics: DataFrame) -> DataFrame:
    """Add the two blended score components, each in [0, 1], to the output of ``aggregate_product_metrics``.

    ``popularity_norm`` is scaled over sold products and ``sentiment_norm`` over reviewed products.
    ``sentiment_part`` shrinks the sentiment towards neutral according to ``confidence``, the product's
    review count divided by the maximum review count.
    """
    revenue_sql = "if(orders > 0, revenue_cents, NULL)"
    sentiment_sql = f"if(review_count > 0, {_SENTIMENT_UNITS}, NULL)"
    stored, bounds = materialise_with_metrics(
        product_metrics,
        revenue=f"array(min({revenue_sql}), max({revenue_sql}))",
        sentiment=f"array(min({sentiment_sql}), max({sentiment_sql}))",
        reviews="greatest(max(review_count), 1)",
    )
    return stored.selectExpr(
        "*",
        f"{_min_max_scale_sql(revenue_sql, *bounds['revenue'])} AS popularity_norm",
        f"coalesce({_min_max_scale_sql(sentiment_sql, *bounds['sentiment'])}, {NEUTRAL_SCORE}D) AS sentiment_norm",
        f"review_count / {bounds['reviews']} AS confidence",
    ).selectExpr(
        "*",
        f"confidence * sentiment_norm + (1 - confidence) * {NEUTRAL_SCORE}D AS sentiment_part",
    )


def filter_recommendable(products: DataFrame) -> DataFrame:
    """Keep products with at least one sale, excluding those that only have reviews."""
    return products.filter("orders > 0")


def blended_score(popularity_weight: float, sentiment_weight: float) -> Column:
    """Return the weighted sum of ``popularity_norm`` and ``sentiment_part``, rounded to four decimal places."""
    return round_stable(
        f"{popularity_weight}D * popularity_norm + {sentiment_weight}D * sentiment_part"
    )
