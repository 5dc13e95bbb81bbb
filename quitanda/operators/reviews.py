"""Review score metrics."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from quitanda.functions import parsing
from quitanda.functions.arithmetic import mean_of_hundredths, percentage, ratio
from quitanda.operators import cleaning
from quitanda.operators.relational import lookup

DELIVERY_STATUS_EXPR = "if(is_late = 1, 'late', 'on_time') AS delivery"


def compute_score_distribution(reviews: DataFrame) -> DataFrame:
    """Compute the count and percentage of reviews per score. Unparseable scores are grouped under null."""
    per_score = reviews.groupBy(
        parsing.whole("review_score").alias("review_score")
    ).agg(count("*").alias("reviews"))
    with_total = per_score.withColumn("total", reviews.agg(count("*")).scalar())
    return with_total.select(
        "review_score", "reviews", percentage("reviews", "total").alias("pct")
    )


def aggregate_by_category(
    items: DataFrame, reviews: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute the mean score per category over all (order line, review) pairs of the same order.

    To avoid join fan-out, each line is joined to its order's pre-aggregated review count and score total.
    """
    per_product = (
        lookup(items, cleaning.aggregate_reviews_by_order(reviews), "order_id")
        .groupBy("product_id")
        .agg(
            *(
                F.sum(column).alias(column)
                for column in ("reviews", "starred_reviews", "total_stars")
            )
        )
    )
    per_category = per_product.join(categories, "product_id").groupBy("category")
    return per_category.agg(
        ratio("sum(total_stars)", "sum(starred_reviews)", 2).alias("avg_review_score"),
        F.sum("reviews").alias("items_reviewed"),
    )


def aggregate_by_lateness(sales: DataFrame) -> DataFrame:
    """Compute item count and mean review score for late and on-time deliveries from order-level sales with reviews."""
    reviewed_orders = sales.filter(
        "delivery_days IS NOT NULL AND review_hundredths IS NOT NULL"
    )
    return reviewed_orders.groupBy(expr(DELIVERY_STATUS_EXPR)).agg(
        F.sum("items").alias("items"),
        mean_of_hundredths("sum(review_hundredths * items)", "sum(items)").alias(
            "avg_review_score"
        ),
    )
