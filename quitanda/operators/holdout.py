"""Train/test splits of the purchase history and recommender evaluation metrics."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, every, expr, lit, when

from quitanda.functions.arithmetic import divide_half_up, ratio
from quitanda.operators.customers import PERSON_KEY
from quitanda.operators.relational import (
    values_to_dataframe,
    lookup,
    combine_summaries,
    union_by_name,
)
from quitanda.settings import RecommenderSettings
from quitanda.sources.scratch import materialise, materialised

HELD_OUT_COLUMN = "held_out_product"


def _flag_matching_reviews(lines: DataFrame, reviews: DataFrame) -> DataFrame:
    """Add ``is_marked`` to each review: true if its order appears in ``lines``, otherwise null."""
    return lookup(
        reviews,
        lines.selectExpr("order_id", "true AS is_marked").distinct(),
        "order_id",
        "left",
    )


@dataclass(frozen=True)
class LeaveOneOutSplit:
    """A split of order lines, or their per-purchase totals, that holds out one product per repeat customer.

    Each row has its customer's ``held_out_product`` and the count of their remaining ``visible_products``. Both
    are null for customers with too few products and for rows without a customer.
    """

    lines: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, settings: RecommenderSettings) -> Self:
        """Hold out each customer's product with the smallest seeded hash, independently of other customers' rows."""
        hash_sql = f"md5(concat_ws('|', '{settings.seed}', {PERSON_KEY}, product_id))"
        with materialised(lines) as materialised_lines:
            per_customer = (
                materialised_lines.select(PERSON_KEY, "product_id")
                .dropna()
                .distinct()
                .groupBy(PERSON_KEY)
            )
            eligible_customers = per_customer.agg(
                expr(f"min_by(product_id, {hash_sql}) AS {HELD_OUT_COLUMN}"),
                expr("count(*) - 1 AS visible_products"),
            ).filter(f"visible_products + 1 >= {settings.holdout_min_products}")
            # Materialise the join, or every view of the split would shuffle all lines again to recompute it.
            return cls(
                materialise(
                    lookup(materialised_lines, eligible_customers, PERSON_KEY, "left")
                )
            )

    @property
    def training_lines(self) -> DataFrame:
        return self.lines.filter(f"product_id IS DISTINCT FROM {HELD_OUT_COLUMN}").drop(
            HELD_OUT_COLUMN, "visible_products"
        )

    @property
    def removed_lines(self) -> DataFrame:
        return self.lines.filter(f"product_id = {HELD_OUT_COLUMN}")

    @property
    def visible_history(self) -> DataFrame:
        """The training purchases of the evaluated customers, with each customer's held-out product id."""
        return self.lines.filter(f"product_id != {HELD_OUT_COLUMN}").select(
            PERSON_KEY, HELD_OUT_COLUMN, "product_id", "category"
        )

    def without_removed_orders(self, df: DataFrame) -> DataFrame:
        """Drop reviews or order-level rows for orders containing a held-out purchase, to prevent leakage."""
        return lookup(
            df,
            self.removed_lines.select("order_id").distinct(),
            "order_id",
            "left_anti",
        )

    def training_evidence(self) -> DataFrame:
        """Return the training sales plus the opinions from orders with no held-out purchase.

        Requires a split of reviewed purchases.
        """
        training = self.training_lines
        opinions = self.without_removed_orders(training.filter("opinion IS NOT NULL"))
        return union_by_name(
            [training.filter("is_sold").drop("opinion"), opinions.drop("is_sold")]
        )

    def sizes(self, reviews: DataFrame) -> DataFrame:
        """Return one row counting delivered lines and reviews in the training and held-out sets.

        Requires a split of reviewed purchases.
        """
        return combine_summaries(
            self.lines.filter("is_sold").selectExpr(
                f"coalesce(sum(items) FILTER (WHERE product_id IS DISTINCT FROM {HELD_OUT_COLUMN}), 0) AS training_lines",
                f"coalesce(sum(items) FILTER (WHERE product_id = {HELD_OUT_COLUMN}), 0) AS removed_lines",
            ),
            _flag_matching_reviews(self.removed_lines, reviews).selectExpr(
                "count_if(is_marked IS NULL) AS training_reviews",
                "count(is_marked) AS removed_reviews",
            ),
        )

    def summary(self, reviews: DataFrame) -> DataFrame:
        """Return one row per evaluated customer with the held-out product and removed line and review counts."""
        group_keys = [PERSON_KEY, "product_id", "visible_products"]
        orders = self.removed_lines.groupBy(*group_keys, "order_id").agg(
            count("*").alias("lines")
        )
        with_review_counts = orders.join(
            reviews.groupBy("order_id").agg(count("*").alias("reviews")),
            "order_id",
            "left",
        )
        return with_review_counts.groupBy(*group_keys).agg(
            F.sum("lines").alias("removed_lines"),
            expr("coalesce(sum(reviews), 0) AS removed_reviews"),
        )


def audit_leakage(
    removed_lines: DataFrame,
    training_lines: DataFrame,
    reviews: DataFrame,
    training_reviews: DataFrame,
) -> DataFrame:
    """Return one row with the split sizes and counts of held-out pairs and reviews that leaked into training."""
    per_pair = (
        union_by_name(
            [removed_lines.withColumn("is_removed", lit(True)), training_lines]
        )
        .groupBy(PERSON_KEY, "product_id")
        .agg(
            count("is_removed").alias("removed"),
            expr("count_if(is_removed IS NULL) AS kept"),
        )
    )
    per_customer = per_pair.groupBy(PERSON_KEY).agg(
        F.sum("removed").alias("removed"),
        F.sum("kept").alias("kept"),
        expr("count_if(removed > 0 AND kept > 0) AS leaked"),
    )
    line_counts = per_customer.selectExpr(
        "count_if(removed > 0) AS eligible_customers",
        "coalesce(sum(kept), 0) AS training_lines",
        "coalesce(sum(removed), 0) AS removed_lines",
        "coalesce(sum(leaked), 0) AS leaked_pairs",
        "count_if(removed > 0 AND kept = 0) AS persons_without_history",
    )
    review_counts = _flag_matching_reviews(removed_lines, training_reviews).selectExpr(
        "count(*) AS training_reviews", "count(is_marked) AS leaked_reviews"
    )
    return combine_summaries(
        line_counts, review_counts, reviews.selectExpr("count(*) AS all_reviews")
    ).selectExpr(
        "eligible_customers",
        "training_lines",
        "removed_lines",
        "training_reviews",
        "all_reviews - training_reviews AS removed_reviews",
        "leaked_pairs",
        "leaked_reviews",
        "persons_without_history",
    )


def compute_hit_ranks(rec_lists: DataFrame) -> DataFrame:
    """Return the held-out product's rank in each list built from ``visible_history``, or null if it is absent."""
    hit_rank_sql = f"nullif(int(array_position(recommendations.product_id, {HELD_OUT_COLUMN})), 0) AS hit_rank"
    return rec_lists.selectExpr(
        PERSON_KEY, "model", f"{HELD_OUT_COLUMN} AS product_id", hit_rank_sql
    )


def compute_hit_rates(rec_lists: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return each model's customer count, hits and hit rate for lists built from ``visible_history``."""
    hit_ranks = union_by_name(
        [
            values_to_dataframe(rec_lists.sparkSession, "model", models),
            compute_hit_ranks(rec_lists),
        ]
    )
    return hit_ranks.groupBy("model").agg(
        count(PERSON_KEY).alias("eligible_customers"),
        count("hit_rank").alias("hits"),
        ratio("count(hit_rank)", f"count({PERSON_KEY})", 4).alias("hit_rate"),
    )


def with_ranking_metrics(hit_rates: DataFrame, top_k: int) -> DataFrame:
    """Add precision, recall and F1 to ``compute_hit_rates`` output. F1 uses the rounded precision and recall."""
    basis_point_columns = {
        "precise": divide_half_up("10000 * hits", f"{top_k} * eligible_customers"),
        "recalled": divide_half_up("10000 * hits", "eligible_customers"),
    }
    return hit_rates.withColumns(basis_point_columns).select(
        "model",
        lit(top_k).alias("top_k"),
        "eligible_customers",
        "hits",
        "hit_rate",
        expr("precise / 10000 AS precision"),
        expr("recalled / 10000 AS recall"),
        ratio(
            "2 * precise * recalled", "10000 * greatest(precise + recalled, 1)", 4
        ).alias("f1"),
    )


def compare_hit_rates(
    hit_rates: DataFrame, baseline: str, challenger: str
) -> DataFrame:
    """Return one row with the challenger's hit rate lift over the baseline, in percentage points and in percent."""
    comparison = hit_rates.selectExpr(
        "max(eligible_customers) AS eligible_customers",
        f"max(hit_rate) FILTER (WHERE model = '{baseline}') AS baseline_hit_rate",
        f"max(hit_rate) FILTER (WHERE model = '{challenger}') AS nlp_hit_rate",
    )
    baseline_sql, challenger_sql = (
        f"CAST({column} AS DECIMAL(5, 4))"
        for column in ("baseline_hit_rate", "nlp_hit_rate")
    )
    gain_points_sql = f"100 * ({challenger_sql} - {baseline_sql})"
    relative_gain = when(expr(f"{baseline_sql} = 0"), 0.0).otherwise(
        ratio(gain_points_sql, baseline_sql, 1)
    )
    return comparison.withColumns(
        {
            "gain_points": expr(f"CAST({gain_points_sql} AS DOUBLE)"),
            "gain_pct": relative_gain,
        }
    )


def build_time_split_pairs(purchases: DataFrame, is_training: Column) -> DataFrame:
    """Return the purchased products of customers who bought a product for the first time in the test period.

    There is one row per customer and product, and ``is_target`` flags those first-time purchases. A customer's
    ``segment`` is ``known`` if they have a training purchase, otherwise ``new``. Purchases for which
    ``is_training`` is null are excluded from both periods.
    """
    valid_purchases = purchases.filter(f"{PERSON_KEY} IS NOT NULL").filter(
        is_training.isNotNull()
    )
    per_pair = valid_purchases.groupBy(PERSON_KEY, "product_id", "category")
    with materialised(per_pair.agg(every(~is_training).alias("is_target"))) as pairs:
        customer_segments = pairs.groupBy(PERSON_KEY).agg(
            expr("any(is_target) AS is_tested"),
            expr("if(every(is_target), 'new', 'known') AS segment"),
        )
        return materialise(
            lookup(
                pairs,
                customer_segments.filter("is_tested").drop("is_tested"),
                PERSON_KEY,
            )
        )


def get_segmented_history(pairs: DataFrame) -> DataFrame:
    """Return training rows from ``build_time_split_pairs``, plus new customers with null product and category."""
    training_pairs = pairs.filter("NOT is_target").drop("is_target")
    return union_by_name(
        [training_pairs, pairs.filter("segment = 'new'").select(PERSON_KEY, "segment")]
    )


def compute_segment_hit_rates(rec_lists: DataFrame, pairs: DataFrame) -> DataFrame:
    """Return the hit rate per model and segment for lists built from ``get_segmented_history``.

    A customer counts as a hit if their list contains at least one of their target products.
    """
    entries = rec_lists.selectExpr(
        PERSON_KEY,
        "model",
        "segment",
        "explode_outer(recommendations.product_id) AS product_id",
    )
    hits = (
        entries.join(pairs.filter("is_target"), [PERSON_KEY, "product_id"], "left_semi")
        .drop("product_id")
        .distinct()
    )
    evaluated = rec_lists.selectExpr("model", "segment", "true AS is_tried")
    per_segment = union_by_name(
        [evaluated, hits.withColumn("is_hit", lit(True))]
    ).groupBy("model", "segment")
    return per_segment.agg(
        count("is_tried").alias("customers"),
        count("is_hit").alias("hits"),
        ratio("count(is_hit)", "count(is_tried)", 4).alias("hit_rate"),
    )
