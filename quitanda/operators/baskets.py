"""Market basket analysis of products bought in the same order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from quitanda.operators.ranking import descending_order, top_n_per_group
from quitanda.operators.relational import lookup
from quitanda.sources.scratch import materialise, materialise_with_metrics


def find_top_copurchases(order_lines: DataFrame, top_n: int) -> DataFrame:
    """Return the ``top_n`` most frequently co-purchased products for each product, with confidence and lift.

    A basket is the set of distinct products in an order. To avoid a quadratic self-join, a product is never joined to
    all of its largest basket: partners found only there tie at one order, so only those with the lowest ids can rank.
    Its other partners are looked up in that basket. A heavily skewed order therefore has a cost linear in its lines.
    """
    basket_items = materialise(order_lines.select("order_id", "product_id").distinct())
    basket_sizes, metrics = materialise_with_metrics(
        basket_items.groupBy("order_id").count(), baskets="count(*)"
    )
    by_product = lookup(basket_items, basket_sizes, "order_id").groupBy("product_id")
    largest_basket_id = expr("max(struct(count, order_id)).order_id AS largest")
    product_stats = materialise(
        by_product.agg(count("*").alias("baskets"), largest_basket_id)
    )

    partners = basket_items.withColumnRenamed("product_id", "partner_id")
    other_basket_pairs = (
        lookup(basket_items, product_stats, "product_id")
        .filter("order_id != largest")
        .join(partners, "order_id")
    )
    lowest_id_partners = top_n_per_group(
        partners, ["order_id"], ["partner_id"], top_n + 1
    ).withColumnRenamed("order_id", "largest")
    pair_cols = [*product_stats.columns, "partner_id"]
    pairs = other_basket_pairs.selectExpr(*pair_cols, "1 AS orders").union(
        product_stats.join(lowest_id_partners, "largest").selectExpr(*pair_cols, "0")
    )
    candidates = (
        pairs.filter("product_id != partner_id")
        .groupBy(*pair_cols)
        .agg(F.sum("orders").alias("orders"))
    )
    basket_membership = partners.selectExpr(
        "order_id AS largest", "partner_id", "1 AS once"
    )
    pair_counts = candidates.join(basket_membership, ["largest", "partner_id"], "left")
    pair_counts = pair_counts.selectExpr(
        "product_id",
        "baskets",
        "partner_id",
        "orders + nvl(once, 0) AS orders_together",
    )

    top_pairs = top_n_per_group(
        pair_counts,
        ["product_id"],
        descending_order("orders_together", "partner_id"),
        top_n,
    )
    partner_support = product_stats.selectExpr(
        "product_id AS partner_id", f"baskets / {max(metrics['baskets'], 1)} AS share"
    )
    return lookup(top_pairs, partner_support, "partner_id").selectExpr(
        *("product_id", "rank", "partner_id", "orders_together"),
        "orders_together / baskets AS confidence",
        "orders_together / baskets / share AS lift",
    )
