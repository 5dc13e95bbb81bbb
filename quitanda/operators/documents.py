"""Build and query recommendation documents, each holding one customer's ranked list as a nested array."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_contains,
    col,
    count,
    expr,
    inline_outer,
    lit,
    size,
)

from quitanda.functions.arithmetic import percentage, ratio, round_stable
from quitanda.operators.customers import PERSON_KEY
from quitanda.operators.ranking import descending_order, top_n
from quitanda.operators.relational import values_to_dataframe, union_by_name
from quitanda.sources.scratch import materialise_with_metrics


def build_model_documents(
    rec_lists: DataFrame, model: str, generated_at: datetime
) -> DataFrame:
    """Build documents from one model's recommendation lists, adding the list length and run timestamp."""
    metadata_columns = {
        "n_recommendations": size("recommendations"),
        "generated_at": lit(generated_at),
    }
    return rec_lists.filter(col("model") == model).withColumns(metadata_columns)


def nest_by_score(scores: DataFrame, model: str, generated_at: datetime) -> DataFrame:
    """Nest (customer, product, score) rows into documents, ranked by descending score and then by product id."""
    sorted_sql = "sort_array(collect_list(struct(-score, product_id, score)))"
    entry_sql = (
        "struct(at + 1 AS rank, found.product_id AS product_id, found.score AS score)"
    )
    nested = scores.groupBy(PERSON_KEY).agg(
        expr(f"transform({sorted_sql}, (found, at) -> {entry_sql}) AS recommendations")
    )
    return nested.withColumns(
        {
            "n_recommendations": size("recommendations"),
            "model": lit(model),
            "generated_at": lit(generated_at),
        }
    )


def explode_entries(rec_lists: DataFrame) -> DataFrame:
    """Explode recommendation lists or documents into one row per entry."""
    # With a plain inline, Spark inserts a filter for empty arrays, which would evaluate each list three times.
    return rec_lists.select(PERSON_KEY, inline_outer("recommendations")).filter(
        "rank IS NOT NULL"
    )


def get_ranked_products(documents: DataFrame) -> DataFrame:
    """Return each document's product ids as a ``products`` array in rank order."""
    return documents.selectExpr(
        PERSON_KEY, "model", "recommendations.product_id AS products"
    )


def diff_documents(previous: DataFrame, current: DataFrame) -> DataFrame:
    """Compare two ``get_ranked_products`` snapshots and label each document with its ``change`` type.

    ``products`` holds the current list, or null if the document was removed.
    """
    joined = current.join(
        previous.withColumnRenamed("products", "before"), [PERSON_KEY, "model"], "full"
    )
    change_sql = """CASE
        WHEN before IS NULL THEN 'inserted' WHEN products IS NULL THEN 'removed'
        WHEN products = before THEN 'kept' ELSE 'updated'
    END"""
    return joined.selectExpr(PERSON_KEY, "model", "products", f"{change_sql} AS change")


def most_recommended(entries: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` most frequently recommended products."""
    per_product = entries.groupBy("product_id").agg(count("*").alias("customers"))
    return top_n(per_product, descending_order("customers", "product_id"), limit)


def get_most_recommended_above(
    entries: DataFrame, threshold: float, limit: int
) -> DataFrame:
    """Return the ``limit`` most frequent products and their mean score among entries scoring above ``threshold``."""
    per_product = (
        entries.filter(col("score") > threshold)
        .groupBy("product_id")
        .agg(
            count("*").alias("customers"),
            ratio("sum(CAST(score AS DECIMAL(18, 4)))", "count(*)", 3).alias(
                "avg_score"
            ),
        )
    )
    ranked = top_n(per_product, descending_order("customers", "product_id"), limit)
    return ranked.select("rank", "product_id", "customers", "avg_score")


def compute_list_statistics(rec_lists: DataFrame, models: Sequence[str]) -> DataFrame:
    """Return the list count, total recommendations and mean list length for each model."""
    lengths = rec_lists.selectExpr("model", "size(recommendations) AS length")
    per_model = union_by_name(
        [values_to_dataframe(rec_lists.sparkSession, "model", models), lengths]
    ).groupBy("model")
    return per_model.agg(
        count("length").alias("customers"),
        expr("coalesce(sum(length), 0) AS total_recommendations"),
        ratio("sum(length)", "count(length)", 2).alias("avg_recommendations"),
    )


def compute_catalogue_coverage(rec_lists: DataFrame, products: DataFrame) -> DataFrame:
    """Compute catalogue coverage and recommendation diversity for each model.

    ``unlisted_products`` counts recommended products that appear in sales but not in the catalogue. They are
    excluded from coverage. ``effective_products`` is the inverse Simpson index: the number of equally frequent
    products that would give the same concentration as the actual recommendations.
    """
    entries = rec_lists.selectExpr(
        "model", "explode_outer(recommendations.product_id) AS product_id"
    ).dropna()
    per_product = entries.groupBy("model", "product_id").agg(
        count("*").alias("entries")
    )
    flagged = per_product.join(
        products.selectExpr("product_id", "true AS is_listed"), "product_id", "left"
    )
    per_model = flagged.groupBy("model").agg(
        count("is_listed").alias("recommended_products"),
        expr("count_if(is_listed IS NULL) AS unlisted_products"),
        round_stable("pow(sum(entries), 2) / sum(pow(entries, 2))").alias(
            "effective_products"
        ),
    )
    with_catalogue_size = per_model.withColumn(
        "catalogue_products", products.agg(count("*")).scalar()
    )
    return with_catalogue_size.withColumn(
        "coverage_pct", percentage("recommended_products", "catalogue_products")
    )


def get_product_entries(rec_lists: DataFrame, product_id: str | None) -> DataFrame:
    """Return the recommendation entries for one product, exploding only the lists that contain it."""
    target_id = lit(product_id).cast("string")
    matching_lists = rec_lists.filter(
        array_contains("recommendations.product_id", target_id)
    )
    return explode_entries(matching_lists).filter(col("product_id") == target_id)


def build_audience(entries: DataFrame) -> DataFrame:
    """Return the customers in one product's entries, with rank, score and total audience size."""
    audience, metrics = materialise_with_metrics(
        entries.select(PERSON_KEY, "product_id", "rank", "score"), persons="count(*)"
    )
    return audience.withColumn("audience_size", lit(metrics["persons"]).cast("bigint"))
