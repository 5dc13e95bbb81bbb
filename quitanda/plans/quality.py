"""Data quality jobs: source table profiling, reconciliation and deduplication."""

from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from quitanda.concurrency import run_concurrently
from quitanda.operators import cleaning, quality
from quitanda.operators.relational import union_by_name
from quitanda.sources.schemas import ENTITIES, GEOLOCATION, ITEMS, PAYMENTS, REVIEWS
from quitanda.sources.shop import Shop
from quitanda.sources.store import Store

# Tables known to arrive from upstream with duplicate rows.
ENTITIES_TO_DEDUPLICATE = (ITEMS, PAYMENTS, REVIEWS, GEOLOCATION)


def source_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each source table as a basic load completeness check."""
    shop = Shop(spark, data_dir)
    return quality.count_table_rows(
        {entity.table: shop.table(entity.table) for entity in ENTITIES}
    )


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the null, blank and unparseable values in every column of every source table."""
    shop = Shop(spark, data_dir)
    return union_by_name(
        quality.profile_columns(shop.table(entity.table), entity) for entity in ENTITIES
    )


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered-order revenue between the warehouse and curated layers, which match on clean data."""
    shop = Shop(spark, data_dir)
    categories = cleaning.resolve_product_categories(shop.products, shop.translation)
    return quality.reconcile_revenue(
        shop.orders, shop.items, shop.customers, categories
    )


def payment_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders by whether their payments match their line totals, to explain gaps between sales and payments."""
    shop = Shop(spark, data_dir)
    return quality.reconcile_payments(shop.items, shop.payments)


def _deduplicate_and_store(shop: Shop, store: Store, table: str) -> DataFrame:
    # Collect the metrics in the write stage, where Spark counts each task once even if it is retried.
    observation = Observation()
    deduplicated_df = quality.deduplicate_with_counts(shop.table(table)).observe(
        observation,
        expr("coalesce(sum(copies), 0) AS rows_in"),
        expr("count_if(copies > 1) AS repeated_rows"),
    )
    saved_df = store.save(
        f"deduplicated/{table}.parquet", deduplicated_df.drop("copies")
    )
    metrics = observation.get
    return saved_df.selectExpr(
        f"'{table}' AS table_name",
        f"{metrics['rows_in']}L AS rows_in",
        "count(*) AS rows_out",
        f"{metrics['repeated_rows']}L AS repeated_rows",
    )


def duplicate_row_removal(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Deduplicate and save the order item, payment, review and geolocation tables, and return duplicate counts."""
    shop = Shop(spark, data_dir)
    store = Store(spark, out_dir)
    jobs = [
        partial(_deduplicate_and_store, shop, store, entity.table)
        for entity in ENTITIES_TO_DEDUPLICATE
    ]
    return union_by_name(run_concurrently(spark, *jobs))
