"""Incrementally load a new delivery into the fact table, the dashboard and the ALS model.

Each job first merges the landing files in ``data_dir`` into the current tables in ``out_dir``, which are initialised
as copies of the source tables. Files that have already been applied are skipped, so the jobs can run in any order,
be retried after a failure, and process successive deliveries.
"""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct, trim
from pyspark.sql.types import StructType

from quitanda.concurrency import run_concurrently
from quitanda.functions import parsing
from quitanda.operators import documents, fact
from quitanda.operators.customers import PERSON_KEY
from quitanda.operators.relational import lookup, split_by_bloom_filter, union_by_name
from quitanda.plans import curated, dashboard, factors, intake, recommendations
from quitanda.settings import FactorSettings, RecommenderSettings
from quitanda.sources.batch_log import BatchLog
from quitanda.sources.current import FOLDER, CurrentTables
from quitanda.sources.delivery import Delivery
from quitanda.sources.partitioned import PartitionedTable
from quitanda.sources.schemas import (
    CUSTOMERS,
    ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    REVIEWS,
    TRANSLATION,
)
from quitanda.sources.scratch import materialise, releasing_scratch
from quitanda.sources.shop import Shop
from quitanda.sources.store import Store, empty_table

# Tracks the fact table's month partitions that are out of date relative to the current tables.
_STALE_MONTHS_PATH = f"{FOLDER}/stale_fact_months.json"
_APPLIED_FILES_PATH = f"{FOLDER}/applied_files"
_PURCHASE_TIMESTAMP_COLUMN = "order_purchase_timestamp"


def _read_stale_months(store: Store) -> list[str]:
    state_file = store.file(_STALE_MONTHS_PATH)
    return json.loads(state_file.read_text() or "[]") if state_file.exists() else []


def _filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    candidates, _ = split_by_bloom_filter(df, keys_df, key)
    return lookup(candidates, keys_df.select(key).distinct(), key)


def _find_affected_orders(
    previous_shop: Shop, changes_by_table: dict[str, DataFrame]
) -> DataFrame:
    """Return the IDs of all orders affected by the changes, directly or through a related table."""
    trimmed_products = previous_shop.products.withColumn(
        "product_category_name", trim("product_category_name")
    )
    retranslated_products = trimmed_products.join(
        changes_by_table[TRANSLATION.table], "product_category_name", "left_semi"
    )
    affected_product_ids = materialise(
        union_by_name(
            df.select("product_id")
            for df in (changes_by_table[PRODUCTS.table], retranslated_products)
        )
    )
    affected_dfs = [
        _filter_by_keys(previous_shop.items, affected_product_ids, "product_id"),
        _filter_by_keys(
            previous_shop.orders, changes_by_table[CUSTOMERS.table], "customer_id"
        ),
        *(
            changes_by_table[entity.table]
            for entity in (ORDERS, ITEMS, PAYMENTS, REVIEWS)
        ),
    ]
    return materialise(
        union_by_name(df.select("order_id") for df in affected_dfs).distinct()
    )


def _collect_purchase_months(*orders: DataFrame) -> list[str]:
    months = union_by_name(
        df.select(parsing.month(_PURCHASE_TIMESTAMP_COLUMN).alias("month"))
        for df in orders
    )
    return [row.month for row in months.dropna().distinct().collect()]


def _merge_new_files(
    source: Shop, current_tables: CurrentTables, store: Store
) -> tuple[Shop, DataFrame]:
    """Merge files not yet in the applied-files log, and return the current tables and the affected order IDs.

    Stale months are recorded before the merge and the files are logged after it, so a failure cannot lose either.
    """
    join_keys = ["file_path", "landed_at"]
    applied_files_log = BatchLog(
        store, _APPLIED_FILES_PATH, "file_path STRING, landed_at TIMESTAMP"
    )
    new_files = materialise(
        source.landing_files.select(*join_keys).join(
            applied_files_log.read(), join_keys, "left_anti"
        )
    )
    affected_order_ids = empty_table(store.spark, "order_id STRING")
    if not new_files.isEmpty():
        batch_id = applied_files_log.batches()
        delivery = Delivery.from_table(
            source.landing_files.join(new_files, join_keys, "left_semi")
        )
        latest_records = current_tables.winners(
            intake.validate_and_quarantine(
                delivery, store, f"{intake.QUARANTINE_PATH}/delivery_{batch_id}"
            )
        )
        previous_shop = current_tables.shop()
        changes_by_table = {
            table: df.filter("is_change") for table, df in latest_records.items()
        }
        affected_order_ids = _find_affected_orders(previous_shop, changes_by_table)
        affected_months = _collect_purchase_months(
            _filter_by_keys(previous_shop.orders, affected_order_ids, "order_id"),
            changes_by_table[ORDERS.table],
        )
        stale_months = {*_read_stale_months(store), *affected_months}
        store.file(_STALE_MONTHS_PATH).write_text(json.dumps(sorted(stale_months)))
        current_tables.apply(latest_records)
        applied_files_log.append(
            delivery.pieces.filter("status != 'mismatch'"), batch_id
        )
    return current_tables.shop(), affected_order_ids


@releasing_scratch()
def landing_to_curated_fact(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge the landing files into all source tables and rebuild the affected month partitions of the fact table.

    A re-sent order, customer, product or translation, or a late-arriving payment or review, also updates existing
    order lines. A line that arrives before its order appears once the order arrives. Lines of unaffected orders are
    reused unless the fact table was already stale: only the affected months are tracked for earlier deliveries, so
    those partitions are rebuilt in full.
    """
    source = Shop(spark, data_dir)
    store = Store(spark, out_dir)
    current_tables = CurrentTables(store, source)
    schema = StructType.fromDDL(fact.FACT_SCHEMA)
    fact_table = PartitionedTable(
        store, curated.FACT_TABLE, schema, "purchase_month", rebalance_updates=False
    )
    if not fact_table.exists():
        fact_table.create(
            fact.select_fact_columns(curated.join_order_lines(current_tables.shop()))
        )
    was_stale = bool(_read_stale_months(store))
    shop, affected_order_ids = _merge_new_files(source, current_tables, store)
    stale_months = _read_stale_months(store)
    orders = shop.orders.filter(
        parsing.month(_PURCHASE_TIMESTAMP_COLUMN).isin(stale_months)
    )

    def rebuild_stale_partitions() -> DataFrame:
        if was_stale or not stale_months:
            return fact_table.rebalanced(
                fact.select_fact_columns(curated.join_order_lines(shop, orders))
            )
        # Both splits use the same Bloom filter, so every order is either rebuilt or reused.
        orders_to_rebuild, _ = split_by_bloom_filter(
            orders, affected_order_ids, "order_id"
        )
        _, unaffected_lines = split_by_bloom_filter(
            fact_table.read(stale_months), affected_order_ids, "order_id"
        )
        rebuilt_lines = curated.join_order_lines_for_subset(
            shop, materialise(orders_to_rebuild)
        )
        return fact_table.rebalanced(
            fact.select_fact_columns(rebuilt_lines)
        ).unionByName(unaffected_lines)

    curated.write_and_validate_fact(
        shop, lambda: fact_table.replace(stale_months, rebuild_stale_partitions())
    )
    store.file(_STALE_MONTHS_PATH).write_text("[]")
    return fact_table.read()


@releasing_scratch()
def landing_to_serving(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: RecommenderSettings = recommendations.DEFAULTS,
) -> DataFrame:
    """Merge the landing files, refresh all dashboard serving data, and report whose recommendations changed.

    Scores are scaled across all products, so a delivery can change any customer's list and all lists are rebuilt.
    Each list is reported as ``inserted``, ``removed``, ``kept`` or ``updated``.
    """
    source = Shop(spark, data_dir)
    store = Store(spark, out_dir)
    current_tables = CurrentTables(store, source)

    def build_documents() -> DataFrame:
        return recommendations.recommendation_documents(
            spark, store.path(FOLDER), store.folder, settings
        )

    previous_rankings = materialise(
        documents.get_ranked_products(
            recommendations.stored_documents(store) or build_documents()
        )
    )
    shop, _ = _merge_new_files(source, current_tables, store)
    new_documents, _ = run_concurrently(
        spark,
        build_documents,
        lambda: dashboard.serving_aggregates_load(spark, shop.folder, store.folder),
    )
    return store.save(
        "recommendation_changes",
        documents.diff_documents(
            previous_rankings, documents.get_ranked_products(new_documents)
        ),
    )


@releasing_scratch()
def landing_to_als_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: FactorSettings = factors.DEFAULTS,
) -> DataFrame:
    """Merge the landing files, refit the ALS model on all ratings, and overwrite the saved model and its export.

    Return the saved model table joined with each person's recommendations.
    """
    source = Shop(spark, data_dir)
    store = Store(spark, out_dir)
    shop, _ = _merge_new_files(source, CurrentTables(store, source), store)
    model, exported_recommendations = factors.refit_and_export(shop, store, settings)
    recommendations_agg = sort_array(
        collect_list(struct("rank", "product_id", "score"))
    ).alias("recommendations")
    recommendations_by_person = exported_recommendations.groupBy(
        lit("person").alias("kind"), col(PERSON_KEY).alias("source_id")
    ).agg(recommendations_agg)
    model_with_recommendations = model.table.drop("dense_id").join(
        recommendations_by_person, ["kind", "source_id"], "left"
    )
    return model_with_recommendations.withColumn(
        "recommendations",
        expr("if(kind = 'person', nvl(recommendations, array()), NULL)"),
    )
