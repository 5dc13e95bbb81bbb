"""Dashboard metrics, the collections that serve them, and a portable snapshot of those collections.

Jobs that summarise collections read them from ``out_dir`` and compute any that are missing.
"""

from datetime import UTC, datetime
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quitanda.concurrency import run_concurrently
from quitanda.functions.arithmetic import cents_to_decimal
from quitanda.operators import (
    cleaning,
    customers,
    delivery,
    documents,
    reviews,
    sales,
    snapshots,
)
from quitanda.operators.customers import PERSON_KEY
from quitanda.operators.recommenders import SENTIMENT_MODEL
from quitanda.operators.sales import Sales
from quitanda.plans.recommendations import store_documents, stored_documents
from quitanda.reporting import log, log_summary
from quitanda.sources.scratch import materialise, releasing_scratch
from quitanda.sources.shop import Shop
from quitanda.sources.store import Store, read_stored_output


class CollectionSpec(NamedTuple):
    """A collection's sort key and the control total column used to verify that a copy is complete."""

    key: str
    control: str


COLLECTIONS = {
    "monthly_gmv": CollectionSpec("purchase_month", "gmv"),
    "state_revenue": CollectionSpec("customer_state", "revenue"),
    "delivery_performance": CollectionSpec("customer_state", "delivered_orders"),
    "payment_distribution": CollectionSpec("payment_type", "total_value"),
    "review_distribution": CollectionSpec("review_score", "reviews"),
    "top_products": CollectionSpec("product_id", "revenue"),
    "category_stats": CollectionSpec("category", "revenue"),
    "repeat_customers": CollectionSpec("total_customers", "repeat_customers"),
    "recommendations": CollectionSpec(PERSON_KEY, "size(recommendations)"),
}
CONTROL_COLUMNS = {name: spec.control for name, spec in COLLECTIONS.items()}
# Without these, the dashboard's main pages are blank.
REQUIRED_COLLECTIONS = ("category_stats", "monthly_gmv", "recommendations")
TOP_PRODUCTS_LIMIT = 100


def _get_customer_sales(shop: Shop) -> DataFrame:
    return (
        Sales.warehouse(shop.orders, shop.items)
        .with_customers(shop.customers, "left")
        .per_order()
    )


def _aggregate_products_with_reviews(shop: Shop) -> DataFrame:
    lines = (
        Sales.warehouse(shop.orders, shop.items).with_reviews(shop.reviews).per_line()
    )
    return sales.aggregate_products_with_reviews(
        lines, cleaning.resolve_product_categories(shop.products, shop.translation)
    )


def _load_collection(shop: Shop, out_dir: str | None, name: str) -> DataFrame | None:
    return read_stored_output(shop.spark, out_dir, f"collections/{name}")


def _compute_monthly_sales(shop: Shop) -> DataFrame:
    return sales.by_month(
        Sales.warehouse(shop.orders, shop.items)
        .per_order()
        .filter("purchase_month IS NOT NULL")
    )


def _compute_product_totals(shop: Shop) -> DataFrame:
    return cleaning.aggregate_lines(
        Sales.warehouse(shop.orders, shop.items).per_line(), "product_id"
    )


def _compute_category_revenue(shop: Shop) -> DataFrame:
    categories = cleaning.resolve_product_categories(shop.products, shop.translation)
    by_category = cleaning.with_category(
        _compute_product_totals(shop), categories
    ).groupBy("category")
    return by_category.agg(cents_to_decimal("sum(revenue_cents)").alias("revenue"))


def _compute_repeat_rate(shop: Shop) -> DataFrame:
    return customers.compute_repeat_rate(
        customers.get_customer_orders(shop.orders, shop.customers)
    )


def sales_trend(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    start_month: str = "2017-01",
) -> DataFrame:
    """Return monthly orders and GMV from ``start_month`` on, to exclude low-volume early months from the chart."""
    shop = Shop(spark, data_dir)
    monthly_sales = _load_collection(
        shop, out_dir, "monthly_gmv"
    ) or _compute_monthly_sales(shop)
    return monthly_sales.filter(col("purchase_month") >= start_month).orderBy(
        "purchase_month"
    )


def state_revenue_labelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered orders, revenue and mean line revenue per customer state, labelled with its full name."""
    return sales.aggregate_by_labelled_state(_get_customer_sales(Shop(spark, data_dir)))


def delivery_performance_labelled(
    spark: SparkSession, data_dir: str, min_orders: int = delivery.MIN_STATE_ORDERS
) -> DataFrame:
    """Return elapsed delivery days and late lines for each state with more than ``min_orders`` deliveries."""
    return delivery.summarize_for_dashboard(
        _get_customer_sales(Shop(spark, data_dir)), min_orders
    )


def delivery_insight(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the delivery page KPIs: mean delivery days across high-volume states and the worst state by late rate."""
    stored_df = _load_collection(Shop(spark, data_dir), out_dir, "delivery_performance")
    return delivery.summarize_across_states(
        stored_df or delivery_performance_labelled(spark, data_dir)
    )


def top_products(
    spark: SparkSession, data_dir: str, count: int = TOP_PRODUCTS_LIMIT
) -> DataFrame:
    """Return the top products by delivered revenue, with category and display label."""
    shop = Shop(spark, data_dir)
    categories = cleaning.resolve_product_categories(shop.products, shop.translation)
    return sales.get_top_products(_compute_product_totals(shop), categories, count)


def category_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered items, revenue, mean review score and revenue rank per category."""
    return sales.rank_categories(
        _aggregate_products_with_reviews(Shop(spark, data_dir))
    )


def overview_kpis(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return one row of overview KPIs: orders, GMV, top category, repeat rate and undefined payments."""
    shop = Shop(spark, data_dir)
    return sales.compute_overview_kpis(
        months=_load_collection(shop, out_dir, "monthly_gmv")
        or _compute_monthly_sales(shop),
        categories=_load_collection(shop, out_dir, "category_stats")
        or _compute_category_revenue(shop),
        repeats=_load_collection(shop, out_dir, "repeat_customers")
        or _compute_repeat_rate(shop),
        payment_types=_load_collection(shop, out_dir, "payment_distribution")
        or sales.aggregate_by_payment_type(shop.payments),
    )


@releasing_scratch()
def _store_aggregates(shop: Shop, store: Store) -> dict[str, DataFrame]:
    """Overwrite the eight aggregate collections. Five of them share two scans of the order lines."""

    def save_collections(**collections: DataFrame) -> dict[str, DataFrame]:
        save_tasks = [
            partial(store.save, f"collections/{name}", df)
            for name, df in collections.items()
        ]
        return dict(zip(collections, run_concurrently(store.spark, *save_tasks)))

    def save_order_aggregates(orders: DataFrame) -> dict[str, DataFrame]:
        measures = [
            "items",
            "valued_items",
            "revenue_cents",
            "purchased_at",
            "delivered_at",
            "is_late",
        ]
        orders = materialise(
            orders.select("purchase_month", "customer_state", *measures)
        )
        return save_collections(
            monthly_gmv=sales.by_month(orders.filter("purchase_month IS NOT NULL")),
            state_revenue=sales.aggregate_by_labelled_state(orders),
            delivery_performance=delivery.summarize_for_dashboard(
                orders, delivery.MIN_STATE_ORDERS
            ),
        )

    def save_product_aggregates(products: DataFrame) -> dict[str, DataFrame]:
        products = materialise(products)
        return save_collections(
            top_products=sales.get_top_products(
                products, products.select("product_id", "category"), TOP_PRODUCTS_LIMIT
            ),
            category_stats=sales.rank_categories(products),
        )

    # Open all sources before writing anything, so a missing source leaves the existing collections intact.
    collection_groups = run_concurrently(
        store.spark,
        partial(save_order_aggregates, _get_customer_sales(shop)),
        partial(save_product_aggregates, _aggregate_products_with_reviews(shop)),
        partial(
            save_collections,
            payment_distribution=sales.aggregate_by_payment_type(
                shop.payments.filter("payment_type IS NOT NULL")
            ),
            review_distribution=reviews.compute_score_distribution(shop.reviews),
            repeat_customers=_compute_repeat_rate(shop).withColumn(
                "computed_at", lit(datetime.now(UTC))
            ),
        ),
    )
    return {name: df for group in collection_groups for name, df in group.items()}


def serving_aggregates_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Overwrite the dashboard's eight aggregate collections and return their stored row counts and control totals."""
    collections = _store_aggregates(Shop(spark, data_dir), Store(spark, out_dir))
    return snapshots.compute_control_totals(spark, collections, CONTROL_COLUMNS).drop(
        "fingerprint"
    )


def stored_top_categories(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    count: int = 5,
    refresh: bool = False,
) -> DataFrame:
    """Read the top categories from the stored collection, as a dashboard page does.

    The collection is built first if it is missing or ``refresh`` is set.
    """
    name = "collections/category_stats"
    stored_df = not refresh and read_stored_output(spark, out_dir, name)
    return (
        stored_df or Store(spark, out_dir).save(name, category_stats(spark, data_dir))
    ).filter(col("rank") <= count)


def export_snapshot(collections: dict[str, DataFrame], store: Store) -> DataFrame:
    """Write the collections as gzipped JSON sorted by key, then reload them and verify their control totals."""

    def export_collection(name: str, df: DataFrame) -> DataFrame:
        reloaded_df = store.save_json(
            f"snapshot/{name}", df.orderBy(COLLECTIONS[name].key), compression="gzip"
        )
        if name in REQUIRED_COLLECTIONS and reloaded_df.isEmpty():
            log.error("The snapshot's collection %s is empty", name)
        if name == "recommendations":
            most_recommended = documents.most_recommended(
                documents.explode_entries(reloaded_df), 10
            )
            log_summary("Most recommended products in the snapshot", most_recommended)
        return reloaded_df

    spark = store.spark
    reloaded_dfs = run_concurrently(
        spark,
        *(partial(export_collection, name, df) for name, df in collections.items()),
    )
    snapshot_totals = snapshots.compute_control_totals(
        spark, dict(zip(collections, reloaded_dfs)), CONTROL_COLUMNS
    )
    return snapshots.verify_control_totals(
        snapshot_totals,
        snapshots.compute_control_totals(spark, collections, CONTROL_COLUMNS),
    )


def snapshot_export(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Export the nine dashboard collections as a verified snapshot that needs no database.

    All collections are rebuilt first if any is missing from ``out_dir`` or ``refresh`` is set.
    """
    shop = Shop(spark, data_dir)
    store = Store(spark, out_dir)
    aggregate_names = [name for name in COLLECTIONS if name != "recommendations"]
    aggregates = {
        name: not refresh and _load_collection(shop, out_dir, name)
        for name in aggregate_names
    }
    recommendation_docs = not refresh and stored_documents(store, [SENTIMENT_MODEL])
    if not (recommendation_docs and all(aggregates.values())):
        aggregates, recommendation_docs = run_concurrently(
            spark,
            lambda: _store_aggregates(shop, store),
            lambda: store_documents(shop, store, [SENTIMENT_MODEL]),
        )
    return export_snapshot(
        {**aggregates, "recommendations": recommendation_docs}, store
    )
