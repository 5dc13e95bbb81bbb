"""Jobs that load, upsert and query the warehouse's month-partitioned order tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct

from quitanda.functions import parsing
from quitanda.operators import cleaning, order_updates
from quitanda.reporting import log_summary
from quitanda.sources.partitioned import PartitionedTable
from quitanda.sources.scratch import materialise, releasing_scratch
from quitanda.sources.shop import Shop
from quitanda.sources.store import Store

DELIVERED_ORDERS_TABLE = "orders_partitioned"
CURRENT_ORDERS_TABLE = "orders_current"
PARTITION_COLUMN = "purchase_year_month"
OUTPUT_COLUMNS = (
    "order_id",
    "customer_id",
    "order_status",
    "order_purchase_timestamp",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)


def _load_delivered_orders(shop: Shop, store: Store) -> DataFrame:
    delivered_orders = cleaning.get_delivered_orders(shop.orders).filter(
        "purchase_month IS NOT NULL"
    )
    output_df = delivered_orders.selectExpr(
        *OUTPUT_COLUMNS, f"purchase_month AS {PARTITION_COLUMN}"
    )
    return store.save_partitioned(DELIVERED_ORDERS_TABLE, output_df, PARTITION_COLUMN)


def _get_or_load_orders(shop: Shop, store: Store, refresh: bool) -> DataFrame:
    """Return the delivered orders table, loading it from source if ``refresh`` is set or it does not exist yet."""
    if refresh or not store.reuses(DELIVERED_ORDERS_TABLE):
        return _load_delivered_orders(shop, store)
    return store.load(
        DELIVERED_ORDERS_TABLE,
        ", ".join(f"{column} STRING" for column in (*OUTPUT_COLUMNS, PARTITION_COLUMN)),
    )


def warehouse_orders_partitioned(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load delivered orders into a table partitioned by purchase month to enable partition pruning."""
    table = _load_delivered_orders(Shop(spark, data_dir), Store(spark, out_dir))
    log_summary(
        "Delivered orders loaded",
        table.agg(count_distinct(PARTITION_COLUMN).alias("partitions")),
    )
    return table


def warehouse_partition_sizes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Count the delivered orders in each stored partition to identify low-volume or missing months."""
    table = _get_or_load_orders(Shop(spark, data_dir), Store(spark, out_dir), refresh)
    return table.groupBy(PARTITION_COLUMN).agg(count("*").alias("orders"))


def purchase_hours(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    first_month: str = "2017-01",
    last_month: str = "2018-08",
    refresh: bool = False,
) -> DataFrame:
    """Count delivered orders by hour of purchase, reading only the partitions in the given month range."""
    table = _get_or_load_orders(Shop(spark, data_dir), Store(spark, out_dir), refresh)
    hour = F.hour(parsing.clock_time("order_purchase_timestamp")).alias("purchase_hour")
    orders_in_range = table.filter(
        col(PARTITION_COLUMN).between(first_month, last_month)
    )
    return (
        orders_in_range.groupBy(hour)
        .agg(count("*").alias("orders"))
        .orderBy("purchase_hour")
    )


@releasing_scratch()
def merge_orders(orders: DataFrame, files: DataFrame, store: Store) -> DataFrame:
    """Upsert orders from landing files into the stored table, initialising it from ``orders`` if it does not exist.

    Only month partitions with an added, removed or updated order are rewritten.
    """
    initial_orders = order_updates.with_initial_version(orders)
    table = PartitionedTable(
        store, CURRENT_ORDERS_TABLE, initial_orders.schema, "purchase_month"
    )
    if not table.exists():
        table.create(initial_orders)
    updates = materialise(order_updates.get_latest_versions(files))
    upserts = materialise(order_updates.get_updates_to_apply(updates, table.read()))
    affected_partitions = table.partitions_of(
        upserts.selectExpr("explode(months) AS purchase_month")
    )
    unchanged_orders = table.read(affected_partitions).join(
        upserts, "order_id", "left_anti"
    )
    table.replace(
        affected_partitions, unchanged_orders.unionByName(upserts.drop("months"))
    )
    return table.read()


def orders_incremental_merge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly landed and re-sent orders into the stored order table without a full rebuild.

    The latest version of each order is retained and labelled ``kept``, ``updated`` or ``inserted`` in the result.
    """
    shop = Shop(spark, data_dir)
    merged = merge_orders(shop.orders, shop.landing_files, Store(spark, out_dir))
    return merged.select(
        "order_id",
        "order_status",
        "order_delivered_customer_date",
        "purchase_month",
        "change",
    )
