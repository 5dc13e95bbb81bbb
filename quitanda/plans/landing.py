"""Ingest landing CSV files: verify them, keep a raw copy, and build the clean layer for downstream jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, expr

from quitanda.concurrency import run_concurrently
from quitanda.functions.arithmetic import cents_to_decimal
from quitanda.operators import landing, quality
from quitanda.operators.relational import values_to_dataframe, lookup, union_by_name
from quitanda.operators.sales import Sales
from quitanda.sources.clean_layer import CleanLayer
from quitanda.sources.schemas import ENTITIES, GEOLOCATION, ITEMS, ORDERS, REVIEWS
from quitanda.sources.shop import MissingSourceError, Shop
from quitanda.sources.store import Store

RAW_LAYER = "raw"
CLEAN_LAYER = "clean"
ENTITY_NAMES = [entity.name for entity in ENTITIES]


def _write_landing_layers(
    files: DataFrame, store: Store
) -> tuple[DataFrame, CleanLayer]:
    """Write the raw and clean layers. Raw files are packed whole into Parquet to avoid the small files problem."""
    entity_files = files.filter(col("entity").isin(ENTITY_NAMES))
    clean_layer = CleanLayer(store.spark, store.path(CLEAN_LAYER))
    raw_files, _ = run_concurrently(
        store.spark,
        lambda: store.save_partitioned(
            RAW_LAYER, entity_files, "entity", rebalance=False
        ),
        lambda: clean_layer.write(landing.clean_records(entity_files)),
    )
    return raw_files, clean_layer


def landing_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Save an exact copy of each landing file, build the clean layer, and return ingestion counts per entity.

    Entities without files are reported as ``missing`` so that incomplete deliveries are easy to spot.
    """
    raw_files, clean_layer = _write_landing_layers(
        Shop(spark, data_dir).landing_files, Store(spark, out_dir)
    )
    entity_counts = union_by_name(
        [
            values_to_dataframe(spark, "entity", ENTITY_NAMES),
            landing.summarise_file_volumes(raw_files),
            clean_layer.record_counts(),
        ]
    )
    sum_exprs = [
        f"coalesce(sum({name}), 0) AS {name}"
        for name in ("files", "raw_bytes", "raw_lines", "clean_records")
    ]
    status_expr = "if(sum(files) > 0, 'stored', 'missing') AS status"
    return entity_counts.groupBy("entity").agg(*map(expr, [*sum_exprs, status_expr]))


def clean_layer_records(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Sanitise each landing record into a single line, save the lines, and return them with their file paths.

    Drops headers and replaces line breaks with spaces, double quotes with single quotes and backslashes with
    slashes, so line-based readers can consume the data without a multi-line parser.
    """
    records = landing.clean_records(Shop(spark, data_dir).landing_files)
    CleanLayer(spark, Store(spark, out_dir).path(CLEAN_LAYER)).write(records)
    return records


def landing_checksum_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each landing file against its upstream SHA-256, reporting ``ok``, ``mismatch`` or ``unlisted``."""
    return landing.audit_checksums(Shop(spark, data_dir).landing_files)


def raw_reviews_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the review landing files into their schema columns, preserving comments verbatim."""
    files = Shop(spark, data_dir).landing_files.filter(f"entity = '{REVIEWS.name}'")
    if files.isEmpty():
        raise MissingSourceError(
            f"No review file was delivered: {data_dir} has no landing file of entity 'reviews'"
        )
    return landing.map_fields_to_columns(
        landing.parse_file_records(files), REVIEWS, "file_path"
    )


def warehouse_tables_register(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    database: str = "quitanda",
) -> DataFrame:
    """Register eight external tables over the clean layer and count the non-null values in each column.

    Analysts can then query the tables by name, e.g. ``<database>.orders``. The clean layer is only built if it is
    missing from ``out_dir``, so a rerun re-registers the tables without rewriting their files.
    """
    store = Store(spark, out_dir)
    clean_layer = CleanLayer(spark, store.path(CLEAN_LAYER))
    if not store.has(CLEAN_LAYER):
        clean_layer.write(landing.clean_records(Shop(spark, data_dir).landing_files))
    spark.sql(
        "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:database) LOCATION :folder",
        {"database": database, "folder": store.path("database")},
    )
    entities = [entity for entity in ENTITIES if entity is not GEOLOCATION]
    return union_by_name(
        quality.count_non_null_values(clean_layer.register(entity, database), entity)
        for entity in entities
    )


def landing_to_monthly_gmv(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute monthly GMV from landing files via the clean layer and an order line table partitioned by month.

    Each item is counted once per occurrence of its order. The line table stores that count as ``copies`` instead
    of duplicating the line, which would grow quadratically when both orders and items are re-sent often.
    """
    store = Store(spark, out_dir)
    _, clean_layer = _write_landing_layers(Shop(spark, data_dir).landing_files, store)
    sales = Sales.curated(clean_layer.read(ORDERS), clean_layer.read(ITEMS)).delivered()
    order_counts = sales.orders.groupBy("order_id", "purchase_month").agg(
        count("*").alias("copies")
    )
    lines = store.save_partitioned(
        "landed_lines", lookup(sales.lines, order_counts, "order_id"), "purchase_month"
    )
    return lines.groupBy("purchase_month").agg(
        count_distinct("order_id").alias("orders"),
        F.sum("copies").alias("items"),
        cents_to_decimal("sum(revenue_cents * copies)").alias("gmv"),
    )
