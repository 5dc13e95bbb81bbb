"""Build the marketplace source tables by importing CSV files or scaling up existing tables."""

from functools import partial
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from quitanda.concurrency import run_concurrently
from quitanda.operators import imports, scaling
from quitanda.operators.relational import values_to_dataframe, union_by_name
from quitanda.reporting import log, log_summary
from quitanda.sources.delivery import Delivery
from quitanda.sources.schemas import (
    ENTITIES,
    LANDING_TABLE,
    LEXICON_TABLE,
    TABLE_SCHEMAS,
)
from quitanda.sources.scratch import materialise, releasing_scratch
from quitanda.sources.shop import Shop, required_source
from quitanda.sources.store import Store

QUARANTINE_PATH = "quarantine"
FILE_STATUSES = ("ok", "unlisted", "mismatch", "absent")
_BYTES_PER_TASK = 128 << 20
# Repartition a source only if its scaled-up output needs more than this many tasks per input split.
_TASKS_PER_SPLIT = 4


def validate_and_quarantine(
    delivery: Delivery, store: Store, quarantine_path: str = QUARANTINE_PATH
) -> DataFrame:
    """Parse a delivery once, quarantine invalid data, and return all records with their validation results.

    Writes checksum-mismatched ``files``, rejected ``records`` and a ``report`` of every file with a non-``ok``
    status or unknown entity under ``quarantine_path``. Logs the file counts per entity.
    """
    records = materialise(imports.validate_records(delivery.pieces))
    corrupt_files = delivery.pieces.filter("status = 'mismatch'").select(
        "file_path", "entity", "piece", "content"
    )
    rejected_records = records.filter("reason IS NOT NULL").select(
        "version.*", "entity", "fields", "reason"
    )
    entity_names = [entity.name for entity in ENTITIES]
    is_known_entity = col("entity").isin(entity_names).eqNullSafe(True)
    entity_files = union_by_name(
        [
            values_to_dataframe(store.spark, "entity", entity_names),
            delivery.files.filter(is_known_entity),
        ]
    )
    status_counts = entity_files.groupBy("entity").agg(
        *(expr(f"count_if(status = '{s}') AS {s}") for s in FILE_STATUSES)
    )
    *_, summary_rows = run_concurrently(
        store.spark,
        lambda: store.save(
            f"{quarantine_path}/files",
            corrupt_files.withColumn("reason", lit("checksum mismatch")),
        ),
        lambda: store.save(f"{quarantine_path}/records", rejected_records),
        lambda: store.save(
            f"{quarantine_path}/report",
            delivery.files.filter((col("status") != "ok") | ~is_known_entity),
        ),
        lambda: log_summary("Delivered files", status_counts),
    )
    if missing_entities := sorted(
        row.entity for row in summary_rows if not row.ok + row.unlisted
    ):
        log.warning("No usable file was delivered for: %s", ", ".join(missing_entities))
    return records


def _save_tables(store: Store, tables: dict[str, DataFrame]) -> Shop:
    run_concurrently(
        store.spark,
        *(partial(store.save, f"{name}.parquet", df) for name, df in tables.items()),
    )
    return Shop(store.spark, store.folder)


def _build_landing_table(delivery: Delivery) -> DataFrame:
    """Return the valid files, treating each chunk as a file with its own checksum if the original had one."""
    return delivery.pieces.filter(
        "status != 'mismatch' AND entity IS NOT NULL"
    ).selectExpr(
        "if(piece = 0, file_path, format_string('%s#%09d', file_path, piece)) AS file_path",
        "entity",
        "landed_at",
        "content",
        "if(status = 'ok', sha2(content, 256), NULL) AS listed_sha256",
    )


def import_delivery(
    delivery: Delivery, store: Store, lexicon: DataFrame | None = None
) -> Shop:
    """Overwrite the source tables in the store with the data from a delivery."""
    records = validate_and_quarantine(delivery, store)
    tables = {
        entity.table: imports.get_accepted_rows(records, entity).drop("version")
        for entity in ENTITIES
    }
    tables[LANDING_TABLE] = _build_landing_table(delivery)
    return _save_tables(store, tables | ({LEXICON_TABLE: lexicon} if lexicon else {}))


@releasing_scratch()
def import_csv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    manifest: str | None = None,
    lexicon: str | None = None,
) -> DataFrame:
    """Build the source tables in ``out_dir`` from CSV files and return every row as an array of values.

    ``data_dir`` is either a directory of CSV files, with checksums in ``manifest`` (``sha256sum`` format), or a data
    directory whose landing table holds files and checksums. Files with checksum mismatches and records with a wrong
    field count or missing required value are quarantined. Records are deduplicated by key, keeping the latest.

    ``lexicon`` is a CSV file with a header and ``term`` and ``kind`` columns. The sentiment jobs require a lexicon.
    """
    source = Shop(spark, data_dir)
    lexicon_df = source.lexicon if source.has(LEXICON_TABLE) else None
    if lexicon:
        with required_source(LEXICON_TABLE, lexicon):
            lexicon_df = spark.read.csv(
                lexicon, TABLE_SCHEMAS[LEXICON_TABLE], header=True, mode="FAILFAST"
            ).distinct()
    if source.has(LANDING_TABLE) and not manifest:
        delivery = Delivery.from_table(source.landing_files)
    else:
        delivery = Delivery.from_folder(spark, source.folder, manifest)
    shop = import_delivery(delivery, Store(spark, out_dir), lexicon_df)
    return union_by_name(
        shop.table(e.table).selectExpr(
            f"'{e.table}' AS table_name", "array(*) AS fields"
        )
        for e in ENTITIES
    )


def synthetic_scale_up(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, factor: int = 3
) -> DataFrame:
    """Write ``factor`` copies of the dataset, each with distinct IDs, for testing jobs at scale.

    Tables without ID columns are copied once. Returns the row, distinct ID and unmatched reference counts for
    each ID column in the output; each count is ``factor`` times that of the source.
    """
    if factor < 1:
        raise ValueError("factor must be at least 1")
    source = Shop(spark, data_dir)

    def scale_table(name: str) -> DataFrame:
        df = source.table(name)
        num_partitions = ceil(factor * source.size(name) / _BYTES_PER_TASK)
        if not scaling.get_id_columns(df):
            return df
        needs_repartition = (
            num_partitions > _TASKS_PER_SPLIT * df.rdd.getNumPartitions()
        )
        return scaling.copies(
            df.repartition(num_partitions) if needs_repartition else df, factor
        )

    table_names = [entity.table for entity in ENTITIES]
    shop = _save_tables(
        Store(spark, out_dir),
        {name: scale_table(name) for name in (*table_names, LEXICON_TABLE)},
    )
    return scaling.profile_ids({name: shop.table(name) for name in table_names})
