"""The current state of the source tables, with later deliveries upserted."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from quitanda.concurrency import run_concurrently
from quitanda.operators import imports
from quitanda.operators.relational import split_by_bloom_filter
from quitanda.sources.partitioned import PartitionedTable
from quitanda.sources.schemas import ENTITIES, LEXICON_TABLE, Entity
from quitanda.sources.scratch import materialise
from quitanda.sources.shop import Shop
from quitanda.sources.store import Store

FOLDER = "current"


class CurrentTables:
    """Up-to-date source tables in the store, readable by any job as a data directory.

    Tables are partitioned by arrival: the initial load by input split, and delivered rows by the week in which they
    landed. A delivery rewrites only the partitions that receive rows or contain rows it replaces.
    """

    def __init__(self, store: Store, start: Shop):
        """Open the tables, initialising any missing ones as copies of those in ``start``."""
        self._store = store
        tables = run_concurrently(
            store.spark, *(partial(self._open, entity, start) for entity in ENTITIES)
        )
        self._tables = {entity.table: table for entity, table in zip(ENTITIES, tables)}
        if start.has(LEXICON_TABLE):
            store.save(f"{FOLDER}/{LEXICON_TABLE}.parquet", start.lexicon)

    def shop(self) -> Shop:
        """Return a ``Shop`` over the current tables."""
        return Shop(self._store.spark, self._store.path(FOLDER))

    def winners(self, validated_df: DataFrame) -> dict[str, DataFrame]:
        """Return the validated records to upsert into each table, as selected by ``get_rows_to_upsert``."""

        def get_entity_upserts(entity: Entity) -> DataFrame:
            accepted_df = materialise(imports.get_accepted_rows(validated_df, entity))
            week = expr("concat('week-', unix_seconds(version.landed_at) div 604800)")
            upserts_df = imports.get_rows_to_upsert(
                accepted_df, self._tables[entity.table].read(), entity
            )
            return materialise(upserts_df.withColumn("part", week))

        upsert_dfs = run_concurrently(
            self._store.spark,
            *(partial(get_entity_upserts, entity) for entity in ENTITIES),
        )
        return dict(zip(self._tables, upsert_dfs))

    def apply(self, upserts_by_table: dict[str, DataFrame]) -> None:
        """Upsert rows into each table, replacing all stored rows with the same merge key."""

        def upsert_entity(entity: Entity) -> None:
            table = self._tables[entity.table]
            upserts_df = upserts_by_table[entity.table]
            partitions_df = upserts_df.selectExpr(
                "explode(array_append(nvl(old_parts, array()), part)) AS part"
            )
            affected_partitions = table.partitions_of(partitions_df)
            merge_key = imports.get_merge_key(entity)
            candidate_df, unaffected_df = split_by_bloom_filter(
                table.read(affected_partitions), upserts_df, *merge_key
            )
            joined_df = candidate_df.join(
                upserts_df.selectExpr(*merge_key, "true AS is_replaced"),
                merge_key,
                "left",
            )
            unmatched_df = joined_df.filter("is_replaced IS NULL").drop("is_replaced")
            rebalanced_df = table.rebalanced(
                unmatched_df.unionByName(upserts_df.drop("old_parts", "is_change"))
            )
            table.replace(affected_partitions, rebalanced_df.unionByName(unaffected_df))

        run_concurrently(
            self._store.spark, *(partial(upsert_entity, entity) for entity in ENTITIES)
        )

    def _open(self, entity: Entity, start: Shop) -> PartitionedTable:
        schema = StructType.fromDDL(
            f"{entity.schema}, version {imports.VERSION_TYPE}, part STRING"
        )
        name = f"{FOLDER}/{entity.table}.parquet"
        table = PartitionedTable(
            self._store, name, schema, "part", rebalance_updates=False
        )
        if not table.exists():
            metadata = (
                f"CAST(NULL AS {imports.VERSION_TYPE}) AS version",
                "'first-' || spark_partition_id() AS part",
            )
            table.create(
                start.table(entity.table).selectExpr("*", *metadata), rebalance=False
            )
        return table
