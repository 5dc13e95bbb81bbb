"""A partitioned Parquet table that is updated incrementally by overwriting partitions."""

import json
import re
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull
from pyspark.sql.types import StructType

from quitanda.sources.files import PARQUET_CODEC
from quitanda.sources.store import Store, empty_table

# Spark's directory name for null partition values.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_SAFE_NAME_PATTERN = re.compile("[0-9A-Za-z-]+")


class PartitionedTable:
    """A plain Parquet table partitioned by a low-cardinality string column. Supports one writer at a time.

    Spark's dynamic partition overwrite swaps directories one by one, so a failure partway through could lose
    unchanged rows in the rewritten partitions. New data is therefore fully staged first, and a small state
    file lists the in-flight partitions. Opening the table completes any interrupted overwrite.

    Unchanged rows are already partitioned. Disabling ``rebalance_updates`` avoids shuffling them,
    but the caller must then pass the other rows through ``rebalanced``.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: StructType,
        partition: str,
        rebalance_updates: bool = True,
    ):
        self._store = store
        self._name = name
        self._staged = f"{name}_staged"
        self._schema = schema
        self._partition = partition
        self._rebalance_updates = rebalance_updates
        self._state = store.file(f"{name}_in_flight.json")
        if self.exists():
            self._publish(json.loads(self._state.read_text() or "[]"))

    def exists(self) -> bool:
        """Return whether the initial load has completed."""
        return self._state.exists()

    def create(self, df: DataFrame, rebalance: bool = True) -> None:
        """Write the initial load, overwriting any partial output from an interrupted attempt."""
        self._save(self._name, df, rebalance)
        self._state.write_text("[]")

    def read(self, partitions: Collection[str | None] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        df = self._store.load_or_empty(self._name, self._schema)
        if partitions is None:
            return df
        predicate = col(self._partition).isin(
            [value for value in partitions if value is not None]
        )
        return df.filter(
            predicate | isnull(self._partition) if None in partitions else predicate
        )

    def partitions_of(self, df: DataFrame) -> list[str | None]:
        """Return the distinct partition values in ``df``."""
        return [row[0] for row in df.select(self._partition).distinct().collect()]

    def rebalanced(self, df: DataFrame) -> DataFrame:
        """Rebalance ``df`` by the partition column to produce evenly sized files."""
        return df.hint("rebalance", self._partition)

    def replace(self, partitions: Collection[str | None], df: DataFrame) -> DataFrame:
        """Overwrite the partitions with ``df``, which may derive from this table, and return the updated table."""
        if not all(
            value is None or _SAFE_NAME_PATTERN.fullmatch(value) for value in partitions
        ):
            raise ValueError(
                f"Values of {self._partition} must consist of letters, digits and hyphens"
            )
        if partitions:
            self._save(self._staged, df, self._rebalance_updates)
            self._state.write_text(json.dumps(list(partitions)))
            self._publish(partitions)
        return self.read()

    def _save(self, name: str, df: DataFrame, rebalance: bool) -> None:
        # The union validates the columns against the table schema.
        validated_df = empty_table(self._store.spark, self._schema).unionByName(df)
        self._store.save_partitioned(name, validated_df, self._partition, rebalance)

    def _publish(self, partitions: Collection[str | None]) -> None:
        if not partitions:
            return
        table_path = self._store.path(self._name)
        staged_df = self._store.load(self._staged, self._schema)
        writer = staged_df.write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.partitionBy(self._partition).parquet(
            table_path, compression=PARQUET_CODEC
        )
        # Dynamic overwrite skips partitions that receive no rows, so clear their stale data explicitly.
        for empty_partition in set(partitions) - set(self.partitions_of(staged_df)):
            partition_dir = (
                f"{table_path}/{self._partition}={empty_partition or _NULL_PARTITION}"
            )
            staged_df.drop(self._partition).limit(0).write.mode("overwrite").parquet(
                partition_dir
            )
        self._state.write_text("[]")
