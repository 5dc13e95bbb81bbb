"""A hash-partitioned Parquet table optimised for key lookups."""

import json
from functools import cached_property
from zlib import crc32

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from quitanda.sources.store import Store, empty_table

PARTITION_COLUMN = "part"


class HashPartitionedTable:
    """A table hash-partitioned and sorted by a string key. Lookups read only the partitions of the requested keys."""

    def __init__(self, store: Store, name: str, key: str):
        self._store = store
        self._name = name
        self._key = key
        self._layout_file = store.file(f"{name}/_layout.json")

    def exists(self) -> bool:
        """Return whether the table has been fully written."""
        return self._layout_file.exists()

    def save(self, df: DataFrame, num_partitions: int) -> DataFrame:
        """Overwrite the table. A heavily skewed key is split across several files within its partition."""
        self._layout = {"parts": num_partitions, "columns": df.schema.toDDL()}
        self._store.save_partitioned(
            self._name, self.with_part(df), PARTITION_COLUMN, order=[self._key]
        )
        self._layout_file.write_text(json.dumps(self._layout))
        return self.read()

    def read(self) -> DataFrame:
        """Read all rows, without the partition column."""
        return self.read_with_part().drop(PARTITION_COLUMN)

    def read_with_part(self) -> DataFrame:
        """Read all rows, including the partition column ``part``."""
        return self._store.load(
            self._name, f"{self._layout['columns']}, {PARTITION_COLUMN} STRING"
        )

    def with_part(self, df: DataFrame, name: str = PARTITION_COLUMN) -> DataFrame:
        """Add a column with the hash partition of each row's key."""
        return df.withColumn(
            name, expr(f"string(crc32({self._key}) % {self._layout['parts']})")
        )

    def lookup(self, key: str | None) -> DataFrame:
        """Return the rows for one key without listing the other partitions."""
        partition_dir = f"{self._name}/{PARTITION_COLUMN}={crc32((key or '').encode()) % self._layout['parts']}"
        if not self._store.file(partition_dir).exists():
            return empty_table(self._store.spark, self._layout["columns"])
        return self._store.load(partition_dir, self._layout["columns"]).filter(
            col(self._key) == lit(key)
        )

    @cached_property
    def _layout(self) -> dict:
        return json.loads(self._layout_file.read_text())
