"""An append-only Parquet table for rows that arrive in numbered batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quitanda.operators.relational import union_by_name
from quitanda.sources.store import Store, empty_table


class BatchLog:
    """An append-only table with levelled compaction that works like a binary counter.

    Directory ``level=k`` holds ``2 ** k`` batches or none. Each batch is written to the lowest empty level, merged with
    all full levels below it. After ``n`` batches there are ``log n`` directories and at most ``log n`` rewrites per
    row. A write never modifies data that readers need, and is committed only once the batch count is recorded.

    If ``summed_by`` is set, the other columns are treated as deltas and summed by that key during compaction.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        columns: str,
        partition: str | None = None,
        summed_by: Sequence[str] = (),
    ):
        self._store = store
        self._name = name
        self._schema = StructType.fromDDL(columns)
        self._partition = partition
        self._key = summed_by
        # Alternate between two count files so that an interrupted write leaves the other intact.
        self._counts = [
            store.file(f"{name}/_batches_{parity}") for parity in ("even", "odd")
        ]

    def batches(self) -> int:
        """Return the number of committed batches."""
        return max(
            (int(path.read_text() or 0) for path in self._counts if path.exists()),
            default=0,
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, skipping its rows if it is already committed."""
        batch_count = batch_id + 1
        level = (batch_count & -batch_count).bit_length() - 1
        if self.batches() < batch_count:
            merged_df = union_by_name(
                [df.select(self._schema.names), *map(self._level, range(level))]
            )
            self._save(
                level, self._summed(merged_df) if self._key and level else merged_df
            )
            self._counts[batch_count % 2].write_text(str(batch_count))
        for lower_level in range(level):
            self._save(lower_level, empty_table(self._store.spark, self._schema))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        batch_count = self.batches()
        level_dfs = [
            self._level(level)
            for level in range(batch_count.bit_length())
            if batch_count >> level & 1
        ]
        return (
            union_by_name(level_dfs)
            if level_dfs
            else empty_table(self._store.spark, self._schema)
        )

    def totals(self) -> DataFrame:
        """Return one row per key with its deltas summed."""
        return self._summed(self.read())

    def _summed(self, df: DataFrame) -> DataFrame:
        sums = (
            F.sum(name).alias(name)
            for name in self._schema.names
            if name not in self._key
        )
        return df.groupBy(*self._key).agg(*sums)

    def _level(self, level: int) -> DataFrame:
        return self._store.load_or_empty(f"{self._name}/level={level}", self._schema)

    def _save(self, level: int, df: DataFrame) -> None:
        if self._partition:
            sort_columns = [column for column in self._key if column != self._partition]
            self._store.save_partitioned(
                f"{self._name}/level={level}", df, self._partition, order=sort_columns
            )
        else:
            self._store.save(f"{self._name}/level={level}", df)
