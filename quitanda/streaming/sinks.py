"""Helpers for idempotent micro-batch writes, so that a batch replayed after a restart is applied only once."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from quitanda.sources.partitioned import PartitionedTable
from quitanda.sources.scratch import materialised


def merge_partitions(
    table: PartitionedTable,
    batch_df: DataFrame,
    merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
) -> None:
    """Overwrite the partitions affected by the batch with ``merge_fn(existing_df, new_df)``."""
    if not table.exists():
        table.create(batch_df)
        return
    with materialised(batch_df) as new_df:
        affected_partitions = table.partitions_of(new_df)
        table.replace(
            affected_partitions, merge_fn(table.read(affected_partitions), new_df)
        )


def upsert(
    table: PartitionedTable, updates_df: DataFrame, key_columns: Sequence[str]
) -> None:
    """Insert rows, replacing existing rows with the same key. A key must always map to the same partition."""
    merge_partitions(
        table,
        updates_df,
        lambda existing_df, new_df: existing_df.join(
            new_df, list(key_columns), "left_anti"
        ).unionByName(new_df),
    )


def add_to_totals(
    table: PartitionedTable,
    increments_df: DataFrame,
    key_columns: Sequence[str],
    batch_id: int,
    **derived_columns: Column,
) -> None:
    """Add a batch's increments to the stored totals and recompute ``derived_columns``.

    ``key_columns`` must include the table's partition column. Each row records the last ``batch_id`` applied to it,
    so a replayed batch is not double-counted.
    """
    measures = [column for column in increments_df.columns if column not in key_columns]
    versioned_df = increments_df.withColumn(
        "batch_id", lit(batch_id).cast("bigint")
    ).withColumns(derived_columns)
    is_replayed = f"max(batch_id) FILTER (WHERE is_stored) >= {batch_id}"
    total_exprs = [
        f"if({is_replayed}, sum({m}) FILTER (WHERE is_stored), sum({m})) AS {m}"
        for m in measures
    ]

    def merge_totals(existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        combined_df = existing_df.withColumn("is_stored", lit(True)).unionByName(
            new_df, allowMissingColumns=True
        )
        return (
            combined_df.groupBy(*key_columns)
            .agg(*map(expr, total_exprs), F.max("batch_id").alias("batch_id"))
            .withColumns(derived_columns)
        )

    merge_partitions(table, versioned_df, merge_totals)


def filter_by_batch_keys(
    batch_df: DataFrame, key_columns: Sequence[str], *dfs: DataFrame
) -> list[DataFrame]:
    """Filter each DataFrame to the batch's keys. The first key column is the partition column, used for pruning."""
    partitions = [
        row[0] for row in batch_df.select(key_columns[0]).distinct().collect()
    ]
    return [
        df.filter(col(key_columns[0]).isin(partitions)).join(
            batch_df, list(key_columns), "left_semi"
        )
        for df in dfs
    ]
