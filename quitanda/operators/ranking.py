"""Ranking and row numbering that avoid shuffling an entire table or group into a single partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    desc_nulls_last,
    row_number,
    spark_partition_id,
)

from quitanda.sources.scratch import materialise

# Changing the bucket count changes the dense ids. Even with the largest number of ids that fits
# in an int, a bucket holds only about half a million.
ID_BUCKETS = 1 << 12


def descending_order(measure: str, tiebreaker: str) -> list[Column]:
    """Return the standard ranking order: ``measure`` descending, then ``tiebreaker`` ascending, nulls last in both."""
    return [desc_nulls_last(measure), asc_nulls_last(tiebreaker)]


def top_n(df: DataFrame, order_by: Sequence[Column], n: int) -> DataFrame:
    """Return the top ``n`` rows with their ``rank``. The limit is applied before the window."""
    return (
        df.orderBy(*order_by)
        .limit(n)
        .withColumn("rank", row_number().over(Window.orderBy(*order_by)))
    )


def top_n_per_group(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    rank_column: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, ranked from 1.

    Spark also applies a constant limit on a row number before the shuffle, so each task contributes
    at most ``n`` rows per group.
    """
    ranked = df.withColumn(
        rank_column, row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    )
    return ranked.filter(f"{rank_column} <= {n}")


def with_row_numbers(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[Column | str],
    output_column: str,
) -> DataFrame:
    """Add 1-based row numbers within groups of any size. Group keys must not be null.

    Rows are range-partitioned, numbered within each partition, and offset by the group's row count in preceding
    partitions. Range boundaries come from sampling, so the partitions are materialised first to keep them stable.
    """
    partitioned = materialise(
        df.repartitionByRange(*group_by, *order_by).withColumn(
            "_range", spark_partition_id()
        )
    )
    range_keys = [*group_by, "_range"]
    running_count = F.sum("count").over(Window.partitionBy(*group_by).orderBy("_range"))
    offsets = (
        partitioned.groupBy(*range_keys)
        .count()
        .select(*range_keys, (running_count - col("count")).alias("_offset"))
    )
    numbered = partitioned.withColumn(
        output_column,
        row_number().over(Window.partitionBy(*range_keys).orderBy(*order_by)),
    )
    return numbered.join(offsets, range_keys).selectExpr(
        *df.columns, f"_offset + {output_column} AS {output_column}"
    )


def with_dense_ids(ids: DataFrame) -> DataFrame:
    """Assign a sequential ``dense_id`` to distinct (``kind``, ``source_id``) rows, starting at 1 for each kind.

    The result depends only on the set of ids, not on row order or partitioning: ids are hashed into
    buckets, sorted within each bucket, and offset by the sizes of the preceding buckets.
    """
    bucket_keys = ["kind", "_bucket"]
    bucketed = ids.selectExpr("*", f"xxhash64(source_id) & {ID_BUCKETS - 1} AS _bucket")
    bucket_sizes = bucketed.groupBy(*bucket_keys).count()
    offsets = bucket_sizes.selectExpr(
        *bucket_keys,
        "sum(count) OVER (PARTITION BY kind ORDER BY _bucket) - count AS _offset",
    )
    numbered = bucketed.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY kind, _bucket ORDER BY source_id) AS _place",
    )
    # Safe to broadcast: the offsets have at most ID_BUCKETS rows per kind, regardless of the number of ids.
    with_offsets = numbered.join(broadcast(offsets), bucket_keys)
    dense_id_sql = "coalesce(try_cast(_offset + _place AS INT), raise_error('More ids than an int can number'))"
    return with_offsets.selectExpr(*ids.columns, f"{dense_id_sql} AS dense_id")
