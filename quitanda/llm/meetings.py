"""Split groups of any size into bounded chunks for pairwise comparison, without materialising member pairs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from quitanda.llm.workspace import get_shuffle_partitions
from quitanda.operators.relational import lookup


def chunk_size_sql(
    spark: SparkSession,
    total_work_sql: str,
    exponent: float,
    min_size: int,
    max_size: int,
) -> str:
    """Return SQL for a chunk size that spreads the work across shuffle partitions, clamped to the given bounds."""
    return f"least(greatest(pow(({total_work_sql}) / {get_shuffle_partitions(spark)}, {exponent}), {min_size}, 1), {max_size})"


def assign_chunk_pairs(
    members: DataFrame, min_chunk_size: int, max_chunk_size: int
) -> DataFrame:
    """Assign chunk-pair ids (``meeting``) so that any two nodes on different sides of a group share one.

    ``members`` has ``group``, ``node``, ``side`` and ``weight``. Each group is split into chunks of bounded weight,
    and all chunk pairs are formed except those within the heaviest side. ``is_stranger`` flags members of the other
    sides. The cost is therefore linear for a huge group with few such members, and zero for a single-sided group.
    """
    side_weights = (
        members.groupBy("group", "side")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
    )
    group_weights = side_weights.agg(
        expr("max(struct(weight, side)) AS main"),
        expr("sum(weight) - max(weight) AS others"),
    )
    pair_cost_sql = "double(others) * (others + main.weight)"
    size_sql = chunk_size_sql(
        members.sparkSession, pair_cost_sql, 0.5, min_chunk_size, max_chunk_size
    )
    chunk_counts = group_weights.filter("others > 0").selectExpr(
        "group",
        "main.side AS main",
        f"ceil(others / {size_sql}) AS strangers",
        f"ceil(main.weight / {size_sql}) AS locals",
    )
    chunked_members = lookup(members, chunk_counts, "group").selectExpr(
        "*",
        "side != main AS is_stranger",
        "if(is_stranger, pmod(xxhash64(node), strangers), strangers + pmod(xxhash64(node), locals)) AS piece",
    )
    paired_chunks_sql = "explode(array_remove(sequence(0L, strangers + if(is_stranger, locals, 0) - 1), piece)) AS partner"
    pair_id_sql = (
        "xxhash64(group, least(piece, partner), greatest(piece, partner)) AS meeting"
    )
    return chunked_members.selectExpr("*", paired_chunks_sql).selectExpr(
        pair_id_sql, "node", "is_stranger"
    )
