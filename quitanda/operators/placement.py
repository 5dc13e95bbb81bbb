"""Assign persons and products to blocks, co-locating those that share a neighbour in the rating graph."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from quitanda.operators.relational import union_by_name

OPPOSITE_KIND = {"product": "person", "person": "product"}


def assign_home_blocks(
    pairs: DataFrame, num_blocks: int, max_ratings: int
) -> DataFrame:
    """Assign a ``home`` block per ``kind`` and ``id``, from pairs where both sides have at most ``max_ratings`` ratings.

    ``pairs`` has the positive int ids ``person`` and ``product``, and their ``person_ratings`` and ``product_ratings``.
    The block is a hash of the most-rated eligible neighbour. Ids sharing that neighbour have at most ``max_ratings``
    squared ratings in total, so blocks stay balanced. Co-locating around a higher-degree neighbour would not help,
    since most blocks need it anyway.
    """
    low_degree_pairs = pairs.filter(
        f"greatest(person_ratings, product_ratings) <= {max_ratings}"
    )

    def assign_blocks_for_kind(kind: str, other_kind: str) -> DataFrame:
        # Pack the rating count and id into one number to allow hash aggregation; a struct would require a sort.
        block_sql = f"pmod(xxhash64(max(shiftleft({other_kind}_ratings, 32) + {other_kind})), {num_blocks}) AS home"
        return (
            low_degree_pairs.groupBy(col(kind).alias("id"))
            .agg(expr(block_sql))
            .withColumn("kind", lit(kind))
        )

    return union_by_name(
        assign_blocks_for_kind(kind, other_kind)
        for kind, other_kind in OPPOSITE_KIND.items()
    )
