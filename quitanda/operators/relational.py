"""General-purpose DataFrame operations that tolerate key skew."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, broadcast, col, explode, expr, lit

# Bloom filter size in 64-bit words. The false positive rate stays below 10% for up to five million keys.
FILTER_WORDS = 1 << 19


def lookup(
    many: DataFrame, one: DataFrame, keys: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a skew-tolerant many-to-one join against a table with one row per key.

    Adaptive query execution (AQE) splits a skewed partition only if both sides come directly from a shuffle
    and nothing downstream relies on the join's partitioning. Aggregating on the join key just before or after
    the join would silently disable this optimisation. Joining on the key cast to binary forces dedicated
    shuffles, so skew handling always applies. A side known to be small is still broadcast.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    key_aliases = {key: f"_looked_up_{key}" for key in keys}
    join_condition = " AND ".join(
        f"binary(string({key})) = binary(string({alias}))"
        for key, alias in key_aliases.items()
    )
    return many.join(
        one.withColumnsRenamed(key_aliases), expr(join_condition), how
    ).drop(*key_aliases.values())


def split_by_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df``, without shuffling it, into possible key matches in ``build_df`` and definite non-matches.

    The keys of ``build_df`` are broadcast as a Bloom filter of bounded size, so the false positive rate grows
    with the number of keys. Rows with the same key always end up in the same output.

    To remove false positives, use an inner or outer join. Spark would push a semi or anti join below the filter.
    """
    hash_sql = f"xxhash64({', '.join(keys)})"
    word_index = expr(f"pmod(shiftright({hash_sql}, 18), {FILTER_WORDS})")
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
        for shift in (0, 6, 12)
    )
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bitmask_sql}) AS _bits")
    )
    joined = probe_df.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = expr(f"(({bitmask_sql}) & ~coalesce(_bits, 0L)) = 0")
    return joined.filter(may_match).drop(*bloom_filter.columns), joined.filter(
        ~may_match
    ).drop(*bloom_filter.columns)


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column, blocking predicate pushdown so that later filters on it do not recompute it."""
    return df.withColumn(name, explode(array(value)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_summaries(*summaries: DataFrame) -> DataFrame:
    """Combine the columns of several summaries, each with at most one row, into a single row."""
    unioned = union_by_name(summaries)
    return unioned.selectExpr(
        *(f"max({column}) AS {column}" for column in unioned.columns)
    )


def values_to_dataframe(
    spark: SparkSession, column: str, values: Sequence
) -> DataFrame:
    """Create a DataFrame with one row per value. Union it with the data before grouping to preserve empty groups."""
    return spark.range(1, numPartitions=1).select(
        explode(lit(list(values))).alias(column)
    )
