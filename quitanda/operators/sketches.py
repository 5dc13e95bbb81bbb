"""Approximate aggregations using mergeable sketches, for data too large to count exactly on every refresh."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, expr, hll_sketch_agg, lit

from quitanda.operators.customers import PERSON_KEY
from quitanda.operators.relational import values_to_dataframe, union_by_name

ALL_MONTHS = "all"
# 2^14 HyperLogLog registers give a standard error below 1 percent.
HLL_LG_CONFIG_K = 14
# A frequent-items sketch that tracks m values has a count error below 3 / m of the total row count.
FREQUENT_ITEMS_ERROR = 3
# Task sketches are merged in this many groups first, so that no task reads one sketch per input file.
MERGE_GROUPS = 256


def estimate_distinct_buyers(orders: DataFrame) -> DataFrame:
    """Return exact order counts and estimated distinct buyers, per purchase month and overall.

    The overall estimate comes from the union of the monthly sketches, so the orders are scanned once.
    """
    monthly = (
        orders.filter("purchase_month IS NOT NULL")
        .groupBy("purchase_month")
        .agg(
            count("*").alias("orders"),
            hll_sketch_agg(PERSON_KEY, HLL_LG_CONFIG_K).alias("sketch"),
        )
        .withColumn("purchase_month", explode(array("purchase_month", lit(ALL_MONTHS))))
    )
    return (
        union_by_name(
            [
                monthly,
                values_to_dataframe(
                    orders.sparkSession, "purchase_month", [ALL_MONTHS]
                ),
            ]
        )
        .groupBy("purchase_month")
        .agg(
            expr("coalesce(sum(orders), 0) AS orders"),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS buyers"),
        )
    )


def estimate_frequent_values(
    df: DataFrame, column: str, share: float, error: float
) -> DataFrame:
    """Return the values found in at least ``share`` of the rows, as ``value``, ``estimate`` and the exact ``total``.

    Estimates are off by at most ``error * total``, and no value with a frequency below ``share - error`` is returned.
    """
    max_items_tracked = round(FREQUENT_ITEMS_ERROR / (error / 2))
    max_results = round(1 / (share - error))
    grouped = df.withColumn(
        "merge_group", expr(f"spark_partition_id() % {MERGE_GROUPS}")
    ).groupBy("merge_group")
    sketches = grouped.agg(
        expr(f"approx_top_k_accumulate({column}, {max_items_tracked}) AS sketch"),
        count("*").alias("n"),
    )
    # Group by a constant so that empty input yields no rows: Spark cannot combine an empty set of sketches.
    merged = sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        F.sum("n").alias("total"),
    )
    estimates = merged.selectExpr(
        f"inline(approx_top_k_estimate(sketch, {max_results})) AS (value, estimate)",
        "total",
    )
    return estimates.filter(f"estimate >= total * {share - error / 2}D")
