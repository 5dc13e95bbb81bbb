"""Reconcile stored collection snapshots against their sources using control totals."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from quitanda.operators.relational import values_to_dataframe, union_by_name


def compute_control_totals(
    spark: SparkSession,
    collections: Mapping[str, DataFrame],
    control_exprs: Mapping[str, str],
) -> DataFrame:
    """Return each collection's ``documents`` count, the sum of its control expression, and a ``fingerprint``.

    The fingerprint is a checksum over all document values and is independent of row order.
    """
    hashed_dfs = [
        df.selectExpr(
            f"'{name}' AS collection",
            f"CAST({control_exprs[name]} AS DECIMAL(18, 2)) AS control",
            "xxhash64(*) AS digest",
        )
        for name, df in collections.items()
    ]
    per_collection = union_by_name(
        [values_to_dataframe(spark, "collection", collections), *hashed_dfs]
    ).groupBy("collection")
    return per_collection.agg(
        count("digest").alias("documents"),
        expr("CAST(coalesce(sum(control), 0) AS DECIMAL(18, 2)) AS control_total"),
        expr("coalesce(sum(CAST(digest AS DECIMAL(20))), 0) AS fingerprint"),
    )


def verify_control_totals(
    snapshot_totals: DataFrame, source_totals: DataFrame
) -> DataFrame:
    """Compare two outputs of ``compute_control_totals``, scanning each side once without shuffling documents."""
    expected = source_totals.selectExpr(
        "collection", "documents AS expected_documents", "fingerprint AS expected"
    )
    verified_sql = (
        "documents = expected_documents AND fingerprint = expected AS verified"
    )
    return snapshot_totals.join(expected, "collection").selectExpr(
        "collection", "documents", "control_total", verified_sql
    )
