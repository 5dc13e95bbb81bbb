"""Extract incremental order updates from landed files.

Every stored order has a ``version``: the arrival time and path of its source file and its position in that
file. An update only overwrites an older version, so updates are idempotent and independent of file order
and batching.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, max_by

from quitanda.functions import parsing
from quitanda.operators import landing
from quitanda.sources.schemas import ORDERS

_VERSION_TYPE = "STRUCT<landed_at: TIMESTAMP, file_path: STRING, position: INT>"


def _with_purchase_month(orders: DataFrame) -> DataFrame:
    return orders.withColumn(
        "purchase_month", parsing.month("order_purchase_timestamp")
    )


def with_initial_version(orders: DataFrame) -> DataFrame:
    """Prepare orders for the initial load with a null version, so any update supersedes them."""
    return _with_purchase_month(
        orders.selectExpr(
            "*", f"CAST(NULL AS {_VERSION_TYPE}) AS version", "'kept' AS change"
        )
    )


def get_latest_versions(files: DataFrame) -> DataFrame:
    """Return the latest valid record for each order in the landed order files."""
    records = landing.parse_file_records(files.filter(f"entity = '{ORDERS.name}'"))
    valid_records = records.filter(
        f"size(fields) = {len(ORDERS.columns)} AND fields[0] NOT IN ('', 'order_id')"
    )
    latest = (
        valid_records.selectExpr(
            "fields", "struct(landed_at, file_path, position) AS version"
        )
        .groupBy(expr("fields[0]"))
        .agg(
            F.max("version").alias("version"),
            max_by("fields", "version").alias("fields"),
        )
    )
    return _with_purchase_month(
        landing.map_fields_to_columns(latest, ORDERS, "version")
    )


def get_updates_to_apply(updates: DataFrame, target: DataFrame) -> DataFrame:
    """Return new orders and newer versions of stored orders, with their ``change`` type and affected ``months``.

    The target is first semi-joined to the updates. When the updates are small enough to broadcast, this acts as a
    filter on the scan and avoids shuffling the table.
    """
    existing = target.join(updates, "order_id", "left_semi").selectExpr(
        "order_id",
        "version AS old_version",
        "change AS old_change",
        "purchase_month AS old_month",
    )
    upserts = updates.join(existing, "order_id", "left").filter(
        "old_version IS NULL OR version > old_version"
    )
    return upserts.selectExpr(
        *updates.columns,
        "if(old_change IN ('kept', 'updated'), 'updated', 'inserted') AS change",
        "if(old_change IS NULL, array(purchase_month), array(purchase_month, old_month)) AS months",
    )
