"""Streaming sales metrics computed from order lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_if, expr, lit

from quitanda.functions.arithmetic import cents_to_decimal
from quitanda.operators import cleaning
from quitanda.settings import StreamSettings
from quitanda.sources.batch_log import BatchLog
from quitanda.sources.keyed import PARTITION_COLUMN
from quitanda.sources.schemas import ITEMS, ORDERS
from quitanda.sources.scratch import materialised
from quitanda.streaming.job import DEFAULTS, StreamingJob, OrderLookup
from quitanda.streaming.sinks import add_to_totals, filter_by_batch_keys


def _get_delivered_order_months(orders: DataFrame) -> DataFrame:
    return (
        cleaning.get_delivered_orders(orders)
        .filter("purchase_month IS NOT NULL")
        .select("order_id", "purchase_month")
    )


def _aggregate_by_month(sales_df: DataFrame) -> DataFrame:
    """Aggregate per-order totals by month. Only ``is_new`` rows contribute to the order count."""
    return sales_df.groupBy(
        expr("left(purchase_month, 4) AS year"), "purchase_month"
    ).agg(
        count_if("is_new").alias("orders"),
        F.sum("items").alias("items"),
        F.sum("revenue_cents").alias("revenue_cents"),
    )


def stream_monthly_gmv(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    settings: StreamSettings = DEFAULTS,
) -> DataFrame:
    """Maintain monthly order counts, item counts and GMV for delivered orders as their lines arrive.

    A log stores the totals of every order seen in the stream, delivered or not, so each order is counted once even
    if its lines arrive months apart. When the orders table changes, monthly totals are recomputed from that log,
    so lines that arrived before their order was delivered are not lost.
    """
    job = StreamingJob("monthly_gmv", spark, data_dir, out_dir, settings)
    orders = OrderLookup(job, ORDERS.table, _get_delivered_order_months)
    totals_ddl = "items BIGINT, revenue_cents BIGINT"
    key_columns = [PARTITION_COLUMN, "order_id"]
    totals_log = BatchLog(
        job.store,
        f"{job.name}_lines",
        f"order_id STRING, {totals_ddl}, {PARTITION_COLUMN} STRING",
        PARTITION_COLUMN,
        summed_by=key_columns,
    )
    schema_ddl = f"purchase_month STRING, orders BIGINT, {totals_ddl}, gmv DECIMAL(18, 2), batch_id BIGINT, year STRING"
    monthly_table = job.result_table(schema_ddl, "year")
    gmv = cents_to_decimal("revenue_cents")

    def recompute_monthly_totals() -> None:
        if monthly_table.exists():
            monthly_df = _aggregate_by_month(
                totals_log.totals()
                .join(orders.read_with_part(), key_columns)
                .withColumn("is_new", lit(True))
            )
            versioned_df = monthly_df.withColumns(
                {"gmv": gmv, "batch_id": lit(totals_log.batches() - 1)}
            )
            with materialised(versioned_df) as result_df:
                monthly_table.replace(
                    monthly_table.partitions_of(
                        monthly_table.read().unionByName(result_df)
                    ),
                    result_df,
                )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        orders.refresh(recompute_monthly_totals)
        per_order_df = cleaning.aggregate_lines(
            cleaning.parse_order_lines(batch_df), "order_id"
        )
        with materialised(
            orders.with_part(per_order_df.select("order_id", "items", "revenue_cents"))
        ) as totals_df:
            delivered_df, previous_df = filter_by_batch_keys(
                totals_df, key_columns, orders.read_with_part(), totals_log.read()
            )
            flagged_df = totals_df.join(delivered_df, key_columns).join(
                previous_df.selectExpr(*key_columns, "false AS is_new").distinct(),
                key_columns,
                "left",
            )
            increments_df = _aggregate_by_month(flagged_df.fillna({"is_new": True}))
            add_to_totals(
                monthly_table,
                increments_df,
                ["year", "purchase_month"],
                batch_id,
                gmv=gmv,
            )
            totals_log.append(totals_df, batch_id)

    stream_df = job.arrivals(ITEMS.table)
    orders.refresh(recompute_monthly_totals)
    job.consume(stream_df, process_batch)
    return monthly_table.read().select("purchase_month", "orders", "items", "gmv")
