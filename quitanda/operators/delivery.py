"""Delivery times and late delivery rates by customer state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, percentile_approx

from quitanda.functions.arithmetic import percentage, ratio
from quitanda.functions.labels import state_label, state_name

# Rates for states with this many orders or fewer are too noisy to compare.
MIN_STATE_ORDERS = 500
SECONDS_PER_DAY = 86_400


def summarize_orders_by_state(orders: DataFrame, min_orders: int) -> DataFrame:
    """Return average calendar days to delivery and the late order rate for states above ``min_orders``.

    Expects parsed orders with a ``customer_state`` column.
    """
    per_state = orders.filter("delivered_at IS NOT NULL").groupBy("customer_state")
    return per_state.agg(
        count("*").alias("delivered_orders"),
        ratio("sum(delivery_days)", "count(delivery_days)", 1).alias(
            "avg_delivery_days"
        ),
        F.sum("is_late").alias("late_orders"),
        percentage("sum(is_late)", "count(*)").alias("late_pct"),
    ).filter(f"delivered_orders > {min_orders}")


def summarize_lines_by_state(sales: DataFrame, min_orders: int) -> DataFrame:
    """Return average calendar days to delivery per line and late lines per order for states above ``min_orders``.

    Expects order-level sales joined to customers.
    """
    per_state = sales.filter("delivery_days IS NOT NULL").groupBy("customer_state")
    return per_state.agg(
        count("*").alias("orders"),
        ratio("sum(delivery_days * items)", "sum(items)", 1).alias("avg_delivery_days"),
        percentage("sum(is_late * items)", "count(*)").alias("late_pct"),
    ).filter(f"orders > {min_orders}")


def summarize_for_dashboard(sales: DataFrame, min_orders: int) -> DataFrame:
    """Return dashboard delivery metrics for states above ``min_orders`` from order-level sales joined to customers.

    Days are whole 24-hour periods, averaged over lines. The late rate divides late lines by orders, so it
    can exceed 100%.
    """
    elapsed_sql = f"floor(timestampdiff(SECOND, purchased_at, delivered_at) / {SECONDS_PER_DAY}) AS elapsed_days"
    deliveries = sales.selectExpr("*", elapsed_sql).filter(
        "elapsed_days IS NOT NULL AND customer_state IS NOT NULL"
    )
    per_state = deliveries.groupBy("customer_state").agg(
        state_name("customer_state").alias("state_name"),
        state_label("customer_state").alias("label"),
        count("*").alias("delivered_orders"),
        ratio("sum(elapsed_days * items)", "sum(items)", 1).alias("avg_delivery_days"),
        expr("sum(is_late * items) AS late_lines"),
        percentage("sum(is_late * items)", "count(*)").alias("late_pct"),
    )
    return per_state.filter(f"delivered_orders > {min_orders}")


def summarize_across_states(state_metrics: DataFrame) -> DataFrame:
    """Reduce ``summarize_for_dashboard`` output to mean delivery days and the state with the highest late rate."""
    summary = state_metrics.agg(
        count("*").alias("states"),
        ratio("sum(CAST(avg_delivery_days AS DECIMAL(12, 1)))", "count(*)", 1).alias(
            "mean_delivery_days"
        ),
        expr(
            "min(struct(-late_pct, customer_state, state_name, late_pct, avg_delivery_days)) AS worst"
        ),
    )
    return summary.selectExpr(
        "states",
        "mean_delivery_days",
        "worst.customer_state AS worst_state",
        "worst.state_name AS worst_state_name",
        "worst.late_pct AS worst_late_pct",
        "worst.avg_delivery_days AS worst_delivery_days",
    )


def compute_percentiles(orders: DataFrame, rank_error: float) -> DataFrame:
    """Estimate p50, p90 and p99 delivery days per state using mergeable quantile sketches."""
    percentiles = (
        orders.filter("delivery_days IS NOT NULL")
        .groupBy("customer_state")
        .agg(
            count("*").alias("orders"),
            percentile_approx(
                "delivery_days", [0.5, 0.9, 0.99], round(1 / rank_error)
            ).alias("days"),
        )
    )
    return percentiles.selectExpr(
        "customer_state",
        "orders",
        "days[0] AS p50_days",
        "days[1] AS p90_days",
        "days[2] AS p99_days",
    )
