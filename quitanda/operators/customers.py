"""Figures about persons. A person is a ``customer_unique_id``; a ``customer_id`` is issued anew per order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set, count, expr, sort_array, zeroifnull

from quitanda.functions.arithmetic import cents_to_decimal, percentage
from quitanda.operators import cleaning
from quitanda.operators.relational import lookup

PERSON_KEY = "customer_unique_id"


def get_customer_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Return delivered orders that have a matching customer, including orders without lines."""
    return lookup(cleaning.get_delivered_orders(orders), customers, "customer_id")


def compute_repeat_rate(orders: DataFrame) -> DataFrame:
    """Summarise ``get_customer_orders`` output as one row with total customers, repeat customers and repeat rate."""
    order_counts = orders.groupBy(PERSON_KEY).agg(count("*").alias("orders"))
    return order_counts.agg(
        count("*").alias("total_customers"),
        expr("count_if(orders > 1) AS repeat_customers"),
        zeroifnull(percentage("count_if(orders > 1)", "count(*)")).alias(
            "repeat_rate_pct"
        ),
    )


def build_cohorts(orders: DataFrame) -> DataFrame:
    """Count monthly active customers in ``get_customer_orders`` output, in cohorts by first purchase month."""
    # The collected set is bounded by the number of calendar months, regardless of a customer's order count.
    customer_months = orders.groupBy(PERSON_KEY).agg(
        collect_set("purchase_month").alias("months")
    )
    activity = customer_months.selectExpr(
        "array_min(months) AS cohort_month", "explode(months) AS purchase_month"
    )
    buyer_counts = activity.groupBy("cohort_month", "purchase_month").agg(
        count("*").alias("buyers")
    )
    cohorts = buyer_counts.selectExpr(
        "*", "max(buyers) OVER (PARTITION BY cohort_month) AS cohort_size"
    )
    return cohorts.withColumn("active_pct", percentage("buyers", "cohort_size"))


def build_profiles(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Return each customer's product count, categories and total spend from line-level sales joined to customers."""
    purchases = cleaning.with_category(
        cleaning.aggregate_lines(lines, PERSON_KEY, "product_id"), categories
    )
    profiles = purchases.groupBy(PERSON_KEY).agg(
        count("*").alias("products"),
        sort_array(collect_set("category")).alias("categories"),
        cents_to_decimal("coalesce(sum(revenue_cents), 0)").alias("total_spend"),
    )
    return profiles.selectExpr(
        "*", "products >= 2 AS at_least_two", "products >= 3 AS at_least_three"
    )


def find_customers_without_sales(customers: DataFrame, sales: DataFrame) -> DataFrame:
    """Return customers with no order-level sales under any of their ``customer_id`` values."""
    buyer_ids = sales.selectExpr("customer_id", "true AS has_bought").distinct()
    per_customer = customers.join(buyer_ids, "customer_id", "left").groupBy(PERSON_KEY)
    return (
        per_customer.agg(count("has_bought").alias("orders"))
        .filter("orders = 0")
        .select(PERSON_KEY)
    )
