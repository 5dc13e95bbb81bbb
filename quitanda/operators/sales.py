"""Sales definitions and metrics by month, location, category, product, seller and payment type."""

from dataclasses import dataclass, replace
from typing import Self

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from quitanda.functions import parsing
from quitanda.functions.arithmetic import mean_of_hundredths, cents_to_decimal, ratio
from quitanda.functions.labels import product_label, state_label, state_name
from quitanda.operators import cleaning
from quitanda.operators.ranking import descending_order, top_n_per_group, top_n
from quitanda.operators.relational import lookup, combine_summaries

UNDEFINED_PAYMENT_TYPE = "not_defined"


@dataclass(frozen=True)
class Sales:
    """Parsed orders and order lines that meet a given definition of a sale."""

    orders: DataFrame
    lines: DataFrame

    @classmethod
    def warehouse(cls, orders: DataFrame, items: DataFrame) -> Self:
        """Select orders whose status is exactly ``delivered`` and all their lines, regardless of price."""
        return cls(
            cleaning.get_delivered_orders(orders), cleaning.parse_order_lines(items)
        )

    @classmethod
    def curated(cls, orders: DataFrame, items: DataFrame) -> Self:
        """Select orders with a purchase timestamp, regardless of status, and their lines with a positive price."""
        return cls(cleaning.get_dated_orders(orders), cleaning.get_priced_lines(items))

    def delivered(self) -> Self:
        return replace(self, orders=self.orders.filter(cleaning.IS_DELIVERED))

    def with_payments(self, payments: DataFrame) -> Self:
        """Add each order's payment summary. Payments are pre-aggregated to avoid join fan-out."""
        return replace(
            self,
            orders=self.orders.join(
                cleaning.aggregate_payments_by_order(payments), "order_id", "left"
            ),
        )

    def with_reviews(self, reviews: DataFrame) -> Self:
        """Add each order's review summary. Reviews are pre-aggregated to avoid join fan-out."""
        return replace(
            self,
            orders=self.orders.join(
                cleaning.aggregate_reviews_by_order(reviews), "order_id", "left"
            ),
        )

    def with_customers(self, customers: DataFrame, how: str = "inner") -> Self:
        """Add each order's customer. A ``left`` join keeps orders with no matching customer."""
        return replace(self, orders=lookup(self.orders, customers, "customer_id", how))

    def per_line(self) -> DataFrame:
        """Return one row per order line, joined to its order."""
        return lookup(self.lines, self.orders, "order_id")

    def per_purchase(self) -> DataFrame:
        """Return one row per purchase (an order and product pair), with its line totals."""
        return lookup(
            cleaning.aggregate_lines(self.lines, "order_id", "product_id"),
            self.orders,
            "order_id",
        )

    def per_order(self) -> DataFrame:
        """Return one row per order that has lines, with its line totals.

        Lines are aggregated before the join, so a bulk order is shuffled as a few partial sums
        and counting distinct orders becomes a plain count.
        """
        return cleaning.aggregate_lines(self.lines, "order_id").join(
            self.orders, "order_id"
        )


def by_month(sales: DataFrame) -> DataFrame:
    """Compute order count, item count and gross merchandise value per purchase month from order-level sales."""
    return sales.groupBy("purchase_month").agg(
        count("*").alias("orders"),
        F.sum("items").alias("items"),
        cents_to_decimal("sum(revenue_cents)").alias("gmv"),
    )


def aggregate_by_state(sales: DataFrame) -> DataFrame:
    """Compute order count, revenue and average order value per raw state value from order-level sales."""
    return sales.groupBy("customer_state").agg(
        count("*").alias("orders"),
        cents_to_decimal("sum(revenue_cents)").alias("revenue"),
        mean_of_hundredths("sum(revenue_cents)", "count(*)").alias("avg_order_value"),
    )


def aggregate_by_labelled_state(sales: DataFrame) -> DataFrame:
    """Build the dashboard variant of ``aggregate_by_state``. Its ``avg_order_value`` is a mean over lines, not orders."""
    per_state = sales.filter("customer_state IS NOT NULL").groupBy("customer_state")
    return per_state.agg(
        state_name("customer_state").alias("state_name"),
        state_label("customer_state").alias("label"),
        count("*").alias("orders"),
        cents_to_decimal("sum(revenue_cents)").alias("revenue"),
        mean_of_hundredths("sum(revenue_cents)", "sum(valued_items)").alias(
            "avg_order_value"
        ),
    )


def aggregate_by_zip(sales: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Compute order count and revenue per zip prefix from order-level sales, with the centroid of its distinct points."""
    points = geolocation.select(
        parsing.zip_code("geolocation_zip_code_prefix").alias("zip"),
        parsing.degrees("geolocation_lat").alias("lat"),
        parsing.degrees("geolocation_lng").alias("lng"),
    )
    centroids = (
        points.dropna()
        .distinct()
        .groupBy("zip")
        .agg(
            count("*").alias("points"),
            *(expr(f"double(sum({c})) / count(*) AS {c}") for c in ("lat", "lng")),
        )
    )
    per_zip = (
        sales.groupBy(parsing.zip_code("customer_zip_code_prefix").alias("zip"))
        .agg(
            count("*").alias("orders"),
            cents_to_decimal("sum(revenue_cents)").alias("revenue"),
        )
        .filter("zip IS NOT NULL")
    )
    return per_zip.join(centroids, "zip", "left").fillna({"points": 0})


def by_category(lines: DataFrame, categories: DataFrame) -> DataFrame:
    """Compute items sold, revenue and mean price per catalogue category from line-level sales."""
    per_category = (
        cleaning.aggregate_lines(lines, "product_id")
        .join(categories, "product_id")
        .groupBy("category")
    )
    return per_category.agg(
        F.sum("items").alias("items_sold"),
        cents_to_decimal("sum(revenue_cents)").alias("revenue"),
        mean_of_hundredths("sum(price_cents)", "sum(priced_items)").alias(
            "avg_item_price"
        ),
    )


def get_top_categories_per_month(
    lines: DataFrame, categories: DataFrame, n: int
) -> DataFrame:
    """Return each month's top ``n`` categories by revenue from line-level sales."""
    per_product = cleaning.aggregate_lines(
        lines.filter("purchase_month IS NOT NULL"), "purchase_month", "product_id"
    )
    per_category = (
        lookup(per_product, categories, "product_id")
        .groupBy("purchase_month", "category")
        .agg(cents_to_decimal("sum(revenue_cents)").alias("revenue"))
    )
    top_categories = top_n_per_group(
        per_category, ["purchase_month"], descending_order("revenue", "category"), n
    )
    return top_categories.select("purchase_month", "rank", "category", "revenue")


def aggregate_products_with_reviews(
    lines: DataFrame, categories: DataFrame
) -> DataFrame:
    """Compute sales and review totals per product from line-level sales with reviews, and add the category."""
    per_product = lines.groupBy("product_id").agg(
        count("*").alias("items"),
        F.sum("revenue_cents").alias("revenue_cents"),
        count("review_hundredths").alias("reviewed_items"),
        F.sum("review_hundredths").alias("review_hundredths"),
    )
    return cleaning.with_category(per_product, categories)


def get_top_products(products: DataFrame, categories: DataFrame, n: int) -> DataFrame:
    """Return the top ``n`` products by revenue from product totals. Categories are joined after the limit."""
    totals = products.select("product_id", "items", "revenue_cents")
    top_products = top_n(totals, descending_order("revenue_cents", "product_id"), n)
    return cleaning.with_category(top_products, categories).select(
        "product_id",
        "rank",
        "category",
        col("items").alias("items_sold"),
        cents_to_decimal("revenue_cents").alias("revenue"),
        product_label("product_id", "category").alias("label"),
    )


def aggregate_categories_with_reviews(products: DataFrame) -> DataFrame:
    """Roll up ``aggregate_products_with_reviews`` to items sold, revenue and mean line review score per category."""
    return products.groupBy("category").agg(
        F.sum("items").alias("items_sold"),
        cents_to_decimal("sum(revenue_cents)").alias("revenue"),
        mean_of_hundredths("sum(review_hundredths)", "sum(reviewed_items)").alias(
            "avg_review"
        ),
    )


def rank_categories(products: DataFrame) -> DataFrame:
    """Rank ``aggregate_categories_with_reviews`` by revenue for the dashboard, filling null review scores with 0."""
    # The unpartitioned window is safe: it has one row per category, regardless of sales volume.
    rank = row_number().over(Window.orderBy(*descending_order("revenue", "category")))
    ranked = aggregate_categories_with_reviews(products).select(
        "category", rank.alias("rank"), "items_sold", "revenue", "avg_review"
    )
    return ranked.fillna({"avg_review": 0.0})


def aggregate_by_seller(sales_with_reviews: Sales, sellers: DataFrame) -> DataFrame:
    """Compute volume, revenue, late orders and mean review score per seller. An order counts once per seller."""
    per_order_seller = cleaning.aggregate_lines(
        sales_with_reviews.lines, "order_id", "seller_id"
    )
    per_seller = (
        lookup(per_order_seller, sales_with_reviews.orders, "order_id")
        .groupBy("seller_id")
        .agg(
            F.sum("items").alias("items"),
            count("*").alias("orders"),
            cents_to_decimal("sum(revenue_cents)").alias("revenue"),
            F.sum("is_late").alias("late_orders"),
            mean_of_hundredths(
                "sum(review_hundredths)", "count(review_hundredths)"
            ).alias("avg_review"),
        )
    )
    return per_seller.join(sellers, "seller_id", "left").select(
        "seller_id",
        "seller_state",
        "items",
        "orders",
        "revenue",
        "late_orders",
        "avg_review",
    )


def aggregate_with_payments(sales: DataFrame, key: str) -> DataFrame:
    """Compute order count, revenue and mean payment total per ``key`` from order-level sales with payments.

    The mean is weighted by line count, so an order with three lines counts three times.
    """
    paid_items_sql = "sum(if(paid_cents IS NULL, 0, items))"
    return sales.groupBy(key).agg(
        count("*").alias("orders"),
        cents_to_decimal("sum(revenue_cents)").alias("revenue"),
        mean_of_hundredths(
            "sum(CAST(paid_cents AS DECIMAL(19)) * items)", paid_items_sql
        ).alias("avg_order_value"),
    )


def aggregate_by_payment_type(payments: DataFrame) -> DataFrame:
    """Compute transaction, value and instalment metrics per raw payment type over all payments."""
    parsed = payments.withColumns(
        {
            "paid_cents": parsing.cents("payment_value"),
            "installments": parsing.whole("payment_installments"),
        }
    )
    return parsed.groupBy("payment_type").agg(
        count("*").alias("transactions"),
        cents_to_decimal("sum(paid_cents)").alias("total_value"),
        mean_of_hundredths("sum(paid_cents)", "count(paid_cents)").alias("avg_value"),
        ratio("sum(installments)", "count(installments)", 2).alias("avg_installments"),
        expr(f"payment_type IS DISTINCT FROM '{UNDEFINED_PAYMENT_TYPE}' AS charted"),
    )


def compute_overview_kpis(
    months: DataFrame,
    categories: DataFrame,
    repeats: DataFrame,
    payment_types: DataFrame,
) -> DataFrame:
    """Compute a single row of KPIs from the monthly, category, repeat customer and payment type reports."""
    repeat_columns = ["total_customers", "repeat_customers", "repeat_rate_pct"]
    return combine_summaries(
        months.selectExpr("sum(orders) AS orders", "sum(gmv) AS gmv"),
        categories.select("category", "revenue")
        .orderBy(*descending_order("revenue", "category"))
        .limit(1),
        repeats.select(*repeat_columns),
        payment_types.filter(f"payment_type = '{UNDEFINED_PAYMENT_TYPE}'").select(
            "transactions", "total_value"
        ),
    ).selectExpr(
        "coalesce(orders, 0) AS total_orders",
        "CAST(coalesce(gmv, 0) AS DECIMAL(18, 2)) AS total_gmv",
        "coalesce(category, 'N/A') AS top_category",
        "coalesce(revenue, 0) AS top_category_revenue",
        *repeat_columns,
        "coalesce(transactions, 0) AS undefined_transactions",
        "coalesce(total_value, 0) AS undefined_value",
    )
