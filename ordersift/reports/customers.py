"""Customer reports. Customers are identified by an exact match on ``customer_name``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersift.functions.dates import format_year_month
from ordersift.functions.numbers import money_sum, rounded_sum
from ordersift.functions.sketches import distinct_sketch, merged_distinct_estimate
from ordersift.operators.ordering import weighted_mode
from ordersift.reports.revenue import order_day


def customer_product_sales(orders: DataFrame) -> DataFrame:
    """Return order count and revenue by customer and product."""
    return orders.groupBy("customer_name", "product").agg(
        F.count("*").alias("orders"), rounded_sum().alias("revenue")
    )


def customer_summary(orders: DataFrame) -> DataFrame:
    """Return each customer's order and email counts, revenue, first and last order dates, and most ordered product."""
    # Both branches first shuffle by customer plus a second column, which reduces skew from high-volume customers.
    by_product = (
        orders.withColumn("day", order_day())
        .groupBy("customer_name", "product")
        .agg(
            F.count("*").alias("rows"),
            money_sum(F.col("order_total")).alias("amount"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    totals = by_product.groupBy("customer_name").agg(
        F.sum("rows").alias("order_rows"),
        rounded_sum("amount").alias("revenue"),
        F.min("first_day").alias("first_order"),
        F.max("last_day").alias("last_order"),
        weighted_mode("product", "rows").alias("top_product"),
    )
    distinct_counts = orders.groupBy("customer_name").agg(
        F.count_distinct("order_id").alias("distinct_orders"),
        F.count_distinct("email").alias("emails"),
    )
    count_cols = ("order_rows", "distinct_orders", "emails")
    summary = totals.join(distinct_counts, "customer_name")
    return summary.select(
        "customer_name",
        *count_cols,
        "revenue",
        "first_order",
        "last_order",
        "top_product"
    )


def customer_cohorts(orders: DataFrame) -> DataFrame:
    """Return monthly active customers and retention for each cohort, defined by month of first order."""
    activity = (
        orders.select("customer_name", F.trunc(order_day(), "month").alias("month"))
        .dropna()
        .distinct()
    )
    # In both windows, a partition holds at most one row per calendar month.
    cohort = F.min("month").over(Window.partitionBy("customer_name"))
    counts = (
        activity.withColumn("cohort", cohort)
        .groupBy("cohort", "month")
        .agg(F.count("*").alias("customers"))
    )
    return counts.select(
        format_year_month(F.col("cohort")).alias("cohort_month"),
        (
            12 * (F.year("month") - F.year("cohort"))
            + F.month("month")
            - F.month("cohort")
        ).alias("months_since"),
        "customers",
        (
            F.col("customers") / F.max("customers").over(Window.partitionBy("cohort"))
        ).alias("retention"),
    )


def approx_distinct_customers(orders: DataFrame) -> DataFrame:
    """Count orders and estimate distinct customers by month and country.

    Subtotals are computed by merging sketches and have null in the rolled-up dimensions.
    """
    sketches = (
        orders.withColumn("order_month", format_year_month(order_day()))
        .filter(F.isnotnull("order_month"))
        .groupBy("order_month", "country")
        .agg(
            F.count("*").alias("orders"),
            distinct_sketch("customer_name").alias("sketch"),
        )
    )
    aggs = F.zeroifnull(F.sum("orders")).alias("orders"), merged_distinct_estimate(
        "sketch"
    ).alias("approx_customers")
    groups = sketches.groupingSets(
        [["order_month", "country"], ["order_month"], ["country"]],
        "order_month",
        "country",
    )
    return groups.agg(*aggs).unionByName(sketches.agg(*aggs), allowMissingColumns=True)
