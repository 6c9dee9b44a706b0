"""Arrival lag and backlog ageing metrics for orders."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.functions.dates import format_year_month
from ordersift.functions.numbers import rounded_sum
from ordersift.history.versions import (
    get_latest_versions,
    order_versions,
    valid_versions,
)
from ordersift.schema import ARRIVAL_ORDER

OPEN_STATUSES = ("pending", "shipped")


def arrival_lag_days() -> Column:
    """Return the days from a cleaned row's order date to its landing date; negative for future-dated orders."""
    return F.datediff(F.col("landed_at").cast("date"), F.col("order_date").cast("date"))


def arrival_lag(feed: DataFrame, late_after_days: int = 30) -> DataFrame:
    """Report the arrival lag in days of new orders by landing month, with the exact median and 95th percentile."""
    lag, order_count = F.col("lag"), F.col("count")
    # Duplicates cannot change an order's earliest arrival, so the feed needs no deduplication here.
    first_arrivals = (
        valid_versions(feed)
        .groupBy("order_id")
        .agg(F.min(F.struct(*ARRIVAL_ORDER, "order_date")).alias("first"))
    )
    histogram = (
        first_arrivals.select("first.*")
        .groupBy(
            format_year_month(F.col("landed_at").cast("date")).alias("landing_month"),
            arrival_lag_days().alias("lag"),
        )
        .count()
    )
    # Each window partition has one row per distinct lag in days, regardless of order volume.
    month_window = Window.partitionBy("landing_month")
    total = F.sum(order_count)
    cumulative = histogram.withColumns(
        {
            "through": total.over(month_window.orderBy(lag)),
            "all": total.over(month_window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("through") >= percent * F.col("all"), lag))

    return cumulative.groupBy("landing_month").agg(
        F.sum(order_count).alias("orders"),
        F.sum(F.when(lag > late_after_days, order_count).otherwise(0)).alias(
            "late_orders"
        ),
        F.sum(F.when(lag < 0, order_count).otherwise(0)).alias("future_orders"),
        percentile(50).alias("median_lag"),
        percentile(95).alias("p95_lag"),
    )


def open_order_backlog(
    feed: DataFrame, as_of: date, open_statuses: Sequence[str] = OPEN_STATUSES
) -> DataFrame:
    """Return the count and value of currently open orders by country, status and age band on ``as_of``."""
    age = F.datediff(F.lit(as_of), F.col("order_date").cast("date"))
    age_band = (
        F.when(age < 0, "future")
        .when(age <= 7, "0-7")
        .when(age <= 30, "8-30")
        .otherwise("31+")
    )
    return (
        get_latest_versions(
            order_versions(feed), ["order_date", "country", "status", "order_total"]
        )
        .filter(F.col("status").isin(*open_statuses))
        .groupBy("country", "status", age_band.alias("age_band"))
        .agg(F.count("*").alias("orders"), rounded_sum().alias("open_value"))
    )
