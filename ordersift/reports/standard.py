"""Standard reports and lookups."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.functions.numbers import rounded_sum
from ordersift.functions.text import empty_to_null, quote_name


def count_orders(orders: DataFrame) -> DataFrame:
    """Return a single row with the order count."""
    return orders.agg(F.count("*").alias("total_clean_orders"))


def revenue_by_status(orders: DataFrame) -> DataFrame:
    """Return order count and revenue by status, highest revenue first. Null and empty statuses form one group."""
    return (
        orders.groupBy(empty_to_null(F.col("status")).alias("status"))
        .agg(F.count("*").alias("orders"), rounded_sum().alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc_nulls_last("status"))
    )


def orders_by_country(orders: DataFrame) -> DataFrame:
    """Count orders by country, highest count first."""
    return (
        orders.groupBy("country")
        .agg(F.count("*").alias("orders"))
        .orderBy(F.desc("orders"), "country")
    )


def top_countries(orders: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` countries by order count."""
    return orders_by_country(orders).limit(k)


def lookup_customer(orders: DataFrame, name: str) -> DataFrame:
    """Return all orders whose customer name is exactly ``name``. The filter is pushed down to the Parquet scan."""
    return orders.filter(F.col("customer_name") == name)


def preview(
    df: DataFrame, n: int = 5, order_by: Sequence[str] | None = None
) -> DataFrame:
    """Return the first ``n`` rows, sorted by all columns by default so that the result is deterministic."""
    return df.orderBy(*map(quote_name, order_by or df.columns)).limit(n)
