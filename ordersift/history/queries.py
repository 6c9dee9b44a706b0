"""Order history queries over the tables in a data folder."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from ordersift.cleansing.orders import clean_orders
from ordersift.history import ageing, versions
from ordersift.sources.tables import load_feed, load_raw_orders


def latest_order_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest version of each order."""
    return versions.latest_order_versions(load_feed(spark, data_dir))


def order_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's status history with validity intervals."""
    return versions.order_status_history(load_feed(spark, data_dir))


def refresh_changes(
    spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 7, 1)
) -> DataFrame:
    """Return the orders inserted or updated since an earlier refresh."""
    return versions.refresh_changes(load_feed(spark, data_dir), since)


def conflicting_order_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order IDs that are still duplicated after cleansing and are therefore counted more than once."""
    return versions.conflicting_order_ids(
        clean_orders(load_raw_orders(spark, data_dir))
    )


def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how long orders take to reach the feed, by landing month."""
    return ageing.arrival_lag(load_feed(spark, data_dir))


def open_order_backlog(
    spark: SparkSession, data_dir: str, as_of: date = date(2026, 1, 1)
) -> DataFrame:
    """Report the backlog of pending and shipped orders by country, status and age band."""
    return ageing.open_order_backlog(load_feed(spark, data_dir), as_of)
