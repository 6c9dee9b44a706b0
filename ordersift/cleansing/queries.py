"""Queries that apply the cleansing steps, individually or combined, to the tables in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.cleansing import evolution, orders, rules, steps
from ordersift.schema import ORDER_COLUMNS, ORIGIN_COLUMNS
from ordersift.sources.tables import (
    load_archive,
    load_feed,
    load_raw_orders,
    load_reseller_orders,
)

# Default audit timestamp, fixed so that query results are comparable across runs.
FIXED_RUN_TIME = datetime(2026, 1, 2, 3, 4, 5)


def _load_feed_columns(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    return load_feed(spark, data_dir).select(*ORIGIN_COLUMNS, *columns)


def clean_orders(
    spark: SparkSession, data_dir: str, run_at: datetime = FIXED_RUN_TIME
) -> DataFrame:
    """Deduplicate, normalise and validate the feed, then add audit columns."""
    return orders.clean_orders(load_raw_orders(spark, data_dir), run_at)


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct raw rows across all feed files."""
    return steps.dedup_exact(load_raw_orders(spark, data_dir))


def trim_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim leading and trailing spaces from the feed's order columns."""
    return steps.trim_strings(
        _load_feed_columns(spark, data_dir, *ORDER_COLUMNS), ORDER_COLUMNS
    )


def nullify_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the sentinel string NULL with null in the feed's order columns."""
    return steps.nullify_sentinels(
        _load_feed_columns(spark, data_dir, *ORDER_COLUMNS), ORDER_COLUMNS
    )


def title_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feed row's customer name and country to title case."""
    return steps.title_case(
        _load_feed_columns(spark, data_dir, "customer_name", "country")
    )


def lower_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each feed row's email address and status to lower case."""
    return steps.lower_case(_load_feed_columns(spark, data_dir, "email", "status"))


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim strings, replace null markers and normalise case in each feed row."""
    return orders.normalize_text(_load_feed_columns(spark, data_dir, *ORDER_COLUMNS))


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's raw order date alongside its ISO-formatted string."""
    dates_df = load_feed(spark, data_dir).select(
        *ORIGIN_COLUMNS, F.col("order_date").alias("raw_date"), "order_date"
    )
    return steps.normalize_dates(dates_df)


def cast_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each feed row's quantity to an integer."""
    return steps.cast_integer(_load_feed_columns(spark, data_dir, "quantity"))


def cast_double(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each feed row's unit price to a double."""
    return steps.cast_double(_load_feed_columns(spark, data_dir, "unit_price"))


def cast_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast each feed row's quantity and unit price to numeric types and add the order total."""
    return orders.cast_numbers(
        _load_feed_columns(spark, data_dir, "quantity", "unit_price")
    )


def derive_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the totals of archived orders, correcting errors from early runs."""
    return steps.derive_total(load_archive(spark, data_dir))


def add_audit_columns(
    spark: SparkSession, data_dir: str, run_at: datetime = FIXED_RUN_TIME
) -> DataFrame:
    """Return archived orders with a new run timestamp and the current pipeline version, as for republishing."""
    return steps.add_audit_columns(load_archive(spark, data_dir), run_at)


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised feed rows that have an order id, customer name, date, product and country."""
    return rules.require_fields(steps.normalize_dates(normalize_text(spark, data_dir)))


def validate_email(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed row's normalised email address and whether it passes validation."""
    is_accepted = rules.is_acceptable_email(F.col("email"))
    return normalize_text(spark, data_dir).select(
        *ORIGIN_COLUMNS, "email", is_accepted.alias("accepted")
    )


def filter_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows whose quantity is within the valid range."""
    return rules.filter_range(cast_integer(spark, data_dir))


def filter_positive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed rows with a positive unit price."""
    return rules.filter_positive(cast_double(spark, data_dir))


def evolve_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the feed and reseller orders under a merged schema, logging the schema differences."""
    merged_df, _ = evolution.evolve_schema(
        load_raw_orders(spark, data_dir), load_reseller_orders(spark, data_dir)
    )
    return merged_df


def cleanse_two_sources(
    spark: SparkSession, data_dir: str, run_at: datetime = FIXED_RUN_TIME
) -> DataFrame:
    """Cleanse the union of the feed and reseller orders, preserving the reseller's extra columns."""
    return orders.clean_orders(evolve_schema(spark, data_dir), run_at)
