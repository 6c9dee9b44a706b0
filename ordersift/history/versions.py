"""Order versioning, current state and change detection.

A version is the first arrival of a valid feed row. Later duplicates do not create new versions, so re-uploading
an old file never rolls an order back.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.cleansing.orders import (
    deduplicate_by_first_arrival,
    validate_orders,
    filter_valid_orders,
)
from ordersift.functions.dates import utc_timestamp_literal
from ordersift.functions.text import empty_to_null, concat_matching_names
from ordersift.operators.ordering import OrderedGroups
from ordersift.schema import ARRIVAL_ORDER, ORDER_COLUMNS

_VALUE_COLUMNS = tuple(name for name in ORDER_COLUMNS if name != "order_id")
_VERSION_COLUMNS = (*_VALUE_COLUMNS, "order_total")


def valid_versions(raw_df: DataFrame) -> DataFrame:
    """Return the cleaned, valid rows with empty statuses set to null. Deduplication is left to the caller."""
    return filter_valid_orders(validate_orders(raw_df)).withColumn(
        "status", empty_to_null(F.col("status"))
    )


def order_versions(feed: DataFrame) -> DataFrame:
    """Return every version of each order with its cleaned values, order total and arrival metadata."""
    return valid_versions(deduplicate_by_first_arrival(feed))


def _version_struct(cols: Sequence[str] = _VERSION_COLUMNS) -> Column:
    """Pack a version into a struct that sorts by arrival, so ``max`` can find the latest with map-side aggregation."""
    return F.struct(*ARRIVAL_ORDER, *cols)


def get_latest_versions(
    versions: DataFrame, cols: Sequence[str] = _VERSION_COLUMNS
) -> DataFrame:
    """Return one row per order with ``cols`` and ``landed_at`` from its latest version, plus its version count."""
    latest = versions.groupBy("order_id").agg(
        F.max(_version_struct(cols)).alias("latest"), F.count("*").alias("versions")
    )
    return latest.select(
        "order_id", *(f"latest.{name}" for name in (*cols, "landed_at")), "versions"
    )


def latest_order_versions(feed: DataFrame) -> DataFrame:
    """Return the latest version of each order in the feed. Orders with no valid rows are excluded."""
    return get_latest_versions(order_versions(feed))


def refresh_changes(feed: DataFrame, since: datetime) -> DataFrame:
    """Return the orders inserted or updated relative to a snapshot of the rows that landed before ``since``.

    Both snapshots come from a single aggregation, so the feed is scanned once and no join is needed.
    """
    old, new = F.col("old"), F.col("new")
    is_before_cutoff = F.col("landed_at") < utc_timestamp_literal(since)
    snapshots = (
        order_versions(feed)
        .groupBy("order_id")
        .agg(
            F.max(F.when(is_before_cutoff, _version_struct())).alias("old"),
            F.max(_version_struct()).alias("new"),
        )
    )
    changed_columns = concat_matching_names(
        {name: ~old[name].eqNullSafe(new[name]) for name in _VALUE_COLUMNS}
    )
    return snapshots.filter(old.isNull() | (changed_columns != "")).select(
        "order_id",
        F.when(old.isNull(), "inserted").otherwise("updated").alias("change"),
        F.when(old.isNotNull(), changed_columns).alias("changed_columns"),
        old["status"].alias("old_status"),
        new["status"].alias("new_status"),
        old["order_total"].alias("old_total"),
        new["order_total"].alias("new_total"),
    )


def order_status_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each order's status, with validity intervals based on landing time."""
    versions = order_versions(feed).select("order_id", "status", *ARRIVAL_ORDER)
    # Wrap the status in a struct to distinguish a null status from a missing previous version.
    status_struct = F.struct("status")
    periods = (
        OrderedGroups.of(versions, ["order_id"], ARRIVAL_ORDER)
        .with_previous("state_before", status_struct)
        .filter(~status_struct.eqNullSafe(F.col("state_before")))
        .with_running_total("period_no", F.lit(1))
        .with_next("valid_to", F.col("landed_at"))
    )
    return periods.rows.select(
        "order_id",
        F.col("period_no").cast("int"),
        "status",
        F.col("landed_at").alias("valid_from"),
        "valid_to",
    )


def conflicting_order_ids(clean_df: DataFrame) -> DataFrame:
    """Find order IDs with multiple clean rows and report their row count, variant count and differing columns."""

    def has_multiple_values(name: str) -> Column:
        return (F.min(name) != F.max(name)) | F.count(name).between(1, F.count("*") - 1)

    variants_by_order = clean_df.groupBy(*ORDER_COLUMNS).count().groupBy("order_id")
    return variants_by_order.agg(
        F.sum("count").alias("clean_rows"),
        F.count("*").alias("variants"),
        concat_matching_names(
            {name: has_multiple_values(name) for name in _VALUE_COLUMNS}
        ).alias("differing_columns"),
    ).filter(F.col("clean_rows") > 1)
