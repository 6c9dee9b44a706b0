"""Join uploaded orders with the shipments and refunds that land in separate folders."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.cleansing import steps
from ordersift.functions.numbers import is_finite_positive, money_sum, rounded_sum
from ordersift.functions.text import empty_to_null
from ordersift.history.versions import get_latest_versions, order_versions
from ordersift.operators.ordering import exact_median
from ordersift.operators.scratch import materialize
from ordersift.schema import ORDER_COLUMNS, ORIGIN_COLUMNS
from ordersift.sources.notices import ORDERS_PREFIX
from ordersift.uploads.headers import read_by_header

SHIPMENTS_PREFIX = "raw/shipments/"
REFUNDS_PREFIX = "raw/refunds/"


def summarize_fulfilment(lines: DataFrame) -> DataFrame:
    """Return total and shipped order counts, time to ship, and revenue net of approved refunds for each country.

    ``days_to_ship`` is the median over orders shipped on or after their order date. Orders shipped earlier have an
    incorrect or placeholder date and are counted in ``shipped_before_ordered``. Refunds are deduplicated by id,
    keeping the latest record.

    Each source is reduced to one row per order id before the joins. Uploads have no landing time, so an order's
    latest version is determined by object key and line number.
    """
    feed = _read(lines, ORDERS_PREFIX, ORDER_COLUMNS).withColumn(
        "landed_at", F.lit(None).cast("timestamp_ntz")
    )
    orders = get_latest_versions(
        order_versions(feed), ["country", "order_date", "order_total"]
    )
    days_to_ship = F.datediff(
        F.col("shipped_on").cast("date"), F.col("order_date").cast("date")
    )
    joined = materialize(
        orders.join(_aggregate_shipments(lines), "order_id", "left")
        .join(_aggregate_refunds(lines), "order_id", "left")
        .select(
            "country", "order_total", "shipments", "refund", days_to_ship.alias("days")
        )
    ).rows
    medians = exact_median(
        joined.filter(F.col("days") >= 0), ["country"], "days", "days_to_ship"
    )
    country_totals = joined.groupBy("country").agg(
        F.count("*").alias("orders"),
        F.count("shipments").alias("shipped_orders"),
        F.count_if(F.col("days") < 0).alias("shipped_before_ordered"),
        F.count("refund").alias("refunded_orders"),
        rounded_sum().alias("revenue"),
        F.zeroifnull(rounded_sum("refund")).alias("refunded"),
    )
    net_revenue = F.round(F.col("revenue") - F.col("refunded"), 2)
    return country_totals.withColumn("net_revenue", net_revenue).join(
        medians, "country", "left"
    )


def _read(lines: DataFrame, prefix: str, columns: Sequence[str]) -> DataFrame:
    return read_by_header(
        lines.filter(F.col("object_key").startswith(prefix)), columns
    ).rows


def _read_normalized_rows(lines: DataFrame, prefix: str, *columns: str) -> DataFrame:
    return steps.nullify_sentinels(
        steps.trim_strings(_read(lines, prefix, columns), columns), columns
    )


def _aggregate_shipments(lines: DataFrame) -> DataFrame:
    shipments = steps.normalize_dates(
        _read_normalized_rows(lines, SHIPMENTS_PREFIX, "order_id", "shipped_on"),
        "shipped_on",
    )
    return shipments.groupBy("order_id").agg(
        F.count("*").alias("shipments"), F.min("shipped_on").alias("shipped_on")
    )


def _aggregate_refunds(lines: DataFrame) -> DataFrame:
    refunds = _read_normalized_rows(
        lines, REFUNDS_PREFIX, "refund_id", "order_id", "amount", "approved"
    )
    cleaned = steps.cast_double(steps.lower_case(refunds, ["approved"]), ["amount"])
    payload = F.struct("order_id", "amount", "approved")
    refund_id = empty_to_null(F.col("refund_id"))
    # Refunds without an id are deduplicated by their payload.
    grouped = cleaned.groupBy(refund_id, F.when(refund_id.isNull(), payload))
    latest_refunds = grouped.agg(
        F.max_by(payload, F.struct(*ORIGIN_COLUMNS)).alias("refund")
    ).select("refund.*")
    approved_refunds = latest_refunds.filter(
        (F.col("approved") == "true") & is_finite_positive(F.col("amount"))
    )
    return approved_refunds.groupBy("order_id").agg(
        money_sum(F.col("amount")).alias("refund")
    )
