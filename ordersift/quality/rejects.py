"""Rows rejected by cleansing, with their origin and failure reasons."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.cleansing.orders import (
    deduplicate_by_first_arrival,
    validate_orders,
    filter_valid_orders,
)
from ordersift.cleansing.rules import DUPLICATES, failed_columns
from ordersift.functions.text import is_filled
from ordersift.operators.ordering import top_per_group
from ordersift.operators.scratch import materialize
from ordersift.schema import ARRIVAL_ORDER, ORDER_COLUMNS, ORIGIN_COLUMNS


@dataclass(frozen=True)
class SplitFeed:
    """All feed rows, split into ``accepted`` rows with cleaned values and ``rejected`` rows with raw values."""

    accepted: DataFrame
    rejected: DataFrame


def split_feed(feed: DataFrame) -> SplitFeed:
    """Validate the feed once and split it into accepted and rejected rows. Later copies of a row are duplicates."""
    validated = validate_orders(deduplicate_by_first_arrival(feed)).withColumn(
        "failed_columns", failed_columns()
    )
    materialized = materialize(validated).rows
    rejected = _get_rejected_rows(
        feed, materialized.select(*ORIGIN_COLUMNS, "failed_stage", "failed_columns")
    )
    return SplitFeed(
        accepted=filter_valid_orders(materialized).select(
            *ORDER_COLUMNS, "order_total"
        ),
        rejected=rejected.select(
            *ORIGIN_COLUMNS, "stage", "failed_columns", *ORDER_COLUMNS
        ),
    )


def _get_rejected_rows(feed: DataFrame, validated: DataFrame) -> DataFrame:
    """Return the duplicate and invalid feed rows, with the ``stage`` that rejected them.

    The join key is file and line number, which is unique. The row values could be heavily skewed by duplicates.
    """
    joined = feed.join(
        validated.withColumn("is_original", F.lit(True)), list(ORIGIN_COLUMNS), "left"
    )
    stage = F.when(F.isnull("is_original"), DUPLICATES).otherwise(F.col("failed_stage"))
    return joined.withColumn("stage", stage).filter(F.isnotnull("stage"))


def sample_rejects(feed: DataFrame, per_stage: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform sample of each stage's rejected rows, with the stage's total reject count.

    Rows are ranked by a seeded hash of their origin, so the sample does not depend on the feed's physical layout.
    """
    validated = validate_orders(deduplicate_by_first_arrival(feed)).select(
        *ORIGIN_COLUMNS, "failed_stage"
    )
    rejects = materialize(
        _get_rejected_rows(feed.select(*ORIGIN_COLUMNS), validated).select(
            "stage", *ORIGIN_COLUMNS
        )
    ).rows
    sort_keys = [F.xxhash64(F.lit(seed), *ORIGIN_COLUMNS), *ORIGIN_COLUMNS]
    sampled = top_per_group(rejects, ["stage"], sort_keys, per_stage, rank="sample_no")
    stage_counts = rejects.groupBy("stage").agg(F.count("*").alias("stage_rows"))
    return sampled.select("stage", "sample_no", *ORIGIN_COLUMNS).join(
        F.broadcast(stage_counts), "stage"
    )


def reject_resolutions(feed: DataFrame) -> DataFrame:
    """Return the resolution status of each order ID with an invalid row, for follow-up with the sender.

    ``outcome`` is ``resolved`` if a valid row arrived after the last invalid one, ``stale`` if only older rows are
    valid (an update was lost), and ``missing`` if no row is valid. Duplicates of earlier rows are ignored.
    """
    arrival = F.struct(*ARRIVAL_ORDER)
    last_reject = F.col("reject")
    last_valid = F.col("valid")
    is_reject = F.isnotnull("failed_stage")
    by_order = validate_orders(deduplicate_by_first_arrival(feed)).groupBy("order_id")
    latest = by_order.agg(
        F.count_if(is_reject).alias("rejected_rows"),
        F.max(
            F.when(
                is_reject,
                F.struct(arrival.alias("arrival"), failed_columns().alias("faults")),
            )
        ).alias("reject"),
        F.max(F.when(~is_reject, arrival)).alias("valid"),
    )
    outcome = (
        F.when(last_valid.isNull(), "missing")
        .when(last_valid > last_reject["arrival"], "resolved")
        .otherwise("stale")
    )
    return latest.filter(is_filled(F.col("order_id")) & last_reject.isNotNull()).select(
        "order_id",
        "rejected_rows",
        last_reject["arrival"]["landed_at"].alias("last_rejected_at"),
        last_reject["faults"].alias("failed_columns"),
        last_valid["landed_at"].alias("last_valid_at"),
        outcome.alias("outcome"),
    )
