"""Data quality metrics by landed file, uploader and day, for tracing bad records to their source."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.cleansing.orders import deduplicate_by_first_arrival, validate_orders
from ordersift.cleansing.rules import VALIDATION_STAGES
from ordersift.sources.notices import (
    get_creation_events,
    is_watched,
    get_trigger_events,
)


def outcome_counts(valid_alias: str) -> dict[str, Column]:
    """Build named counts over validated rows: ``<stage>_rows`` per failed stage and ``valid_alias`` for valid rows."""
    conditions = {
        f"{stage}_rows": F.col("failed_stage") == stage for stage in VALIDATION_STAGES
    }
    conditions[valid_alias] = F.isnull("failed_stage")
    return {
        name: F.count_if(condition).alias(name)
        for name, condition in conditions.items()
    }


def file_quality_scorecard(feed: DataFrame) -> DataFrame:
    """Return each file's row counts by outcome and its reject rate after deduplication.

    The duplicate count is the raw count minus the deduplicated count, which avoids a row-level join.
    """
    outcome_aggs = outcome_counts("clean_rows")
    outcomes = (
        validate_orders(deduplicate_by_first_arrival(feed))
        .groupBy("object_key")
        .agg(*outcome_aggs.values())
    )
    files = (
        feed.groupBy("object_key")
        .agg(F.count("*").alias("raw_rows"))
        .join(outcomes, "object_key", "left")
        .fillna(0)
    )
    duplicate_count = F.col("raw_rows") - sum(F.col(name) for name in outcome_aggs)
    counts = files.select(
        "object_key", "raw_rows", duplicate_count.alias("duplicate_rows"), *outcome_aggs
    )
    return counts.withColumn("reject_rate", _reject_rate())


def uploader_quality(feed: DataFrame, notices: DataFrame) -> DataFrame:
    """Aggregate the file scorecards by uploader to identify who sends low-quality files.

    Each file is attributed to the first non-null uploader in its creation events, or grouped under null if it has none.
    """
    events_with_uploader = get_creation_events(notices).filter(F.isnotnull("uploader"))
    event_order = F.struct("sent_at", "notice_id", "record_no")
    uploaders = events_with_uploader.groupBy("object_key").agg(
        F.min_by("uploader", event_order).alias("uploader")
    )
    files = file_quality_scorecard(feed).join(uploaders, "object_key", "left")
    count_cols = [name for name in files.columns if name.endswith("_rows")]
    totals = files.groupBy("uploader").agg(
        F.count("*").alias("files"), *(F.sum(c).alias(c) for c in count_cols)
    )
    return totals.withColumn("reject_rate", _reject_rate())


def _reject_rate() -> Column:
    deduplicated_count = F.col("raw_rows") - F.col("duplicate_rows")
    return F.try_divide(deduplicated_count - F.col("clean_rows"), deduplicated_count)


def daily_reject_rates(
    feed: DataFrame, baseline_days: int = 28, alert_factor: float = 2.0
) -> DataFrame:
    """Return each landing day's reject rate, flagging rates above ``alert_factor`` times the trailing baseline."""
    daily_counts = (
        validate_orders(feed)
        .groupBy(F.col("landed_at").cast("date").alias("day"))
        .agg(F.count("*").alias("rows"), F.count("failed_stage").alias("rejected"))
    )
    # Explode each day's counts to the days whose baseline includes it; a window would need a single partition.
    exploded = daily_counts.withColumn(
        "ahead", F.explode(F.sequence(F.lit(0), F.lit(baseline_days)))
    )
    is_current_day = F.col("ahead") == 0
    rows = F.col("rows")
    rejected = F.col("rejected")
    reject_rate = F.sum(F.when(is_current_day, rejected)) / F.sum(
        F.when(is_current_day, rows)
    )
    baseline_rate = F.sum(F.when(~is_current_day, rejected)) / F.sum(
        F.when(~is_current_day, rows)
    )
    rates = exploded.groupBy(F.date_add("day", "ahead").alias("landing_day")).agg(
        F.sum(F.when(is_current_day, rows)).alias("raw_rows"),
        F.sum(F.when(is_current_day, rejected)).alias("rejected_rows"),
        reject_rate.alias("reject_rate"),
        baseline_rate.alias("baseline_rate"),
        F.coalesce(reject_rate > alert_factor * baseline_rate, F.lit(False)).alias(
            "alert"
        ),
    )
    return rates.filter(F.isnotnull("raw_rows"))


def reconcile_arrivals(feed: DataFrame, notices: DataFrame) -> DataFrame:
    """Reconcile landed files with trigger events, counting rows and triggers to check each file started one run."""
    landed_rows = feed.select("object_key", F.lit(True).alias("is_row"))
    trigger_events = get_trigger_events(notices).select(
        "object_key", F.lit(False).alias("is_row")
    )
    files = (
        landed_rows.union(trigger_events)
        .groupBy("object_key")
        .agg(
            F.count_if("is_row").alias("raw_rows"),
            F.count_if(~F.col("is_row")).alias("triggers"),
        )
    )
    outcome = (
        F.when(F.col("raw_rows") == 0, "no_rows")
        .when(~is_watched(F.col("object_key")), "not_watched")
        .when(F.col("triggers") == 0, "missed")
        .when(F.col("triggers") == 1, "once")
        .otherwise("repeated")
    )
    return files.withColumn("outcome", outcome)
