"""Data quality reports over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from ordersift.cleansing.orders import normalize_text
from ordersift.quality import (
    date_formats,
    funnel,
    landings,
    profile,
    published,
    rejects,
    repairs,
)
from ordersift.sources.tables import (
    load_archive,
    load_feed,
    load_notices,
    load_raw_orders,
)


def quality_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input, dropped and output row counts of each cleansing stage."""
    return funnel.quality_funnel(load_raw_orders(spark, data_dir))


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw, clean and removed row counts of a cleansing run."""
    return funnel.run_summary(load_raw_orders(spark, data_dir))


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that violate each rule, and those that violate only that rule."""
    return funnel.rule_violation_counts(load_raw_orders(spark, data_dir))


def repair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in valid rows that each normalization step changed."""
    return funnel.repair_counts(load_raw_orders(spark, data_dir))


def rejected_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue excluded from reports because an order has no valid row."""
    return funnel.rejected_revenue(load_raw_orders(spark, data_dir))


def sample_rejects_for_review(
    spark: SparkSession, data_dir: str, seed: int = 0
) -> DataFrame:
    """Return a uniform, deterministic sample of each stage's rejected rows."""
    return rejects.sample_rejects(load_feed(spark, data_dir), seed=seed)


def reject_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the orders with a rejected row, and whether a later valid row resolved the rejection."""
    return rejects.reject_resolutions(load_feed(spark, data_dir))


def repair_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rejected rows that pass validation after reformatting, ready for reingestion."""
    return repairs.repair_rejects(load_feed(spark, data_dir))


def file_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts by cleansing outcome and the reject rate for each landed file."""
    return landings.file_quality_scorecard(load_feed(spark, data_dir))


def uploader_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts by cleansing outcome and the reject rate for each uploader."""
    return landings.uploader_quality(
        load_feed(spark, data_dir), load_notices(spark, data_dir)
    )


def daily_reject_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily reject rates, flagging days far above the trailing baseline."""
    return landings.daily_reject_rates(load_feed(spark, data_dir))


def date_format_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date formats used in each file."""
    return date_formats.date_format_usage(load_feed(spark, data_dir))


def recover_month_first_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover the dates in month-first files that cleansing rejects or parses incorrectly."""
    return date_formats.recover_month_first_dates(load_feed(spark, data_dir))


def reconcile_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile landed files with trigger events to find missed runs, repeated runs and runs without data."""
    return landings.reconcile_arrivals(
        load_feed(spark, data_dir), load_notices(spark, data_dir)
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the null, blank, null-marker, padded and most frequent values of each raw column."""
    return profile.column_profile(load_raw_orders(spark, data_dir))


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of each raw column and the row count after deduplication."""
    return profile.approx_column_cardinality(load_raw_orders(spark, data_dir))


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which customers, emails, products and countries occur in at least 1% of the feed's rows."""
    normalized = normalize_text(load_raw_orders(spark, data_dir))
    return profile.approx_frequent_values(
        normalized, ["customer_name", "email", "product", "country"]
    )


def audit_clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived rows that violate the current validation rules, per publishing run."""
    return published.audit_clean_table(load_archive(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archived orders whose price is far from their product's median."""
    return published.find_price_outliers(load_archive(spark, data_dir))
