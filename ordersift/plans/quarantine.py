"""Cleansing job that quarantines rejected rows."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from ordersift.cleansing.steps import add_audit_columns
from ordersift.operators.scratch import scratch_scope
from ordersift.plans.run_log import recorded_run
from ordersift.quality.rejects import split_feed
from ordersift.schema import ORDER_COLUMNS, ORIGIN_COLUMNS
from ordersift.sources.published import read_partitioned, write_partitioned
from ordersift.sources.rewrite import abandon_interrupted_rewrite


def cleanse_with_quarantine(
    feed_df: DataFrame,
    clean_folder: str,
    quarantine_folder: str,
    run_at: datetime | None = None,
) -> None:
    """Overwrite both folders, partitioning clean orders by status and all other rows by the rejecting stage."""
    spark = feed_df.sparkSession
    with recorded_run(spark, "cleanse-with-quarantine", clean_folder), scratch_scope():
        split = split_feed(feed_df)
        write_partitioned(split.rejected, quarantine_folder, by="stage")
        write_partitioned(add_audit_columns(split.accepted, run_at), clean_folder)
        abandon_interrupted_rewrite(spark, clean_folder)


def read_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Read the quarantined rows with their lineage columns, rejection reasons and raw values."""
    rejected_df = read_partitioned(spark, folder, schema=None)
    return rejected_df.select(
        *ORIGIN_COLUMNS, "stage", "failed_columns", *ORDER_COLUMNS
    )
