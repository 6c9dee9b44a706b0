"""Upsert the feed into a published folder by order id."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.cleansing.steps import add_audit_columns
from ordersift.folders import Folder
from ordersift.history.versions import latest_order_versions
from ordersift.operators.joins import lookup_join
from ordersift.operators.scratch import scratch_scope, materialize
from ordersift.plans.run_log import recorded_run
from ordersift.schema import PUBLISHED_COLUMNS
from ordersift.sources.published import write_partitioned
from ordersift.sources.rewrite import (
    DELETE_FLAG,
    finish_interrupted_rewrite,
    replace_rows,
)


def upsert_orders(
    feed_df: DataFrame, folder: str, run_at: datetime | None = None
) -> dict[str, int]:
    """Replace all published rows of each order in the feed with its latest valid version, and insert new orders.

    Only status partitions with inserted or deleted rows are rewritten. Rerun to complete an interrupted upsert.
    Returns the counts of kept, replaced and merged rows.
    """
    spark = feed_df.sparkSession
    with recorded_run(spark, "upsert", folder) as record, scratch_scope():
        finish_interrupted_rewrite(spark, folder)
        source = materialize(
            add_audit_columns(latest_order_versions(feed_df), run_at).select(
                *PUBLISHED_COLUMNS
            )
        )
        partition_stats = []
        if Folder(spark, folder).subfolders():
            source_ids = materialize(
                source.rows.select("order_id", F.lit(True).alias(DELETE_FLAG))
            )
            partition_stats = replace_rows(
                spark,
                folder,
                lambda df: lookup_join(df, source_ids, "order_id"),
                source.rows,
            )
        else:
            write_partitioned(source.rows, folder)
        record.counts = {
            "kept_rows": sum(stats.kept for stats in partition_stats),
            "replaced_rows": sum(stats.removed for stats in partition_stats),
            "merged_rows": source.count,
        }
    return record.counts
