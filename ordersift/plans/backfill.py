"""Backfill rows published by earlier pipeline versions using the current rules, when the raw files no longer exist."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.cleansing.orders import normalize_text, filter_valid_orders
from ordersift.cleansing.rules import first_failed_stage, with_verdict
from ordersift.cleansing.steps import (
    PIPELINE_VERSION,
    add_audit_columns,
    derive_total,
    normalize_dates,
)
from ordersift.folders import Folder
from ordersift.operators.scratch import scratch_scope, materialize
from ordersift.plans.run_log import recorded_run
from ordersift.schema import ORDER_COLUMNS
from ordersift.sources.published import read_partitioned
from ordersift.sources.rewrite import (
    DELETE_FLAG,
    PendingAppend,
    finish_interrupted_rewrite,
    replace_rows,
)

_TEXT_COLUMNS = tuple(
    name for name in ORDER_COLUMNS if name not in ("quantity", "unit_price")
)


def backfill_old_runs(
    spark: SparkSession,
    folder: str,
    quarantine_folder: str,
    run_at: datetime | None = None,
) -> dict[str, int]:
    """Reprocess rows published by any other pipeline version. Duplicates are kept, as they are indistinguishable.

    Valid rows replace their originals. Invalid rows are moved to the quarantine table, unchanged and with their
    ``failed_stage``. Both tables are updated in one staged commit, which a rerun completes if it is interrupted.
    Returns the counts of untouched, reprocessed and quarantined rows.
    """
    is_outdated = ~F.col("pipeline_version").eqNullSafe(PIPELINE_VERSION)
    with recorded_run(spark, "backfill", folder) as run_record, scratch_scope():
        finish_interrupted_rewrite(spark, folder)
        outdated_df = (
            read_partitioned(spark, folder, schema=None)
            .filter(is_outdated)
            .withColumn("_stored", F.struct("*"))
        )
        parsed_df = derive_total(
            normalize_dates(normalize_text(outdated_df, _TEXT_COLUMNS))
        )
        validated_df = materialize(
            with_verdict(parsed_df, "failed_stage", first_failed_stage())
        ).rows
        reprocessed_df = add_audit_columns(
            filter_valid_orders(validated_df).drop("_stored"), run_at
        )
        quarantine_append = PendingAppend(
            validated_df.dropna(subset="failed_stage").select(
                "_stored.*", "failed_stage"
            ),
            quarantine_folder,
        )
        partition_stats = replace_rows(
            spark,
            folder,
            lambda df: df.withColumn(DELETE_FLAG, is_outdated),
            reprocessed_df,
            quarantine_append,
        )
        run_record.counts = {
            "untouched_rows": sum(stats.kept for stats in partition_stats),
            "mended_rows": sum(stats.added for stats in partition_stats),
            "quarantined_rows": sum(
                stats.removed - stats.added for stats in partition_stats
            ),
        }
    return run_record.counts


def read_with_quarantine(
    spark: SparkSession, folder: str, quarantine_folder: str
) -> DataFrame:
    """Return the union of the published and quarantine tables. ``failed_stage`` is null for published rows."""
    published_df = read_partitioned(spark, folder).withColumn(
        "failed_stage", F.lit(None).cast("string")
    )
    if not Folder(spark, quarantine_folder).exists():
        return published_df
    return published_df.union(
        spark.read.schema(published_df.schema).parquet(quarantine_folder)
    )
