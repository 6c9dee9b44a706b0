"""Remove published rows when the object store reports that their source file was deleted."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersift.cleansing.orders import clean_orders
from ordersift.folders import Folder
from ordersift.operators.joins import lookup_join
from ordersift.operators.scratch import materialize
from ordersift.plans.compaction import compact_small_statuses
from ordersift.plans.ingest import read_feed
from ordersift.plans.run_log import recorded_run
from ordersift.schema import ORDER_COLUMNS
from ordersift.sources.notices import (
    CREATED_EVENT_PREFIX,
    REMOVED_EVENT_PREFIX,
    explode_records,
)
from ordersift.sources.published import write_partitioned
from ordersift.sources.rewrite import abandon_interrupted_rewrite
from ordersift.streaming.schedule import Schedule
from ordersift.streaming.tables import SnapshotTable


def propagate_file_deletions(
    notifications: DataFrame,
    feed_folder: str,
    output_folder: str,
    schedule: Schedule,
    run_at: datetime | None = None,
) -> StreamingQuery:
    """Keep the cleansed feed in ``output_folder`` in sync with a stream of notifications.

    A file counts as deleted if its latest event is a removal. A creation takes precedence on a tie, and a later
    creation restores the file. A row is retained as long as any remaining file contains it, so all remaining files are
    reprocessed together. This happens only in batches that delete or restore a file with rows in the feed.
    """
    deleted_files = SnapshotTable(
        Folder(notifications.sparkSession, output_folder).sidecar("deleted-files").path
    )

    def apply_file_changes(batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        file_states = materialize(batch_df)
        feed = read_feed(spark, feed_folder)
        previously_deleted = (
            deleted_files.read(spark, batch_id - 1)
            if batch_id
            else file_states.rows.select("object_key").limit(0)
        )
        still_deleted = lookup_join(
            previously_deleted, file_states, "object_key", "anti"
        )
        deleted_keys = materialize(
            still_deleted.union(
                file_states.rows.filter(~F.col("exists")).select("object_key")
            )
        )
        changed_keys = (
            previously_deleted.union(deleted_keys.rows)
            .groupBy("object_key")
            .count()
            .filter(F.col("count") == 1)
        )
        if not lookup_join(
            feed.select("object_key").distinct(), changed_keys, "object_key", "semi"
        ).isEmpty():
            remaining_orders = lookup_join(
                feed, deleted_keys, "object_key", "anti"
            ).select(*ORDER_COLUMNS)
            with recorded_run(spark, "withdraw-deleted-files", output_folder):
                write_partitioned(clean_orders(remaining_orders, run_at), output_folder)
                abandon_interrupted_rewrite(spark, output_folder)
                compact_small_statuses(spark, output_folder)
        deleted_files.replace(deleted_keys.rows, batch_id)

    return schedule.for_each_batch(
        _get_latest_file_states(notifications), apply_file_changes
    )


def _get_latest_file_states(notifications: DataFrame) -> DataFrame:
    """Return each ``object_key`` and whether the file ``exists`` after its latest event."""
    is_creation = F.col("event_name").startswith(CREATED_EVENT_PREFIX)
    latest_event = F.max(F.struct("event_time", is_creation.alias("exists")))
    return (
        explode_records(notifications)
        .filter(is_creation | F.col("event_name").startswith(REMOVED_EVENT_PREFIX))
        .dropna(subset=["object_key", "event_time"])
        .groupBy("object_key")
        .agg(latest_event["exists"].alias("exists"))
    )
