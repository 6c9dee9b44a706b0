"""Sessionize each uploader's files into bursts, so that a single refresh can cover many files."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersift.functions.dates import period_start, utc_timestamp_literal
from ordersift.operators.joins import lookup_join
from ordersift.operators.scratch import Stored, materialize
from ordersift.sources.notices import get_trigger_events
from ordersift.streaming.schedule import Schedule
from ordersift.streaming.tables import AppendTable, MergeTable

DEFAULT_GAP = timedelta(minutes=10)


def upload_bursts(uploads: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Group uploads (``uploader``, ``event_time``, ``object_key``) into bursts separated by more than ``gap``.

    A session window would send all uploads of the busiest uploader to one task. To avoid that skew, uploads are
    pre-aggregated into periods of length ``gap``, which cannot span two bursts, and only the periods are sorted.
    """
    first_time = F.col("first")
    last_time = F.col("last")
    # Wrap the uploader in a struct to make the join key null-safe.
    bucketed = uploads.withColumns(
        {"who": F.struct("uploader"), "period": period_start(F.col("event_time"), gap)}
    )
    uploader_window = Window.partitionBy("who").orderBy("period")
    continues_burst = first_time <= F.lag(last_time).over(uploader_window) + F.lit(gap)
    periods = (
        bucketed.groupBy("who", "period")
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("last"))
        .withColumn("opening", F.when(~continues_burst.eqNullSafe(True), first_time))
        .select(
            "who", "period", F.max("opening").over(uploader_window).alias("first_event")
        )
    )
    return (
        lookup_join(bucketed, periods, ["who", "period"], "inner")
        .groupBy(F.col("who.uploader").alias("uploader"), "first_event")
        .agg(
            F.max("event_time").alias("last_event"),
            F.count_distinct("object_key").alias("files"),
        )
    )


class UploadBursts:
    """A persisted table of upload bursts. A notification, however late, can extend a burst or merge two."""

    def __init__(self, folder: str, gap: timedelta = DEFAULT_GAP):
        self._gap = gap
        self._uploads = AppendTable(
            f"{folder}/uploads",
            "uploader string, event_time timestamp_ntz, object_key string",
        )
        self._bursts = MergeTable(f"{folder}/bursts", keys=["uploader", "first_event"])

    def start(self, notifications: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a query that updates the table from a stream of notifications."""
        uploads = (
            get_trigger_events(notifications)
            .filter(F.isnotnull("event_time"))
            .select("uploader", "event_time", "object_key")
        )
        return schedule.for_each_batch(uploads, self._update)

    def read(self, spark: SparkSession, as_of: int | None = None) -> DataFrame:
        """Return each burst's ``uploader``, ``first_event``, ``last_event`` and number of distinct ``files``."""
        return self._bursts.read(spark, as_of).filter(F.col("files") > 0)

    def _update(self, batch_df: DataFrame, batch_id: int) -> None:
        new_uploads = materialize(batch_df.distinct()).rows
        self._uploads.write(new_uploads, batch_id)
        if batch_id == 0:
            self._bursts.merge(upload_bursts(new_uploads, self._gap), batch_id)
        else:
            self._bursts.merge(
                self._changes(
                    self.read(batch_df.sparkSession, batch_id - 1), new_uploads
                ),
                batch_id,
            )

    def _changes(self, bursts: DataFrame, new_uploads: DataFrame) -> DataFrame:
        """Recompute the bursts that new uploads from the same uploader could affect.

        A burst that was merged into another is returned as a tombstone, with ``files`` set to 0.
        """

        def join_on_uploader(df: DataFrame, lookup: Stored) -> DataFrame:
            return lookup_join(
                df.withColumn("who", F.struct("uploader")), lookup, "who", "inner"
            )

        min_new_times = materialize(
            new_uploads.groupBy(F.struct("uploader").alias("who")).agg(
                F.min("event_time").alias("oldest_new")
            )
        )
        if not min_new_times.count:
            return bursts.limit(0)

        def filter_affected(df: DataFrame) -> DataFrame:
            is_affected = F.col("last_event") >= F.col("oldest_new") - F.lit(self._gap)
            return (
                join_on_uploader(df, min_new_times)
                .filter(is_affected)
                .select(bursts.columns)
            )

        affected_bursts = filter_affected(bursts)
        start_times = min_new_times.rows.union(
            affected_bursts.select(F.struct("uploader"), "first_event")
        )
        cutoffs = materialize(
            start_times.groupBy("who").agg(F.min("oldest_new").alias("since"))
        )
        min_cutoff = cutoffs.rows.agg(F.min("since")).first()[0]
        recent_uploads = self._uploads.read(new_uploads.sparkSession).filter(
            F.col("event_time") >= utc_timestamp_literal(min_cutoff)
        )
        affected_uploads = (
            join_on_uploader(recent_uploads, cutoffs)
            .filter(F.col("event_time") >= F.col("since"))
            .select(new_uploads.columns)
        )
        return (
            filter_affected(upload_bursts(affected_uploads, self._gap))
            .unionByName(affected_bursts.withColumn("files", F.lit(0)))
            .groupBy("uploader", "first_event")
            .agg(F.max("last_event").alias("last_event"), F.max("files").alias("files"))
        )
