"""Convert object store notifications into run requests, and detect files with missing notifications."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersift.folders import Folder
from ordersift.functions.dates import period_start, utc_timestamp_literal
from ordersift.operators.joins import lookup_join
from ordersift.operators.scratch import materialize
from ordersift.sources.notices import is_watched, get_trigger_events
from ordersift.streaming.schedule import Schedule
from ordersift.streaming.tables import AppendTable, SnapshotTable

_ARRIVAL_COLUMNS = ["object_key", "landed_at"]
_ARRIVAL_SCHEMA = "object_key string, landed_at timestamp_ntz"


def dispatch_arrival_runs(
    notifications: DataFrame, log_folder: str, schedule: Schedule
) -> StreamingQuery:
    """Append one run request to a Parquet log for each notification record that reports a new order file."""
    requests = get_trigger_events(notifications).select(
        "notice_id", "record_no", F.col("object_key").alias("triggered_by")
    )
    return schedule.append(requests, log_folder)


class MissedTriggerMonitor:
    """Alerts for watched files with no notification within ``deadline`` of their arrival.

    Alerts cannot be retracted, so one is raised only when no late notification could invalidate it. ``notice_delay``
    is how far the notification stream may lag behind the latest timestamp seen on either stream. With None, no
    ordering is assumed, and all alerts are deferred until ``close``. In both cases, arrivals may be arbitrarily late.
    """

    def __init__(
        self,
        folder: str,
        notice_delay: timedelta | None,
        deadline: timedelta = timedelta(hours=1),
    ):
        self._notice_delay = notice_delay
        self._deadline = deadline
        self._events = AppendTable(
            f"{folder}/events", f"{_ARRIVAL_SCHEMA}, sent_at timestamp_ntz"
        )
        self._alerts = AppendTable(f"{folder}/alerts", _ARRIVAL_SCHEMA)
        self._waiting = SnapshotTable(f"{folder}/waiting")
        self._closings = f"{folder}/closings"

    def start(
        self, feed: DataFrame, notifications: DataFrame, schedule: Schedule
    ) -> StreamingQuery:
        """Start a query that reconciles a stream of feed rows with a stream of notifications."""
        arrivals = feed.filter(is_watched(F.col("object_key"))).select(
            *_ARRIVAL_COLUMNS
        )
        events = arrivals.unionByName(
            get_trigger_events(notifications).select("object_key", "sent_at"),
            allowMissingColumns=True,
        )
        return schedule.for_each_batch(events, self._check)

    def close(self, spark: SparkSession) -> None:
        """Mark all notifications as received and alert on every pending file. Call only while the query is stopped."""
        Folder(spark, self._closings).write_text(
            f"after-{self._waiting.last_batch(spark)}"
        )

    def read(self, spark: SparkSession, as_of: int | None = None) -> DataFrame:
        """Return ``object_key`` and ``landed_at`` for all alerts so far, or up to the recent batch ``as_of``."""
        batch_id = self._waiting.last_batch(spark) if as_of is None else as_of
        return self._with_closed(self._alerts.read(spark, batch_id), batch_id)

    def _with_closed(self, alerts: DataFrame, batch_id: int) -> DataFrame:
        """Add any alerts that ``close`` raised right after ``batch_id``. The next batch persists them to the table."""
        spark = alerts.sparkSession
        if batch_id >= 0 and Folder(spark, self._closings).has(f"after-{batch_id}"):
            return alerts.unionByName(self._waiting.read(spark, batch_id))
        return alerts

    def _check(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = batch_df.sparkSession
        events = materialize(batch_df.distinct()).rows
        self._events.write(events, batch_id)
        if batch_id > 0:
            events = events.unionByName(
                self._waiting.read(spark, as_of=batch_id - 1), allowMissingColumns=True
            )
        min_landed_at, max_event_time = events.agg(
            F.min("landed_at"), F.max(F.greatest("landed_at", "sent_at"))
        ).first()

        unmatched = events.select(*_ARRIVAL_COLUMNS).dropna().distinct()
        if min_landed_at is not None:
            # Predicate pushdown on the time bounds lets Parquet skip older data in both logs.
            notifications = self._events.read(spark).filter(
                F.col("sent_at") >= utc_timestamp_literal(min_landed_at)
            )
            existing_alerts = self.read(spark, batch_id - 1).filter(
                F.col("landed_at") >= utc_timestamp_literal(min_landed_at)
            )
            unmatched = materialize(
                self._unannounced(unmatched, notifications).join(
                    existing_alerts, _ARRIVAL_COLUMNS, "anti"
                )
            ).rows

        is_overdue = F.lit(False)
        if max_event_time is not None and self._notice_delay is not None:
            is_overdue = F.col("landed_at") < utc_timestamp_literal(
                max_event_time
            ) - F.lit(self._notice_delay + self._deadline)
        self._alerts.write(
            self._with_closed(unmatched.filter(is_overdue), batch_id - 1), batch_id
        )
        self._waiting.replace(unmatched.filter(~is_overdue), batch_id)

    def _unannounced(self, arrivals: DataFrame, notifications: DataFrame) -> DataFrame:
        """Return arrivals with no on-time notification, using an equi-join against one row per file and period.

        Time is bucketed into periods as long as the deadline. An on-time notification exists if and only if the last
        one in the arrival's period is at or after the arrival, or the first one in the next period meets the deadline.
        """
        sent_at = F.col("sent_at")
        landed_at = F.col("landed_at")
        deadline = F.lit(self._deadline)
        sent_period = F.col("own")
        period = F.col("period")
        notification_bounds = (
            notifications.select(
                "object_key",
                "sent_at",
                period_start(sent_at, self._deadline).alias("own"),
            )
            .withColumn(
                "period", F.explode(F.array(sent_period, sent_period - deadline))
            )
            .groupBy("object_key", "period")
            .agg(
                F.max(F.when(sent_period == period, sent_at)).alias("last_sent"),
                F.min(F.when(sent_period > period, sent_at)).alias("next_sent"),
            )
        )
        bucketed = arrivals.withColumn(
            "period", period_start(landed_at, self._deadline)
        )
        joined = lookup_join(bucketed, notification_bounds, ["object_key", "period"])
        is_on_time = (F.col("last_sent") >= landed_at) | (
            F.col("next_sent") <= landed_at + deadline
        )
        return joined.filter(~is_on_time.eqNullSafe(True)).select(*_ARRIVAL_COLUMNS)
