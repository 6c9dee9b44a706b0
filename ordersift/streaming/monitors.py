"""Persisted reports that are updated incrementally from the feed."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersift.cleansing.orders import validate_orders
from ordersift.functions.dates import period_start
from ordersift.functions.numbers import money_sum
from ordersift.history.versions import valid_versions
from ordersift.quality.landings import outcome_counts
from ordersift.streaming.inputs import deduplicate_stream
from ordersift.streaming.schedule import Schedule
from ordersift.streaming.tables import MergeTable, SnapshotTable


class RevenueMonitor:
    """Running order counts and revenue by status, over all distinct valid rows."""

    def __init__(self, folder: str):
        self._totals = SnapshotTable(folder)

    def start(self, raw_orders: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a query that adds each batch of raw orders to the running totals."""
        return schedule.for_each_batch(deduplicate_stream(raw_orders), self._add)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return ``orders`` and ``revenue`` for each ``status``."""
        return self._totals.read(spark).select(
            "status", "orders", F.round("amount", 2).alias("revenue")
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        amounts = (
            valid_versions(batch_df)
            .select("status", F.lit(1), "order_total")
            .toDF("status", "orders", "amount")
        )
        if batch_id > 0:
            amounts = amounts.unionByName(
                self._totals.read(batch_df.sparkSession, as_of=batch_id - 1)
            )
        aggregates = F.sum("orders").alias("orders"), money_sum(F.col("amount")).alias(
            "amount"
        )
        self._totals.replace(amounts.groupBy("status").agg(*aggregates), batch_id)


class HourlyQualityMonitor:
    """Row counts per landing hour, with failures broken down by validation stage."""

    def __init__(self, folder: str):
        self._hours = MergeTable(folder, keys=["hour_start"])

    def start(self, feed: DataFrame, schedule: Schedule) -> StreamingQuery:
        """Start a query that counts feed rows. State is only one row per hour, so late data is always accepted."""
        hourly_counts = (
            validate_orders(feed)
            .groupBy(
                period_start(F.col("landed_at"), timedelta(hours=1)).alias("hour_start")
            )
            .agg(F.count("*").alias("raw_rows"), *outcome_counts("valid_rows").values())
        )
        return schedule.for_each_batch(hourly_counts, self._hours.merge)

    def read(self, spark: SparkSession) -> DataFrame:
        """Return ``hour_start``, ``raw_rows``, the failure count for each stage, and ``valid_rows``."""
        return self._hours.read(spark)
