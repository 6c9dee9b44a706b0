"""Configure and start streaming queries."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from ordersift.operators.scratch import scratch_scope
from ordersift.session import get_shuffle_partitions, using_settings

# State grows with the number of distinct rows, so keep it on disk and use changelog checkpointing.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# A task holds several copies of its partition of a batch, and a catch-up batch may contain the entire input.
ROWS_PER_STATE_PARTITION = 250_000

# Each open state store has its own buffers, which a query that stops after catching up never reuses.
_UNLOAD_STATE_STORES_CONF = {"spark.sql.streaming.stateStore.unloadOnCommit": "true"}


@dataclass(frozen=True)
class Schedule:
    """The checkpoint location and trigger interval of a streaming query.

    Without an ``interval`` such as ``"1 minute"``, the query processes all available input and stops. A checkpoint
    and its output must stay in sync: keep both or reset both.

    ``expected_rows`` estimates the total number of rows a deduplicating stream will see. It is used to create enough
    state partitions to keep per-task memory bounded, with the session's shuffle partition count as the minimum.
    The partition count is fixed on the first start. Rows beyond the estimate are still processed normally.
    """

    checkpoint: str
    interval: str | None = None
    expected_rows: int | None = None

    def append(self, stream: DataFrame, folder: str) -> StreamingQuery:
        """Append the stream's rows to a Parquet folder, exactly once."""
        return self._start(
            stream, stream.writeStream.format("parquet").option("path", folder)
        )

    def for_each_batch(
        self, stream: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call ``process_batch`` with each batch's new or updated rows. Interrupted batches are replayed."""

        def process_in_scope(batch_df: DataFrame, batch_id: int) -> None:
            with scratch_scope():
                process_batch(batch_df, batch_id)

        return self._start(
            stream,
            stream.writeStream.outputMode("update").foreachBatch(process_in_scope),
        )

    def _start(self, stream: DataFrame, writer: DataStreamWriter) -> StreamingQuery:
        spark = stream.sparkSession
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        with using_settings(spark, self._settings(spark)):
            return (
                writer.option("checkpointLocation", self.checkpoint)
                .trigger(**trigger)
                .start()
            )

    def _settings(self, spark: SparkSession) -> dict[str, str]:
        defaults, shuffle_conf = dict(_STATE_STORE_DEFAULTS), {}
        if self.expected_rows:
            if not self.interval:
                defaults |= _UNLOAD_STATE_STORES_CONF
            min_partitions = math.ceil(self.expected_rows / ROWS_PER_STATE_PARTITION)
            shuffle_conf = {
                "spark.sql.shuffle.partitions": str(
                    max(min_partitions, get_shuffle_partitions(spark))
                )
            }
        return {
            key: value
            for key, value in defaults.items()
            if spark.conf.get(key, None) is None
        } | shuffle_conf
