"""Poll a landing area for new or re-uploaded files.

Spark's file source tracks only paths, so it misses a correction uploaded under the same name, and it ignores hidden
files. Here the stream serves only as a timer. On each trigger, the folder listing is compared with a stored snapshot,
and the changed files are processed as one file batch, whose id is stored in the ``wave`` column.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ordersift.folders import Folder
from ordersift.operators.scratch import materialize
from ordersift.sources.landed import list_landed_files
from ordersift.sources.notices import ORDERS_SUFFIX
from ordersift.streaming.schedule import Schedule
from ordersift.streaming.tables import SnapshotTable

_FILE_VERSION_COLUMNS = ["object_key", "modified_millis", "size_bytes"]
_LAST_COMPLETED_MARKER = "last-wave-done"


@dataclass(frozen=True)
class FolderWatcher:
    """A watcher for files under ``<root>/<prefix>`` whose names end in ``suffix``. Files must land atomically.

    With ``replacements``, a file is reprocessed whenever its modification time or size changes; otherwise each path
    is processed only once.
    """

    root: str
    prefix: str = ""
    suffix: str = ORDERS_SUFFIX
    replacements: bool = False

    def start(
        self,
        spark: SparkSession,
        schedule: Schedule,
        process_batch: Callable[[DataFrame, int], None],
    ) -> StreamingQuery:
        """Call ``process_batch`` with each file batch's ``object_key`` column and its zero-based id.

        A file batch is persisted before it is dispatched, and is replayed if ``process_batch`` is interrupted.
        """
        state_folder = Folder(spark, schedule.checkpoint) / "watch"
        seen_files = SnapshotTable((state_folder / "seen").path)

        def dispatch_batch(file_batch_id: int) -> None:
            process_batch(
                seen_files.read(spark, file_batch_id)
                .filter(F.col("wave") == file_batch_id)
                .select("object_key"),
                file_batch_id,
            )
            state_folder.write_text(_LAST_COMPLETED_MARKER, str(file_batch_id))

        def poll_folder(_batch_df: DataFrame, _batch_id: int) -> None:
            last_batch_id = seen_files.last_batch(spark)
            if last_batch_id >= 0 and not (
                state_folder.has(_LAST_COMPLETED_MARKER)
                and state_folder.read_text(_LAST_COMPLETED_MARKER) == str(last_batch_id)
            ):
                dispatch_batch(last_batch_id)
            listing = list_landed_files(spark, self.root, self.prefix).filter(
                F.col("object_key").endswith(self.suffix)
            )
            listing = listing.withColumn("wave", F.lit(last_batch_id + 1))
            snapshot = (
                seen_files.read(spark, last_batch_id)
                if last_batch_id >= 0
                else listing.limit(0)
            )
            new_files = materialize(
                listing.join(
                    snapshot.hint("merge"),
                    _FILE_VERSION_COLUMNS if self.replacements else "object_key",
                    "anti",
                )
            )
            if new_files.count:
                seen_files.replace(
                    snapshot.join(
                        new_files.rows.hint("merge"), "object_key", "anti"
                    ).unionByName(new_files.rows),
                    last_batch_id + 1,
                )
                dispatch_batch(last_batch_id + 1)

        timer_stream = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return schedule.for_each_batch(timer_stream, poll_folder)
