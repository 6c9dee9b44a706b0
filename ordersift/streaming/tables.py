"""Idempotent Parquet sinks for ``foreachBatch``.

Each batch overwrites a folder that is determined by its id and that no earlier batch still depends on.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersift.folders import Folder
from ordersift.operators.scratch import materialize
from ordersift.session import create_local_df
from ordersift.sources.published import prepare_partitioned_write
from ordersift.sources.rewrite import finish_interrupted_rewrite


@dataclass(frozen=True)
class _FolderRingBuffer:
    """A fixed number of folders that batches overwrite in round-robin order.

    Each fully written folder gets a commit marker, which is named after the batch and contains the query id.
    """

    folder: str
    size: int

    def write(
        self, rows: DataFrame, batch_id: int, partition_by: str | None = None
    ) -> None:
        spark = rows.sparkSession
        self.check_turn(spark, batch_id)
        slot = self.slot(spark, batch_id)
        rows.write.option("partitionOverwriteMode", "static").parquet(
            slot.path, "overwrite", partition_by, "snappy"
        )
        slot.write_text(f"_batch-{batch_id}", _get_query_id(spark))

    def check_turn(self, spark: SparkSession, batch_id: int) -> None:
        """Raise unless the batch directly follows or replays the last committed batch of the same query."""
        last_batch_id = self.last_batch(spark)
        is_same_query = last_batch_id < 0 or self.slot(spark, last_batch_id).read_text(
            f"_batch-{last_batch_id}"
        ) in ("", _get_query_id(spark))
        if not is_same_query or batch_id - last_batch_id not in (0, 1):
            raise RuntimeError(
                f"{self.folder} was not written under this checkpoint, which is at batch {batch_id}"
            )

    def read(self, spark: SparkSession, batch_id: int) -> DataFrame:
        if batch_id < 0:
            raise FileNotFoundError(f"No batch has been written to {self.folder} yet")
        return spark.read.parquet(self.slot(spark, batch_id).path)

    def last_batch(self, spark: SparkSession) -> int:
        markers = Folder(spark, self.folder).names("slot-*/_batch-*")
        return max((int(name.removeprefix("_batch-")) for name in markers), default=-1)

    def slot(self, spark: SparkSession, batch_id: int) -> Folder:
        return Folder(spark, self.folder) / f"slot-{batch_id % self.size}"


@dataclass(frozen=True)
class _TieredSegments(_FolderRingBuffer):
    """Tiered ring buffers for segments of 1, ``size``, ``size ** 2``, ... batches.

    Each tier corresponds to one digit of the batch count in base ``size``. It has twice as many folders as are in
    use, so a batch never overwrites data needed for its own replay.
    """

    def span(self, batch_id: int) -> int:
        """Return the number of batches in the segment that ends at ``batch_id``."""
        span = 1
        while (batch_id + 1) % (span * self.size) == 0:
            span *= self.size
        return span

    def segments(self, batch_id: int, after: int = -1) -> Iterator[int]:
        """Yield the last batch id of each segment needed to cover the range ``(after, batch_id]``."""
        while batch_id > after:
            yield batch_id
            batch_id -= self.span(batch_id)

    def slot(self, spark: SparkSession, batch_id: int) -> Folder:
        span = self.span(batch_id)
        return (
            Folder(spark, self.folder)
            / f"slot-{span}x{(batch_id + 1) // span % (2 * self.size)}"
        )


def _get_query_id(spark: SparkSession) -> str:
    """Return the id of the query running the current batch, which is stable for the lifetime of its checkpoint."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def append_published(rows: DataFrame, folder: str, batch_id: int) -> None:
    """Append a batch to the status partitions of a published folder, exactly once.

    Files are staged under ``<folder>.appending``, rebalanced by status to avoid small files, and then moved into
    place. Replaying a fully staged batch skips the write and only moves the remaining files.
    """
    spark = rows.sparkSession
    target = Folder(spark, folder)
    staging = _FolderRingBuffer(target.sidecar("appending").path, size=2)
    if staging.last_batch(spark) == batch_id:
        staging.check_turn(spark, batch_id)
        # The rows are not needed, but the stream's state advances only if they are computed.
        rows.write.format("noop").mode("overwrite").save()
    else:
        staging.write(
            prepare_partitioned_write(rows).hint("rebalance", "status"),
            batch_id,
            partition_by="status",
        )
    finish_interrupted_rewrite(spark, folder)
    staged_folder = staging.slot(spark, batch_id)
    for partition in staged_folder.subfolders():
        (staged_folder / partition).move_files_to(target / partition)
    target.write_text("_SUCCESS")


class AppendTable:
    """An append-only table. ``columns`` is its schema as a DDL string.

    Every ``MERGE_EVERY``-th batch compacts the preceding segments of equal size, so both the folder count and write
    amplification grow logarithmically with the number of batches.
    """

    MERGE_EVERY = 8

    def __init__(self, folder: str, columns: str):
        self.folder, self._columns = folder, columns
        self._tiers = _TieredSegments(folder, self.MERGE_EVERY)

    def write(self, rows: DataFrame, batch_id: int) -> None:
        """Append a batch's rows, matching columns to the schema by position."""
        schema = StructType.fromDDL(self._columns)
        rows = rows.toDF(*schema.names).to(schema)
        if segments_to_compact := list(
            self._tiers.segments(
                batch_id - 1, after=batch_id - self._tiers.span(batch_id)
            )
        ):
            rows = rows.union(
                self._read_segments(rows.sparkSession, segments_to_compact)
            )
        self._tiers.write(rows, batch_id)

    def read(self, spark: SparkSession, as_of: int | None = None) -> DataFrame:
        """Return the rows up to and including batch ``as_of``, which must be the latest or the previous batch."""
        return self._read_segments(
            spark,
            self._tiers.segments(self.last_batch(spark) if as_of is None else as_of),
        )

    def last_batch(self, spark: SparkSession) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        return self._tiers.last_batch(spark)

    def _read_segments(self, spark: SparkSession, segments: Iterable[int]) -> DataFrame:
        paths = [self._tiers.slot(spark, segment).path for segment in segments]
        return (
            spark.read.schema(self._columns).parquet(*paths)
            if paths
            else create_local_df(spark, self._columns, [])
        )


class SnapshotTable:
    """A table that each batch fully replaces, while the previous snapshot stays readable."""

    def __init__(self, folder: str):
        self._ring = _FolderRingBuffer(folder, size=2)

    def replace(self, rows: DataFrame, batch_id: int) -> None:
        """Replace the table's contents with ``rows``."""
        self._ring.write(rows, batch_id)

    def read(self, spark: SparkSession, as_of: int | None = None) -> DataFrame:
        """Return the snapshot written by batch ``as_of``, which must be the latest or the previous batch."""
        return self._ring.read(
            spark, self.last_batch(spark) if as_of is None else as_of
        )

    def last_batch(self, spark: SparkSession) -> int:
        """Return the id of the last committed batch, or -1 if there is none."""
        return self._ring.last_batch(spark)


class MergeTable:
    """A merge-on-read table with one row per key, into which each batch upserts its rows.

    Most batches write only a delta, which readers apply to the last full snapshot. Every
    ``FULL_COPY_EVERY``-th batch writes a new snapshot, which bounds both read cost and storage.
    """

    FULL_COPY_EVERY = 16

    def __init__(self, folder: str, keys: Sequence[str]):
        self._ring = _FolderRingBuffer(folder, size=2 * self.FULL_COPY_EVERY)
        self._keys = list(keys)

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Upsert ``rows``, fully replacing existing rows with the same key. Keys must be unique within the batch."""
        if batch_id > 0 and batch_id % self.FULL_COPY_EVERY == 0:
            rows = self._overlay(
                self.read(rows.sparkSession, batch_id - 1), materialize(rows).rows
            )
        self._ring.write(rows, batch_id)

    def read(self, spark: SparkSession, as_of: int | None = None) -> DataFrame:
        """Return the table's contents after batch ``as_of``, which must be the latest or a recent batch."""
        last_batch_id = self._ring.last_batch(spark) if as_of is None else as_of
        snapshot_id = last_batch_id - last_batch_id % self.FULL_COPY_EVERY
        snapshot = self._ring.read(spark, snapshot_id)
        if snapshot_id == last_batch_id:
            return snapshot
        delta_ids = range(snapshot_id + 1, last_batch_id + 1)
        deltas = (
            self._ring.read(spark, batch_id).withColumn("_batch", F.lit(batch_id))
            for batch_id in delta_ids
        )
        latest_row = F.max_by(F.struct(*snapshot.columns), "_batch").alias("row")
        changes = (
            reduce(DataFrame.unionByName, deltas).groupBy(*self._keys).agg(latest_row)
        )
        return self._overlay(snapshot, changes.select("row.*"))

    def _overlay(self, snapshot: DataFrame, changes: DataFrame) -> DataFrame:
        join_condition = [snapshot[key].eqNullSafe(changes[key]) for key in self._keys]
        return changes.unionByName(snapshot.join(changes, join_condition, "anti"))
