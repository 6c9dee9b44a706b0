"""Materialize intermediate tables in the cluster's shared checkpoint folder.

A materialized table survives executor loss, truncates the lineage of iterative jobs and gives the planner its true size.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from ordersift.folders import Folder, OwnFolder
from ordersift.functions.text import quote_name
from ordersift.session import using_settings

CHECKPOINT_SETTING = "spark.checkpoint.dir"

# Shuffle files are not needed once the table is written. By default they remain until garbage collection.
SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

_scoped_folders: ContextVar[list[OwnFolder] | None] = ContextVar(
    "made_in_scope", default=None
)


@dataclass(frozen=True)
class Stored:
    """A DataFrame backed by scratch files, with its row count and its uncompressed size."""

    rows: DataFrame
    count: int
    size_bytes: int
    _folder: OwnFolder

    def renamed(self, *columns: str) -> "Stored":
        """Return the same table with its columns renamed by position."""
        return replace(self, rows=self.rows.toDF(*columns))

    def select(self, *columns: Column | str) -> "Stored":
        """Select columns, or expressions no larger than their inputs. ``size_bytes`` is kept as an upper bound."""
        return replace(self, rows=self.rows.select(*columns))

    def discard(self) -> None:
        """Delete the scratch files early. Call this only when no pending computation reads them."""
        self._folder.remove()


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(CHECKPOINT_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="ordersift-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> OwnFolder:
    """Allocate an empty subfolder of the checkpoint folder. The enclosing ``scratch_scope``, if any, deletes it."""
    folder = Folder(spark, _shared_folder(spark)).new_subfolder("ordersift-")
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    return folder


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the scratch folders created inside the block on exit. Write or collect results before then."""
    created_folders: list[OwnFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


def _value_bytes(value: Column, data_type: DataType) -> Column:
    word_size = F.lit(8).cast("bigint")
    if isinstance(data_type, StructType):
        return sum(
            (_value_bytes(value[field.name], field.dataType) for field in data_type),
            word_size,
        )
    if isinstance(data_type, ArrayType | MapType):
        return _value_bytes(F.to_json(value), StringType())
    if isinstance(data_type, StringType | BinaryType):
        return word_size + F.coalesce(F.octet_length(value), F.lit(0))
    return word_size


def materialize(df: DataFrame) -> Stored:
    """Compute the DataFrame once into a scratch table, collecting its row count and size during the write."""
    spark = df.sparkSession
    folder = create_scratch_folder(spark)
    row_bytes = sum(
        _value_bytes(F.col(quote_name(field.name)), field.dataType)
        for field in df.schema
    )
    observation = Observation()
    with using_settings(spark, SHUFFLE_CLEANUP_CONF):
        df.observe(
            observation, F.count("*").alias("count"), F.sum(row_bytes).alias("bytes")
        ).write.parquet(folder.path)
    metrics = observation.get
    return Stored(
        spark.read.schema(df.schema).parquet(folder.path),
        metrics["count"],
        metrics["bytes"] or 0,
        folder,
    )
