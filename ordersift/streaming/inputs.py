"""Streaming sources for landing files, feed rows and notifications, plus cross-batch deduplication."""

from contextlib import suppress
from uuid import uuid4

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from ordersift.functions.csv_fields import split_fields
from ordersift.functions.paths import decode_path
from ordersift.schema import FEED_SCHEMA, NOTICE_SCHEMA, ORDER_COLUMNS, RAW_SCHEMA
from ordersift.sources.csv_files import fields_by_position, reader_options
from ordersift.sources.notices import ORDERS_SUFFIX

# By default, Spark ignores files over a week older than the newest it has seen, such as old files that are moved in.
_NO_AGE_LIMIT_OPTIONS = {"maxFileAge": "36500d"}

# Lines never contain a carriage return, so with these options the CSV source skips the header without splitting lines.
_WHOLE_LINE_OPTIONS = {"sep": "\r", "quote": ""}

# Partial aggregation before the shuffle expands rows to about ten times their size in Parquet.
_SMALL_SPLIT_CONF = {"spark.sql.files.maxPartitionBytes": "32m"}


def _small_split_reader(spark: SparkSession) -> DataStreamReader:
    """Return a reader with the session's configuration, using small splits unless a split size is configured.

    On every batch, a file source reads the split size from the session that created it, not from the configuration
    the query was started with. The reader therefore gets a dedicated session in which the setting can persist.
    """
    reader_session = spark.newSession()
    for key, value in (
        _SMALL_SPLIT_CONF | spark.conf.getAll
    ).items() - reader_session.conf.getAll.items():
        # Application-wide configs cannot be set at runtime, and both sessions share them anyway.
        with suppress(AnalysisException):
            reader_session.conf.set(key, value)
    return reader_session.readStream


def _bind_to_session(spark: SparkSession, stream: DataFrame) -> DataFrame:
    """Rebind the stream to ``spark``, so that this session runs the query and notifies its own listeners."""
    view_name = f"ordersift_{uuid4().hex}"
    stream.createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def stream_arrivals(
    spark: SparkSession,
    folder: str,
    schema: StructType = RAW_SCHEMA,
    suffix: str = ORDERS_SUFFIX,
    multi_line: bool = False,
) -> DataFrame:
    """Stream rows from new files ending in ``suffix``, mapping columns by position and prepending ``file_name``.

    This uses Spark's CSV source and is meant for machine-written folders. It skips hidden files and tab-only lines,
    and with ``multi_line`` it fails on rows with over 20,480 fields. For manual uploads, populate a feed with
    ``stream_ingest_files`` and read it with ``stream_feed``. Files must land atomically, and overwritten files are
    not reprocessed.
    """
    reader = _small_split_reader(spark).options(
        **reader_options(multi_line),
        **_NO_AGE_LIMIT_OPTIONS,
        pathGlobFilter=f"*{suffix}",
    )
    file_name = decode_path(F.col("_metadata.file_name")).alias("file_name")
    if multi_line:
        return _bind_to_session(
            spark, reader.csv(folder, schema).select(file_name, "*")
        )
    lines = reader.options(**_WHOLE_LINE_OPTIONS).csv(folder, "line_text string")
    parsed = lines.select(file_name, split_fields(F.col("line_text")).alias("fields"))
    return _bind_to_session(
        spark, parsed.select("file_name", *fields_by_position(schema.names))
    )


def stream_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Stream feed rows, with their origin and landing time, from Parquet files arriving in a folder."""
    return _bind_to_session(
        spark,
        _small_split_reader(spark)
        .schema(FEED_SCHEMA)
        .options(**_NO_AGE_LIMIT_OPTIONS)
        .parquet(folder),
    )


def read_notification_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream object store notifications from Parquet files arriving in a folder."""
    return (
        spark.readStream.schema(NOTICE_SCHEMA)
        .options(**_NO_AGE_LIMIT_OPTIONS)
        .parquet(folder)
    )


def deduplicate_stream(stream: DataFrame, *aggregates: Column) -> DataFrame:
    """Emit each distinct raw order once, in its first batch, with ``aggregates`` over its duplicates in that batch.

    ``dropDuplicates`` would send all duplicates of a row to one task. An aggregation in update mode combines them
    before the shuffle, and a row is new if it was first and last seen in the same batch. State never expires,
    because a duplicate can arrive at any time.
    """
    batch_time = F.col("_batch_time")
    return (
        stream.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*ORDER_COLUMNS)
        .agg((F.min(batch_time) == F.max(batch_time)).alias("_is_new"), *aggregates)
        .filter("_is_new")
        .drop("_is_new")
    )
