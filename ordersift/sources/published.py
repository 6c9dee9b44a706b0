"""Read and write published tables: Snappy Parquet partitioned by status. Null and empty share the null partition.

Status is an unvalidated string, so values that are unsafe in a folder name are replaced by a SHA-256 digest. Those rows
store the original in ``_full_value``, which is null for all other rows, and the original is restored on read.
"""

import logging
from collections.abc import Collection
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ordersift.folders import Folder, new_run_id
from ordersift.functions.paths import relative_path
from ordersift.functions.text import empty_to_null, quote_name
from ordersift.schema import FILE_LISTING_COLUMNS, PUBLISHED_SCHEMA

log = logging.getLogger(__name__)

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Folder names are limited to 255 bytes, and escaping can triple the length of a value.
_MAX_VALUE_BYTES = 80
_DIGEST_PREFIX = "sha256-"
_FULL_VALUE = "_full_value"

_SUPERSEDED = "_SUPERSEDED"


def _is_unsafe_partition_value(value: Column) -> Column:
    return (
        (F.octet_length(value) > _MAX_VALUE_BYTES)
        | value.contains("\0")
        | (value == _NULL_PARTITION)
    )


def encode_partition_value(value: Column) -> Column:
    """Encode a value for its partition folder name: a digest if unsafe, null if empty, otherwise unchanged."""
    return F.when(
        _is_unsafe_partition_value(value),
        F.concat(F.lit(_DIGEST_PREFIX), F.sha2(value, 256)),
    ).otherwise(empty_to_null(value))


def prepare_partitioned_write(df: DataFrame, by: str = "status") -> DataFrame:
    """Encode the string partition column ``by``, keeping the originals of hashed values in ``_full_value``."""
    value = F.col(by)
    return df.withColumns(
        {
            _FULL_VALUE: F.when(_is_unsafe_partition_value(value), value),
            by: encode_partition_value(value),
        }
    )


def write_partitioned(df: DataFrame, folder: str, by: str = "status") -> None:
    """Overwrite the table in ``folder`` without a shuffle: each task writes its own files.

    Existing data stays readable until all new files are written, so it survives a failed write. Partitions with no
    rows in the new data are then moved to ``<folder>.retired`` and retained there.
    """
    target = Folder(df.sparkSession, folder)
    existing_partitions = _list_partitions(target, by)
    for partition in existing_partitions:
        (target / partition).write_text(_SUPERSEDED)
    overwrite_partitions(df, folder, by, keep_others=bool(existing_partitions))
    retired_folder = target.sidecar("retired") / new_run_id()
    for partition in existing_partitions:
        if (target / partition).has(_SUPERSEDED):
            (target / partition).move_to(retired_folder / partition)
            log.info(
                "%s has no rows for %s any more; its old files are in %s",
                folder,
                partition,
                retired_folder.path,
            )
    _write_schema_file_if_empty(df, target, by)


def overwrite_partitions(
    df: DataFrame, folder: str, by: str, keep_others: bool
) -> None:
    """Overwrite only the partitions in ``df`` if ``keep_others`` is set (dynamic mode), else all of them (static mode).

    Dynamic mode replaces partitions after the write succeeds. Static mode clears the folder before writing.
    """
    target = Folder(df.sparkSession, folder)
    _list_partitions(target, by)
    writer = prepare_partitioned_write(df, by).write.option(
        "partitionOverwriteMode", "dynamic" if keep_others else "static"
    )
    writer.parquet(folder, "overwrite", by, "snappy")
    _write_schema_file_if_empty(df, target, by)


def _list_partitions(target: Folder, by: str) -> list[str]:
    """List the partition folders. Raise on any other entry, so that a mistyped path cannot destroy unrelated data."""
    names = target.names()
    if unexpected := [name for name in names if not name.startswith(f"{by}=")]:
        raise ValueError(
            f"{target.path} is not a table partitioned by {by} and is left alone: it holds {unexpected[0]}"
        )
    return names


def _write_schema_file_if_empty(df: DataFrame, target: Folder, by: str) -> None:
    """Write a schema-only file to keep an empty table readable, since Spark writes no files when there are no rows."""
    if not target.subfolders():
        df.drop(by).limit(0).write.parquet(
            (target / f"{by}={_NULL_PARTITION}").path, compression="snappy"
        )


def partition_columns(spark: SparkSession, folder: str) -> list[str]:
    """Return a folder's partition column names, outermost first."""
    columns, current_folder = [], Folder(spark, folder)
    while partitions := [name for name in current_folder.subfolders() if "=" in name]:
        columns.append(partitions[0].partition("=")[0])
        current_folder /= partitions[0]
    return columns


def discover_schema(spark: SparkSession, folder: str) -> tuple[StructType, list[str]]:
    """Return the merged schema of all Parquet files in a folder, and its partition column names.

    Partition columns are always strings. Spark's partition type inference would read ``01`` as 1.
    """
    data_schema = (
        spark.read.parquet(folder, mergeSchema=True, recursiveFileLookup=True)
        .drop(_FULL_VALUE)
        .schema
    )
    partition_cols = partition_columns(spark, folder)
    return (
        StructType(
            [
                *data_schema,
                *(StructField(name, StringType()) for name in partition_cols),
            ]
        ),
        partition_cols,
    )


def read_partitioned(
    spark: SparkSession,
    folder: str,
    schema: StructType | None = PUBLISHED_SCHEMA,
    subfolders: Column | None = None,
) -> DataFrame:
    """Read a published table, restoring the original partition values. ``schema=None`` discovers the schema.

    ``subfolders`` is a partition pruning predicate on the encoded values (see ``encode_partition_value``).
    """
    schema = schema or discover_schema(spark, folder)[0]
    df = spark.read.schema(
        StructType([*schema, StructField(_FULL_VALUE, StringType())])
    ).parquet(folder)
    if subfolders is not None:
        df = df.filter(subfolders)
    # Leave the column untouched when no values are hashed, so that downstream filters can still prune partitions.
    if partition_col := _column_with_digests(spark, folder):
        df = df.withColumn(partition_col, F.coalesce(_FULL_VALUE, partition_col))
    return df.select(*map(quote_name, schema.names))


def read_digest_mapping(spark: SparkSession, folder: str) -> dict[str, str]:
    """Return a mapping from each hashed partition's digest to its original value."""
    if not (partition_col := _column_with_digests(spark, folder)):
        return {}
    df = spark.read.schema(f"{_FULL_VALUE} string, {partition_col} string").parquet(
        folder
    )
    return dict(
        df.filter(F.col(partition_col).startswith(_DIGEST_PREFIX))
        .select(partition_col, _FULL_VALUE)
        .dropna()
        .distinct()
        .collect()
    )


def _column_with_digests(spark: SparkSession, folder: str) -> str | None:
    hashed_partitions = Folder(spark, folder).names(f"*={_DIGEST_PREFIX}*")
    return hashed_partitions[0].partition("=")[0] if hashed_partitions else None


def has_status(statuses: Collection[str | None]) -> Column:
    """Return a predicate matching any of the statuses. ``None`` and the empty string both match a null status."""
    status = F.col("status")
    matches_status = status.isin([value for value in statuses if value])
    return matches_status if all(statuses) else matches_status | status.isNull()


def read_statuses(
    spark: SparkSession, folder: str, statuses: Collection[str | None]
) -> DataFrame:
    """Read the published orders with the given statuses, pruning all other partitions."""
    digests = [
        _DIGEST_PREFIX + sha256(value.encode()).hexdigest()
        for value in statuses
        if value
    ]
    return read_partitioned(
        spark, folder, subfolders=has_status([*statuses, *digests])
    ).filter(has_status(statuses))


def output_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``file_path``, ``status``, ``size_bytes`` and ``row_count`` for each file that contains rows.

    No data columns are selected, so little more than the Parquet footers is read.
    """
    file_counts_df = (
        read_partitioned(spark, folder)
        .groupBy("_metadata.file_path", "status", "_metadata.file_size")
        .count()
    )
    return file_counts_df.select(
        relative_path(F.col("file_path"), Folder(spark, folder).uri).alias("file_path"),
        "status",
        F.col("file_size").alias("size_bytes"),
        F.col("count").alias("row_count"),
    )


def files_by_status(spark: SparkSession, folder: str) -> DataFrame:
    """Return the encoded ``status``, ``files`` and ``size_bytes`` of each partition, using only the file listing."""
    files_df = (
        spark.read.format("binaryFile")
        .schema(f"{FILE_LISTING_COLUMNS}, status string")
        .load(folder)
    )
    return files_df.groupBy("status").agg(
        F.count("*").alias("files"), F.sum("length").alias("size_bytes")
    )
