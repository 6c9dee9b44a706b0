"""Small-file compaction for published folders."""

import math
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.folders import Folder
from ordersift.functions.numbers import rounded_sum
from ordersift.functions.text import quote_name
from ordersift.operators.joins import lookup_join
from ordersift.operators.scratch import scratch_scope
from ordersift.plans.run_log import recorded_run
from ordersift.session import create_local_df
from ordersift.sources.published import (
    files_by_status,
    encode_partition_value,
    has_status,
    read_partitioned,
)
from ordersift.sources.rewrite import (
    FILE_NUMBER,
    RewriteScope,
    finish_interrupted_rewrite,
    rewrite_in_place,
)

TARGET_FILE_BYTES = 128 * 1024**2

# A job auto-compacts a status partition only if it exceeds this file count and its average file is below this size.
_FILE_COUNT_THRESHOLD = 8
_SMALL_FILE_BYTES = 8 * 1024**2


@dataclass(frozen=True)
class CompactionResult:
    """File counts per status partition before compaction, and the target counts for the rewritten partitions."""

    folder: str
    files_before: dict[str | None, int]
    planned: dict[str | None, int]

    def report(self, spark: SparkSession) -> DataFrame:
        """Return each status's current row count, revenue and file count, plus its file count before compaction."""
        by_status = read_partitioned(spark, self.folder).groupBy(
            "status", _status_key()
        )
        before_df = _build_status_table(
            spark,
            "files_before bigint",
            {status: (n,) for status, n in self.files_before.items()},
        )
        after_df = files_by_status(spark, self.folder).select(
            _status_key(), F.col("files").alias("files_after")
        )
        totals_df = by_status.agg(
            F.count("*").alias("row_count"), rounded_sum().alias("revenue")
        )
        return (
            totals_df.join(before_df, "_status")
            .join(after_df, "_status")
            .drop("_status")
        )


def compact_output(
    spark: SparkSession, folder: str, file_bytes: int = TARGET_FILE_BYTES
) -> CompactionResult:
    """Rewrite the status partitions that have more files than their size requires.

    Each output file is written by a separate task, so a large partition is spread across the cluster while a small
    one ends up in a single file. Partitions that are already compact are not read.
    """
    with recorded_run(spark, "compact", folder), scratch_scope():
        finish_interrupted_rewrite(spark, folder)
        files_before, target_file_counts = {}, {}
        for status, file_count, size_bytes in files_by_status(spark, folder).collect():
            files_before[status] = file_count
            if file_count > (target_count := math.ceil(size_bytes / file_bytes)):
                target_file_counts[status] = target_count
        if target_file_counts:
            _rewrite_partitions(spark, folder, target_file_counts)
    return CompactionResult(folder, files_before, target_file_counts)


def compact_small_statuses(spark: SparkSession, folder: str) -> None:
    """Compact the small files that a highly parallel write leaves for rare statuses. Most rows are not rewritten."""
    output_folder = Folder(spark, folder)
    if all(
        (output_folder / name).count() <= _FILE_COUNT_THRESHOLD
        for name in output_folder.subfolders()
    ):
        return
    file_count = F.col("files")
    size_bytes = F.col("size_bytes")
    fragmented_df = files_by_status(spark, folder).filter(
        (file_count > _FILE_COUNT_THRESHOLD)
        & (size_bytes < file_count * _SMALL_FILE_BYTES)
    )
    if target_file_counts := dict(
        fragmented_df.select("status", F.ceil(size_bytes / TARGET_FILE_BYTES)).collect()
    ):
        _rewrite_partitions(spark, folder, target_file_counts)


def _status_key() -> Column:
    """Return the row's status partition value as a null-safe join key."""
    return F.coalesce(encode_partition_value(F.col("status")), F.lit("")).alias(
        "_status"
    )


def _build_status_table(
    spark: SparkSession, columns_ddl: str, values: Mapping[str | None, tuple]
) -> DataFrame:
    return create_local_df(
        spark,
        f"_status string, {columns_ddl}",
        [(status or "", *row) for status, row in values.items()],
    )


def _rewrite_partitions(
    spark: SparkSession, folder: str, target_file_counts: dict[str | None, int]
) -> None:
    file_ranges, offset = {}, 0
    for status, file_count in target_file_counts.items():
        file_ranges[status] = offset, file_count
        offset += file_count
    df = read_partitioned(
        spark, folder, schema=None, subfolders=has_status(target_file_counts)
    )
    # Hash on file path and row index so that exact duplicates are distributed as evenly as other rows.
    hashed_df = df.select(
        "*",
        _status_key(),
        F.xxhash64("_metadata.file_path", "_metadata.row_index").alias("_place"),
    )
    file_number = (F.col("_first") + F.pmod("_place", "_files")).cast("int")
    joined_df = lookup_join(
        hashed_df,
        _build_status_table(spark, "_first int, _files int", file_ranges),
        "_status",
        "inner",
    )
    numbered_df = joined_df.select(
        *map(quote_name, df.columns), file_number.alias(FILE_NUMBER)
    )
    rewrite_in_place(numbered_df, folder, RewriteScope.OWN_STATUSES)
