"""Crash-safe table updates: an interruption at any point neither loses nor duplicates rows.

Plain Parquet has no transactions, and an in-place overwrite destroys its input. Each change is therefore fully staged
under ``<folder>.rewrites`` before it is applied. A writer that finds a staged change without a ``_CLOSED`` marker must
replay it before doing anything else. A single writer per folder is assumed.
"""

import json
import logging
from collections.abc import Callable
from enum import StrEnum
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from ordersift.folders import Folder
from ordersift.sources.published import (
    discover_schema,
    encode_partition_value,
    has_status,
    overwrite_partitions,
    read_partitioned,
)

log = logging.getLogger(__name__)

# An optional zero-based integer column on the new rows. Rows with the same value are written by the same task.
FILE_NUMBER = "_file_number"

# The boolean column that flags rows for deletion in ``replace_rows``. Null is treated as false.
DELETE_FLAG = "_goes"

_PLAN = "_PLAN"
_CLOSED = "_CLOSED"


class RewriteScope(StrEnum):
    """The part of a table that a rewrite overwrites."""

    OWN_STATUSES = "own statuses"
    ALL_STATUSES = "all statuses"
    UNPARTITIONED_TABLE = "unpartitioned table"


class PendingAppend(NamedTuple):
    """Rows to append to an unpartitioned Parquet table."""

    rows: DataFrame
    folder: str


def rewrite_in_place(
    rows: DataFrame,
    folder: str,
    scope: RewriteScope,
    addition: PendingAppend | None = None,
) -> None:
    """Overwrite data in a table with rows read from that table. ``addition`` is appended in the same staged change."""
    _stage_and_apply(rows.sparkSession, folder, rows, scope, addition)


def append_atomically(rows: DataFrame, folder: str) -> None:
    """Append rows to an unpartitioned table. The append is all-or-nothing once ``finish_interrupted_rewrite`` has run."""
    _stage_and_apply(rows.sparkSession, folder, None, None, PendingAppend(rows, folder))


def replace_rows(
    spark: SparkSession,
    folder: str,
    mark: Callable[[DataFrame], DataFrame],
    added: DataFrame | None = None,
    addition: PendingAppend | None = None,
) -> list[Row]:
    """Delete the rows that ``mark`` flags with ``DELETE_FLAG`` from a published table, and insert the ``added`` rows.

    Only affected partitions are rewritten, unless one becomes empty. Returns one row per partition, with its ``status``
    and its ``kept``, ``removed`` and ``added`` row counts.
    """
    schema = discover_schema(spark, folder)[0]
    should_delete = F.col(DELETE_FLAG).eqNullSafe(True)
    flagged_df = mark(read_partitioned(spark, folder, schema))
    changes_df = flagged_df.select(
        "status", F.when(should_delete, "removed").otherwise("kept").alias("fate")
    )
    if added is not None:
        changes_df = changes_df.union(added.select("status", F.lit("added")))
    count_exprs = (
        F.count_if(F.col("fate") == change_type).alias(change_type)
        for change_type in ("kept", "removed", "added")
    )
    partition_stats = (
        changes_df.groupBy(encode_partition_value(F.col("status")).alias("status"))
        .agg(*count_exprs)
        .collect()
    )
    if affected_partitions := [
        row for row in partition_stats if row.removed or row.added
    ]:
        # Dynamic overwrite cannot drop a partition that becomes empty, so that case needs a full table overwrite.
        scope = (
            RewriteScope.OWN_STATUSES
            if all(row.kept or row.added for row in affected_partitions)
            else RewriteScope.ALL_STATUSES
        )
        if scope == RewriteScope.OWN_STATUSES:
            flagged_df = mark(
                read_partitioned(
                    spark,
                    folder,
                    schema,
                    has_status([row.status for row in affected_partitions]),
                )
            )
        output_df = flagged_df.filter(~should_delete).drop(DELETE_FLAG)
        if added is not None:
            output_df = output_df.unionByName(added, allowMissingColumns=True)
        rewrite_in_place(output_df, folder, scope, addition)
    return partition_stats


def finish_interrupted_rewrite(spark: SparkSession, folder: str) -> None:
    """Replay any interrupted rewrites. Call this before reading a table in order to modify it."""
    for staging_folder in _list_pending_rewrites(spark, folder):
        _apply_staged_rewrite(staging_folder, folder)
        log.warning(
            "Finished an interrupted rewrite of %s; its copy %s is no longer needed",
            folder,
            staging_folder.path,
        )


def abandon_interrupted_rewrite(spark: SparkSession, folder: str) -> None:
    """Close interrupted rewrites so they are never replayed. Use this when replacing the table from another source."""
    for staging_folder in _list_pending_rewrites(spark, folder):
        staging_folder.write_text(_CLOSED)


def list_leftover_copies(spark: SparkSession, folder: str) -> list[str]:
    """List sidecar paths holding a table's old rows: retired partitions and data staged by interrupted rewrites."""
    retired_root = Folder(spark, folder).sidecar("retired")
    staging_root = _staging_area(spark, folder)
    copies = [
        retired_root / name for name in retired_root.subfolders() if "." not in name
    ]
    copies += [staging_root / name / "rows" for name in staging_root.subfolders()]
    return [copy.path for copy in copies if copy.names()]


def _staging_area(spark: SparkSession, folder: str) -> Folder:
    return Folder(spark, folder).sidecar("rewrites")


def _list_pending_rewrites(spark: SparkSession, folder: str) -> list[Folder]:
    staging_root = _staging_area(spark, folder)
    rewrites = (staging_root / name for name in staging_root.subfolders())
    return [
        rewrite
        for rewrite in rewrites
        if rewrite.has(_PLAN) and rewrite.read_text(_PLAN) and not rewrite.has(_CLOSED)
    ]


def _stage_and_apply(
    spark: SparkSession,
    folder: str,
    rows: DataFrame | None,
    scope: RewriteScope | None,
    addition: PendingAppend | None,
) -> None:
    staging_folder = _staging_area(spark, folder).new_subfolder()
    try:
        if rows is not None:
            rows.write.parquet((staging_folder / "rows").path)
        if addition:
            addition.rows.write.parquet((staging_folder / "added").path)
    except Exception:
        staging_folder.remove()
        raise
    append_path = Folder(spark, addition.folder).absolute if addition else None
    staging_folder.write_text(
        _PLAN, json.dumps({"scope": scope, "add_to": append_path})
    )
    _apply_staged_rewrite(staging_folder, folder)
    staging_folder.remove()


def _apply_staged_rewrite(staging_folder: Folder, folder: str) -> None:
    plan = json.loads(staging_folder.read_text(_PLAN))
    if plan["add_to"]:
        (staging_folder / "added").move_files_to(
            Folder(staging_folder.spark, plan["add_to"])
        )
    if plan["scope"]:
        staged_df = staging_folder.spark.read.parquet((staging_folder / "rows").path)
        if FILE_NUMBER in staged_df.columns:
            num_files = (staged_df.agg(F.max(FILE_NUMBER)).first()[0] or 0) + 1
            staged_df = staged_df.repartitionById(num_files, FILE_NUMBER).drop(
                FILE_NUMBER
            )
        if plan["scope"] == RewriteScope.UNPARTITIONED_TABLE:
            staged_df.write.parquet(folder, "overwrite")
        else:
            overwrite_partitions(
                staged_df,
                folder,
                "status",
                keep_others=plan["scope"] == RewriteScope.OWN_STATUSES,
            )
    staging_folder.write_text(_CLOSED)
