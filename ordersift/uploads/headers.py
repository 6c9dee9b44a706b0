"""Parse CSV lines by the column names in each file's header."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from ordersift.folders import Folder
from ordersift.functions.csv_fields import is_blank, split_fields
from ordersift.operators.joins import Table, lookup_join
from ordersift.schema import ORDER_COLUMNS
from ordersift.sources.csv_files import field_at, materialize_headers, header_positions

log = logging.getLogger(__name__)


def is_data_line() -> Column:
    """Return whether a line is non-blank and follows the header. Requires the file's ``header_no`` to be joined."""
    return (F.col("line_no") > F.col("header_no")) & ~is_blank(F.col("line_text"))


def parse_data_lines(lines: DataFrame, headers: Table) -> DataFrame:
    """Inner-join data lines to their file's row in ``headers`` and split each line into ``fields``."""
    data_lines = lookup_join(lines, headers, "object_key", "inner").filter(
        is_data_line()
    )
    return data_lines.withColumn("fields", split_fields(F.col("line_text")))


@dataclass(frozen=True)
class HeaderReadResult:
    """Parsed rows, skipped files with their ``row_count``, and unknown columns with their ``files`` count."""

    rows: DataFrame
    skipped_files: DataFrame
    unknown_columns: DataFrame

    def store_findings(self, folder: Folder) -> int:
        """Write the Parquet tables ``skipped_files`` and ``unknown_columns``, and return the number of skipped rows."""
        skipped_obs = Observation()
        unknown_obs = Observation()
        entry_count = F.count("*").alias("entries")
        row_count = F.sum("row_count").alias("rows")
        self.skipped_files.observe(skipped_obs, entry_count, row_count).write.parquet(
            (folder / "skipped_files").path
        )
        self.unknown_columns.observe(unknown_obs, entry_count).write.parquet(
            (folder / "unknown_columns").path
        )
        counts = (
            skipped_obs.get["entries"],
            skipped_obs.get["rows"] or 0,
            unknown_obs.get["entries"],
        )
        if any(counts):
            log.warning(
                "Skipped %d files with %d rows, and ignored %d column names; see %s",
                *counts,
                folder.path,
            )
        return counts[1]


def read_by_header(
    lines: DataFrame, columns: Sequence[str] = ORDER_COLUMNS, key: str = "order_id"
) -> HeaderReadResult:
    """Map fields to ``columns`` using each file's own header, so reordered columns are read correctly.

    Missing columns are null, and duplicate column names resolve to the first occurrence. Files whose header lacks
    ``key`` are treated as invalid and skipped. All columns of ``lines`` except ``line_text`` are preserved.
    """
    headers = materialize_headers(lines)
    has_key = F.coalesce(F.array_contains("names", key), F.lit(False))
    layouts = headers.select(
        "object_key",
        "header_no",
        F.when(has_key, header_positions(columns)).alias("places"),
    )
    parsed_df = parse_data_lines(lines, layouts)
    skipped_df = (
        parsed_df.filter(F.isnull("places"))
        .select("object_key", F.lit(1).alias("rows"))
        .unionByName(
            headers.rows.filter(~has_key).select("object_key"), allowMissingColumns=True
        )
    )
    unknown_df = headers.rows.filter(has_key).select(
        F.explode(F.array_except("names", F.lit(list(columns))))
    )
    return HeaderReadResult(
        rows=parsed_df.filter(F.isnotnull("places")).select(
            *(name for name in lines.columns if name != "line_text"),
            *(
                field_at(F.get("places", index)).alias(name)
                for index, name in enumerate(columns)
            ),
        ),
        skipped_files=skipped_df.groupBy("object_key").agg(
            F.count("rows").alias("row_count")
        ),
        unknown_columns=unknown_df.toDF("column_name")
        .groupBy("column_name")
        .agg(F.count("*").alias("files")),
    )
