"""Read landed CSV files. All values are read as strings, so none is lost to type conversion.

Files are read as text lines and split with a column expression, because Spark's CSV reader silently drops tab-only
lines and fails on very wide lines. The built-in reader is used only for multiline values.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ordersift.functions.csv_fields import (
    parse_header,
    is_blank,
    split_fields,
    strip_byte_order_mark,
)
from ordersift.functions.text import empty_to_null
from ordersift.operators.joins import lookup_join
from ordersift.operators.scratch import Stored, materialize
from ordersift.schema import RAW_SCHEMA
from ordersift.session import using_settings
from ordersift.sources.landed import LandedFiles

# The column holding each row's signed weight in the output of ``CsvFiles.tally``.
WEIGHT = "_weight"

# ObjectHashAggregate falls back to sorting after 128 groups by default. Each group here holds only two lines.
_HASH_AGGREGATE_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "50000"
}


def reader_options(multi_line: bool) -> dict[str, str]:
    """Return options for Spark's CSV reader. Its dialect matches ours: commas, double quotes and backslash escapes."""
    return {
        "header": "true",
        "recursiveFileLookup": "true",
        "multiLine": str(multi_line).lower(),
    }


def find_headers(lines_df: DataFrame) -> DataFrame:
    """Return one row per file with the line number, text and column ``names`` of its first non-blank line.

    All three are null if the file has no such line. ``first_no`` is the number of the file's first line, and
    ``openings`` holds the raw lines up to and including the header, excluding those containing only spaces.
    """
    has_content = ~is_blank(strip_byte_order_mark(F.col("line_text")))
    line = F.struct("line_no", "line_text")
    # collect_set makes Spark use ObjectHashAggregate. Without it, Spark would sort all lines.
    first_lines_df = lines_df.groupBy("object_key").agg(
        F.min(line).alias("first"),
        F.when(
            F.array_max(F.collect_set(has_content)), F.min(F.when(has_content, line))
        ).alias("header"),
    )
    first_no = F.col("first.line_no")
    header_no = F.col("header.line_no")
    raw_header = F.col("header.line_text")
    headers_df = first_lines_df.select(
        "object_key",
        first_no.alias("first_no"),
        header_no.alias("header_no"),
        F.when(header_no == first_no, strip_byte_order_mark(raw_header))
        .otherwise(raw_header)
        .alias("header_text"),
        F.filter(
            F.array_distinct(F.array("first.line_text", raw_header)),
            lambda text: ~is_blank(text),
        ).alias("openings"),
    )
    return headers_df.withColumn("names", parse_header(F.col("header_text")))


def materialize_headers(lines_df: DataFrame) -> Stored:
    """Run ``find_headers`` and materialize the result."""
    with using_settings(lines_df.sparkSession, _HASH_AGGREGATE_CONF):
        return materialize(find_headers(lines_df))


def field_at(index: Column | int) -> Column:
    """Return the element of ``fields`` at a zero-based index, or null if it is empty or out of bounds."""
    return empty_to_null(F.get("fields", index))


def fields_by_position(columns: Sequence[str]) -> list[Column]:
    """Map the leading elements of ``fields`` to the given column names by position."""
    return [field_at(index).alias(name) for index, name in enumerate(columns)]


def header_positions(columns: Sequence[str]) -> Column:
    """Return the zero-based index of each column's first occurrence in the header's ``names``, or -1 if absent."""
    return F.array(
        *((F.array_position("names", name) - 1).cast("int") for name in columns)
    )


@dataclass(frozen=True)
class CsvFiles:
    """Reader for landed CSV files with headers. ``multi_line`` allows multiline values but makes files unsplittable."""

    files: LandedFiles
    multi_line: bool = False

    @cached_property
    def _lines(self) -> DataFrame:
        return self.files.scan_lines()

    @cached_property
    def headers(self) -> Stored:
        """The result of ``materialize_headers``, computed in one pass over the files."""
        return materialize_headers(self._lines)

    def rows(self, num_fields: int) -> DataFrame:
        """Return ``object_key`` and ``fields`` for each data row. Fields beyond ``num_fields`` may be omitted.

        Headers are matched by text. If a file repeats its header, all but one occurrence are kept as data rows.
        """
        if self.multi_line:
            return self._parsed(num_fields)
        headers_df = self.headers.select("object_key", "openings")
        lines_df = lookup_join(self._filled_lines(), headers_df, "object_key", "inner")
        is_header = F.array_contains("openings", F.col("line_text"))
        repeated_headers_df = (
            lines_df.filter(is_header)
            .groupBy("object_key", "line_text")
            .count()
            .select(
                "object_key",
                F.explode(
                    F.array_repeat("line_text", (F.col("count") - 1).cast("int"))
                ),
            )
        )
        return self._split(
            lines_df.filter(~is_header).drop("openings").union(repeated_headers_df)
        )

    def tally(self, num_fields: int) -> DataFrame:
        """Return a weighted form of ``rows`` that saves a scan and a join when aggregating.

        Sum ``WEIGHT`` to count identical rows. Every line has weight 1, and each header is offset by a copy with -1.
        """
        if self.multi_line:
            return self._parsed(num_fields).withColumn(WEIGHT, F.lit(1))
        header_retractions_df = self.headers.rows.select(
            "object_key", F.explode("openings"), F.lit(-1)
        )
        return self._split(
            self._filled_lines()
            .withColumn(WEIGHT, F.lit(1))
            .union(header_retractions_df)
        )

    def _filled_lines(self) -> DataFrame:
        return self._lines.select("object_key", "line_text").filter(
            ~is_blank(F.col("line_text"))
        )

    @staticmethod
    def _split(lines_df: DataFrame) -> DataFrame:
        return lines_df.withColumn("fields", split_fields(F.col("line_text"))).drop(
            "line_text"
        )

    def _parsed(self, num_fields: int) -> DataFrame:
        columns = [f"field_{index}" for index in range(num_fields)]
        reader = self.files.root.spark.read.options(**reader_options(multi_line=True))
        parsed_df = self.files.scan(
            lambda paths: reader.csv(
                paths, ", ".join(f"{name} string" for name in columns)
            )
        )
        return parsed_df.select("object_key", F.array(*columns).alias("fields"))


def read_raw_csv(
    spark: SparkSession,
    folder: str,
    schema: StructType = RAW_SCHEMA,
    multi_line: bool = False,
) -> DataFrame:
    """Read all files under a folder as CSV, regardless of file name. Empty fields become null.

    Fields map to the string columns of ``schema`` by position, ignoring header names. Short rows are padded with nulls
    and long rows are truncated.
    """
    return (
        CsvFiles(LandedFiles.under(spark, folder), multi_line)
        .rows(len(schema))
        .select(fields_by_position(schema.names))
    )
