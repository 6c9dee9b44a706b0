"""Audit files for structural errors that a positional read silently accepts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.functions.csv_fields import field_count, is_blank, strip_byte_order_mark
from ordersift.operators.joins import lookup_join
from ordersift.schema import ORDER_COLUMNS
from ordersift.sources.csv_files import materialize_headers
from ordersift.uploads.headers import is_data_line


def audit_files(
    lines: DataFrame, expected_columns: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Return one row per file with its header mismatches against ``expected_columns`` and malformed line counts."""
    headers = materialize_headers(lines).rows
    return _audit_headers(headers, expected_columns).join(
        _audit_lines(lines, headers), "object_key"
    )


def _audit_headers(headers: DataFrame, expected_columns: Sequence[str]) -> DataFrame:
    actual = F.coalesce("names", F.array())
    expected = F.lit(list(expected_columns))
    return headers.select(
        "object_key",
        F.array_join(F.array_except(expected, actual), ",").alias("missing_columns"),
        F.array_join(
            F.filter(actual, lambda name: ~name.isin(*expected_columns)), ","
        ).alias("extra_columns"),
        (
            F.array_intersect(actual, expected) != F.array_intersect(expected, actual)
        ).alias("reordered"),
    )


def _audit_lines(lines: DataFrame, headers: DataFrame) -> DataFrame:
    text = F.col("line_text")
    is_data_row = F.col("is_row")
    field_count_diff = F.col("surplus")
    header_widths = headers.withColumn("width", F.array_size("names")).drop(
        "names", "openings"
    )
    text_without_bom = F.when(
        F.col("line_no") == F.col("first_no"), strip_byte_order_mark(text)
    ).otherwise(text)
    annotated_lines = lookup_join(
        lines, header_widths, "object_key", "inner"
    ).withColumns(
        {"is_row": is_data_line(), "surplus": field_count(text) - F.col("width")}
    )
    return annotated_lines.groupBy("object_key").agg(
        F.count_if(is_data_row).alias("data_rows"),
        F.count_if(is_data_row & (field_count_diff < 0)).alias("short_rows"),
        F.count_if(is_data_row & (field_count_diff > 0)).alias("long_rows"),
        F.count_if(is_data_row & (text == F.col("header_text"))).alias(
            "repeated_headers"
        ),
        F.count_if(is_blank(text_without_bom)).alias("blank_lines"),
    )
