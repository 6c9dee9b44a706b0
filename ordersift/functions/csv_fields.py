"""Parse CSV lines with an unknown number of fields, which ``from_csv`` does not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A double-quoted field in which a backslash escapes the next character.
_QUOTED_FIELD = r'"(?:[^"\\]++|\\.)*+"'


def is_blank(line: Column) -> Column:
    """Return whether the line is empty or contains only spaces."""
    return F.trim(line) == ""


def strip_byte_order_mark(line: Column) -> Column:
    """Remove the leading byte-order mark (BOM), if present."""
    return F.when(line.startswith("\ufeff"), F.substr(line, F.lit(2))).otherwise(line)


def _extract_raw_fields(line: Column) -> Column:
    return F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(rf"(?s),({_QUOTED_FIELD}(?=,|\z)|[^,]*+)")
    )


def _unquote(field: Column) -> Column:
    unquoted = F.regexp_replace(
        F.substr(field, F.lit(2), F.length(field) - 2), r'\\(["\\])', "$1"
    )
    return F.when(field.startswith('"') & field.endswith('"'), unquoted).otherwise(
        field
    )


def split_fields(line: Column) -> Column:
    """Split a line into unquoted, unescaped fields. Spaces are preserved and empty fields are empty strings."""
    return F.when(
        line.contains('"'), F.transform(_extract_raw_fields(line), _unquote)
    ).otherwise(F.split(line, ","))


def field_count(line: Column) -> Column:
    """Count the fields in a line, including empty ones."""
    return F.array_size(
        F.when(line.contains('"'), _extract_raw_fields(line)).otherwise(
            F.split(line, ",")
        )
    )


def parse_header(line: Column) -> Column:
    """Parse a header line into trimmed, lowercase column names."""
    return F.transform(split_fields(line), lambda field: F.lower(F.trim(field)))
