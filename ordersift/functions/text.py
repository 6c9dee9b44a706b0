"""Column expressions for string values."""

from collections.abc import Collection, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel strings that the feed uses for missing values.
NULL_MARKERS = ("NULL",)

# Accepted email address format: local part, domain and top-level domain, all ASCII.
EMAIL_PATTERN = r"[a-zA-Z0-9._%+-]+@[a-zA-Z0-9.-]+\.[a-zA-Z]{2,}"


def quote_name(name: str) -> str:
    """Quote a column or table name, which may come from a file and contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def is_full_match(text: Column, pattern: str) -> Column:
    """Return whether the entire string matches the pattern. Unlike ``$``, this does not ignore a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_filled(text: Column) -> Column:
    """Return whether the string is neither null nor empty. The result is never null."""
    return text.isNotNull() & (text != "")


def is_null_marker(text: Column, markers: Collection[str] = NULL_MARKERS) -> Column:
    """Return whether the string equals one of the null markers, ignoring case."""
    # Check the length first to skip case conversion for most values.
    lengths = sorted({len(marker.encode()) for marker in markers})
    return F.octet_length(text).isin(lengths) & F.upper(text).isin(
        [marker.upper() for marker in markers]
    )


def empty_to_null(text: Column) -> Column:
    """Replace empty strings with null."""
    return F.when(text != "", text)


def is_email(text: Column) -> Column:
    """Return whether the string matches ``EMAIL_PATTERN``, or null for null input."""
    return is_full_match(text, EMAIL_PATTERN)


def concat_matching_names(conditions: Mapping[str, Column]) -> Column:
    """Return the names whose condition is true as a comma-separated string, in the given order."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
