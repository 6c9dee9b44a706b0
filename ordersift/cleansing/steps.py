"""Cleansing steps. Each takes and returns a DataFrame, so they can be chained with ``DataFrame.transform``.

The defaults match the order feed; pass other column names to cleanse other tables.
"""

from collections.abc import Callable, Collection, Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.dates import (
    ORDER_DATE_FORMATS,
    DateFormat,
    to_naive_utc,
    parse_date,
)
from ordersift.functions.numbers import parse_double, parse_integer
from ordersift.functions.text import NULL_MARKERS, is_null_marker, quote_name

# Cleansing rules version and run timestamp format for the audit columns on every published row.
PIPELINE_VERSION = "1.0.0"
RUN_TIME_FORMAT = "%Y-%m-%d %H:%M:%S"


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, data_type in df.dtypes if data_type == "string"]


def _transform_columns(
    df: DataFrame, cols: Sequence[str] | None, transform: Callable[[Column], Column]
) -> DataFrame:
    column_names = text_columns(df) if cols is None else cols
    return df.withColumns(
        {name: transform(F.col(quote_name(name))) for name in column_names}
    )


def dedup_exact(df: DataFrame) -> DataFrame:
    """Drop exact duplicate rows, treating nulls as equal. Each partition is deduplicated before the shuffle."""
    return df.distinct()


def trim_strings(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Trim leading and trailing spaces, by default in all string columns. Tabs and non-breaking spaces are kept."""
    return _transform_columns(df, cols, F.trim)


def nullify_sentinels(
    df: DataFrame,
    cols: Sequence[str] | None = None,
    tokens: Collection[str] = NULL_MARKERS,
) -> DataFrame:
    """Replace sentinel strings for missing values with null, matching case-insensitively."""
    return _transform_columns(
        df, cols, lambda text: F.when(~is_null_marker(text, tokens), text)
    )


def title_case(
    df: DataFrame, cols: Sequence[str] = ("customer_name", "country")
) -> DataFrame:
    """Capitalise the first letter of each space-separated word and lowercase the rest."""
    return _transform_columns(df, cols, F.initcap)


def lower_case(df: DataFrame, cols: Sequence[str] = ("status", "email")) -> DataFrame:
    """Convert the given columns to lower case."""
    return _transform_columns(df, cols, F.lower)


def normalize_dates(
    df: DataFrame,
    col: str = "order_date",
    formats: Sequence[DateFormat] = ORDER_DATE_FORMATS,
) -> DataFrame:
    """Normalise mixed-format dates to ``yyyy-MM-dd`` strings; unparseable values become null."""
    return _transform_columns(
        df, [col], lambda text: parse_date(text, formats).cast("string")
    )


def cast_integer(df: DataFrame, cols: Sequence[str] = ("quantity",)) -> DataFrame:
    """Cast strings to 32-bit integers, truncating fractions; unparseable values become null."""
    return _transform_columns(df, cols, parse_integer)


def cast_double(df: DataFrame, cols: Sequence[str] = ("unit_price",)) -> DataFrame:
    """Cast strings to doubles; unparseable values become null."""
    return _transform_columns(df, cols, parse_double)


def derive_total(
    df: DataFrame, quantity: str = "quantity", price: str = "unit_price", scale: int = 2
) -> DataFrame:
    """Add ``order_total``: quantity times price, rounded half up."""
    return df.withColumn("order_total", F.round(F.col(quantity) * F.col(price), scale))


def add_audit_columns(
    df: DataFrame, run_at: datetime | None = None, version: str = PIPELINE_VERSION
) -> DataFrame:
    """Add ``cleaned_at`` (the same UTC timestamp for all rows) and ``pipeline_version``.

    ``run_at`` defaults to the current time; a naive datetime is interpreted as UTC.
    """
    run_at_utc = to_naive_utc(run_at or datetime.now(UTC))
    return df.withColumns(
        {
            "cleaned_at": F.lit(run_at_utc.strftime(RUN_TIME_FORMAT)),
            "pipeline_version": F.lit(version),
        }
    )
