"""Order cleansing pipeline: deduplicate, normalise, parse, validate and add audit columns.

Deduplication runs on raw values, before any normalisation. Rows that differ only in whitespace or case are
therefore both kept.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.cleansing import steps
from ordersift.cleansing.rules import first_failed_stage, with_verdict
from ordersift.functions.hashing import row_hash
from ordersift.functions.text import quote_name
from ordersift.schema import ARRIVAL_ORDER, ORDER_COLUMNS

DUPLICATE_COUNT_COLUMN = "_copies"


class MissingColumnsError(ValueError):
    """Raised when the input is missing any of the nine order columns."""


def check_order_columns(columns: Sequence[str]) -> None:
    """Raise ``MissingColumnsError`` unless all nine order columns are present."""
    missing = [name for name in ORDER_COLUMNS if name not in columns]
    if missing:
        raise MissingColumnsError(
            f"The input lacks these order columns: {', '.join(missing)}"
        )


def _clean_strings(raw: DataFrame, cols: Sequence[str]) -> DataFrame:
    return (
        raw.transform(steps.trim_strings, cols)
        .transform(steps.nullify_sentinels, cols)
        .transform(steps.lower_case)
    )


def normalize_text(raw: DataFrame, cols: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Trim the string columns ``cols``, replace null markers with nulls and normalise case."""
    return steps.title_case(_clean_strings(raw, cols))


def cast_numbers(raw: DataFrame) -> DataFrame:
    """Cast quantity and price to numeric types and add the order total."""
    return (
        raw.transform(steps.cast_integer)
        .transform(steps.cast_double)
        .transform(steps.derive_total)
    )


def parse_orders(raw: DataFrame, cols: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Normalise and parse every row without filtering. Columns outside ``cols`` pass through unchanged."""
    return (
        normalize_text(raw, cols)
        .transform(steps.normalize_dates)
        .transform(cast_numbers)
    )


def validate_orders(raw: DataFrame, cols: Sequence[str] = ORDER_COLUMNS) -> DataFrame:
    """Parse every row and add ``failed_stage``: the first validation stage that it fails, or null."""
    parsed_df = (
        _clean_strings(raw, cols)
        .transform(steps.normalize_dates)
        .transform(cast_numbers)
    )
    # Title casing is the most expensive step and no rule depends on it. Apply it last so count-only plans prune it.
    return steps.title_case(
        with_verdict(parsed_df, "failed_stage", first_failed_stage())
    )


def with_raw_values(raw: DataFrame) -> DataFrame:
    """Add a ``raw`` struct that preserves the original values of the nine order columns through later steps."""
    return raw.withColumn("raw", F.struct(*ORDER_COLUMNS))


def filter_valid_orders(validated_df: DataFrame) -> DataFrame:
    """Return the valid rows from the output of ``validate_orders``."""
    return validated_df.filter(F.isnull("failed_stage")).drop("failed_stage")


def deduplicate_with_counts(raw: DataFrame) -> DataFrame:
    """Return the distinct rows with their occurrence counts in ``DUPLICATE_COUNT_COLUMN``."""
    return raw.groupBy(*map(quote_name, raw.columns)).agg(
        F.count("*").alias(DUPLICATE_COUNT_COLUMN)
    )


def deduplicate_by_first_arrival(
    feed_df: DataFrame, cols: Sequence[str] = ORDER_COLUMNS
) -> DataFrame:
    """Deduplicate feed rows on ``cols``, keeping the earliest arrival."""
    # This is a sort-based aggregate. A leading hash key resolves almost all comparisons without comparing strings.
    return (
        feed_df.groupBy(row_hash(cols), *cols)
        .agg(F.min(F.struct(*ARRIVAL_ORDER)).alias("arrival"))
        .select(*cols, "arrival.*")
    )


def clean_orders(raw: DataFrame, run_at: datetime | None = None) -> DataFrame:
    """Return valid, cleansed orders with audit columns, using a single shuffle.

    Extra columns are included in deduplication and preserved. Extra string columns are trimmed and have their null
    markers replaced, like the order columns.
    """
    check_order_columns(raw.columns)
    validated_df = validate_orders(steps.dedup_exact(raw), steps.text_columns(raw))
    return steps.add_audit_columns(filter_valid_orders(validated_df), run_at)
