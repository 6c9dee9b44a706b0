"""Detect and repair month-first dates, which cleansing either rejects or silently misparses as day-first."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.cleansing.rules import with_verdict
from ordersift.functions.dates import (
    DAY_FIRST,
    MONTH_FIRST,
    detect_date_format,
    parse_date,
)
from ordersift.functions.text import is_filled, is_null_marker
from ordersift.operators.joins import lookup_join
from ordersift.schema import ORIGIN_COLUMNS

_DAY_FIRST_FORMATS = ("d/m/y", "d-m-y")


def date_format_usage(feed_df: DataFrame) -> DataFrame:
    """Count rows per file and date format, and the day-first dates that would change if parsed month-first."""
    raw_date = F.col("order_date")
    parsed_date = F.col("day")
    format_col = F.col("date_format")
    is_missing = ~is_filled(F.trim(raw_date)) | is_null_marker(F.trim(raw_date))
    date_format = (
        F.when(parsed_date.isNotNull(), detect_date_format(raw_date))
        .when(parse_date(raw_date, [MONTH_FIRST]).isNotNull(), MONTH_FIRST.name)
        .when(is_missing, "missing")
        .otherwise("unparsed")
    )
    is_ambiguous = (
        format_col.isin(*_DAY_FIRST_FORMATS)
        & (F.day(parsed_date) <= 12)
        & (F.day(parsed_date) != F.month(parsed_date))
    )
    return (
        feed_df.withColumn("day", parse_date(raw_date))
        .withColumn("date_format", date_format)
        .groupBy("object_key", "date_format")
        .agg(
            F.count("*").alias("date_rows"),
            F.count_if(is_ambiguous).alias("ambiguous_rows"),
        )
    )


def recover_month_first_dates(
    feed_df: DataFrame, min_month_first_rows: int = 3
) -> DataFrame:
    """Return repaired dates for month-first files: ``recovered`` if previously rejected, ``corrected`` if misparsed.

    A file is month-first if at least ``min_month_first_rows`` of its dates parse only as month-first, and they
    outnumber the dates that parse only as day-first.
    """
    raw_date = F.col("raw_date")
    dmy_date = F.col("read_date")
    mdy_date = F.col("meant_date")
    slash_dates_df = feed_df.select(
        *ORIGIN_COLUMNS, F.col("order_date").alias("raw_date")
    ).filter(raw_date.contains("/"))
    parsed_dates = {
        "read_date": parse_date(raw_date, [DAY_FIRST]),
        "meant_date": parse_date(raw_date, [MONTH_FIRST]),
    }
    only_month_first = mdy_date.isNotNull() & dmy_date.isNull()
    only_day_first = dmy_date.isNotNull() & mdy_date.isNull()
    mdy_count = F.count_if(only_month_first)
    dmy_count = F.count_if(only_day_first)
    grouped_by_file = slash_dates_df.withColumns(parsed_dates).groupBy("object_key")
    file_formats_df = grouped_by_file.agg(
        ((mdy_count >= min_month_first_rows) & (mdy_count > dmy_count)).alias(
            "is_month_first"
        )
    )
    return (
        lookup_join(
            slash_dates_df,
            file_formats_df.filter("is_month_first"),
            "object_key",
            "semi",
        )
        .withColumns(parsed_dates)
        .transform(
            with_verdict,
            "repair",
            F.when(only_month_first, "recovered").when(
                dmy_date != mdy_date, "corrected"
            ),
        )
        .filter(F.isnotnull("repair"))
    )
