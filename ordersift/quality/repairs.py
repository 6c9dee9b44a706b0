"""Repairs for rejected rows whose values are correct but in a format that cleansing does not accept."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.cleansing.orders import (
    deduplicate_by_first_arrival,
    validate_orders,
    filter_valid_orders,
    with_raw_values,
)
from ordersift.cleansing.rules import failed_columns
from ordersift.schema import ORDER_COLUMNS, ORIGIN_COLUMNS

# Regex replacements, applied in order to the trimmed value. They only fix formatting and never infer values.
REPAIRS = {
    "email": {r";.*": "", r"^\s+|\s+$": "", r" at |@@+": "@"},
    "order_date": {
        r"[ T]\d\d:\d\d(:\d\d)?$": "",
        r"(\d), (\d{4})$": "$1 $2",
        r"^(?i)sept\b": "Sep",
        r"^(\d\d?)\.(\d\d?)\.(\d{4})$": "$1/$2/$3",
    },
    "quantity": {r"(?i) pcs$": "", r"^(\d\d?)[,_](\d{3})$": "$1$2"},
    "unit_price": {r"^\$": "", r"^(\d+),(\d\d?)$": "$1.$2"},
}


def _repair_column(column: str) -> Column:
    value = F.trim(column)
    for pattern, replacement in REPAIRS[column].items():
        value = F.regexp_replace(value, pattern, replacement)
    return F.nullif(value, F.lit(""))


def repair_rejects(feed: DataFrame) -> DataFrame:
    """Return the distinct invalid rows that pass validation once repaired, with their ``repaired_columns``.

    The rows keep the feed's columns and their original arrival metadata, so when appended to the feed they sort
    correctly among the other versions of the same order.
    """
    arrival_cols = (*ORIGIN_COLUMNS, "landed_at")
    invalid = validate_orders(with_raw_values(feed)).filter(F.isnotnull("failed_stage"))
    raw_rejects = invalid.select(
        "raw.*", *arrival_cols, failed_columns().alias("repaired_columns")
    )
    deduplicated = deduplicate_by_first_arrival(
        raw_rejects, [*ORDER_COLUMNS, "repaired_columns"]
    )
    repaired = deduplicated.withColumns(
        {column: _repair_column(column) for column in REPAIRS}
    )
    return filter_valid_orders(validate_orders(with_raw_values(repaired))).select(
        "raw.*", *arrival_cols, "repaired_columns"
    )
