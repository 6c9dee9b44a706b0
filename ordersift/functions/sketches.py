"""Approximate distinct counts from HyperLogLog sketches, which merge into subtotals without rescanning the data."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# 2^14 registers give a standard error of about 0.8%.
_LOG_REGISTERS = 14


def distinct_sketch(column: str) -> Column:
    """Aggregate the column's non-null values into a HyperLogLog sketch."""
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _LOG_REGISTERS
    )


def merged_distinct_estimate(sketch_column: str) -> Column:
    """Merge a group's sketches and estimate the combined distinct count."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column))
