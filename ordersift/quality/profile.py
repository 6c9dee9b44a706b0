"""String column profiling: exact statistics, and sketch-based estimates that avoid shuffling the values."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.hashing import row_hash
from ordersift.functions.sketches import distinct_sketch, merged_distinct_estimate
from ordersift.functions.text import empty_to_null, is_null_marker
from ordersift.operators.ordering import weighted_mode
from ordersift.operators.totals import labelled_totals

_MERGE_BUCKETS = 256


def _merge_bucket() -> Column:
    """Return a bucket key for pre-aggregating per-partition sketches, so no single task has to merge them all."""
    return F.pmod(F.spark_partition_id(), F.lit(_MERGE_BUCKETS))


def column_profile(df: DataFrame) -> DataFrame:
    """Profile each string column: null, blank, null-marker, padded and distinct counts, maximum length and mode."""
    value, trimmed = F.col("value"), F.trim("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("count")).otherwise(0))

    value_counts = (
        df.unpivot([], df.columns, "column_name", "value")
        .groupBy("column_name", "value")
        .count()
    )
    # Add a zero-count row per column so that every column is reported even when the table is empty.
    placeholders = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)), F.lit(None), F.lit(0)
    )
    by_column = value_counts.union(placeholders).groupBy("column_name")
    return by_column.agg(
        count_rows_where(value.isNull()).alias("null_rows"),
        count_rows_where(trimmed == "").alias("blank_rows"),
        count_rows_where(is_null_marker(trimmed)).alias("marker_rows"),
        count_rows_where((trimmed != "") & (trimmed != value)).alias("padded_rows"),
        F.count(value).alias("distinct_values"),
        F.max(F.length(value)).alias("max_length"),
        weighted_mode("value", "count").alias("top_value"),
        F.max(F.when(value.isNotNull(), F.col("count")).otherwise(0)).alias("top_rows"),
    )


def approx_column_cardinality(df: DataFrame) -> DataFrame:
    """Estimate the distinct count of each column, and of entire rows under the name ``whole_row``."""
    cols = [*df.columns, "whole_row"]
    partial_sketches = (
        df.withColumns({"whole_row": row_hash(df.columns), "lane": _merge_bucket()})
        .groupBy("lane")
        .agg(
            *(
                F.struct(
                    F.count(c).alias("rows"), distinct_sketch(c).alias("sketch")
                ).alias(c)
                for c in cols
            )
        )
    )
    aggs_by_column = {
        name: {
            "counted_rows": F.zeroifnull(F.sum(f"{name}.rows")),
            "approx_distinct": merged_distinct_estimate(f"{name}.sketch"),
        }
        for name in cols
    }
    return labelled_totals(partial_sketches, "column_name", aggs_by_column)


def approx_frequent_values(
    df: DataFrame, cols: Sequence[str], min_support: float = 0.01
) -> DataFrame:
    """Return each column's values that occur in at least a ``min_support`` fraction of rows, with estimated counts.

    Values below half that frequency are never returned. Nulls and empty strings are excluded.
    """
    # A sketch tracking n items has a count error below 3/n of the rows, here less than a quarter of min_support.
    max_tracked = math.ceil(15 / min_support)
    top_k = math.ceil(2 / min_support)
    partial_sketches = (
        df.select(
            _merge_bucket().alias("lane"),
            *(empty_to_null(F.col(c)).alias(c) for c in cols),
        )
        .groupBy("lane")
        .agg(
            F.count("*").alias("rows"),
            *(
                F.call_function(
                    "approx_top_k_accumulate", F.col(c), F.lit(max_tracked)
                ).alias(c)
                for c in cols
            ),
        )
    )
    merged_sketch = F.call_function(
        "approx_top_k_combine", F.col("sketch"), F.lit(max_tracked)
    )
    top_items = F.call_function("approx_top_k_estimate", F.col("sketch"), F.lit(top_k))
    return (
        partial_sketches.unpivot("rows", list(cols), "column_name", "sketch")
        .groupBy("column_name")
        .agg(F.sum("rows").alias("rows"), merged_sketch.alias("sketch"))
        .select("column_name", "rows", F.inline(top_items))
        .filter(
            F.isnotnull("item") & (F.col("count") >= 0.75 * min_support * F.col("rows"))
        )
        .select(
            "column_name",
            F.col("item").alias("value"),
            F.col("count").alias("approx_rows"),
        )
    )
