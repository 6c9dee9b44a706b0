"""Aggregate reports with a fixed set of rows."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def labelled_totals(
    df: DataFrame,
    label_col: str,
    aggregates_by_label: Mapping[str, Mapping[str, Column]],
) -> DataFrame:
    """Return one row per label with that label's aggregates over the whole input, even if the input is empty."""
    structs = (
        F.struct(
            F.lit(label).alias(label_col),
            *(aggregate.alias(name) for name, aggregate in aggregates.items())
        )
        for label, aggregates in aggregates_by_label.items()
    )
    return df.agg(F.array(*structs).alias("rows")).select(F.inline("rows"))
