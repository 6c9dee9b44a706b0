"""Erase a customer from both raw and published tables so that later runs cannot reintroduce their rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.cleansing.orders import normalize_text
from ordersift.functions.text import empty_to_null
from ordersift.operators.scratch import materialize
from ordersift.plans.run_log import recorded_run
from ordersift.session import create_local_df
from ordersift.sources.published import partition_columns, read_partitioned
from ordersift.sources.rewrite import (
    DELETE_FLAG,
    RewriteScope,
    finish_interrupted_rewrite,
    replace_rows,
    rewrite_in_place,
    list_leftover_copies,
)

_MATCH_COLUMNS = ("customer_name", "email", "country", "status")


@dataclass(frozen=True)
class _Customer:
    """A customer's name and email, normalized by the cleansing rules. Either is None if not provided."""

    name: str | None
    email: str | None

    @classmethod
    def normalized(
        cls, spark: SparkSession, name: str | None, email: str | None
    ) -> "_Customer":
        request = _normalize_match_columns(
            create_local_df(
                spark, "customer_name string, email string", [(name, email)]
            )
        ).first()
        return cls(request.customer_name or None, request.email or None)

    def matches(self) -> Column:
        """Return a predicate matching ``_normalize_match_columns`` rows by name or email. Never evaluates to null."""
        return (
            (F.col("customer_name") == self.name) | (F.col("email") == self.email)
        ).eqNullSafe(True)

    def mark(self, df: DataFrame) -> DataFrame:
        """Return the original rows with ``DELETE_FLAG`` set on those that match this customer."""
        return _normalize_match_columns(df).select(
            "stored.*", self.matches().alias(DELETE_FLAG)
        )


def erase_customer(
    spark: SparkSession, tables: Mapping[str, str], name: str | None, email: str | None
) -> DataFrame:
    """Delete all rows, valid or invalid, that match the name or email from the given Parquet tables.

    Matching ignores case and leading or trailing spaces; null and empty strings never match. Each table must be
    unpartitioned or partitioned by status. Only tables and partitions with matching rows are rewritten. Matching rows
    are also deleted from leftover copies that the library keeps next to a table. Rerun to complete an interrupted run.

    Returns an erasure receipt: ``erased_rows`` and ``kept_rows`` (read back after deletion) by ``table_name`` and
    normalized ``status``.
    """
    customer = _Customer.normalized(spark, name, email)
    receipt_dfs = []
    for table_name, folder in tables.items():
        with recorded_run(spark, "erase", folder):
            finish_interrupted_rewrite(spark, folder)
            matched_df = _normalize_match_columns(
                read_partitioned(spark, folder, schema=None)
            ).filter(customer.matches())
            erased_counts = materialize(
                matched_df.groupBy("status").agg(F.count("*").alias("erased_rows"))
            )
            if erased_counts.count:
                _delete_customer_rows(spark, folder, customer)
            _erase_from_leftover_copies(spark, folder, customer)
        retained_df = _normalize_match_columns(
            read_partitioned(spark, folder, schema=None)
        ).select("status", F.lit(1).alias("kept_rows"))
        counts_df = erased_counts.rows.unionByName(
            retained_df, allowMissingColumns=True
        )
        receipt_dfs.append(counts_df.withColumn("table_name", F.lit(table_name)))
    totals = (
        F.zeroifnull(F.sum(column)).alias(column)
        for column in ("erased_rows", "kept_rows")
    )
    status = empty_to_null(F.col("status")).alias("status")
    return materialize(
        reduce(DataFrame.union, receipt_dfs).groupBy("table_name", status).agg(*totals)
    ).rows


def _normalize_match_columns(df: DataFrame) -> DataFrame:
    """Return the normalized match columns (null if missing) and the original row as a ``stored`` struct."""
    match_columns = (
        (F.col(name) if name in df.columns else F.lit(None)).cast("string").alias(name)
        for name in _MATCH_COLUMNS
    )
    return normalize_text(
        df.select(*match_columns, F.struct("*").alias("stored")), _MATCH_COLUMNS
    )


def _delete_customer_rows(
    spark: SparkSession, folder: str, customer: _Customer
) -> None:
    match partition_columns(spark, folder):
        case ["status"]:
            replace_rows(spark, folder, customer.mark)
        case []:
            retained_df = (
                customer.mark(read_partitioned(spark, folder, schema=None))
                .filter(~F.col(DELETE_FLAG))
                .drop(DELETE_FLAG)
            )
            rewrite_in_place(retained_df, folder, RewriteScope.UNPARTITIONED_TABLE)
        case unsupported_columns:
            raise ValueError(
                f"{folder} is partitioned by {', '.join(unsupported_columns)} and cannot be rewritten"
            )


def _erase_from_leftover_copies(
    spark: SparkSession, folder: str, customer: _Customer
) -> None:
    for copy_folder in list_leftover_copies(spark, folder):
        if (
            not customer.mark(read_partitioned(spark, copy_folder, schema=None))
            .filter(DELETE_FLAG)
            .isEmpty()
        ):
            _delete_customer_rows(spark, copy_folder, customer)
