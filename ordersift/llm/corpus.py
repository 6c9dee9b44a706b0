"""Corpus table loading and column expressions shared across operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.operators.joins import lookup_join_by_id

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

MIN_DOC_ID = -(2**63)


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages``, ``benchmark`` or ``labels`` Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def text_or_empty(column: str = "text") -> Column:
    """Return the text column with nulls replaced by empty strings."""
    return F.coalesce(F.col(column), F.lit(""))


def tokenize_words(text: Column) -> Column:
    """Split text on ASCII whitespace into an array of words."""
    return F.regexp_extract_all(text, F.lit(WORD_PATTERN), F.lit(0))


def null_safe_doc_id() -> Column:
    """Return ``doc_id`` as a join and sort key, mapping nulls to ``MIN_DOC_ID`` so they sort first."""
    return F.coalesce(F.col("doc_id").cast("bigint"), F.lit(MIN_DOC_ID))


def hash_fraction(*columns: Column | str) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1)."""
    return F.shiftrightunsigned(F.xxhash64(*columns), 11) / float(2**53)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    Spark otherwise re-evaluates an expression for every element when it appears in an array function's lambda.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def filter_documents(
    docs: DataFrame, check_results: DataFrame, keep_condition: Column
) -> DataFrame:
    """Keep documents for which the aggregate ``keep_condition`` holds over ``check_results`` grouped by ``doc_id``.

    Preserves all columns and drops rows with a null id. Anti-joins on the rejected ids, which are usually the
    smaller set and may be few enough to avoid shuffling the texts.
    """
    rejected_ids = (
        check_results.groupBy("doc_id")
        .agg(keep_condition.alias("stays"))
        .filter(~F.col("stays"))
        .select("doc_id")
    )
    packed_docs = docs.filter(F.isnotnull("doc_id")).select(
        "doc_id", F.struct("*").alias("document")
    )
    return lookup_join_by_id(packed_docs, rejected_ids, "doc_id", "anti").select(
        "document.*"
    )
