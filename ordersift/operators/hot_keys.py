"""Detect hot keys: skewed keys with too many rows for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordersift.functions.hashing import row_hash
from ordersift.session import get_shuffle_partitions

HOT_ROWS_SETTING = "spark.ordersift.hotKeyRows"
DEFAULT_HOT_ROWS = 100_000

# Any key beyond this limit has under 0.01% of the rows, and is still processed in full as a regular key.
MAX_HOT_KEYS = 10_000

# Splits are assigned to tasks by hash, so several per task are needed to balance the load.
_SPLITS_PER_TASK = 8

KEY_HASH = "_key_hash"
SPLITS = "_splits"


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the row count above which a key is considered hot."""
    return int(spark.conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the hashes of the most frequent hot keys, each with its number of splits.

    The result has two numeric columns and at most ``MAX_HOT_KEYS`` rows, so it is always safe to broadcast.
    """
    return hot_keys_from_counts(rows.groupBy(row_hash(keys).alias(KEY_HASH)).count())


def hot_keys_from_counts(counts: DataFrame) -> DataFrame:
    """Compute ``hot_keys`` from a precomputed row ``count`` per ``KEY_HASH``."""
    spark = counts.sparkSession
    num_splits = F.least(
        F.ceil(F.col("count") / get_hot_key_threshold(spark)),
        F.lit(_SPLITS_PER_TASK * get_shuffle_partitions(spark)),
    )
    return (
        counts.filter(F.col("count") > get_hot_key_threshold(spark))
        .orderBy(F.desc("count"), KEY_HASH)
        .limit(MAX_HOT_KEYS)
        .select(KEY_HASH, num_splits.alias(SPLITS))
    )


def mark_hot_keys(
    rows: DataFrame, keys: Sequence[str], hot_keys_df: DataFrame
) -> DataFrame:
    """Add each row's key hash and split count. The split count is null unless the key is hot."""
    return rows.withColumn(KEY_HASH, row_hash(keys)).join(
        F.broadcast(hot_keys_df), KEY_HASH, "left"
    )
