"""Joins that handle skewed keys and do not require either side to be small."""

import re
from collections.abc import Callable, Iterable, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from ordersift.functions.hashing import row_hash
from ordersift.functions.text import quote_name
from ordersift.operators.hot_keys import (
    KEY_HASH,
    SPLITS,
    hot_keys_from_counts,
    hot_keys,
    mark_hot_keys,
    get_hot_key_threshold,
)
from ordersift.operators.scratch import Stored, materialize

type Table = DataFrame | Stored
type Keys = str | Sequence[str]

GROUP_ROWS = "_group_rows"

_SALT = "_salt"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)


def lookup_join(df: DataFrame, table: Table, on: Keys, how: str = "left") -> DataFrame:
    """Join ``df`` to a lookup table with one row per key. ``how`` is ``left``, ``inner``, ``semi`` or ``anti``.

    The table is materialized first to measure its size. It is broadcast if it is within the session's broadcast
    threshold; otherwise a shuffle join is used, salting any hot keys. Join key types must match on both sides.
    """
    return _lookup_join(
        df, table, _as_list(on), how, partial(hot_keys, df, _as_list(on))
    )


def lookup_join_by_id(
    df: DataFrame, table: Table, on: Keys, how: str = "left"
) -> DataFrame:
    """Run a ``lookup_join`` on a key that is also unique in ``df``, skipping the hot key detection pass."""
    return _lookup_join(df, table, _as_list(on), how, find_hot=None)


def lookup_join_all(
    df: DataFrame, tables: Iterable[tuple[Table, Keys]], like: DataFrame | None = None
) -> DataFrame:
    """Run a left ``lookup_join`` to each table. Hot keys are detected on the original input, so no join runs twice.

    If ``df`` is expensive to compute, pass a cheaper DataFrame with the same keys as ``like`` to use for detection.
    """
    joined_df = df
    key_source_df = df if like is None else like
    for table, on in tables:
        joined_df = _lookup_join(
            joined_df,
            table,
            _as_list(on),
            "left",
            partial(hot_keys, key_source_df, _as_list(on)),
        )
    return joined_df


def with_group_aggregates(
    df: DataFrame, on: Keys, *aggregates: Column, having: Column | None = None
) -> DataFrame:
    """Add per-group aggregates to each row, like a window function, but without shuffling a group into one task.

    Only rows whose group satisfies ``having``, which may also reference ``GROUP_ROWS``, are kept. Keys must not be
    null. Hot keys are derived from the group sizes, which avoids an extra pass over the input.
    """
    keys = _as_list(on)
    group_size = F.col(GROUP_ROWS)
    observation = Observation()
    groups = df.groupBy(keys).agg(F.count("*").alias(GROUP_ROWS), *aggregates)
    groups = groups if having is None else groups.filter(having)
    stored_groups = materialize(
        groups.observe(observation, F.zeroifnull(F.max(group_size)).alias("largest"))
    )

    def find_hot_keys() -> DataFrame:
        hot_groups = stored_groups.rows.filter(
            group_size > get_hot_key_threshold(df.sparkSession)
        )
        return hot_keys_from_counts(
            hot_groups.groupBy(row_hash(keys).alias(KEY_HASH)).agg(
                F.sum(group_size).alias("count")
            )
        )

    is_skewed = observation.get["largest"] > get_hot_key_threshold(df.sparkSession)
    return _lookup_join(
        df, stored_groups, keys, "inner", find_hot_keys if is_skewed else None
    ).drop(GROUP_ROWS)


def _as_list(on: Keys) -> list[str]:
    return [on] if isinstance(on, str) else list(on)


def _lookup_join(
    df: DataFrame,
    table: Table,
    keys: list[str],
    how: str,
    find_hot: Callable[[], DataFrame] | None,
) -> DataFrame:
    stored_table = table if isinstance(table, Stored) else materialize(table)
    if stored_table.size_bytes <= _get_broadcast_threshold(df.sparkSession):
        return df.join(F.broadcast(stored_table.rows), keys, how)
    if find_hot and (hot_key_table := materialize(find_hot())).count:
        return _salted_join(df, stored_table.rows, keys, how, hot_key_table)
    # The merge hints stop Spark from auto-broadcasting the table based on its compressed file size.
    return df.join(stored_table.rows.hint("merge"), keys, how)


def _salted_join(
    df: DataFrame, table: DataFrame, keys: list[str], how: str, hot_key_table: Stored
) -> DataFrame:
    """Run a shuffle join that salts the hot keys of ``df`` and replicates their lookup rows for every salt value."""
    num_splits = F.coalesce(SPLITS, F.lit(1))
    # The partition id spreads out exact duplicates. Unlike a random salt, it is stable across task retries.
    salt = (
        F.pmod(F.xxhash64(*map(quote_name, df.columns)), num_splits)
        + F.spark_partition_id()
    ) % num_splits
    salted_df = (
        mark_hot_keys(df, keys, hot_key_table.rows)
        .withColumn(_SALT, salt)
        .drop(KEY_HASH, SPLITS)
    )
    replicated_df = mark_hot_keys(table, keys, hot_key_table.rows).withColumn(
        _SALT, F.explode(F.sequence(F.lit(0), num_splits - 1))
    )
    return salted_df.join(
        replicated_df.drop(KEY_HASH, SPLITS).hint("merge"), [*keys, _SALT], how
    ).drop(_SALT)


def bucket_mates(
    members: DataFrame, bucket_col: str, member_col: str, block_size: int = 256
) -> DataFrame:
    """Return the pairs of members that share a bucket, as ``a`` < ``b``, once per shared bucket.

    Intended for buckets of matches or likely matches, so that the cost is proportional to the output size.
    Each bucket is split into blocks, and each pair of blocks is a separate join key: a single task numbers the
    members of a large bucket, but pair generation is distributed across the cluster.
    """
    bucket_window = Window.partitionBy(bucket_col).orderBy(member_col)
    unbounded_window = bucket_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    blocks = materialize(
        members.withColumns(
            {
                "place": F.row_number().over(bucket_window),
                "size": F.count("*").over(unbounded_window),
            }
        )
        .filter(F.col("size") > 1)
        .groupBy(
            bucket_col,
            F.ceil(F.col("place") / block_size).alias("block"),
            F.ceil(F.col("size") / block_size).alias("blocks"),
        )
        .agg(F.collect_list(member_col).alias("members"))
    ).rows
    left_blocks = blocks.select(
        bucket_col,
        F.col("block").alias("block_a"),
        F.explode(F.sequence("block", "blocks")).alias("block_b"),
        F.col("members").alias("a"),
    )
    right_blocks = blocks.select(
        bucket_col,
        F.explode(F.sequence(F.lit(1), "block")).alias("block_a"),
        F.col("block").alias("block_b"),
        F.col("members").alias("b"),
    )
    return (
        left_blocks.join(right_blocks.hint("merge"), [bucket_col, "block_a", "block_b"])
        .select(F.explode("a").alias("a"), "b")
        .select("a", F.explode("b").alias("b"))
        .filter(F.col("a") < F.col("b"))
    )
