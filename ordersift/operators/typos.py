"""Find strings at edit distance 1 without pairwise comparison.

Two distinct strings differ by one inserted, deleted or substituted code point if and only if they share the prefix
and suffix around one position, where each has at most one code point. Every string therefore gets a blocking key for
each code point and each gap between code points, derived from the prefix and suffix around that position. Strings
that share a key are at edit distance 1, so there are no false positives to filter out.

Keys are generated in two stages: first for windows of about the square root of the string's length, then for the
positions inside windows whose prefix and suffix match another string's. The first stage prunes most strings, and a
long string is not hashed in full once per code point.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.functions.hashing import hash_128
from ordersift.operators.joins import lookup_join
from ordersift.operators.scratch import materialize


def typo_keys(
    df: DataFrame, id_col: str, text_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Return ``id_col`` and ``typo_key`` for distinct strings. Only rows with equal ``within`` columns share keys."""
    windows = _split_into_windows(df, id_col, text_col, within)
    shared_contexts = (
        windows.groupBy("surroundings")
        .count()
        .filter(F.col("count") > 1)
        .select("surroundings")
    )
    edit_positions = lookup_join(
        windows, shared_contexts, "surroundings", "semi"
    ).withColumn("spot", F.explode(F.sequence(F.lit(0), "last_spot")))
    edit_context = _prefix_and_suffix("window", F.col("spot"), F.col("cut"))
    return materialize(
        edit_positions.select(
            id_col, hash_128("surroundings", "spot", *edit_context).alias("typo_key")
        )
    ).rows


def _prefix_and_suffix(
    text_col: str, start: Column, length: Column
) -> tuple[Column, Column]:
    """Return the text before and after the substring of the given ``length`` at zero-based offset ``start``."""
    return F.left(text_col, start), F.substr(text_col, start + length + 1)


def _split_into_windows(
    df: DataFrame, id_col: str, text_col: str, within: Sequence[str]
) -> DataFrame:
    """Split each string into windows, once for its gaps (``cut`` 0) and once for its code points (``cut`` 1)."""
    deleted_length = F.col("cut")
    remaining_length = F.col("kept")
    width = F.col("width")
    start = F.col("start")
    return (
        df.withColumn("cut", F.explode(F.lit([0, 1])))
        .withColumn("kept", F.length(text_col) - deleted_length)
        .filter(remaining_length >= 0)
        .withColumn("width", F.ceil(F.sqrt(remaining_length + 1)).cast("int"))
        .withColumn("start", F.explode(F.sequence(F.lit(0), remaining_length, width)))
        .select(
            id_col,
            "cut",
            hash_128(
                *within,
                remaining_length,
                start,
                *_prefix_and_suffix(text_col, start, width + deleted_length)
            ).alias("surroundings"),
            F.substr(text_col, start + 1, width + deleted_length).alias("window"),
            F.least(width - 1, remaining_length - start).alias("last_spot"),
        )
    )
