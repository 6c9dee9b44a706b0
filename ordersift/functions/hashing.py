"""Hash expressions that provide compact keys for wide values in shuffles and sketches."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def row_hash(columns: Sequence[str]) -> Column:
    """Compute a 64-bit row hash for sketches and partitioning.

    ``xxhash64`` skips nulls, so each column's null flag is hashed too; otherwise rows such as ``(x, null)`` and
    ``(null, x)`` would collide.
    """
    return F.xxhash64(
        *(part for name in columns for part in (F.isnull(name), F.col(name)))
    )


def row_digest(columns: Sequence[str]) -> Column:
    """Compute the 32-byte SHA-256 digest of string columns, for use where equal digests must imply equal rows."""
    return F.unhex(F.sha2(F.to_json(F.array(*columns)), 256))


def hash_128(*columns: Column | str) -> Column:
    """Compute a fast 128-bit hash of non-null columns. Accidental collisions are negligible for trillions of keys."""
    return F.struct(
        F.xxhash64(F.lit(1), *columns).alias("high"),
        F.xxhash64(F.lit(2), *columns).alias("low"),
    )
