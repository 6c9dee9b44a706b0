"""Duplicate and near-duplicate file detection. Files are compared as unordered sets of distinct rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordersift.functions.hashing import row_digest, row_hash, hash_128
from ordersift.operators.joins import bucket_mates, lookup_join
from ordersift.operators.scratch import materialize
from ordersift.schema import ORDER_COLUMNS

# Recall is close to 100% at the target similarity. Any pair found at or above the minimum similarity is reported.
TARGET_SIMILARITY = 0.7
MIN_REPORTED_SIMILARITY = 0.5

# Two files of similarity s share an LSH band with probability 1 - (1 - s^4)^24: 99.86% at 0.7, 0.24% at 0.1.
_BANDS = 24
_HASHES_PER_BAND = 4

# Sketches of 2^10 hashes are exact for small files and have a standard error under 0.016 for larger ones.
_LOG_SKETCH_SIZE = 10


def find_reuploaded_files(feed: DataFrame) -> DataFrame:
    """Return files that duplicate an earlier file, each with the key of the earliest file with that content."""
    hashed_rows = feed.withColumn("digest", row_digest(ORDER_COLUMNS))
    min_landed_at = F.min("landed_at").alias("landed_at")
    files = materialize(
        hashed_rows.groupBy("object_key", "digest")
        .agg(min_landed_at)
        .groupBy("object_key")
        .agg(
            min_landed_at,
            F.count("*").alias("distinct_rows"),
            _set_digest(F.col("digest")).alias("content"),
        )
    ).rows
    original_key = F.min_by("object_key", F.struct("landed_at", "object_key"))
    duplicate_groups = (
        files.groupBy("content", "distinct_rows")
        .agg(original_key.alias("original_key"), F.count("*").alias("files"))
        .filter(F.col("files") > 1)
    )
    return (
        lookup_join(files, duplicate_groups, ["content", "distinct_rows"], "inner")
        .filter(F.col("object_key") != F.col("original_key"))
        .select("object_key", "original_key", "distinct_rows")
    )


def _set_digest(digest: Column) -> Column:
    """Sum each 32-bit word across digests. Sums are order-independent, so no task has to hold a whole file."""
    words = (
        F.conv(F.hex(F.substring(digest, start, 4)), 16, 10).cast("bigint")
        for start in range(1, 32, 4)
    )
    return F.array(*map(F.sum, words))


def approx_overlapping_files(feed: DataFrame) -> DataFrame:
    """Return pairs of files that share most of their rows, with their estimated Jaccard similarity.

    MinHash LSH generates candidate pairs and theta sketches score them. Identical files are deduplicated for scoring.
    """
    rows = materialize(
        feed.select("object_key", row_hash(ORDER_COLUMNS).alias("row")).distinct()
    ).rows
    candidates = _sketch_files(
        lookup_join(rows, _find_candidate_files(rows), "object_key", "semi")
    )
    # Numbering n identical files in one task is cheap compared with emitting their n * (n - 1) / 2 pairs.
    copy_no = F.row_number().over(Window.partitionBy("content").orderBy("object_key"))
    copy_count = F.count("*").over(Window.partitionBy("content"))
    files = materialize(
        candidates.withColumns({"copy_no": copy_no, "copies": copy_count.cast("int")})
    ).rows

    pairs = _find_similar_content_pairs(files.filter(F.col("copy_no") == 1))
    for side in ("a", "b"):
        file_keys = files.select(
            F.col("content").alias(side),
            "copy_no",
            F.col("object_key").alias(f"file_{side}"),
        )
        exploded_pairs = pairs.withColumn(
            "copy_no", F.explode(F.sequence(F.lit(1), f"copies_{side}"))
        )
        pairs = exploded_pairs.join(file_keys, [side, "copy_no"])
    similar_pairs = pairs.select(
        F.least("file_a", "file_b"), F.greatest("file_a", "file_b"), "similarity"
    )
    duplicate_files = files.filter(F.col("copies") > 1)
    identical_pairs = bucket_mates(duplicate_files, "content", "object_key").withColumn(
        "similarity", F.lit(1.0)
    )
    return similar_pairs.union(identical_pairs).toDF(
        "key_a", "key_b", "approx_similarity"
    )


def _find_candidate_files(rows: DataFrame) -> DataFrame:
    """Return files that share enough distinct rows with other files to possibly reach the target similarity.

    Few files pass this prefilter. It also prevents skew from a very common row putting many small files into the
    same LSH bucket: files that pass on such rows alone are similar enough to be reported.
    """
    file_id = F.xxhash64("object_key")
    row_frequencies = rows.groupBy("row").agg(
        F.count("*").alias("files"), F.min(file_id).alias("file")
    )
    unshared_counts = (
        row_frequencies.filter(F.col("files") == 1)
        .groupBy("file")
        .agg(F.count("*").alias("own_rows"))
    )
    sizes = (
        rows.groupBy("object_key")
        .agg(F.count("*").alias("size"))
        .withColumn("file", file_id)
    )
    shared_ratio = (F.col("size") - F.zeroifnull("own_rows")) / F.col("size")
    return (
        sizes.join(unshared_counts, "file", "left")
        .filter(shared_ratio >= TARGET_SIMILARITY)
        .select("object_key")
    )


def _sketch_files(rows: DataFrame) -> DataFrame:
    """Return one row per file with its MinHash ``bands``, theta ``sketch`` and a ``content`` hash of both."""
    minhashes = [
        F.min(F.xxhash64(F.lit(seed), "row"))
        for seed in range(_BANDS * _HASHES_PER_BAND)
    ]
    bands = (F.xxhash64(*minhashes[band::_BANDS]) for band in range(_BANDS))
    files = rows.groupBy("object_key").agg(
        F.array(*bands).alias("bands"),
        F.theta_sketch_agg("row", _LOG_SKETCH_SIZE).alias("sketch"),
    )
    return files.withColumn("content", hash_128("bands", "sketch"))


def _find_similar_content_pairs(sketches: DataFrame) -> DataFrame:
    """Return content pairs (``a``, ``b``) that share a band and meet the similarity threshold, with copy counts."""
    bands = sketches.select("content", F.explode("bands").alias("band"))
    pairs = bucket_mates(bands, "band", "content").distinct()
    for side in ("a", "b"):
        renamed = sketches.select("content", "sketch", "copies").toDF(
            side, f"sketch_{side}", f"copies_{side}"
        )
        pairs = pairs.join(renamed, side)
    # Intersect with the union sketch so that the numerator and denominator come from the same sample.
    union = F.theta_union("sketch_a", "sketch_b", _LOG_SKETCH_SIZE)
    intersection = F.theta_intersection(
        union, F.theta_intersection("sketch_a", "sketch_b")
    )
    similarity = F.theta_sketch_estimate(intersection) / F.theta_sketch_estimate(union)
    scored_pairs = pairs.select(
        "a", "b", "copies_a", "copies_b", similarity.alias("similarity")
    )
    return scored_pairs.filter(F.col("similarity") >= MIN_REPORTED_SIMILARITY)
