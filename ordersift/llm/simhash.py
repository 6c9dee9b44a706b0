"""Group near-duplicate documents by SimHash fingerprint (Charikar 2002; Manku, Jain and Das Sarma 2007).

Exact duplicates share a fingerprint, which is searched only once. Distinct fingerprints are partitioned into cells that
fit in one task, and each cell is searched with a Gray-order index. Partitioning loses no matches: by the pigeonhole
principle, two fingerprints within Hamming distance ``d`` agree on at least one of ``d + 1`` bands, and a fingerprint is
assigned to a cell for each band. Oversized buckets are split recursively on their remaining bits in the same way.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordersift.llm.arrays import distinct
from ordersift.llm.corpus import filter_documents, text_or_empty
from ordersift.llm.gray_index import GrayIndex
from ordersift.operators.components import connected_components
from ordersift.operators.joins import (
    lookup_join,
    lookup_join_by_id,
    with_group_aggregates,
)
from ordersift.operators.scratch import materialize

DEFAULT_SHINGLE_WORDS = 3
DEFAULT_MAX_DISTANCE = 3
DEFAULT_CELL_SIZE = 4096

_SHINGLE_SEED = 42
_BITS = 64
_EXTENDED_MASKS_TYPE = "map<bigint, array<bigint>>"


def simhash(text: bytes, shingle_words: int = DEFAULT_SHINGLE_WORDS) -> int:
    """Compute the signed 64-bit SimHash of UTF-8 text: the bits set in more than half of its shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Text shorter than a shingle forms one shingle, and text with no words hashes to 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(words[offset:] for offset in range(min(shingle_words, len(words)))),
            strict=False
        ),
    )
    hashes = np.frombuffer(
        b"".join(map(xxhash.xxh64_digest, shingles, repeat(_SHINGLE_SEED))), np.uint8
    )
    bits = np.unpackbits(hashes).reshape(-1, _BITS)
    return int.from_bytes(
        np.packbits(bits.sum(axis=0, dtype=np.uint32) > len(bits) // 2).tobytes(),
        signed=True,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
    cell_size: int = DEFAULT_CELL_SIZE,
) -> DataFrame:
    """Group near-duplicates, returning ``doc_id``, ``fingerprint`` and ``component_id`` for each input row.

    Documents are connected if their fingerprints are within Hamming distance ``max_distance``, and ``component_id`` is
    the smallest ID in the connected component. Null and empty texts have fingerprint 0 and are matched like any other.
    Rows with a null ID are grouped too, but ``component_id`` is null only if every ID in the component is null.
    Duplicate rows are preserved, texts are never truncated, other columns are ignored, and empty input produces empty
    output.
    """
    texts_df = docs.select(
        F.col("doc_id").cast("bigint"), text_or_empty().cast("binary").alias("text")
    )
    fingerprints_df = materialize(
        texts_df.mapInArrow(
            partial(_compute_fingerprints, shingle_words),
            "doc_id bigint, fingerprint bigint",
        )
    ).rows
    return fingerprint_groups(fingerprints_df, max_distance, cell_size)


def fingerprint_groups(
    fingerprints_df: DataFrame,
    max_distance: int = DEFAULT_MAX_DISTANCE,
    cell_size: int = DEFAULT_CELL_SIZE,
) -> DataFrame:
    """Compute ``near_duplicate_groups`` from a materialized table of ``doc_id`` and ``fingerprint``."""
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    ).rows

    cells_df = _partition_into_cells(
        distinct_df.select("fingerprint"), max_distance, cell_size
    )
    edges_df = cells_df.groupBy("cell").applyInArrow(
        lambda cell: _build_spanning_edges(cell, max_distance), "a bigint, b bigint"
    )
    groups_df = connected_components(edges_df).toDF("fingerprint", "group")
    connected_df = materialize(
        lookup_join_by_id(distinct_df, groups_df, "fingerprint", "inner")
    ).rows
    labels_df = with_group_aggregates(
        connected_df, "group", F.min("first_id").alias("name")
    ).select("fingerprint", "name")

    components_df = (
        distinct_df.union(labels_df)
        .groupBy("fingerprint")
        .agg(F.min("first_id").alias("component_id"))
    )
    return lookup_join(fingerprints_df, components_df, "fingerprint").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = DEFAULT_SHINGLE_WORDS,
    max_distance: int = DEFAULT_MAX_DISTANCE,
) -> DataFrame:
    """Keep the rows with the smallest ID in each group from ``near_duplicate_groups``, preserving all columns.

    Rows with a null ID are dropped. Rows that share an ID are kept or dropped together.
    """
    groups_df = near_duplicate_groups(docs, shingle_words, max_distance)
    return filter_documents(
        docs, groups_df, F.bool_or(F.col("doc_id") == F.col("component_id"))
    )


def _compute_fingerprints(
    shingle_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        fingerprints = pa.array(
            [simhash(text.as_py(), shingle_words) for text in batch["text"]], pa.int64()
        )
        yield pa.record_batch(
            [batch["doc_id"], fingerprints], ["doc_id", "fingerprint"]
        )


def _extend_mask(mask: int, band_count: int) -> list[int]:
    """Split the signed mask's unset bits into ``band_count`` bands and return one extended mask per band."""
    unset_bits = [
        1 << bit if bit < _BITS - 1 else -(1 << bit)
        for bit in range(_BITS)
        if not mask >> bit & 1
    ]
    return [mask | sum(unset_bits[band::band_count]) for band in range(band_count)]


def _partition_into_cells(
    fingerprints_df: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return ``cell`` and ``fingerprint`` rows such that any two fingerprints within ``max_distance`` share a cell."""
    band_count = max_distance + 1
    # A bucket with more distinct fingerprints than this has at least one unmasked bit for each band.
    max_bucket_size = max(cell_size, 2**band_count)
    bucket_key = ["mask", "shared_bits"]
    pending_df, masks = fingerprints_df.withColumn("mask", F.lit(0).cast("bigint")), [0]
    assigned_dfs, entry_count = [], 0
    while True:
        extended_masks = F.map_from_arrays(
            F.lit(masks), F.lit([_extend_mask(mask, band_count) for mask in masks])
        )
        exploded_df = pending_df.select(
            "fingerprint",
            F.explode(extended_masks.cast(_EXTENDED_MASKS_TYPE)[F.col("mask")]).alias(
                "mask"
            ),
        )
        entries = materialize(
            exploded_df.withColumn(
                "shared_bits", F.col("fingerprint").bitwiseAND(F.col("mask"))
            )
        )
        entry_count += entries.count
        oversized_buckets = materialize(
            entries.rows.groupBy(bucket_key)
            .count()
            .filter(F.col("count") > max_bucket_size)
            .drop("count")
        )
        assigned_dfs.append(
            lookup_join(entries.rows, oversized_buckets, bucket_key, "anti")
        )
        if not oversized_buckets.count:
            break
        pending_df = lookup_join(entries.rows, oversized_buckets, bucket_key, "semi")
        # Safe to collect: the possible masks depend only on max_distance, not on the row count.
        masks = [
            row.mask
            for row in oversized_buckets.rows.select("mask").distinct().collect()
        ]
    cell = F.pmod(
        F.xxhash64(*bucket_key), F.lit(max(1, math.ceil(entry_count / cell_size)))
    )
    return reduce(DataFrame.unionByName, assigned_dfs).select(
        cell.alias("cell"), "fingerprint"
    )


def _build_spanning_edges(cell: pa.Table, max_distance: int) -> pa.Table:
    """Connect each fingerprint to its component's root in the cell, so even dense components need only O(n) edges."""
    index = GrayIndex(distinct(cell["fingerprint"].to_numpy().view(np.uint64)))
    members = index.leaves.view(np.int64)
    roots = members[index.groups(max_distance)]
    return pa.table({"a": members[members != roots], "b": roots[members != roots]})
