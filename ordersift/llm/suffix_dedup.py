"""Deduplicate byte sequences across a corpus with a distributed suffix array, keeping the first occurrence.

1. Each shard selects the suffixes that cover its windows (see ``sparse_suffixes``). Suffixes with a globally unique
   anchor cannot match and are filtered out before the shuffle. Duplicates within a shard are resolved locally.
2. The remaining suffixes are range-partitioned by their leading bytes, using sampled boundaries. A boundary may fall
   within a run of equal suffixes, so a heavily duplicated passage spans several normal-sized buckets without skew.
3. Each bucket is sorted with multikey quicksort, and adjacent suffixes are compared byte by byte.
4. Only a bucket's first and last anchors can also occur in another bucket. Their windows are compared across bucket
   boundaries, with each bucket emitting the earliest occurrence of each distinct window.

Hashes are only used to find candidates. Every removal is verified by an exact byte comparison.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordersift.llm.arrays import (
    SPANS_TYPE,
    from_binary,
    isin_sorted,
    merge_spans,
    lengths_to_offsets,
    outside_spans_mask,
    find_duplicate_values,
    group_spans_by_text,
    to_binary,
)
from ordersift.llm.shards import (
    DEFAULT_SHARD_BYTES,
    Fingerprints,
    Shards,
    assign_shard,
    decode_shared_tags,
)
from ordersift.llm.sparse_suffixes import (
    ANCHOR_BYTES,
    MAX_WINDOW_BYTES,
    Anchors,
    Suffixes,
    select_anchors,
    find_repeats,
)
from ordersift.operators.scratch import materialize
from ordersift.session import get_shuffle_partitions

DEFAULT_WINDOW_BYTES = 100
DEFAULT_BUCKET_SUFFIXES = 60_000

# Rows with a non-null ``after`` are suffixes; the rest are confirmed duplicate spans. Offsets are shard-relative.
_SUFFIX_SCHEMA = "doc_key bigint, start bigint, end bigint, after binary, before binary"
# Rows with a non-null ``window`` still need a cross-bucket comparison; the rest are confirmed duplicate spans.
_MATCH_SCHEMA = "doc_key bigint, start bigint, end bigint, window binary"
_RESULT_SCHEMA = (
    f"doc_id bigint, n_bytes bigint, n_removed bigint, spans {SPANS_TYPE}, kept binary"
)


def remove_repeated_bytes(
    docs: DataFrame,
    window: int = DEFAULT_WINDOW_BYTES,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
    bucket_suffixes: int = DEFAULT_BUCKET_SUFFIXES,
) -> DataFrame:
    """Remove every sequence of ``window`` UTF-8 bytes that also starts at an earlier position in the corpus.

    Positions are ordered by ``doc_id`` and then by offset; matches never cross text boundaries. For each input row,
    returns ``doc_id``, ``n_bytes``, ``n_removed``, the removed ``spans`` (end exclusive) and ``kept``. The ``kept``
    column is binary because a span boundary may split a multi-byte character.

    Null text is treated as empty. Null IDs sort first, and rows that share an ID are ordered by the SHA-256 of their
    text, so one of several duplicate rows counts as the first occurrence. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    if not ANCHOR_BYTES <= window <= MAX_WINDOW_BYTES:
        raise ValueError(
            f"A window must have {ANCHOR_BYTES} to {MAX_WINDOW_BYTES} bytes"
        )
    shards = Shards.of(docs, shard_bytes)
    shared_anchors_df = shards.find_shared(
        partial(_emit_anchor_fingerprints, window), np.uint32
    )
    emitted = materialize(
        shards.apply(
            partial(_emit_suffixes, window, bucket_suffixes),
            _SUFFIX_SCHEMA,
            shared_anchors_df,
        )
    )

    bucket_count = max(
        get_shuffle_partitions(docs.sparkSession),
        math.ceil(emitted.count / bucket_suffixes),
    )
    buckets_df = (
        emitted.rows.filter(F.isnotnull("after"))
        .drop("end")
        .repartitionByRange(bucket_count, "after", "before", "doc_key", "start")
    )
    matches_df = materialize(
        buckets_df.mapInArrow(partial(_sort_bucket, window), _MATCH_SCHEMA)
    ).rows

    # Each bucket contributes at most one row per distinct window.
    occurrence_rank = F.row_number().over(
        Window.partitionBy("window").orderBy("doc_key", "start")
    )
    cross_bucket_duplicates_df = (
        matches_df.filter(F.isnotnull("window"))
        .withColumn("place", occurrence_rank)
        .filter(F.col("place") > 1)
    )
    span_columns = [assign_shard(F.col("doc_key"), shards.count), "start", "end"]
    duplicate_spans_df = (
        emitted.rows.filter(F.isnull("after"))
        .select(*span_columns)
        .union(matches_df.filter(F.isnull("window")).select(*span_columns))
        .union(cross_bucket_duplicates_df.select(*span_columns))
    )
    return shards.apply(_remove_spans, _RESULT_SCHEMA, duplicate_spans_df)


def _sort_and_flatten_shard(docs: pa.Table) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return a shard's sorted rows, concatenated bytes and offsets. Sorting keeps offsets consistent across stages."""
    sorted_docs = docs.sort_by("doc_key")
    return sorted_docs, *from_binary(sorted_docs["text"])


def _emit_anchor_fingerprints(
    window: int, docs: pa.Table, _: pa.Table
) -> tuple[Fingerprints, None]:
    return (
        Fingerprints.short(select_anchors(*from_binary(docs["text"]), window).hash),
        None,
    )


def _emit_suffixes(
    window: int, batch: int, docs: pa.Table, shared_leads: pa.Table
) -> pa.Table:
    docs, data, offsets = _sort_and_flatten_shard(docs)
    doc_keys = docs["doc_key"].to_numpy()

    def build_table(
        start: np.ndarray, end: np.ndarray, suffix_columns: dict[str, pa.Array]
    ) -> pa.Table:
        doc_key = doc_keys[np.searchsorted(offsets, start, side="right") - 1]
        return pa.table(
            {"doc_key": doc_key, "start": start, "end": end, **suffix_columns}
        )

    anchors = select_anchors(data, offsets, window)
    is_duplicate = _mark_duplicate_suffixes(data, anchors, window, batch)
    starts, ends = merge_spans(
        anchors.start[is_duplicate], anchors.end[is_duplicate], offsets
    )
    tables = [
        build_table(
            starts,
            ends,
            dict.fromkeys(["after", "before"], pa.nulls(len(starts), pa.binary())),
        )
    ]

    anchors = anchors[~is_duplicate]
    has_cross_shard_match = isin_sorted(
        anchors.hash.astype(np.uint32), decode_shared_tags(shared_leads, np.uint32)
    )
    anchors = anchors[
        has_cross_shard_match
        | isin_sorted(anchors.hash, find_duplicate_values(anchors.hash))
    ]
    for batch_start in range(0, len(anchors), batch):
        batch_anchors = anchors[batch_start : batch_start + batch]
        tables.append(
            build_table(
                batch_anchors.start,
                batch_anchors.end,
                Suffixes.cut(data, batch_anchors, window).to_arrow(),
            )
        )
    return pa.concat_tables(tables)


def _mark_duplicate_suffixes(
    data: np.ndarray, anchors: Anchors, window: int, batch: int
) -> np.ndarray:
    """Mark suffixes that duplicate an earlier one in the shard.

    The first occurrence in each batch is left unmarked and resolved in the bucket stage.
    """
    candidates = np.flatnonzero(
        isin_sorted(anchors.hash, find_duplicate_values(anchors.hash))
    )
    candidates = candidates[np.argsort(anchors.hash[candidates], kind="stable")]
    is_duplicate = np.zeros(len(anchors), bool)
    for batch_start in range(0, len(candidates), batch):
        batch_indices = candidates[batch_start : batch_start + batch]
        order, _, same_as_previous = Suffixes.cut(
            data, anchors[batch_indices], window
        ).sort()
        is_duplicate[batch_indices[order]] = same_as_previous
    return is_duplicate


def _sort_bucket(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    nonempty_batches = [batch for batch in batches if batch.num_rows]
    if not nonempty_batches:
        return
    bucket = pa.Table.from_batches(nonempty_batches).sort_by(
        [("doc_key", "ascending"), ("start", "ascending")]
    )
    suffixes = Suffixes.from_arrow(bucket, window)
    doc_key = bucket["doc_key"].to_numpy()
    anchor_positions = bucket["start"].to_numpy() + suffixes.before_length
    column_names = ["doc_key", "start", "end", "window"]

    repeat_mask, boundary_mask = find_repeats(suffixes, window)
    # Every window of a suffix contains its anchor, so its duplicate windows form one contiguous span.
    match_indices = np.flatnonzero(repeat_mask.any(axis=0))
    start = anchor_positions[match_indices] - (
        len(repeat_mask) - 1 - repeat_mask[::-1, match_indices].argmax(axis=0)
    )
    end = (
        anchor_positions[match_indices]
        - repeat_mask[:, match_indices].argmax(axis=0)
        + window
    )
    yield pa.record_batch(
        [doc_key[match_indices], start, end, pa.nulls(len(match_indices), pa.binary())],
        column_names,
    )

    for anchor_offset in np.flatnonzero(boundary_mask.any(axis=1)):
        suffix_indices = np.flatnonzero(boundary_mask[anchor_offset])
        boundary_windows = to_binary(
            suffixes[suffix_indices].window_bytes(anchor_offset, window).ravel(),
            np.arange(len(suffix_indices) + 1) * window,
        )
        start = anchor_positions[suffix_indices] - anchor_offset
        yield pa.record_batch(
            [doc_key[suffix_indices], start, start + window, boundary_windows],
            column_names,
        )


def _remove_spans(docs: pa.Table, removed: pa.Table) -> pa.Table:
    docs, data, offsets = _sort_and_flatten_shard(docs)
    starts, ends = merge_spans(
        removed["start"].to_numpy(), removed["end"].to_numpy(), offsets
    )
    spans, n_removed = group_spans_by_text(starts, ends, offsets)
    n_bytes = np.diff(offsets)
    remaining_bytes = to_binary(
        data[outside_spans_mask(starts, ends, len(data))],
        lengths_to_offsets(n_bytes - n_removed),
    )
    column_names = ["doc_id", "n_bytes", "n_removed", "spans", "kept"]
    return pa.table(
        [docs["doc_id"], n_bytes, n_removed, spans, remaining_bytes], column_names
    )
