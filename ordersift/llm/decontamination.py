"""Detect benchmark contamination in a corpus using Wu-Manber multi-pattern search.

The search tables are built once and broadcast to avoid shuffling the corpus. A benchmark too large for a single
broadcast is split into size-checked slices, with one pass over the corpus per slice.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordersift.llm.arrays import (
    distinct,
    from_binary,
    chunk_by_bytes,
    concat_ranges,
    run_start_mask,
    split_words,
    to_binary,
)
from ordersift.llm.corpus import filter_documents, text_or_empty
from ordersift.llm.wu_manber import WuManber
from ordersift.operators.scratch import materialize

DEFAULT_WINDOW_WORDS = 10

# The search tables take four to five times the memory of the items' text.
DEFAULT_SLICE_BYTES = 32 * 2**20

_SEARCH_CHUNK_BYTES = 4 * 2**20

# Lowercase ASCII letters, preserve ASCII digits and non-ASCII bytes, and map everything else to a space.
_NORMALIZATION_TABLE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
).lower()

_HITS_SCHEMA = "doc_id bigint, text_key bigint, n_words bigint, hit_words array<bigint>, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = DEFAULT_WINDOW_WORDS,
    slice_bytes: int = DEFAULT_SLICE_BYTES,
) -> DataFrame:
    """Search each document for every ``window``-word n-gram in the benchmark (columns ``item_id`` and ``text``).

    Items shorter than the window are matched in full. ASCII case and punctuation are ignored. Returns ``doc_id``,
    ``n_words``, ``hit_words`` (word positions covered by any match), ``item_ids`` (sorted, distinct strings) and
    ``contaminated``.

    Null and empty texts in either input have no words. Items with a null id still match but are omitted from
    ``item_ids``. Documents are deduplicated by id and text, treating a null ``doc_id`` as a regular id. Texts are
    never truncated and other columns are ignored. An empty corpus yields no rows; an empty benchmark yields no hits.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    texts = docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text_or_empty()).alias("text_key"),
        text_or_empty().cast("binary").alias("text"),
    )
    slice_results = []
    for items in _iter_benchmark_slices(benchmark, slice_bytes):
        index_broadcast = docs.sparkSession.sparkContext.broadcast(
            tuple(_Index.of(items, window))
        )
        slice_results.append(
            materialize(
                texts.mapInArrow(
                    partial(_search_batches, index_broadcast), _HITS_SCHEMA
                )
            ).rows
        )
        index_broadcast.destroy()

    def union_arrays(column: str) -> Column:
        return F.sort_array(F.array_distinct(F.flatten(F.collect_set(column)))).alias(
            column
        )

    return (
        reduce(DataFrame.union, slice_results)
        .groupBy("doc_id", "text_key", "n_words")
        .agg(union_arrays("hit_words"), union_arrays("item_ids"))
        .drop("text_key")
        .withColumn("contaminated", F.array_size("hit_words") > 0)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = DEFAULT_WINDOW_WORDS
) -> DataFrame:
    """Drop the documents flagged by ``find_contamination``, preserving all columns.

    Rows with a null id are also dropped, as are rows that share an id with a contaminated row.
    """
    return filter_documents(
        docs, find_contamination(docs, benchmark, window), ~F.bool_or("contaminated")
    )


def _iter_benchmark_slices(
    benchmark: DataFrame, slice_bytes: int
) -> Iterator[pa.Table]:
    """Hash-partition the items into one or more slices. A slice may exceed ``slice_bytes`` by less than one item."""
    columns = [
        F.col("item_id").cast("string"),
        text_or_empty().cast("binary").alias("text"),
    ]
    items = materialize(benchmark.select(*columns).distinct())
    item_bytes = F.octet_length("text") + F.coalesce(
        F.octet_length("item_id"), F.lit(0)
    )
    num_slices = max(1, math.ceil(items.size_bytes / slice_bytes))
    while True:
        sliced = items.rows.withColumn(
            "slice", F.pmod(F.xxhash64("item_id", "text"), F.lit(num_slices))
        )
        slice_loads = sliced.groupBy("slice").agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("load")
        )
        if num_slices == 1 or slice_loads.filter(F.col("load") > slice_bytes).isEmpty():
            break
        num_slices += math.ceil(num_slices / 4)
    for slice_id in range(num_slices):
        yield sliced.filter(F.col("slice") == slice_id).toArrow()


def _split_normalized_words(texts: pa.ChunkedArray) -> tuple[pa.Array, np.ndarray]:
    data, offsets = from_binary(texts)
    return split_words(
        to_binary(
            np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
            offsets,
        ).view(pa.string())
    )


class _Index(NamedTuple):
    """Search index for a benchmark slice: a ``vocabulary`` to encode words and ``WuManber`` tables per n-gram size."""

    item_ids: pa.Array
    item_offsets: np.ndarray
    vocabulary: pa.Array
    tables: list[tuple]

    @classmethod
    def of(cls, items: pa.Table, window: int) -> "_Index":
        words, offsets = _split_normalized_words(items["text"])
        encoded = words.dictionary_encode()
        word_ids = encoded.indices.to_numpy().view(np.uint32)
        word_counts = np.diff(offsets)
        ngram_lengths = np.minimum(word_counts, window)
        tables = []
        for length in distinct(ngram_lengths[ngram_lengths > 0]).tolist():
            rows = np.flatnonzero(ngram_lengths == length)
            tables.append(
                tuple(
                    WuManber.of(
                        word_ids,
                        concat_ranges(offsets[rows], word_counts[rows] - length + 1),
                        length,
                    )
                )
            )
        return cls(
            items["item_id"].combine_chunks(), offsets, encoded.dictionary, tables
        )

    def search(self, docs: pa.Table) -> pa.Table:
        """Search for benchmark n-grams and return one ``_HITS_SCHEMA`` row per document."""
        words, offsets = _split_normalized_words(docs["text"])
        word_ids = (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
            .view(np.uint32)
        )
        is_hit = np.zeros(len(words), bool)
        item_ids = [[] for _ in range(len(docs))]
        for matcher in map(WuManber._make, self.tables):
            positions, patterns = matcher.find(word_ids)
            rows = np.searchsorted(offsets, positions, side="right") - 1
            within_doc_matches = np.flatnonzero(
                positions + matcher.length <= offsets[rows + 1]
            )
            matches = within_doc_matches[np.argsort(rows[within_doc_matches])]
            for offset in range(matcher.length):
                is_hit[positions[matches] + offset] = True
            for row_matches in np.split(
                matches, np.flatnonzero(run_start_mask(rows[matches]))
            )[1:]:
                item_ids[rows[row_matches[0]]] += self._items_at(
                    matcher.origins(distinct(patterns[row_matches]))
                )

        hits = np.flatnonzero(is_hit)
        hit_offsets = np.searchsorted(hits, offsets).astype(np.int32)
        hit_words = pa.ListArray.from_arrays(
            hit_offsets, hits - np.repeat(offsets[:-1], np.diff(hit_offsets))
        )
        columns = [docs["doc_id"], docs["text_key"], np.diff(offsets), hit_words]
        names = ["doc_id", "text_key", "n_words", "hit_words", "item_ids"]
        return pa.table([*columns, pa.array(item_ids, pa.list_(pa.string()))], names)

    def _items_at(self, positions: np.ndarray) -> list[str]:
        item_indices = distinct(
            np.searchsorted(self.item_offsets, positions, side="right") - 1
        )
        return self.item_ids.take(item_indices).drop_null().to_pylist()


def _search_batches(
    sent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    index = _Index(*sent.value)
    for batch in batches:
        for chunk in chunk_by_bytes(batch["text"], _SEARCH_CHUNK_BYTES):
            yield from index.search(pa.Table.from_batches([batch[chunk]])).to_batches()
