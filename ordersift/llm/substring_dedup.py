"""Remove word sequences that occur more than once in a corpus, using fixed-size blocks as anchors.

Each text is split into blocks of half the window size, so every window contains at least one complete block.

1. Index the blocks and probe the index with every n-gram of the same length. A block that also occurs at another
   position is an anchor. Every duplicate window contains an anchor, while most text has none.
2. Extend each anchor to a full window at every possible alignment. An extension is a match if the same word sequence
   was also produced at another position.
3. Merge overlapping matches into maximal duplicate spans.

Matches are never compared pairwise, so the cost per copy is the same whether a passage has two copies or a million.
Extensions are compared by 64-bit fingerprint within size-bounded buckets selected by a second hash, which keeps the
false positive rate below one in 10**13 at any corpus size.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame

from ordersift.llm.arrays import (
    GOLDEN_RATIO_64,
    SPANS_TYPE,
    isin_sorted,
    merge_spans,
    lengths_to_offsets,
    outside_spans_mask,
    concat_ranges,
    find_duplicate_values,
    run_start_mask,
    mix_bits,
    group_spans_by_text,
    split_words,
)
from ordersift.llm.shards import (
    DEFAULT_SHARD_BYTES,
    Fingerprints,
    Shards,
    decode_shared_tags,
)

DEFAULT_WINDOW_WORDS = 35

_RESULT_SCHEMA = (
    f"doc_id bigint, n_words bigint, n_removed bigint, spans {SPANS_TYPE}, text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    window: int = DEFAULT_WINDOW_WORDS,
    shard_bytes: int = DEFAULT_SHARD_BYTES,
) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    All occurrences are removed, including the first. For each input row, returns ``doc_id``, ``n_words``,
    ``n_removed``, the removed ``spans`` (word offsets, end exclusive) and ``text`` (the remaining words, joined by
    single spaces).

    Null or empty text has no words and produces an empty string. Each row is treated as a separate document, even if
    its ID is null or duplicated, so duplicate rows match each other. Texts are never truncated, other columns are
    ignored, and empty input produces empty output.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    shards = Shards.of(docs, shard_bytes)
    anchors_df = shards.find_shared(partial(_emit_blocks_and_probes, window), np.uint32)
    extensions_df = shards.find_shared(
        partial(_extend_anchors, window), np.uint64, anchors_df
    )
    return shards.apply(partial(_remove_repeats, window), _RESULT_SCHEMA, extensions_df)


@dataclass(frozen=True)
class _ShardWords:
    """A shard's words as a flat array, with the rolling hash of the block-length n-gram at each position."""

    words: pa.Array
    offsets: np.ndarray
    rolling: np.ndarray
    window: int
    block: int

    @classmethod
    def of(cls, docs: pa.Table, window: int) -> "_ShardWords":
        words, offsets = split_words(docs["text"].combine_chunks())
        block_size = (window + 1) // 2
        return cls(
            words,
            offsets,
            _rolling_hashes(_hash_words(words), block_size),
            window,
            block_size,
        )

    def run_positions(self, length: int) -> np.ndarray:
        """Return the start position of every n-gram of ``length`` words that lies within a single text."""
        return concat_ranges(
            self.offsets[:-1], np.maximum(np.diff(self.offsets) - length + 1, 0)
        )

    def block_positions(self) -> np.ndarray:
        """Return the start positions of each text's non-overlapping blocks."""
        return concat_ranges(
            self.offsets[:-1], np.diff(self.offsets) // self.block, self.block
        )

    def windows_around(self, block_starts: np.ndarray) -> np.ndarray:
        """Return the start positions of the windows whose first complete block is in ``block_starts``."""
        text_indices = np.searchsorted(self.offsets, block_starts, side="right") - 1
        first = np.maximum(block_starts - self.block + 1, self.offsets[text_indices])
        last = np.minimum(block_starts, self.offsets[text_indices + 1] - self.window)
        return concat_ranges(first, np.maximum(last - first + 1, 0))

    def window_tags(self, positions: np.ndarray) -> np.ndarray:
        """Fingerprint each window by combining the hashes of the two n-grams that cover it."""
        return (
            mix_bits(self.rolling[positions])
            + self.rolling[positions + self.window - self.block]
        )


def _hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )[encoded.indices.to_numpy()]


def _rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial hash, modulo 2**64, of each sliding window of ``length`` values."""
    count = max(len(values) - length + 1, 0)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), GOLDEN_RATIO_64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(
        np.full(count, pow(int(GOLDEN_RATIO_64), -1, 2**64), np.uint64)
    )
    return (prefix_sums[length:] - prefix_sums[:count]) * inverse_powers


def _emit_blocks_and_probes(
    window: int, docs: pa.Table, _: pa.Table
) -> tuple[Fingerprints, Fingerprints]:
    shard = _ShardWords.of(docs, window)
    blocks = Fingerprints.short(shard.rolling[shard.block_positions()])
    probes = Fingerprints.short(shard.rolling[shard.run_positions(shard.block)])
    # Blocks already act as probes against other shards. Exclude them from the probes to avoid self-matches.
    self_match_indices = np.searchsorted(probes.routes, blocks.routes)
    return blocks, Fingerprints(
        np.delete(probes.routes, self_match_indices),
        np.delete(probes.tags, self_match_indices),
    )


def _extend_anchors(
    window: int, docs: pa.Table, hits: pa.Table
) -> tuple[Fingerprints, None]:
    shard = _ShardWords.of(docs, window)
    block_starts = shard.block_positions()
    hashes = shard.rolling[block_starts]
    has_local_match = isin_sorted(
        hashes, find_duplicate_values(shard.rolling[shard.run_positions(shard.block)])
    )
    has_cross_shard_match = isin_sorted(
        hashes.astype(np.uint32), decode_shared_tags(hits, np.uint32)
    )
    positions = shard.windows_around(
        block_starts[has_local_match | has_cross_shard_match]
    )
    tags = shard.window_tags(positions)
    order = np.argsort(tags)
    unique_indices = order[run_start_mask(tags[order])]
    return (
        Fingerprints(shard.rolling[positions[unique_indices]], tags[unique_indices]),
        None,
    )


def _remove_repeats(window: int, docs: pa.Table, held: pa.Table) -> pa.Table:
    shard = _ShardWords.of(docs, window)
    positions = shard.run_positions(window)
    tags = shard.window_tags(positions)
    repeat_starts = positions[
        isin_sorted(
            tags,
            np.sort(
                np.concatenate(
                    [find_duplicate_values(tags), decode_shared_tags(held, np.uint64)]
                )
            ),
        )
    ]
    starts, ends = merge_spans(repeat_starts, repeat_starts + window, shard.offsets)
    spans, n_removed = group_spans_by_text(starts, ends, shard.offsets)
    n_words = np.diff(shard.offsets)
    remaining_words = shard.words.filter(
        pa.array(outside_spans_mask(starts, ends, len(shard.words)))
    )
    words_by_text = pa.ListArray.from_arrays(
        lengths_to_offsets(n_words - n_removed).astype(np.int32), remaining_words
    )
    text = pc.binary_join(words_by_text, pa.scalar(" ", remaining_words.type))
    column_names = ["doc_id", "n_words", "n_removed", "spans", "text"]
    return pa.table([docs["doc_id"], n_words, n_removed, spans, text], column_names)
