"""Sample a sparse set of suffixes covering every window of a text, and sort them to find duplicate windows.

Each window is represented by the suffix starting at its *anchor* (minimizer): the substring of length ``ANCHOR_BYTES``
with the smallest hash in the window. Identical windows select the same anchor at the same offset, and adjacent windows
usually share one, so a few percent of the suffixes are enough to find every duplicate. Each suffix is truncated at the
end of its last window and stored with the preceding bytes back to the start of its first window.
"""

from dataclasses import dataclass, fields

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from ordersift.llm.arrays import (
    GOLDEN_RATIO_64,
    from_binary,
    lengths_to_offsets,
    outside_spans_mask,
    run_start_mask,
    mix_bits,
    to_binary,
)
from ordersift.llm.multikey import (
    KEY_BYTES,
    common_prefix_lengths,
    multikey_quicksort,
    padded_width,
)

ANCHOR_BYTES = 3 * KEY_BYTES
MAX_WINDOW_BYTES = 1024

# Process windows in chunks that fit in the CPU cache. An offset within a chunk fits in the low bits of a hash.
_CHUNK_BYTES = 2**16 - MAX_WINDOW_BYTES
_POSITION_MASK = np.uint64(2**16 - 1)


@dataclass(frozen=True)
class _SuffixColumns:
    """Parallel arrays with one entry per suffix."""

    def __getitem__(self, index: np.ndarray | slice):
        return type(self)(
            *(getattr(self, column.name)[index] for column in fields(self))
        )

    def __len__(self) -> int:
        return len(getattr(self, fields(self)[0].name))


@dataclass(frozen=True)
class Anchors(_SuffixColumns):
    """Selected anchors, each with its position, the byte range (``start`` to ``end``) of its windows, and its hash."""

    position: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray


def select_anchors(data: np.ndarray, offsets: np.ndarray, window: int) -> Anchors:
    """Return anchors, in position order, covering every window that does not cross a text boundary in ``offsets``."""
    is_window_start = outside_spans_mask(
        np.maximum(offsets[1:] - window + 1, offsets[:-1]), offsets[1:], len(data)
    )
    chunk_anchors = [(*np.zeros((3, 0), np.int64), np.zeros(0, np.uint64))]
    for chunk_start in range(0, len(data) - window + 1, _CHUNK_BYTES):
        hashes = _hash_anchors(
            data[chunk_start : chunk_start + _CHUNK_BYTES + window - 1]
        )
        packed_keys = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minimizers = _sliding_minimum(packed_keys, window - ANCHOR_BYTES + 1)
        is_valid = is_window_start[chunk_start : chunk_start + len(minimizers)]
        first = np.flatnonzero(run_start_mask(minimizers) | run_start_mask(is_valid))
        last = np.append(first[1:], len(minimizers)) - 1
        first, last = first[is_valid[first]], last[is_valid[first]]
        positions = (minimizers[first] & _POSITION_MASK).astype(np.int64)
        chunk_anchors.append(
            (
                chunk_start + positions,
                chunk_start + first,
                chunk_start + last + window,
                mix_bits(hashes[positions]),
            )
        )
    return Anchors(*map(np.concatenate, zip(*chunk_anchors, strict=True)))


def _hash_anchors(chunk: np.ndarray) -> np.ndarray:
    keys = mix_bits(sliding_window_view(chunk, KEY_BYTES).view("<u8")[:, 0])
    count = len(chunk) - ANCHOR_BYTES + 1
    hashes = keys[:count] * GOLDEN_RATIO_64
    for shift in range(KEY_BYTES, ANCHOR_BYTES, KEY_BYTES):
        hashes += keys[shift : shift + count]
        hashes *= GOLDEN_RATIO_64
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width += step
    return values


@dataclass(frozen=True)
class Suffixes(_SuffixColumns):
    """Suffix bytes as zero-padded rows: ``after`` reads forward from the anchor position, ``before`` backward."""

    after: np.ndarray
    after_length: np.ndarray
    before: np.ndarray
    before_length: np.ndarray

    @classmethod
    def cut(cls, data: np.ndarray, anchors: Anchors, window: int) -> "Suffixes":
        """Extract the suffix at each anchor from ``data``."""
        after_length = anchors.end - anchors.position
        before_length = anchors.position - anchors.start
        return cls(
            _gather_padded_rows(data, anchors.position, after_length, window),
            after_length,
            _gather_padded_rows(
                data[::-1],
                len(data) - anchors.position,
                before_length,
                window - ANCHOR_BYTES,
            ),
            before_length,
        )

    @classmethod
    def from_arrow(cls, table: pa.Table, window: int) -> "Suffixes":
        """Deserialize the columns produced by ``to_arrow``."""
        after, after_offsets = from_binary(table["after"])
        before, before_offsets = from_binary(table["before"])
        return cls(
            _gather_padded_rows(
                after, after_offsets[:-1], np.diff(after_offsets), window
            ),
            np.diff(after_offsets),
            _gather_padded_rows(
                before,
                before_offsets[:-1],
                np.diff(before_offsets),
                window - ANCHOR_BYTES,
            ),
            np.diff(before_offsets),
        )

    def to_arrow(self) -> dict[str, pa.Array]:
        """Serialize ``after`` and ``before`` to Arrow columns without padding."""
        return {
            "after": _strip_padding(self.after, self.after_length),
            "before": _strip_padding(self.before, self.before_length),
        }

    def sort(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sort indices, the longest common prefix (LCP) array and a duplicate mask.

        The last two are in sorted order and compare each suffix with the previous one.
        """
        lengths = (
            np.column_stack([self.after_length, self.before_length])
            .astype(">u4")
            .view(np.uint8)
        )
        sort_keys = np.hstack([self.after, self.before, lengths])
        order = multikey_quicksort(sort_keys)
        lcp = common_prefix_lengths(sort_keys[order])
        return order, lcp, lcp == sort_keys.shape[1]

    def has_window(self, anchor_offset: int | np.ndarray, window: int) -> np.ndarray:
        """Return whether each suffix covers the window starting ``anchor_offset`` bytes before its anchor."""
        return (anchor_offset <= self.before_length) & (
            window - anchor_offset <= self.after_length
        )

    def window_bytes(self, anchor_offset: int, window: int) -> np.ndarray:
        """Return the window starting ``anchor_offset`` bytes before each anchor, one row per suffix."""
        return np.hstack(
            [
                self.before[:, :anchor_offset][:, ::-1],
                self.after[:, : window - anchor_offset],
            ]
        )


def _gather_padded_rows(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, max_length: int
) -> np.ndarray:
    width = padded_width(max(max_length, 1))
    rows = sliding_window_view(
        np.concatenate([data, np.zeros(width, np.uint8)]), width
    )[starts]
    rows *= np.arange(width) < lengths[:, None]
    return rows


def _strip_padding(rows: np.ndarray, lengths: np.ndarray) -> pa.Array:
    return to_binary(
        rows[np.arange(rows.shape[1]) < lengths[:, None]], lengths_to_offsets(lengths)
    )


def find_repeats(suffixes: Suffixes, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Sort a bucket of suffixes to find duplicate windows. The input must be in corpus order.

    Returns two boolean matrices with one row per anchor offset and one column per suffix. The first marks windows that
    also occur in an earlier suffix. The second marks the remaining windows of the bucket's smallest and largest
    anchors, whose suffixes may continue into an adjacent bucket.
    """
    order, lcp, is_duplicate = suffixes.sort()
    anchor_ids = np.cumsum(lcp < ANCHOR_BYTES)
    window_mask = suffixes.has_window(
        np.arange(window - ANCHOR_BYTES + 1)[:, None], window
    )
    repeat_mask = np.zeros_like(window_mask)
    repeat_mask[:, order[is_duplicate]] = window_mask[:, order[is_duplicate]]
    shares_anchor = ~is_duplicate & (
        np.bincount(anchor_ids, weights=~is_duplicate)[anchor_ids] > 1
    )
    candidates = order[shares_anchor]
    repeat_mask[:, candidates] = _find_partial_repeats(
        suffixes[candidates],
        candidates,
        anchor_ids[shares_anchor],
        lcp[shares_anchor],
        window,
    )
    at_boundary = np.zeros(len(suffixes), bool)
    at_boundary[order] = (anchor_ids == anchor_ids[0]) | (anchor_ids == anchor_ids[-1])
    return repeat_mask, window_mask & ~repeat_mask & at_boundary


def _find_partial_repeats(
    sorted_suffixes: Suffixes,
    corpus_ranks: np.ndarray,
    anchor_ids: np.ndarray,
    forward_lcp: np.ndarray,
    window: int,
) -> np.ndarray:
    """Mark windows that occurred earlier, among sorted suffixes that share an anchor but are not identical.

    Two windows are equal if their suffixes have a long enough common prefix both forward and backward from the anchor.
    """
    backward_keys = np.hstack(
        [anchor_ids.astype(">u8")[:, None].view(np.uint8), sorted_suffixes.before]
    )
    backward_order = multikey_quicksort(backward_keys)
    backward_lcp = common_prefix_lengths(backward_keys[backward_order]) - KEY_BYTES
    backward_group_ids = np.zeros(len(sorted_suffixes), np.int64)
    corpus_order = np.argsort(corpus_ranks)
    repeat_mask = np.zeros((window - ANCHOR_BYTES + 1, len(sorted_suffixes)), bool)
    for anchor_offset, mask_row in enumerate(repeat_mask):
        backward_group_ids[backward_order] = np.cumsum(backward_lcp < anchor_offset)
        window_group_ids = (
            np.cumsum(forward_lcp < window - anchor_offset) * (len(sorted_suffixes) + 1)
            + backward_group_ids
        )
        suffix_indices = corpus_order[
            sorted_suffixes.has_window(anchor_offset, window)[corpus_order]
        ]
        grouped_indices = suffix_indices[
            np.argsort(window_group_ids[suffix_indices], kind="stable")
        ]
        mask_row[grouped_indices] = ~run_start_mask(window_group_ids[grouped_indices])
    return repeat_mask
