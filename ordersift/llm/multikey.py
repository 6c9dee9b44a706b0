"""Multikey quicksort of byte strings (Bentley and Sedgewick, "Fast algorithms for sorting and searching strings").

Strings are stored as rows of a zero-padded matrix and compared in eight-byte keys. All active ranges are partitioned
in the same pass so that row operations are vectorized with NumPy.
"""

import numpy as np

from ordersift.llm.arrays import lengths_to_offsets, concat_ranges

KEY_BYTES = 8


def padded_width(length: int) -> int:
    """Round ``length`` up to a multiple of ``KEY_BYTES``."""
    return -(-length // KEY_BYTES) * KEY_BYTES


def multikey_quicksort(strings: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort the rows of a byte matrix padded to ``padded_width``."""
    keys = np.ascontiguousarray(strings).view(">u8").astype(np.uint64)
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    start = np.array([0])
    size = np.array([len(keys)])
    depth = np.array([0])
    while (is_active := (size > 1) & (depth < keys.shape[1])).any():
        start = start[is_active]
        size = size[is_active]
        depth = depth[is_active]
        positions = concat_ranges(start, size)
        row_indices = order[positions]
        key = keys[row_indices, np.repeat(depth, size)]
        pivot = np.repeat(keys[order[start + rng.integers(size)], depth], size)
        partition_ids = (
            np.repeat(3 * np.arange(len(start)), size) + (key >= pivot) + (key > pivot)
        )
        order[positions] = row_indices[np.argsort(partition_ids, kind="stable")]
        # Each range is partitioned three ways (<, ==, > pivot). Only the equal partition advances to the next key.
        partition_sizes = np.bincount(partition_ids, minlength=3 * len(start))
        start = (
            np.repeat(start - lengths_to_offsets(size)[:-1], 3)
            + lengths_to_offsets(partition_sizes)[:-1]
        )
        depth = (depth[:, None] + [0, 1, 0]).ravel()
        size = partition_sizes
    return order


def common_prefix_lengths(sorted_strings: np.ndarray) -> np.ndarray:
    """Return each row's longest common prefix (LCP) length with the previous row, in bytes; 0 for the first row."""
    mismatches = sorted_strings[1:] != sorted_strings[:-1]
    lcp = np.zeros(len(sorted_strings), np.int64)
    lcp[1:] = np.where(
        mismatches.any(axis=1), mismatches.argmax(axis=1), sorted_strings.shape[1]
    )
    return lcp
