"""A hierarchical index for Hamming searches among the 64-bit fingerprints of one task.

Fingerprints that are neighbours in Gray order agree on many bits. Each node covers a few neighbouring nodes of the
level below and takes over the bits on which all of them agree, so every bit is kept once on the way from the root to a
leaf. A search adds up the differences along that way and leaves a node, with all below it, as soon as there are too
many. See Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over MapReduce" (2015).
"""

from typing import NamedTuple

import numpy as np

_FANOUT = 2
_SEARCH_BATCH_SIZE = 128


def gray_rank(codes: np.ndarray) -> np.ndarray:
    """The place of each code in the reflected binary Gray sequence."""
    rank = codes.copy()
    for shift in (1, 2, 4, 8, 16, 32):
        rank ^= rank >> np.uint64(shift)
    return rank


class _Level(NamedTuple):
    """Nodes of equal depth: the bits ``masks`` that each has taken over, their values, and the leaves under one."""

    patterns: np.ndarray
    masks: np.ndarray
    leaves_each: int


class GrayIndex:
    """An index of distinct unsigned fingerprints, which ``leaves`` holds in Gray order."""

    def __init__(self, fingerprints: np.ndarray):
        self.leaves = fingerprints[np.argsort(gray_rank(fingerprints))]
        self._levels: list[_Level] = []
        ones = self.leaves
        zeros = ~self.leaves
        leaves_each = 1
        while len(ones) > 1:
            first_children = np.arange(0, len(ones), _FANOUT)
            parent_ones = np.bitwise_and.reduceat(ones, first_children)
            parent_zeros = np.bitwise_and.reduceat(zeros, first_children)
            taken_over = np.repeat(parent_ones | parent_zeros, _FANOUT)[: len(ones)]
            self._levels.insert(
                0, _Level(ones, (ones | zeros) & ~taken_over, leaves_each)
            )
            ones = parent_ones
            zeros = parent_zeros
            leaves_each = leaves_each * _FANOUT

    def later_neighbours(
        self, places: np.ndarray, max_distance: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of one of these leaves and a later leaf within ``max_distance`` bits of it, as places."""
        # A leaf agrees with the root on all of the root's bits.
        node = np.zeros(len(places), np.int64)
        distance = np.zeros(len(places), np.uint8)
        for level in self._levels:
            node = (node[:, None] * _FANOUT + np.arange(_FANOUT)).ravel()
            places = np.repeat(places, _FANOUT)
            distance = np.repeat(distance, _FANOUT)
            differing = self.leaves[places] ^ level.patterns.take(node, mode="clip")
            distance += np.bitwise_count(
                differing & level.masks.take(node, mode="clip")
            )
            ahead = (node < len(level.masks)) & (
                (node + 1) * level.leaves_each > places
            )
            alive = np.flatnonzero(ahead & (distance <= max_distance))
            places = places[alive]
            node = node[alive]
            distance = distance[alive]
        return places[node > places], node[node > places]

    def groups(self, max_distance: int) -> np.ndarray:
        """For each leaf, the place of the first leaf that chains of links within ``max_distance`` reach."""
        root = np.arange(len(self.leaves))
        for begin in range(0, len(root), _SEARCH_BATCH_SIZE):
            places = np.arange(begin, min(begin + _SEARCH_BATCH_SIZE, len(root)))
            one, other = self.later_neighbours(places, max_distance)
            while (apart := root[one] != root[other]).any():
                one, other = root[one[apart]], root[other[apart]]
                np.minimum.at(root, np.maximum(one, other), np.minimum(one, other))
                while (root[root] != root).any():
                    root = root[root]
        return root
