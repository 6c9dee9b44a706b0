"""Multi-pattern search for token sequences (Wu and Manber, "A fast algorithm for multi-pattern searching").

Tokens are unsigned integers and all tables are flat arrays, so each pattern takes a few dozen bytes. The text is split
into chunks, each with its own sliding window, and all windows advance together in vectorized steps.
"""

from typing import NamedTuple

import numpy as np

from ordersift.llm.arrays import concat_ranges, mix_bits

_BLOCK_WORDS = 3
_CHUNK_WORDS = 256

# Blocks that collide in the shift table use the minimum of their shifts. Collisions are safe but should be rare.
_SLOTS_PER_BLOCK = 8

_HALF_WIDTH_BITS = np.uint64(32)


class WuManber(NamedTuple):
    """Search index for n-grams of ``words`` with a fixed ``length``. Patterns may overlap or be duplicates.

    ``shifts`` holds how far a window ending in a given block can advance without missing a match.
    ``keys`` has one entry per distinct pattern, sorted into buckets by the hash of its last block. The start
    positions of pattern ``n`` are ``starts[first_start[n] : first_start[n + 1]]``.
    """

    words: np.ndarray
    length: int
    shifts: np.ndarray
    keys: np.ndarray
    starts: np.ndarray
    first_start: np.ndarray

    @classmethod
    def of(cls, words: np.ndarray, starts: np.ndarray, length: int) -> "WuManber":
        """Build the index for the n-grams of ``length`` words at ``starts``, which must not be empty."""
        block_size = _block_size(length)
        max_shift = length - block_size + 1
        num_slots = _SLOTS_PER_BLOCK * min(len(words), len(starts) * max_shift)
        shifts = np.full(num_slots, max_shift, np.min_scalar_type(max_shift))
        # Later blocks have smaller shifts, so the minimum is written last.
        for offset in range(max_shift):
            shifts[
                _hash_ngrams(words, starts + offset, block_size) % np.uint64(num_slots)
            ] = (length - block_size - offset)

        keys = _bucket_keys(words, starts, length)
        order = np.argsort(keys)
        starts = starts[order].astype(np.int32)
        unique_idx = np.flatnonzero(
            np.append(
                True, ~_ngrams_equal(words, starts[1:], words, starts[:-1], length)
            )
        )
        return cls(
            words,
            length,
            shifts,
            keys[order[unique_idx]],
            starts,
            np.append(unique_idx, len(starts)).astype(np.int32),
        )

    def find(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the text positions and pattern IDs of all matches, including overlapping ones."""
        positions = self._stops(text)
        keys = _bucket_keys(text, positions, self.length)
        bucket_starts = np.searchsorted(self.keys, keys)
        counts = np.searchsorted(self.keys, keys, side="right") - bucket_starts
        positions = np.repeat(positions, counts)
        pattern_ids = concat_ranges(bucket_starts, counts)
        is_match = _ngrams_equal(
            text,
            positions,
            self.words,
            self.starts[self.first_start[pattern_ids]],
            self.length,
        )
        return positions[is_match], pattern_ids[is_match]

    def origins(self, pattern_ids: np.ndarray) -> np.ndarray:
        """Return all start positions of the given patterns in ``words``."""
        offsets = self.first_start[pattern_ids]
        return self.starts[
            concat_ranges(offsets, self.first_start[pattern_ids + 1] - offsets)
        ]

    def _stops(self, text: np.ndarray) -> np.ndarray:
        """Return the candidate match positions: the starts of windows with a shift of zero."""
        block_size = _block_size(self.length)
        num_windows = len(text) - self.length + 1
        positions = np.arange(0, num_windows, _CHUNK_WORDS)
        chunk_ends = np.minimum(positions + _CHUNK_WORDS, num_windows)
        candidates = [positions[:0]]
        while len(positions):
            shifts = self.shifts[
                _hash_ngrams(text, positions + self.length - block_size, block_size)
                % np.uint64(len(self.shifts))
            ]
            candidates.append(positions[shifts == 0])
            positions = positions + np.maximum(shifts, 1)
            positions, chunk_ends = (
                positions[positions < chunk_ends],
                chunk_ends[positions < chunk_ends],
            )
        return np.concatenate(candidates)


def _block_size(length: int) -> int:
    return min(_BLOCK_WORDS, (length + 1) // 2)


def _hash_ngrams(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(length):
        hashes = mix_bits(hashes + words[starts + offset])
    return hashes


def _bucket_keys(words: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Pack the hash of each n-gram's last block into the upper 32 bits and its prefix hash into the lower 32."""
    block_size = _block_size(length)
    suffix = _hash_ngrams(words, starts + length - block_size, block_size)
    prefix = _hash_ngrams(words, starts, length - block_size)
    return suffix << _HALF_WIDTH_BITS | prefix >> _HALF_WIDTH_BITS


def _ngrams_equal(
    left: np.ndarray,
    left_starts: np.ndarray,
    right: np.ndarray,
    right_starts: np.ndarray,
    length: int,
) -> np.ndarray:
    equal = np.ones(len(left_starts), bool)
    for offset in range(length):
        equal &= left[left_starts + offset] == right[right_starts + offset]
    return equal
