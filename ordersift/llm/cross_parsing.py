"""Ziv-Merhav cross-parsing: count the phrases needed to encode a text using substrings of a reference sample.

A phrase is the longest match in the sample plus the next byte. The fewer phrases a text needs, the lower its entropy
given the sample (Ziv and Merhav, "A measure of relative entropy between individual sequences", 1993).
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from ordersift.llm.arrays import lengths_to_offsets

# Texts are split into lanes of this size for vectorised parsing. A lane boundary ends a phrase for every sample.
LANE_BYTES = 256

_PADDING_BYTE = b"\0"


def build_suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """Return the transitions of the sample's suffix automaton, whose paths from state 0 are exactly its substrings."""
    transitions: list[dict[int, int]] = [{}]
    suffix_links, max_lengths = [-1], [0]
    last = 0
    for byte in sample:
        state, last = last, len(transitions)
        transitions.append({})
        suffix_links.append(0)
        max_lengths.append(max_lengths[state] + 1)
        while state >= 0 and byte not in transitions[state]:
            transitions[state][byte] = last
            state = suffix_links[state]
        if state < 0:
            continue
        target = transitions[state][byte]
        if max_lengths[target] == max_lengths[state] + 1:
            suffix_links[last] = target
            continue
        clone = len(transitions)
        transitions.append(dict(transitions[target]))
        suffix_links.append(suffix_links[target])
        max_lengths.append(max_lengths[state] + 1)
        suffix_links[target] = suffix_links[last] = clone
        while state >= 0 and transitions[state].get(byte) == target:
            transitions[state][byte] = clone
            state = suffix_links[state]
    return transitions


class Lanes(NamedTuple):
    """Texts without NUL bytes, split into fixed-size lanes. ``steps`` has shape ``(LANE_BYTES, number of lanes)``."""

    steps: np.ndarray
    first_lane: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[bytes]) -> "Lanes":
        """Pack texts into zero-padded lanes. Each text starts a new lane, so it is parsed independently."""
        lane_counts = [-(-len(text) // LANE_BYTES) for text in texts]
        padded = b"".join(
            text.ljust(count * LANE_BYTES, _PADDING_BYTE)
            for text, count in zip(texts, lane_counts, strict=True)
        )
        steps = np.ascontiguousarray(
            np.frombuffer(padded, np.uint8).reshape(-1, LANE_BYTES).T
        )
        return cls(steps, lengths_to_offsets(np.array(lane_counts)))


class CrossParser(NamedTuple):
    """A suffix automaton as a flat transition table. States are row offsets, and missing transitions reset to 0."""

    columns: np.ndarray
    table: np.ndarray

    @classmethod
    def of(cls, sample: bytes) -> "CrossParser":
        """Build the transition table for a sample without NUL bytes. Column 0 covers all bytes not in the sample."""
        transitions = build_suffix_automaton(sample)
        byte_to_column = {
            byte: column for column, byte in enumerate(sorted(transitions[0]), start=1)
        }
        width = len(byte_to_column) + 1
        table = np.zeros(len(transitions) * width, np.int32)
        for state, targets in enumerate(transitions):
            for byte, target in targets.items():
                table[state * width + byte_to_column[byte]] = target * width
        return cls(
            np.array([byte_to_column.get(byte, 0) for byte in range(256)], np.int32),
            table,
        )

    def count_phrases(self, lanes: Lanes) -> np.ndarray:
        """Count the phrases in each text. A phrase starts whenever a non-padding byte is read in state 0."""
        states = np.zeros(lanes.steps.shape[1], np.int32)
        phrase_counts = np.zeros(len(states), np.int16)
        for current_bytes in lanes.steps:
            phrase_counts += (states == 0) & (current_bytes != 0)
            states = self.table.take(states + self.columns.take(current_bytes))
        return np.diff(lengths_to_offsets(phrase_counts)[lanes.first_lane])
