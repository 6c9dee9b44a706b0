"""Vectorised steps on the texts, hashes and spans that one task holds."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# 2**64 divided by the golden ratio, the usual odd multiplier for hashing.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)


def mix_bits(values: np.ndarray) -> np.ndarray:
    """A one-to-one mix of 64-bit values, after which the high and the low half each depend on all bits."""
    mixed = values * GOLDEN_RATIO_64
    mixed ^= mixed >> np.uint64(32)
    return mixed


def run_start_mask(ordered: np.ndarray) -> np.ndarray:
    """Whether each value differs from the one before it."""
    starts = np.ones(len(ordered), bool)
    starts[1:] = ordered[1:] != ordered[:-1]
    return starts


def distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. For hashes a sort is many times faster than ``np.unique``."""
    ordered = np.sort(values)
    return ordered[run_start_mask(ordered)]


def find_duplicate_values(values: np.ndarray) -> np.ndarray:
    """The values that occur more than once, in order."""
    ordered = np.sort(values)
    repeats = ordered[~run_start_mask(ordered)]
    return repeats[run_start_mask(repeats)]


def isin_sorted(values: np.ndarray, ordered: np.ndarray) -> np.ndarray:
    """Whether each value is in a sorted array."""
    if not len(ordered):
        return np.zeros(len(values), bool)
    return ordered.take(np.searchsorted(ordered, values), mode="clip") == values


def concat_ranges(starts: np.ndarray, lengths: np.ndarray, step: int = 1) -> np.ndarray:
    """For each start, that many numbers counting up from it; all in one array."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before * step, lengths) + np.arange(lengths.sum()) * step


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where pieces of these lengths begin when laid end to end, followed by where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def chunk_by_bytes(texts: pa.Array, portion_bytes: int) -> list[slice]:
    """At least one stretch of consecutive texts. Each is over ``portion_bytes`` by less than one text, if at all."""
    portion = np.cumsum(pc.binary_length(texts).to_numpy()) // portion_bytes
    starts = np.flatnonzero(run_start_mask(portion)).tolist() or [0]
    return [slice(start, end) for start, end in pairwise([*starts, len(texts)])]


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The words between the ASCII white space of all texts in one array, and the offsets at which the texts meet."""
    pieces = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(pieces.values).to_numpy() > 0
    return (
        pieces.values.filter(pa.array(is_word)),
        lengths_to_offsets(is_word)[pieces.offsets.to_numpy()],
    )


def merge_spans(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The maximal runs that the spans cover, in order. Runs are not joined across ``offsets``, where texts meet."""
    starts, ends = np.sort(starts), np.sort(ends)
    opens = isin_sorted(starts, offsets) & run_start_mask(starts)
    opens[1:] |= starts[1:] > ends[:-1]
    opens[:1] = True
    return starts[opens], ends[np.roll(opens, -1)]


def outside_spans_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Whether each position lies outside the spans, which are in order and do not overlap."""
    edges = np.concatenate([[0], np.column_stack([starts, ends]).ravel(), [length]])
    return np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))


def group_spans_by_text(
    starts: np.ndarray, ends: np.ndarray, offsets: np.ndarray
) -> tuple[pa.ListArray, np.ndarray]:
    """Merged spans as one list per text, counted from that text's beginning, and each text's covered length."""
    first_span = np.searchsorted(starts, offsets)
    origin = np.repeat(offsets[:-1], np.diff(first_span))
    spans = pa.StructArray.from_arrays(
        [starts - origin, ends - origin], ["start", "end"]
    )
    return pa.ListArray.from_arrays(first_span.astype(np.int32), spans), np.diff(
        lengths_to_offsets(ends - starts)[first_span]
    )


def to_binary(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """The stretches of a flat array between consecutive offsets, as a column of byte strings."""
    byte_offsets = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, byte_offsets, pa.py_buffer(data)]
    )


def from_binary(
    column: pa.ChunkedArray, dtype: type = np.uint8
) -> tuple[np.ndarray, np.ndarray]:
    """The reverse of ``to_binary``, for a column without nulls."""
    array = column.cast(pa.large_binary()).combine_chunks()
    if not len(array):
        return np.zeros(0, dtype), np.zeros(1, np.int64)
    _, offset_buffer, data = array.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64)[array.offset :][: len(array) + 1]
    values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(dtype)
    return values, (offsets - offsets[0]) // values.itemsize
