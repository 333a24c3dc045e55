"""Vectorized word tokenization, word hashing and n-gram hashing for batches of texts."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def split_words(text_column: str) -> Column:
    """Split a text column into an array of words. Null text yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(text_column, F.lit("")), F.lit(WORD_PATTERN), 0
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the bijective SplitMix64 finalizer."""
    mixed = values ^ (values >> 30)
    mixed *= _MULTIPLIERS[0]
    mixed ^= mixed >> 27
    mixed *= _MULTIPLIERS[1]
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the end offset of the last item."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(*keys: np.ndarray) -> np.ndarray:
    """Return a mask of run starts: the first position and every position where any key changes."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def duplicate_mask(values: np.ndarray) -> np.ndarray:
    """Return a mask marking every occurrence of a duplicated value."""
    order = np.argsort(values)
    equals_previous = ~run_start_mask(values[order])
    is_duplicate = np.zeros(len(values), bool)
    is_duplicate[order[equals_previous | np.roll(equals_previous, -1)]] = True
    return is_duplicate


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking the positions covered by any of the half-open spans."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def byte_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Copy possibly overlapping slices of a byte buffer into an Arrow array."""
    # The view's odd-indexed entries are the requested slices. The entries between them are never read.
    offsets = np.concatenate(
        [[0], np.column_stack([starts, ends]).ravel(), [len(data)]]
    ).astype(np.int64, copy=False)
    view = pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )
    return view.take(np.arange(1, len(view), 2))


def join_runs(
    strings: pa.Array, run_lengths: np.ndarray, separator: bytes = b""
) -> pa.Array:
    """Join consecutive strings into one byte string per entry of `run_lengths`."""
    runs = pa.LargeListArray.from_arrays(lengths_to_offsets(run_lengths), strings)
    return pc.binary_join(runs, pa.scalar(separator, strings.type))


def raw_bytes(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous data buffer and offsets of a string array, which must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64)[strings.offset :][: len(strings) + 1]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class WordBatch:
    """A batch of texts tokenized into words, indexed across the whole batch. A null text has no words.

    Word `i` is `data[starts[i]:ends[i]]`, and text `t` has `counts[t]` words starting at index `first[t]`.
    """

    def __init__(self, texts: pa.Array):
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        # Append a space to each text so that words do not merge across text boundaries.
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.large_binary()).fill_null(empty), empty, space
        )
        self.data, self.text_offsets = raw_bytes(padded_texts)
        in_word = (self.data != 0x20) & (self.data - np.uint8(0x09) > 4)
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.first = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text_index(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed over all its bytes."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _LOW_BYTE_MASKS.take(lengths, mode="clip")
        )
        hashes += lengths.view(np.uint64) * GOLDEN_GAMMA
        long_words = np.flatnonzero(lengths > 8)
        tail_block_counts = (lengths[long_words] - 1) // 8
        indices = np.repeat(long_words, tail_block_counts)
        offsets = 8 * concat_ranges(1, tail_block_counts)
        tail_blocks = uint64_view[
            self.starts[indices] + offsets
        ] & _LOW_BYTE_MASKS.take(lengths[indices] - offsets, mode="clip")
        np.add.at(hashes, indices, mix64(mix64(tail_blocks) + offsets.view(np.uint64)))
        return mix64(hashes)

    def window_hashes(self, size: int) -> np.ndarray:
        """Hash the n-gram of `size` words starting at each word. Only the hashes at `window_starts` are valid."""
        combined = self.hashes.copy()
        for step in range(1, size):
            combined *= GOLDEN_GAMMA
            combined[:-step] += self.hashes[step:]
        return mix64(combined)

    def window_starts(self, size: int) -> np.ndarray:
        """Return the start index of every n-gram of `size` words that fits within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - size + 1, 0))

    def count_per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by `mask` in each text."""
        return np.diff(lengths_to_offsets(mask)[self.first])

    def strings(self) -> pa.Array:
        """Return all words as byte strings."""
        return byte_slices(self.data, self.starts, self.ends)
