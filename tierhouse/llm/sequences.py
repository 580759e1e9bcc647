"""Ragged arrays for the bytes or words of texts, with sliding-window fingerprinting."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

# Multipliers of the SplitMix64 generator.
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_MIXER = np.uint64(0xBF58476D1CE4E5B9)


@dataclass(frozen=True)
class RaggedArray:
    """Variable-length sequences stored as one flat `values` array plus per-sequence `lengths`."""

    values: np.ndarray
    lengths: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type = np.uint8
    ) -> RaggedArray:
        """View a string or binary column as sequences of `dtype`. The column must not contain nulls."""
        column = to_contiguous_array(column).cast(pa.large_binary())
        if not len(column):
            return cls(np.zeros(0, dtype), np.zeros(0, np.int64))
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, column.offset * 8)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, np.diff(offsets) // values.itemsize)

    def to_binary(self) -> pa.Array:
        offsets = (
            pa.array(self.offsets * self.values.itemsize).cast(pa.int32()).buffers()[1]
        )
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.binary(), len(self.lengths), [None, offsets, data]
        )

    def to_lists(self) -> pa.ListArray:
        return pa.ListArray.from_arrays(self.offsets, self.values)

    @cached_property
    def offsets(self) -> np.ndarray:
        """The start offset of each sequence, followed by the end offset of the last."""
        return lengths_to_offsets(self.lengths)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the sequence that each value belongs to."""
        return np.repeat(np.arange(len(self.lengths)), self.lengths)

    def __getitem__(self, number: int) -> np.ndarray:
        return self.values[self.offsets[number] : self.offsets[number + 1]]

    def totals(self, weights: np.ndarray) -> np.ndarray:
        """Sum `weights`, which has one entry per value, within each sequence."""
        totals = np.zeros(len(self.lengths), np.result_type(weights, np.int64))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            weights, self.offsets[:-1][non_empty], dtype=totals.dtype
        )
        return totals

    def where(self, mask: np.ndarray) -> RaggedArray:
        return RaggedArray(self.values[mask], self.totals(mask))

    def windows(self, width: int) -> RaggedArray:
        """Return a 64-bit fingerprint for every sliding window of `width` values within each sequence."""
        hashes = self.values.astype(np.uint64, copy=False)
        current_width = 1
        while current_width < width:
            step = min(current_width, width - current_width)
            hashes = combine_hashes(hashes[:-step], hashes[step:])
            current_width = current_width + step
        within_sequence = self.owners[: len(hashes)] == self.owners[width - 1 :]
        return RaggedArray(
            hashes[within_sequence], np.maximum(self.lengths - width + 1, 0)
        )

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """Return two masks of fingerprints duplicated within a sequence: all but one occurrence, and all of them."""
        keys = combine_hashes(self.owners.astype(np.uint64), self.values)
        order = np.argsort(keys)
        duplicate_idx = np.flatnonzero(np.diff(keys[order]) == 0)
        is_redundant = np.zeros(len(keys), bool)
        is_redundant[order[duplicate_idx + 1]] = True
        has_duplicate = is_redundant.copy()
        has_duplicate[order[duplicate_idx]] = True
        return is_redundant, has_duplicate

    def runs(
        self, mask: np.ndarray, reach: int = 1
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the sequence index, first and last position of each run of true entries at most `reach` apart."""
        flat_idx = np.flatnonzero(mask)
        sequence_idx = self.owners[flat_idx]
        is_run_start = np.ones(len(flat_idx), bool)
        is_run_start[1:] = (np.diff(flat_idx) > reach) | (np.diff(sequence_idx) > 0)
        positions = flat_idx - self.offsets[sequence_idx]
        return (
            sequence_idx[is_run_start],
            positions[is_run_start],
            positions[np.roll(is_run_start, -1)],
        )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_contiguous_array(column: pa.Array | pa.ChunkedArray) -> pa.Array:
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def hash_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective hash to unsigned 64-bit integers."""
    mixed = values * _GOLDEN
    mixed ^= mixed >> np.uint64(32)
    mixed *= _MIXER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Combine two hash arrays element-wise into order-sensitive fingerprints."""
    return hash_uint64(left * _MIXER + right)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def split_words(texts: pa.Array | pa.ChunkedArray) -> tuple[RaggedArray, pa.Array]:
    """Split texts on whitespace and dictionary-encode the words, returning per-text indices and the vocabulary."""
    trimmed = pc.ascii_trim_whitespace(to_contiguous_array(texts))
    word_lists = pc.ascii_split_whitespace(
        pc.if_else(pc.equal(trimmed, ""), None, trimmed)
    )
    encoded = word_lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return RaggedArray(encoded.indices.to_numpy(), lengths), encoded.dictionary


def fingerprint_words(texts: pa.Array | pa.ChunkedArray) -> RaggedArray:
    """Return the words of each text as 64-bit fingerprints."""
    words, vocabulary = split_words(texts)
    word_bytes = vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))
    return RaggedArray(hashes[words.values], words.lengths)


def find_word_bounds(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end byte offsets of each word in a single text."""
    boundaries = np.flatnonzero(np.diff(is_space(data), prepend=True, append=True))
    return boundaries[::2], boundaries[1::2]
