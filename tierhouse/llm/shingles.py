"""Build each document's set of word shingles, sorted in a global order: by ascending frequency, then by hash."""

from __future__ import annotations

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from xxhash import xxh3_128_digest

from tierhouse.llm.exchange import LookupFn, map_blocks_with_frequencies
from tierhouse.llm.sequences import RaggedArray, lengths_to_offsets, fingerprint_words
from tierhouse.llm.tasks import to_struct_array

SIGNATURE_WORDS = 8
# A shingle's token is its global sort key: its frequency class followed by this many bits of its fingerprint.
_HASH_BITS = 57
# A fragment is a range of tokens that are equal after this right shift, giving two fragments per frequency class.
_FRAGMENT_SHIFT = _HASH_BITS - 1

_SETS_SCHEMA = """
    key long, size long, own long, set_id binary, signature array<long>, prefix array<long>,
    segments array<struct<fragment: int, tokens: array<long>>>
"""


def build_ordered_sets(texts: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one row per row of `texts` (`key`, `text`), with its set `size` and count of unshared shingles (`own`).

    A set with too many unshared shingles cannot reach `threshold` with any other set. Only the remaining sets have:
    - `set_id`: a hash that is the same for identical sets;
    - `prefix`: the leading shared tokens, which include the first token in common with any similar set;
    - `signature`: a bitmap in which each shared token flips one bit;
    - `segments`: the shared tokens, grouped by fragment of the global order.
    """
    return map_blocks_with_frequencies(
        texts,
        ["key"],
        lambda block: build_shingle_sets(block["text"], width).values,
        partial(_encode_sets, width=width, threshold=threshold),
        _SETS_SCHEMA,
        exact=False,
    )


def build_shingle_sets(texts: pa.Array | pa.ChunkedArray, width: int) -> RaggedArray:
    """Fingerprint the distinct shingles of each ASCII-lowercased text. Short texts are padded to one shingle."""
    words = fingerprint_words(pc.ascii_lower(texts))
    padding = np.where(words.lengths > 0, np.maximum(width - words.lengths, 0), 0)
    padded = RaggedArray(
        np.insert(words.values, np.repeat(words.offsets[1:], padding), 0),
        words.lengths + padding,
    )
    shingles = padded.windows(width)
    is_redundant, _ = shingles.repeats()
    return shingles.where(~is_redundant)


def _encode_sets(
    block: pa.Table, lookup_frequency: LookupFn, width: int, threshold: Fraction
) -> pa.Table:
    sets = build_shingle_sets(block["text"], width)
    frequency_classes = lookup_frequency(sets.values)
    unshared_counts = sets.totals(frequency_classes == 0)
    min_overlap = -(-sets.lengths * threshold.numerator // threshold.denominator)
    prefix_lengths = np.where(
        sets.lengths > 0,
        np.maximum(sets.lengths - min_overlap + 1 - unshared_counts, 0),
        0,
    )
    is_candidate = prefix_lengths > 0

    sort_keys = frequency_classes.astype(np.uint64) << np.uint64(
        _HASH_BITS
    ) | sets.values >> np.uint64(64 - _HASH_BITS)
    tokens = RaggedArray(sort_keys.view(np.int64), sets.lengths).where(
        is_candidate[sets.owners]
    )
    set_ids = [None] * len(block)
    for row in np.flatnonzero(is_candidate):
        tokens[row].sort()
        set_ids[row] = xxh3_128_digest(tokens[row])
    shared_tokens = tokens.where(tokens.values >> _HASH_BITS > 0)
    positions = (
        np.arange(len(shared_tokens.values))
        - shared_tokens.offsets[shared_tokens.owners]
    )
    return pa.table(
        {
            "key": block["key"],
            "size": sets.lengths,
            "own": unshared_counts,
            "set_id": pa.array(set_ids, pa.binary()),
            "signature": _build_signatures(shared_tokens, is_candidate).to_lists(),
            "prefix": shared_tokens.where(
                positions < prefix_lengths[shared_tokens.owners]
            ).to_lists(),
            "segments": _build_segments(shared_tokens, positions),
        }
    )


def _build_signatures(
    shared_tokens: RaggedArray, is_candidate: np.ndarray
) -> RaggedArray:
    bitmaps = np.zeros(len(is_candidate) * SIGNATURE_WORDS, np.int64)
    word_idx, bit_idx = np.divmod(shared_tokens.values % (64 * SIGNATURE_WORDS), 64)
    np.bitwise_xor.at(
        bitmaps, shared_tokens.owners * SIGNATURE_WORDS + word_idx, 1 << bit_idx
    )
    return RaggedArray(
        bitmaps.reshape(-1, SIGNATURE_WORDS)[is_candidate].ravel(),
        is_candidate * SIGNATURE_WORDS,
    )


def _build_segments(shared_tokens: RaggedArray, positions: np.ndarray) -> pa.ListArray:
    fragments = (shared_tokens.values >> _FRAGMENT_SHIFT).astype(np.int32)
    is_segment_start = (positions == 0) | (np.diff(fragments, prepend=-1) != 0)
    tokens = RaggedArray(
        shared_tokens.values,
        np.diff(np.flatnonzero(is_segment_start), append=len(is_segment_start)),
    )
    segments = to_struct_array(
        fragment=fragments[is_segment_start], tokens=tokens.to_lists()
    )
    return pa.ListArray.from_arrays(
        lengths_to_offsets(shared_tokens.totals(is_segment_start)), segments
    )
