"""Substring deduplication: remove passages that occur more than once in a corpus, using level-wise doubling.

A word window can be a duplicate only if every shorter window inside it is. The full corpus is therefore searched
only once, with a short window. Candidate segments, in which every such window is duplicated, are searched again at
twice the length, and so on, until the target length is reached or no candidates remain.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, collect_list, lit, sort_array

from tierhouse.llm.documents import (
    DocumentKey,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from tierhouse.llm.exchange import LookupFn, map_blocks_with_frequencies
from tierhouse.llm.sequences import RaggedArray, find_word_bounds, fingerprint_words
from tierhouse.llm.tasks import (
    chunked_arrow_udf,
    materialize_to_storage,
    to_struct_array,
)
from tierhouse.operators.joins import join_on

# Shorter windows repeat by chance too often to prune effectively.
MIN_LEVEL_LENGTH = 8

_SEGMENTS_SCHEMA = "key long, start long, end long, text string"
_SPANS_TYPE = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
_REMOVAL_RESULT_SCHEMA = "struct<text: string, n_words: long, n_removed: long, spans: array<struct<start: long, end: long>>>"


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of `window` consecutive words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and are not normalized. All occurrences are removed, including duplicates
    within one document. Windows are matched on the original input, using 64-bit fingerprints.

    Returns every row of `docs` (`doc_id`, `text`, ...) with the deduplicated `text`, the original `n_words`,
    `n_removed`, and `removed_spans` (0-based, half-open ranges of word positions). Whitespace between retained
    words is preserved. Null texts and texts without duplicates are unchanged; fully removed texts become empty.
    Each row is a separate document regardless of id, so every window of a duplicate row is a duplicate. Input
    columns that share a name with an output column are overwritten.
    """
    doc_key = DocumentKey.of(docs)
    texts = docs.select(
        doc_key.key.alias("key"),
        lit(0).cast("long").alias("start"),
        sanitize_text().alias("text"),
    )
    segments = doc_key.at_most(2, texts)
    for length in get_level_lengths(window):
        segments = materialize_to_storage(
            _find_candidate_segments(segments, length, window), f"repeats-of-{length}"
        )
        if segments.isEmpty():
            break

    spans = segments.groupBy("key").agg(
        sort_array(collect_list(array("start", "end"))).alias("spans")
    )
    # Spans grow with the corpus but are much smaller than the texts. A shuffle hash join avoids sorting the texts.
    docs_with_spans = join_on(
        pack_columns(docs, key=doc_key.key),
        materialize_to_storage(spans, "repeated-spans").hint("shuffle_hash"),
        ["key"],
    )
    removal_result = chunked_arrow_udf(
        docs.sparkSession, _remove_spans_from_texts, _REMOVAL_RESULT_SCHEMA
    )(sanitize_text("row.text"), "spans")
    return unpack_columns(
        docs_with_spans.withColumn("cut", removal_result),
        text=coalesce("cut.text", "row.text"),
        n_words=col("cut.n_words"),
        n_removed=col("cut.n_removed"),
        removed_spans=col("cut.spans"),
    )


def get_level_lengths(window: int) -> list[int]:
    """Return each level's window length, ending at `window`. Each is double the previous one, minus one if odd."""
    if window < 1:
        raise ValueError("A window has at least one word")
    half = (window + 1) // 2
    return [*get_level_lengths(half), window] if half >= MIN_LEVEL_LENGTH else [window]


def _find_candidate_segments(
    segments: DataFrame, length: int, window: int
) -> DataFrame:
    """Return the subsegments of at least `window` words in which every window of `length` words is duplicated.

    False positives are filtered out at the next level, so only the last level needs to be exact.
    """
    return map_blocks_with_frequencies(
        segments.select("key", "start", "text"),
        ["key", "start"],
        lambda block: fingerprint_words(block["text"]).windows(length).values,
        partial(_prune_block_segments, length=length, window=window),
        _SEGMENTS_SCHEMA,
        exact=length == window,
    )


def _prune_block_segments(
    block: pa.Table, lookup_frequency: LookupFn, length: int, window: int
) -> pa.Table:
    windows = fingerprint_words(block["text"]).windows(length)
    rows, starts, last_starts = windows.runs(lookup_frequency(windows.values) > 0)
    long_enough = last_starts + length - starts >= window
    rows = rows[long_enough]
    starts = starts[long_enough]
    ends = last_starts[long_enough] + length

    texts = RaggedArray.from_binary(block["text"])
    segment_texts = []
    current_row = None
    for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
        if row != current_row:
            current_row, data = row, texts[row]
            word_starts, word_ends = find_word_bounds(data)
        segment_texts.append(data[word_starts[start] : word_ends[end - 1]].tobytes())
    base_offsets = block["start"].to_numpy()[rows]
    return pa.table(
        {
            "key": block["key"].to_numpy()[rows],
            "start": base_offsets + starts,
            "end": base_offsets + ends,
            "text": pa.array(segment_texts, pa.string()),
        }
    )


def _remove_spans_from_texts(texts: pa.Array, found: pa.Array) -> pa.StructArray:
    """Remove the `found` spans from each text. Return the new text (null if unchanged), word counts and spans."""
    data = RaggedArray.from_binary(texts)
    cleaned_texts = []
    word_counts = []
    spans = []
    for row, raw_spans in enumerate(found.to_pylist()):
        word_starts, _ = find_word_bounds(data[row])
        word_counts.append(len(word_starts))
        spans.append(_merge_spans(raw_spans or []))
        cleaned_texts.append(
            _remove_spans(data[row], word_starts, spans[-1]) if spans[-1] else None
        )
    return to_struct_array(
        text=pa.array(cleaned_texts, pa.string()),
        n_words=np.array(word_counts, np.int64),
        n_removed=np.array(
            [sum(end - start for start, end in doc_spans) for doc_spans in spans],
            np.int64,
        ),
        spans=pa.array(spans, _SPANS_TYPE),
    )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in spans:
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(merged[-1][1], end))
        else:
            merged.append((start, end))
    return merged


def _remove_spans(
    data: np.ndarray, word_starts: np.ndarray, spans: list[tuple[int, int]]
) -> bytes:
    """Remove each span and its trailing whitespace, plus its leading whitespace if the span ends the text."""
    boundaries = [0, *np.append(word_starts, len(data))[np.ravel(spans)], len(data)]
    cleaned_text = b"".join(
        data[start:end].tobytes()
        for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return cleaned_text.rstrip() if spans[-1][1] == len(word_starts) else cleaned_text
