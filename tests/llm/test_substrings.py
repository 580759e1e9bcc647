"""Tests for substring deduplication against a brute-force sliding-window reference."""

from __future__ import annotations

from collections import Counter
from hashlib import sha256
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    make_near_duplicate,
    preserves_conflicting_columns,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import LARGE_TABLE_CONF, assert_rows_equal, data_dir
from tierhouse.llm.queries import deduplicated_passages
from tierhouse.llm.substrings import get_level_lengths, remove_repeated_passages
from tierhouse.session import session_settings


def reference_deduplicate_words(texts, window):
    words_by_doc = [split_on_whitespace(text) for text in texts]
    ngrams_by_doc = [
        [
            " ".join(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in words_by_doc
    ]
    counts = Counter(ngram for ngrams in ngrams_by_doc for ngram in ngrams)
    deduplicated = []
    for words, ngrams in zip(words_by_doc, ngrams_by_doc):
        duplicate_positions = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(words)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


def test_level_lengths_double_up_to_window_size():
    levels = [get_level_lengths(window) for window in (1, 14, 35, 50, 64)]
    assert levels == [[1], [14], [9, 18, 35], [13, 25, 50], [8, 16, 32, 64]]


@pytest.mark.parametrize("window", [1, 16, 35])
def test_matches_brute_force_reference(spark, window):
    rng = Random(window)
    passages = [generate_text(rng, length) for length in (15, 16, 34, 35, 36, 70, 300)]
    mixed_texts = [
        "\n".join(rng.choice([*passages, generate_text(rng, 20)]) for _ in range(2))
        for _ in range(12)
    ]
    near_duplicates = [make_near_duplicate(rng, passages[-1], 6) for _ in range(4)]
    two_symbol_text = " ".join(rng.choices("ab", k=3000))
    texts = [
        *EDGE_CASE_TEXTS,
        *mixed_texts,
        *near_duplicates,
        two_symbol_text,
        f"{generate_text(rng, 120_000)} {passages[3]}",
    ]
    with session_settings(spark, LARGE_TABLE_CONF):
        rows_by_id = by_id(
            remove_repeated_passages(create_documents_df(spark, texts), window)
        )
    for doc_id, (text, expected_words) in enumerate(
        zip(texts, reference_deduplicate_words(texts, window))
    ):
        row = rows_by_id[doc_id]
        assert split_on_whitespace(row.text) == expected_words
        assert (row.n_words, row.n_removed) == (
            len(split_on_whitespace(text)),
            len(split_on_whitespace(text)) - len(expected_words),
        )
        assert row.n_removed == sum(span.end - span.start for span in row.removed_spans)
        assert row.n_removed or row.text == text


def test_preserves_whitespace_around_remaining_words(spark):
    docs = create_documents_df(
        spark,
        [
            "  keep\tthis\na b c  and\nthis ",
            "a  b\nc first",
            "last\n\na b c\n",
            " a b c ",
        ],
    )
    assert_rows_equal(
        remove_repeated_passages(docs, 3).select("text"),
        [("  keep\tthis\nand\nthis ",), ("first",), ("last",), ("",)],
    )


def test_rows_with_duplicate_or_null_ids_are_separate_documents(spark):
    rng = Random(0)
    duplicate_text = generate_text(rng, 40)
    unique_texts = [generate_text(rng, 40) for _ in range(4)]
    docs = create_documents_df(
        spark, [duplicate_text] * 5 + unique_texts, doc_id=[1] * 5 + [1, 1, None, None]
    )
    result = remove_repeated_passages(with_conflicting_columns(docs))
    assert_rows_equal(
        result.select("doc_id", "text"),
        [(1, "")] * 5 + list(zip([1, 1, None, None], unique_texts)),
    )
    assert preserves_conflicting_columns(result)


def test_empty_table(spark):
    assert remove_repeated_passages(create_documents_df(spark, [])).collect() == []


def test_deduplicated_passages_on_sample_data(spark):
    docs = read_sample_rows("documents")
    expected_words_by_doc = reference_deduplicate_words(
        [doc["text"] for doc in docs], 35
    )
    word_counts = [len(split_on_whitespace(doc["text"])) for doc in docs]
    assert_rows_equal(
        deduplicated_passages(spark, data_dir("sf0.01")),
        [
            (
                doc["doc_id"],
                count,
                count - len(words),
                sha256(" ".join(words).encode()).hexdigest(),
            )
            for doc, count, words in zip(docs, word_counts, expected_words_by_doc)
        ],
    )
