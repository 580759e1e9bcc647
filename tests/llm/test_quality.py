"""Test the Kneser-Ney language model and the quality rules against pure-Python reference implementations."""

from __future__ import annotations

from collections import Counter, defaultdict
from math import exp, log
from random import Random
from string import ascii_letters

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    by_id,
    create_documents_df,
    preserves_conflicting_columns,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import assert_rows_equal, assert_tables_equal, data_dir
from tierhouse.llm import exchange, kneser_ney
from tierhouse.llm.kneser_ney import (
    END,
    FALLBACK_DISCOUNTS,
    START,
    NgramModel,
    train_ngram_model,
    discounts,
    with_perplexity,
)
from tierhouse.llm.quality import COUNT_COLUMNS, evaluate_quality
from tierhouse.llm.queries import document_quality, read_table


class ReferenceKneserNeyModel:
    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        self.discounts = {}
        raw_counts = Counter(
            ngram[-n:]
            for text in texts
            for ngram in self.grams(text)
            for n in range(1, order + 1)
        )
        continuation_counts = Counter(ngram[1:] for ngram in raw_counts)
        counts = {
            ngram: (
                n
                if len(ngram) == order or ngram[0] == START
                else continuation_counts[ngram]
            )
            for ngram, n in raw_counts.items()
        }
        for ngram, count in counts.items():
            self.following[ngram[:-1]][ngram[-1]] = count
        for length in range(1, order + 1):
            counts_of_counts = Counter(
                count for ngram, count in counts.items() if len(ngram) == length
            )
            self.discounts[length - 1] = (
                0,
                *discounts({count: counts_of_counts[count] for count in range(1, 5)}),
            )

    def grams(self, text):
        padded = (
            bytes([START] * (self.order - 1)) + (text or "").encode() + bytes([END])
        )
        return [
            padded[start : start + self.order]
            for start in range(len(padded) - self.order + 1)
        ]

    def probability(self, context, symbol):
        backoff_prob = self.probability(context[1:], symbol) if context else 1 / 255
        if not (next_counts := self.following.get(context)):
            return backoff_prob
        symbol_discounts = {
            next_symbol: self.discounts[len(context)][min(count, 3)]
            for next_symbol, count in next_counts.items()
        }
        return (
            next_counts[symbol]
            - symbol_discounts.get(symbol, 0)
            + sum(symbol_discounts.values()) * backoff_prob
        ) / next_counts.total()

    def perplexity(self, text):
        ngrams = self.grams(text)
        return exp(
            -sum(log(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams)
            / len(ngrams)
        )


def counted(text):
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    windows = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeated_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated_words,
        base_failed,
    )


def test_discounts_are_estimated_from_counts_of_counts():
    assert discounts({1: 100, 2: 50, 3: 20, 4: 10}) == pytest.approx((0.5, 1.4, 2.0))
    assert (
        discounts({1: 100, 2: 0, 3: 20, 4: 10})
        == discounts({1: 1, 2: 1, 3: 50, 4: 1})
        == FALLBACK_DISCOUNTS
    )


@pytest.mark.parametrize("order", [1, 5])
def test_perplexity_of_seen_and_unseen_texts_with_and_without_broadcast(
    spark, tmp_path, order
):
    rng = Random(order)
    training_texts = [
        *EDGE_CASE_TEXTS,
        *(doc["text"] for doc in read_sample_rows("documents", "sf0.001")[:15]),
    ]
    texts = [*training_texts, generate_text(rng, 50), "Ωμέγα never seen"]
    reference = ReferenceKneserNeyModel(training_texts, order)
    for context in {ngram[:-1] for ngram in reference.grams("the one Ω")}:
        probabilities = (
            reference.probability(context, symbol)
            for symbol in range(256)
            if symbol != START
        )
        assert sum(probabilities) == pytest.approx(1)

    train_ngram_model(create_documents_df(spark, training_texts), order).write(
        str(tmp_path / "model")
    )
    model = NgramModel.read(spark, str(tmp_path / "model"))
    for broadcast_bytes in (1 << 30, 0):
        rows_by_id = by_id(
            with_perplexity(create_documents_df(spark, texts), model, broadcast_bytes)
        )
        expected = [reference.perplexity(text) for text in texts]
        assert [
            rows_by_id[doc_id].perplexity for doc_id in range(len(texts))
        ] == pytest.approx(expected, rel=1e-5)


@pytest.mark.parametrize("max_fan_out", [exchange.MAX_FAN_OUT, 1])
def test_hot_shard_lookups_are_spread_across_replicas(spark, monkeypatch, max_fan_out):
    rng = Random(0)
    docs = create_documents_df(spark, [generate_text(rng, 100) for _ in range(400)])
    model = train_ngram_model(docs, 3)
    expected = with_perplexity(docs, model).toArrow()
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 250_000 // (25 * model.shards))
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", max_fan_out)
    max_requests = 5 * model.shards

    def lookup_with_limit(requests, values):
        if len(requests) > max_requests:
            raise MemoryError(f"{len(requests)} askers in one group")
        return exchange.answers_to(requests, values)

    monkeypatch.setattr(kneser_ney, "answers_to", lookup_with_limit)
    assert_tables_equal(with_perplexity(docs, model, broadcast_bytes=0), expected)


def test_perplexity_bounds_are_computed_per_language(spark):
    rng = Random(0)
    en_texts = [generate_text(rng, 300) for _ in range(60)]
    unlabelled_texts = [generate_text(rng, 300, "bcdfghjqvwxyz") for _ in range(60)]
    # Synthetic low-quality texts: random noise, mislabelled text from the other language, and low-perplexity text.
    repetitive_text = " ".join("z" * rng.randint(30, 90) for _ in range(100))
    low_quality_texts = [
        generate_text(rng, 100, ascii_letters),
        generate_text(rng, 300, "bcdfghjqvwxyz"),
        repetitive_text,
    ]
    docs = create_documents_df(
        spark,
        en_texts + unlabelled_texts + low_quality_texts,
        lang=["en"] * 60 + [None] * 60 + ["en"] * 3,
    )
    rows_by_id = by_id(evaluate_quality(docs, keep_text=True))
    assert [
        rows_by_id[doc_id].text
        for doc_id in sorted(rows_by_id)
        if rows_by_id[doc_id].kept
    ] == en_texts + unlabelled_texts
    assert [doc_id for doc_id in sorted(rows_by_id) if not rows_by_id[doc_id].kept] == [
        120,
        121,
        122,
    ]
    assert not any(row.base_failed for row in rows_by_id.values())
    assert (
        rows_by_id[121].perplexity > rows_by_id[121].max_perplexity
        and rows_by_id[122].perplexity < rows_by_id[122].min_perplexity
    )


def test_counts_match_reference_for_edge_case_long_and_duplicate_rows(spark):
    rng = Random(1)
    passage = generate_text(rng, 9)
    boundary_texts = [
        f"{passage} {generate_text(rng, n_filler_words)} {passage}"
        for n_filler_words in (41, 42)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *boundary_texts,
        generate_text(rng, 19),
        generate_text(rng, 20),
        generate_text(rng, 400_000),
    ] + [passage] * 2
    quality_df = evaluate_quality(
        with_conflicting_columns(
            create_documents_df(spark, texts, doc_id=[None] * len(texts))
        )
    )
    assert_rows_equal(
        quality_df.select(*COUNT_COLUMNS, "base_failed"), map(counted, texts)
    )
    assert quality_df.where(
        "kept is null or (kept and base_failed)"
    ).isEmpty() and preserves_conflicting_columns(quality_df)


def test_empty_table(spark):
    assert evaluate_quality(create_documents_df(spark, [])).collect() == []


def test_query_keeps_high_quality_documents_on_sample_data(spark):
    rows_by_id = by_id(document_quality(spark, data_dir("sf0.01")))
    for doc in read_sample_rows("documents"):
        assert tuple(
            rows_by_id[doc["doc_id"]][name] for name in (*COUNT_COLUMNS, "base_failed")
        ) == counted(doc["text"])
    high_quality_rows = [
        rows_by_id[label["doc_id"]]
        for label in read_sample_rows("labels")
        if label["quality"]
    ]
    is_kept = [row.kept for row in high_quality_rows if not row.base_failed]
    assert sum(is_kept) >= 0.97 * len(is_kept)


def test_model_trained_on_trusted_texts_rejects_common_low_quality_texts(spark):
    docs, labels = (
        read_table(spark, data_dir("sf0.1"), name) for name in ("documents", "labels")
    )
    labelled_df = docs.join(labels, "doc_id")
    model = train_ngram_model(labelled_df.where("quality = 1 and doc_id % 2 = 0"))
    held_out_df = evaluate_quality(
        labelled_df.where("doc_id % 2 = 1"), model=model
    ).where("not base_failed")
    retention_rates = dict(
        held_out_df.selectExpr("quality", "int(kept)")
        .groupBy("quality")
        .avg("kept")
        .collect()
    )
    assert retention_rates[1] > 0.97 and retention_rates[0] < 0.5, retention_rates
