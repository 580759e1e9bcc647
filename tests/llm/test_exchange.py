"""Test direct and relayed corpus-wide frequency lookups against locally computed counts."""

from __future__ import annotations

from collections import Counter
from math import ceil, log2
from random import Random

import pyarrow as pa
import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    split_on_whitespace,
)
from tests.support import get_physical_plan
from tierhouse.llm import exchange
from tierhouse.llm.documents import sanitize_text
from tierhouse.llm.sequences import RaggedArray, fingerprint_words


@pytest.mark.parametrize("exact", [True, False])
@pytest.mark.parametrize(("max_fan_out", "cogroups"), [(1000, 1), (4, 2)])
def test_word_frequency_classes_match_local_counts(
    spark, monkeypatch, exact, max_fan_out, cogroups
):
    def assign_frequency_classes(block, lookup_frequencies):
        fingerprints = fingerprint_words(block["text"])
        classes = RaggedArray(
            lookup_frequencies(fingerprints.values).astype("int32"),
            fingerprints.lengths,
        )
        return pa.table({"doc_id": block["doc_id"], "classes": classes.to_lists()})

    monkeypatch.setattr(exchange, "BLOCK_BYTES", 2000)
    monkeypatch.setattr(exchange, "MAX_FAN_OUT", max_fan_out)
    rng = Random(0)
    texts = [
        *EDGE_CASE_TEXTS,
        *[""] * 50,
        *(f"everywhere {generate_text(rng, 150)}" for _ in range(60)),
    ]
    docs = create_documents_df(spark, texts).select(
        "doc_id", sanitize_text().alias("text")
    )
    result_df = exchange.map_blocks_with_frequencies(
        docs,
        ["doc_id"],
        lambda block: fingerprint_words(block["text"]).values,
        assign_frequency_classes,
        "doc_id long, classes array<int>",
        exact=exact,
    )
    counts = Counter(word for text in texts for word in split_on_whitespace(text))
    expected = [
        [ceil(2 * log2(counts[word])) for word in split_on_whitespace(text)]
        for text in texts
    ]
    assert dict(result_df.collect()) == dict(enumerate(expected))
    # Both passes read the texts, but exchange reuse means they are shuffled only once.
    assert (
        get_physical_plan(result_df).count("FlatMapCoGroupsInArrow")
        == cogroups
        <= get_physical_plan(result_df).count("ReusedExchange")
    )
