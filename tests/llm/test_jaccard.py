"""Test the Jaccard similarity join against a brute-force pairwise comparison."""

from __future__ import annotations

from itertools import combinations
from random import Random

import pytest

from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    make_near_duplicate,
    preserves_conflicting_columns,
    generate_text,
    read_sample_rows,
    with_conflicting_columns,
    split_on_whitespace,
)
from tests.support import LARGE_TABLE_CONF, assert_rows_equal, data_dir
from tierhouse.llm.jaccard import JaccardJoin
from tierhouse.llm.queries import near_duplicate_components
from tierhouse.session import session_settings


def reference_shingles(text, width):
    words = split_on_whitespace((text or "").encode().lower().decode())
    return frozenset(
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
        if words
    )


def brute_force_similar_pairs(shingle_sets, threshold_pct):
    for a, b in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        if overlap and 100 * overlap >= threshold_pct * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        ):
            yield a, b, overlap


def components(shingle_sets, threshold_pct):
    labels = list(range(len(shingle_sets)))
    for a, b, _ in brute_force_similar_pairs(shingle_sets, threshold_pct):
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return [
        (doc_id, len(shingles), label)
        for doc_id, (shingles, label) in enumerate(zip(shingle_sets, labels))
    ]


def generate_edge_case_texts(seed):
    """Generate near-duplicate star and chain graphs around the threshold, shared boilerplate and tiny-vocabulary texts."""
    rng = Random(seed)
    base_text = generate_text(rng, 120)
    boilerplate = generate_text(rng, 100)
    chain = [generate_text(rng, 150)]
    for _ in range(25):
        chain.append(make_near_duplicate(rng, chain[-1], rng.randint(1, 5)))
    long_text = generate_text(rng, 60_000)
    return [
        *EDGE_CASE_TEXTS,
        *[
            "a b b",
            "a b b b",
            "A B b",
            base_text,
            base_text.upper(),
            long_text,
            make_near_duplicate(rng, long_text, 200),
        ],
        *(make_near_duplicate(rng, base_text, rng.randint(0, 7)) for _ in range(60)),
        *(f"{boilerplate} {generate_text(rng, rng.randint(3, 20))}" for _ in range(30)),
        *(" ".join(rng.choices("ab", k=rng.randint(1, 60))) for _ in range(60)),
        *rng.sample(chain, len(chain)),
    ]


@pytest.mark.parametrize(
    ("width", "percent", "tile_side"), [(4, 85, 2048), (5, 80, 4), (1, 50, 7)]
)
def test_components_and_links_match_brute_force(spark, width, percent, tile_side):
    texts = generate_edge_case_texts(width)
    shingle_sets = [reference_shingles(text, width) for text in texts]
    class_ids = [
        shingle_sets.index(shingles) if shingles else doc_id
        for doc_id, shingles in enumerate(shingle_sets)
    ]
    with session_settings(spark, LARGE_TABLE_CONF if width == 5 else {}):
        join = JaccardJoin(
            create_documents_df(spark, texts), width, percent / 100, tile_side
        )
        assert_rows_equal(join.components(), components(shingle_sets, percent))
        assert_rows_equal(
            join.classes().select("doc_id", "class_id"), enumerate(class_ids)
        )
        expected_links = [
            (a, b, overlap)
            for a, b, overlap in brute_force_similar_pairs(shingle_sets, percent)
            if (class_ids[a], class_ids[b]) == (a, b)
        ]
        assert_rows_equal(join.links().drop("similarity"), expected_links)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [
        " ".join(words[:20]),
        " ".join(words[:17]),
        " ".join(words[50:70]),
        " ".join(words[50:66]),
    ]
    components_df = JaccardJoin(create_documents_df(spark, texts), 1, 0.85).components()
    assert_rows_equal(components_df, [(0, 20, 0), (1, 17, 0), (2, 20, 2), (3, 16, 3)])


def test_near_duplicate_cluster_avoids_all_pairs_verification(spark, monkeypatch):
    rng = Random(1)
    pair_counts = []
    original_verify = JaccardJoin._verified
    base_text = generate_text(rng, 300)
    texts = [f"{base_text} x{i}" for i in range(600)] + [base_text] * 300

    def count_and_verify(join, pairs):
        pair_counts.append(pairs.count())
        return original_verify(join, pairs)

    monkeypatch.setattr(JaccardJoin, "_verified", count_and_verify)
    assert_rows_equal(
        JaccardJoin(create_documents_df(spark, texts))
        .components()
        .select("component_id"),
        [(0,)] * len(texts),
    )
    assert sum(pair_counts) <= 2 * 601


def test_handles_null_and_duplicate_ids(spark):
    rng = Random(2)
    text_a, text_b, text_c = (generate_text(rng, 50) for _ in range(3))
    texts = [text_a, text_a, text_a, text_b, text_b, text_c, None]
    join = JaccardJoin(
        with_conflicting_columns(
            create_documents_df(spark, texts, doc_id=[None, 7, 7, 7, 3, None, 9])
        )
    )
    components_df = join.components().select("doc_id", "component_id")
    assert_rows_equal(
        components_df, [(None, 7), (7, 7), (7, 7), (7, 3), (3, 3), (None, None), (9, 9)]
    )
    deduped_df = join.deduplicated()
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(7, text_a), (3, text_b), (None, text_c), (9, None)],
    )
    assert preserves_conflicting_columns(deduped_df)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_table_and_empty_texts(spark, texts):
    assert_rows_equal(
        JaccardJoin(create_documents_df(spark, texts)).components(),
        [(n, 0, n) for n in range(len(texts))],
    )


def test_query_matches_brute_force_on_sample_data(spark):
    docs = sorted(
        read_sample_rows("documents", "sf0.001"), key=lambda doc: doc["doc_id"]
    )
    ids = [doc["doc_id"] for doc in docs]
    expected = components([reference_shingles(doc["text"], 4) for doc in docs], 85)
    result_df = near_duplicate_components(spark, data_dir("sf0.001"))
    assert_rows_equal(
        result_df,
        [(ids[i], n_shingles, ids[label]) for i, n_shingles, label in expected],
    )
