"""Test top-k vector search against brute-force scoring."""

from __future__ import annotations

from math import floor, inf, nan
from random import Random

import numpy as np
import pytest

from tests.llm.support import read_sample_rows, with_conflicting_columns
from tests.support import assert_rows_equal, data_dir, get_physical_plan
from tierhouse.llm.queries import nearest_vectors
from tierhouse.llm.search import BlockIndex, quantize_embedding, top_k_search
from tierhouse.sources.frames import create_summary_df

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, corpus, k, skip_own_id=True):
    rows = []
    for query_id, query in queries:
        candidates = (
            (vec_id, vector)
            for vec_id, vector in corpus
            if vec_id != query_id or not skip_own_id
        )
        dot_products = (
            (sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
        )
        scores = [
            (max(min(dot_product, 2**63 - 1), -(2**63)), vec_id)
            for dot_product, vec_id in dot_products
        ]
        ranked = sorted(scores, key=lambda hit: (-hit[0], hit[1]))[:k]
        rows += [
            (query_id, rank, vec_id, score)
            for rank, (score, vec_id) in enumerate(ranked, 1)
        ]
    return rows


@pytest.mark.parametrize(
    ("reach", "k", "skip_own_id"),
    [(1, 20, True), (50, 3, False), (2**31, 5, True), (2**62, 500, True)],
)
def test_matches_brute_force_with_ties_and_large_values(spark, reach, k, skip_own_id):
    rng = Random(k)
    rows = [
        (n - 50, [rng.randint(-reach, reach) for _ in range(rng.randint(0, 6))])
        for n in range(300)
    ]
    rows += [(n, [reach] * 6) for n in range(1000, 1100)]
    queries_df = create_summary_df(spark, rows[::9], VECTORS_SCHEMA)
    corpus_df = create_summary_df(spark, rows, VECTORS_SCHEMA)
    result_df = top_k_search(
        queries_df, corpus_df, k, skip_own_id=skip_own_id, block_rows=4, tile_cells=600
    )
    assert_rows_equal(result_df, brute_force_top_k(rows[::9], rows, k, skip_own_id))
    assert "Join" not in get_physical_plan(
        result_df
    ) and "Cartesian" not in get_physical_plan(result_df)


@pytest.mark.parametrize("k", [4, 60])
def test_multi_round_search_matches_brute_force(spark, k):
    rng = Random(k)
    rows = [(n, [rng.randint(-2, 2) for _ in range(3)]) for n in range(300)]
    rows += [(n, [2**60 + n % 2, 0, 0]) for n in range(300, 312)]
    queries_df = create_summary_df(spark, rows[::20], VECTORS_SCHEMA)
    corpus_df = create_summary_df(spark, rows, VECTORS_SCHEMA)
    assert_rows_equal(
        top_k_search(queries_df, corpus_df, k, block_rows=4, tile_cells=45),
        brute_force_top_k(rows[::20], rows, k),
    )


def test_score_threshold_from_other_segments_prunes_additional_blocks():
    vectors = np.rint(np.random.default_rng(0).normal(0, 3, (1024, 8)))
    baseline_index, thresholded_index = (
        BlockIndex(np.arange(1024), vectors, 32) for _ in range(2)
    )
    baseline_index.search(vectors[:50], 10, None)
    thresholded_index.search(vectors[:50], 10, None, to_beat=(10_000, 0))
    assert baseline_index.blocks_scored > 500 and thresholded_index.blocks_scored == 0


def test_prunes_blocks_for_clustered_vectors():
    rng = np.random.default_rng(0)
    vectors = np.rint(
        np.eye(8)[rng.integers(8, size=4096)] * 100 + rng.normal(0, 3, (4096, 8))
    )
    index = BlockIndex(np.arange(4096), vectors, 32)
    scores, _ = index.search(vectors[:50], 10, None)
    assert (scores == -np.sort(-vectors[:50] @ vectors.T)[:, :10]).all()
    assert index.blocks_scored < 0.2 * 50 * 128


def test_skips_invalid_vectors_and_deduplicates_ids(spark):
    rows = [
        (0, [0.5, -0.01]),
        (1, None),
        (2, [None, 1.0]),
        (3, [nan, 1.0]),
        (4, [-inf, 1.0]),
        (None, [1.0, 1.0]),
    ]
    rows += [
        (5, [1.0, 1.0]),
        (5, [1.0, 1.0]),
        (5, [2.0, 0.0]),
        (6, []),
        (7, [3e38, 0.0]),
    ]
    embeddings_df = create_summary_df(
        spark, rows, "vec_id long, embedding array<float>"
    )
    vectors_df = with_conflicting_columns(
        embeddings_df.withColumn("vector", quantize_embedding("embedding", 64))
    )
    result_df = top_k_search(vectors_df.where("vec_id < 5"), vectors_df, 20)
    assert_rows_equal(
        result_df, [(0, 1, 7, 2**63 - 1), (0, 2, 5, 32 * 64 - 64), (0, 3, 6, 0)]
    )


def test_returns_no_rows_without_queries_or_candidates(spark):
    single_row_df = create_summary_df(spark, [(1, [1])], VECTORS_SCHEMA)
    empty_df = create_summary_df(spark, [], VECTORS_SCHEMA)
    assert [
        top_k_search(*inputs, 5).collect()
        for inputs in (
            (single_row_df, empty_df),
            (empty_df, single_row_df),
            (single_row_df, single_row_df),
        )
    ] == [[], [], []]


def test_query_matches_brute_force_on_sample_data(spark):
    rows = [
        (row["vec_id"], [floor(64 * x) for x in row["embedding"]])
        for row in read_sample_rows("embeddings")
    ]
    assert_rows_equal(
        nearest_vectors(spark, data_dir("sf0.01")),
        brute_force_top_k([row for row in rows if row[0] % 20 == 0], rows, 20),
    )
