"""Exact top-k inner product search with block-max pruning (Mallia, Suel and Tonellotto, 2024).

Each vector dimension is treated as a term. Documents are grouped into blocks that store the maximum and minimum of
every dimension, which give an upper bound on a query's score for any document in the block. A query scores blocks
through their forward index in descending order of upper bound, until the bound falls below its k-th best score.

Spark partitions the corpus into segments and the queries into batches, so neither has to fit on one machine. Each
task searches one tile, a (batch, segment) pair. Segments are searched in rounds of increasing size, and each query
uses its k-th best result from earlier rounds as its initial threshold. This prunes blocks that a segment-local
threshold could not, and leaves a bounded number of hits to merge per query and round, instead of k per segment.
"""

from __future__ import annotations

from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    exists,
    explode,
    floor,
    isnull,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
    xxhash64,
)

from tierhouse.llm.tasks import ship_library, materialize_to_storage
from tierhouse.operators.joins import join_on
from tierhouse.operators.partitions import repartition_for_fanout

# Maximum number of vector components (rows * dimensions) in a segment or batch.
TILE_CELLS = 1 << 22
BLOCK_ROWS = 64
# Factor by which the total number of searched segments grows each round.
WAVE_GROWTH = 4
# Queries per chunk and maximum blocks per step. Processing queries together makes scoring a matrix product.
_QUERIES_AT_ONCE, _WIDEST_STEP = 2048, 32

_INT64_INFO = np.iinfo(np.int64)
_HITS_DDL = "query_id long, vec_id long, score long"
_HITS_ARROW_SCHEMA = pa.schema(
    [("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64())]
)


def quantize_embedding(embedding: Column | str, scale: int) -> Column:
    """Quantize each component to floor(scale * x), clamped to the long range. Null or non-finite values yield null."""

    def quantize_component(value: Column) -> Column:
        as_double = value.cast("double")
        return when(F.abs(as_double) < float("inf"), floor(as_double * scale))

    return transform(embedding, quantize_component)


def top_k_search(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    *,
    skip_own_id: bool = True,
    block_rows: int = BLOCK_ROWS,
    tile_cells: int = TILE_CELLS,
) -> DataFrame:
    """Return up to `k` highest inner products per query as (`query_id`, `rank`, `vec_id`, `score`) rows.

    Both inputs need a `vec_id` and an integer array `vector`; other columns are ignored. Ranks start at 1 and ties
    are broken by ascending id. Rows with a null id, vector or component are dropped. Rows are deduplicated by id,
    keeping the smallest vector. Shorter vectors are zero-padded, and scores that would overflow are clamped to the
    long range.
    """
    if k < 1:
        raise ValueError("k must be positive")
    spark = corpus.sparkSession
    ship_library(spark)
    queries, corpus = materialize_to_storage(
        _filter_and_deduplicate_vectors(queries), "queries"
    ), materialize_to_storage(_filter_and_deduplicate_vectors(corpus), "vectors")
    num_batches, num_segments = (
        _choose_num_partitions(df, tile_cells) for df in (queries, corpus)
    )
    queries, corpus = queries.withColumn(
        "batch", _hash_partition_id(num_batches)
    ), corpus.withColumn("segment", _hash_partition_id(num_segments))
    search = partial(_search_tile, k=k, skip_own_id=skip_own_id, block_rows=block_rows)

    def search_segments(segment_range: range, queries_df: DataFrame) -> DataFrame:
        segments_df = corpus.where(
            col("segment").between(segment_range[0], segment_range[-1])
        )
        tiles = _replicate_to_tiles(queries_df, "segment", segment_range).cogroup(
            _replicate_to_tiles(segments_df, "batch", range(num_batches))
        )
        return tiles.applyInArrow(
            lambda batch, segment: search(batch, segment), _HITS_DDL
        )

    segment_range, null_long = range(
        min(_get_min_partitions(spark), num_segments)
    ), lit(None).cast("long")
    top_k = _rank_top_k(
        search_segments(
            segment_range,
            queries.withColumns({"kth_score": null_long, "kth_id": null_long}),
        ),
        k,
    )
    while segment_range.stop < num_segments:
        segment_range, top_k = range(
            segment_range.stop, min(segment_range.stop * WAVE_GROWTH, num_segments)
        ), materialize_to_storage(top_k, "best-so-far")
        thresholds = (
            top_k.where(col("rank") == k)
            .select("query_id", "score", "vec_id")
            .toDF("vec_id", "kth_score", "kth_id")
        )
        queries_with_thresholds = materialize_to_storage(
            join_on(queries, thresholds, ["vec_id"]), "queries"
        )
        top_k = _rank_top_k(
            search_segments(segment_range, queries_with_thresholds).unionByName(
                top_k.drop("rank")
            ),
            k,
        )
    return top_k


class BlockIndex:
    """Block-max index for one segment: a forward index of vector blocks, with per-block min and max by dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, block_rows: int):
        blocks = _bisect_into_blocks(vectors, np.argsort(ids), block_rows)
        self._ids = [ids[block] for block in blocks]
        self._vectors = [vectors[block] for block in blocks]
        self._smallest_ids = np.array([block_ids.min() for block_ids in self._ids])
        self._maxima = np.array(
            [block_vectors.max(axis=0) for block_vectors in self._vectors],
            vectors.dtype,
        )
        self._minima = np.array(
            [block_vectors.min(axis=0) for block_vectors in self._vectors],
            vectors.dtype,
        )
        self.blocks_scored = 0

    def search(
        self,
        queries: np.ndarray,
        k: int,
        exclude_ids: np.ndarray | None,
        to_beat: tuple = (-np.inf, _INT64_INFO.max),
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k scores and their ids, one row per query.

        `to_beat` is the initial (score, id) threshold, as scalars or column vectors. It pads rows with under k hits.
        """
        upper_bounds = _clamp_to_int64(
            np.maximum(queries, 0) @ self._maxima.T
            + np.minimum(queries, 0) @ self._minima.T
        )
        block_order = np.argsort(-upper_bounds, axis=1)
        scores = np.full((len(queries), k), to_beat[0], queries.dtype)
        ids = np.full((len(queries), k), to_beat[1])
        num_visited = 0
        while num_visited < len(self._ids):
            step_blocks = block_order[
                :, num_visited : num_visited + min(num_visited + 1, _WIDEST_STEP)
            ]
            step_bounds = np.take_along_axis(upper_bounds, step_blocks, axis=1)
            if (step_bounds[:, 0] < scores[:, -1]).all():
                break
            rows, cols = np.nonzero(
                _outranks_kth(
                    step_bounds,
                    self._smallest_ids[step_blocks],
                    scores[:, -1:],
                    ids[:, -1:],
                )
            )
            hits = self._score(
                queries,
                exclude_ids,
                rows,
                step_blocks[rows, cols],
                scores[:, -1:],
                ids[:, -1:],
            )
            scores, ids = _merge_top_k(scores, ids, hits)
            num_visited += step_blocks.shape[1]
        return scores, ids

    def _score(
        self, queries, exclude_ids, rows, blocks, kth_scores, kth_ids
    ) -> list[tuple[np.ndarray, ...]]:
        """Score each of `blocks` against the matching query in `rows`, keeping hits that outrank its k-th result."""
        self.blocks_scored += len(blocks)
        block_order = np.argsort(blocks)
        unique_blocks, starts = np.unique(blocks[block_order], return_index=True)
        hits = []
        for block, query_rows in zip(
            unique_blocks, np.split(rows[block_order], starts[1:])
        ):
            scores = _clamp_to_int64(queries[query_rows] @ self._vectors[block].T)
            ids = self._ids[block]
            is_hit = _outranks_kth(
                scores, ids, kth_scores[query_rows], kth_ids[query_rows]
            )
            if exclude_ids is not None:
                is_hit &= exclude_ids[query_rows, None] != ids
            query_idx, doc_idx = np.nonzero(is_hit)
            hits.append(
                (query_rows[query_idx], scores[query_idx, doc_idx], ids[doc_idx])
            )
        return hits


def _filter_and_deduplicate_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        col("vec_id").cast("long"), col("vector").cast("array<long>")
    )
    valid_df = typed_df.where(col("vec_id").isNotNull() & ~exists("vector", isnull))
    return valid_df.groupBy("vec_id").agg(F.min("vector").alias("vector"))


def _choose_num_partitions(df: DataFrame, tile_cells: int) -> int:
    """Return a partition count that keeps each partition within `tile_cells` and gives every core a tile."""
    num_rows, num_dims = df.agg(count("*"), F.max(size("vector"))).first()
    return max(
        ceil(num_rows * (num_dims or 1) / tile_cells),
        _get_min_partitions(df.sparkSession),
    )


def _get_min_partitions(spark: SparkSession) -> int:
    return ceil(sqrt(spark.sparkContext.defaultParallelism))


def _hash_partition_id(num_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(num_partitions)).cast("int")


def _replicate_to_tiles(
    df: DataFrame, partition_col: str, partition_ids: range
) -> GroupedData:
    """Replicate each query or corpus row across the other side's `partition_ids`, and group by tile."""
    df = df.withColumn(
        partition_col, explode(sequence(lit(partition_ids[0]), lit(partition_ids[-1])))
    )
    return repartition_for_fanout(df, "batch", "segment").groupBy("batch", "segment")


def _rank_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _search_tile(
    batch: pa.Table, segment: pa.Table, k: int, skip_own_id: bool, block_rows: int
) -> pa.Table:
    if not len(batch) or not len(segment):
        return _HITS_ARROW_SCHEMA.empty_table()
    num_dims = max(
        1,
        *(
            pc.max(pc.list_value_length(table["vector"])).as_py()
            for table in (batch, segment)
        ),
    )
    queries, vectors = (
        _to_matrix(table["vector"], num_dims) for table in (batch, segment)
    )
    # float64 represents integers exactly up to 2 ** 53. Fall back to Python integers beyond that.
    max_abs = [
        max(int(matrix.max()), -int(matrix.min())) for matrix in (queries, vectors)
    ]
    exact_dtype = np.float64 if max_abs[0] * max_abs[1] * num_dims < 2**53 else object
    index = BlockIndex(
        segment["vec_id"].to_numpy(), vectors.astype(exact_dtype), block_rows
    )

    kth_scores = np.array(
        [
            -np.inf if score is None else score
            for score in batch["kth_score"].to_pylist()
        ],
        exact_dtype,
    )
    kth_ids = batch["kth_id"].fill_null(_INT64_INFO.max).to_numpy()
    query_ids = batch["vec_id"].to_numpy()
    results = []
    for start in range(0, len(batch), _QUERIES_AT_ONCE):
        chunk = slice(start, start + _QUERIES_AT_ONCE)
        exclude_ids = query_ids[chunk] if skip_own_id else None
        to_beat = (kth_scores[chunk, None], kth_ids[chunk, None])
        scores, ids = index.search(
            queries[chunk].astype(exact_dtype),
            min(k, len(segment)),
            exclude_ids,
            to_beat,
        )
        rows, cols = np.nonzero(_outranks_kth(scores, ids, *to_beat))
        results.append(
            pa.table(
                [
                    query_ids[chunk][rows],
                    ids[rows, cols],
                    scores[rows, cols].astype(np.int64),
                ],
                _HITS_ARROW_SCHEMA,
            )
        )
    return pa.concat_tables(results)


def _to_matrix(vectors: pa.ChunkedArray, num_dims: int) -> np.ndarray:
    matrix = np.zeros((len(vectors), num_dims), np.int64)
    matrix[np.arange(num_dims) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        pc.list_flatten(vectors).to_numpy()
    )
    return matrix


def _bisect_into_blocks(
    vectors: np.ndarray, rows: np.ndarray, block_rows: int
) -> list[np.ndarray]:
    """Recursively split rows at the mean of the highest-variance dimension. Similar vectors give tighter bounds."""
    if len(rows) <= block_rows:
        return [rows]
    values = vectors[rows].astype(np.float64, copy=False)
    values = values[:, values.var(axis=0).argmax()].copy()
    rows, num_blocks = rows[np.argsort(values, kind="stable")], ceil(
        len(rows) / block_rows
    )
    # Give each side at least 10% of the blocks to limit recursion depth.
    min_blocks = ceil(num_blocks / 10)
    split_idx = (
        np.clip(
            round((values < values.mean()).sum() / block_rows),
            min_blocks,
            num_blocks - min_blocks,
        )
        * block_rows
    )
    return _bisect_into_blocks(
        vectors, rows[:split_idx], block_rows
    ) + _bisect_into_blocks(vectors, rows[split_idx:], block_rows)


def _outranks_kth(
    scores: np.ndarray, ids: np.ndarray, kth_scores: np.ndarray, kth_ids: np.ndarray
) -> np.ndarray:
    return (scores > kth_scores) | ((scores == kth_scores) & (ids < kth_ids))


def _merge_top_k(
    scores: np.ndarray, ids: np.ndarray, hits: list[tuple[np.ndarray, ...]]
) -> tuple[np.ndarray, np.ndarray]:
    """Merge new hits into the current results, keeping the top k per query."""
    num_queries, k = scores.shape
    previous_hits = (np.repeat(np.arange(num_queries), k), scores.ravel(), ids.ravel())
    rows, scores, ids = map(np.concatenate, zip(previous_hits, *hits))
    order = np.lexsort((ids, -scores, rows))
    top_k_idx = order[
        np.searchsorted(rows[order], np.arange(num_queries))[:, None] + np.arange(k)
    ]
    return scores[top_k_idx], ids[top_k_idx]


def _clamp_to_int64(scores: np.ndarray) -> np.ndarray:
    return (
        np.clip(scores, _INT64_INFO.min, _INT64_INFO.max)
        if scores.dtype == object
        else scores
    )
