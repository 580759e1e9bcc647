"""Assign documents to shards balanced by bytes, tokens and rows, using vector bin packing (Panigrahy et al., 2011).

Sizes are normalized so that 1 is a shard's target load. Groups are assigned largest first, each to the shard that
maximizes the dot product of the group's size vector and the shard's residual capacity.

Only heavy groups, whose count is bounded by the shard count, are packed on the driver. Light groups are hashed into
buckets (`lane`). Each bucket gets residual capacity in proportion to its total size and is packed in its own task.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    expr,
    greatest,
    lit,
    pmod,
    xxhash64,
)

from tierhouse.llm.documents import (
    DocumentKey,
    pack_columns,
    text_byte_length,
    unpack_columns,
    sanitize_text,
)
from tierhouse.llm.sequences import RaggedArray, is_space
from tierhouse.llm.tasks import chunked_arrow_udf, ship_library, materialize_to_storage
from tierhouse.operators.joins import join_on
from tierhouse.operators.keys import add_group_row_number
from tierhouse.operators.partitions import repartition_for_fanout

# Storage overhead per document, excluding its text.
RECORD_BYTES = 16
# Fraction of a shard at or above which a group is heavy. This allows at most 3 * 64 heavy groups per shard.
HEAVY_SHARE = 1 / 64
# Groups per shard in each bucket, enough for the bucket to balance its share of the capacity.
LANE_GROUPS_PER_SHARD = 256
# Target size of a shard's part files, before compression.
PART_BYTES = 256 << 20

_SIZE_COLUMNS = ("size", "n_tokens", "n_rows")


def shard_documents(
    docs: DataFrame,
    num_shards: int,
    *,
    tokens: Column | None = None,
    weights: Sequence[float] = (8.0, 2.0, 1.0),
    split_threshold_rows: int = 1000,
) -> DataFrame:
    """Assign each row of `docs` (`doc_id`, `text`, ...) a 0-based `shard` and a contiguous 0-based `slot` in id order.

    Returns each row without `text`, adding `shard`, `slot`, `size` (text bytes plus `RECORD_BYTES`) and `n_tokens`
    (from `tokens`, defaulting to the word count). `weights` sets the weight of bytes, tokens and rows in the dot
    product.

    Identical texts form a group and go to the same shard, unless the group is larger than a shard and has more
    than `split_threshold_rows` rows, in which case it is split by id. Null texts count as empty but form their own
    group. Null ids sort first within a shard, and each duplicate row gets its own slot. Input columns that share a
    name with an output column are overwritten.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    spark = docs.sparkSession
    tokens = (
        chunked_arrow_udf(spark, _count_words, "long")(sanitize_text())
        if tokens is None
        else tokens.cast("long")
    )
    size_exprs = {
        "size": text_byte_length() + RECORD_BYTES,
        "n_tokens": greatest(tokens, lit(0)),
        "n_rows": lit(1),
    }
    sizes_df = materialize_to_storage(
        pack_columns(
            docs, without="text", id=col("doc_id"), group=xxhash64("text"), **size_exprs
        ),
        "sizes",
    )
    totals = sizes_df.agg(*map(F.sum, _SIZE_COLUMNS)).first()
    load_exprs = [
        (F.sum(name) * num_shards / (total or 1)).alias(name)
        for name, total in zip(_SIZE_COLUMNS, totals)
    ]

    unsplit_groups = sizes_df.groupBy("group").agg(
        *load_exprs, count("*").alias("rows")
    )
    # Small enough to broadcast: at most 3 * num_shards groups can be larger than a shard.
    oversized = unsplit_groups.where(
        (_dominant_load() > 1) & (col("rows") > split_threshold_rows)
    )
    oversized = materialize_to_storage(
        oversized.select(
            "group", F.ceil(_dominant_load() / HEAVY_SHARE).alias("parts")
        ),
        "oversized-groups",
    )
    salt = pmod(xxhash64("id"), col("parts"))
    sizes_df = sizes_df.join(broadcast(oversized), "group", "left").withColumn(
        "group", xxhash64("group", salt)
    )

    groups = materialize_to_storage(
        sizes_df.groupBy("group").agg(*load_exprs), "groups"
    )
    assigned_df = join_on(
        sizes_df,
        materialize_to_storage(pack_groups(groups, num_shards, weights), "placements"),
        ["group"],
    )
    assigned_df = assigned_df.select("row", "id", "size", "n_tokens", "group", "shard")
    numbered_df = add_group_row_number(assigned_df, ["shard"], ["id", "group"], "slot")
    return unpack_columns(numbered_df, "size", "n_tokens", "shard", "slot")


def write_shards(
    docs: DataFrame,
    path: str,
    num_shards: int,
    *,
    tokens: Column | None = None,
    part_bytes: int = PART_BYTES,
) -> DataFrame:
    """Shard `docs` with `shard_documents` and write them to `path`. Fails if the directory already exists.

    Each shard is a series of Parquet files under `shard=S/part=P`, each written by its own task with consecutive
    slots in order. Rows keep their columns and gain `slot`; input columns `shard`, `part` and `slot` are overwritten.
    Returns one row per non-empty shard, with its `size`, `n_tokens`, `n_rows` and `n_parts`.
    """
    doc_key = DocumentKey.of(docs)
    token_cols = {} if tokens is None else {"tokens": tokens}
    packed_df = pack_columns(
        docs,
        without="text",
        doc_id=col("doc_id"),
        text=col("text"),
        key=doc_key.key,
        **token_cols,
    )
    assigned_df = materialize_to_storage(
        shard_documents(
            packed_df, num_shards, tokens=col("tokens") if token_cols else None
        ),
        "slots",
    )
    mean_size = assigned_df.agg(avg("size")).first()[0] or RECORD_BYTES
    assigned_df = assigned_df.withColumn(
        "part", expr(f"slot div {ceil(part_bytes / mean_size)}")
    )

    texts = doc_key.at_most(1, packed_df.select("key", "text"))
    joined_df = unpack_columns(
        join_on(texts, assigned_df.hint("shuffle_hash"), ["key"], "inner"),
        "text",
        "shard",
        "part",
        "slot",
    )
    sorted_df = repartition_for_fanout(joined_df, "shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    sorted_df.write.partitionBy("shard", "part").parquet(path)
    totals = (F.sum(name).alias(name) for name in ("size", "n_tokens"))
    return assigned_df.groupBy("shard").agg(
        *totals, count("*").alias("n_rows"), (F.max("part") + 1).alias("n_parts")
    )


def pack_groups(
    groups: DataFrame, num_shards: int, weights: Sequence[float]
) -> DataFrame:
    """Assign each `group` a `shard`. The columns `size`, `n_tokens` and `n_rows` must each sum to `num_shards` or 0."""
    spark = groups.sparkSession
    weight_vector = np.array(weights, np.float64)
    ship_library(spark)
    residual = np.ones((num_shards, len(_SIZE_COLUMNS)))
    heavy_assignments = _place(
        groups.where(_dominant_load() >= HEAVY_SHARE).toArrow(), residual, weight_vector
    )
    capacity_shares = np.maximum(residual, 1e-9)
    capacity_shares /= capacity_shares.sum(axis=0)

    def pack_bucket(bucket):
        bucket = bucket.sort_by("group")
        return _place(
            bucket, capacity_shares * _vectors(bucket).sum(axis=0), weight_vector
        )

    light_groups = groups.where(_dominant_load() < HEAVY_SHARE)
    num_buckets = max(
        ceil(light_groups.count() / (LANE_GROUPS_PER_SHARD * num_shards)), 1
    )
    bucketed_df = repartition_for_fanout(
        light_groups.withColumn("lane", pmod("group", lit(num_buckets))), "lane"
    )
    light_assignments = bucketed_df.groupBy("lane").applyInArrow(
        pack_bucket, "group long, shard int"
    )
    return light_assignments.union(
        spark.createDataFrame(heavy_assignments, light_assignments.schema)
    )


def _place(groups: pa.Table, residual: np.ndarray, weights: np.ndarray) -> pa.Table:
    """Greedily assign each group to a shard, subtracting its sizes from that shard's `residual` capacity in place."""
    sizes = _vectors(groups)
    assignments = np.zeros(len(groups), np.int32)
    weighted_sizes = sizes * weights
    for group_idx in np.lexsort(
        (groups["group"].to_numpy(), -(sizes * weighted_sizes).sum(axis=1))
    ):
        assignments[group_idx] = shard = (residual @ weighted_sizes[group_idx]).argmax()
        residual[shard] -= sizes[group_idx]
    return pa.table({"group": groups["group"], "shard": assignments})


def _vectors(groups: pa.Table) -> np.ndarray:
    return np.column_stack([groups[name].to_numpy() for name in _SIZE_COLUMNS])


def _dominant_load() -> Column:
    return greatest(*_SIZE_COLUMNS)


def _count_words(texts: pa.Array) -> pa.Array:
    data = RaggedArray.from_binary(texts)
    space_mask = is_space(data.values)
    after_space = np.concatenate([[True], space_mask])
    after_space[data.offsets] = True
    return pa.array(
        np.diff(
            np.searchsorted(
                np.flatnonzero(after_space[:-1] & ~space_mask), data.offsets
            )
        )
    )
