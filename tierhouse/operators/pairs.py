"""Find frequently co-occurring item pairs without enumerating all pairs of very large groups."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    xxhash64,
)

from tierhouse.functions.amounts import fill_null
from tierhouse.operators.joins import join_on
from tierhouse.operators.partitions import repartition_for_fanout
from tierhouse.operators.versions import get_top_n_per_key
from tierhouse.sources.scratch import materialize

BLOCK_SIZE = 256


def find_frequent_pairs(
    members: DataFrame, min_support: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Given distinct (group, item) rows, return all (item_a, item_b, shared) with at least `min_support` common groups.

    Groups of up to `block_size` items are counted directly. Larger groups use prefix filtering (Chaudhuri,
    Ganti and Kaushik, 2006): a pair with `min_support` common groups has one that is not among the
    `min_support` - 1 largest of either item. Each item's largest groups are therefore deferred, and later
    probed only for the candidate pairs found without them. The result is exact.
    """
    group_sizes = members.groupBy("group").agg(count("*").alias("size"))
    large_groups = materialize(
        group_sizes.where(col("size") > block_size), "large-groups"
    )
    small_group_items = join_on(members, large_groups, ["group"], "left_anti")
    occurrences = _generate_intra_block_pairs(
        small_group_items.groupBy("group").agg(
            sort_array(collect_list("item")).alias("items")
        )
    )
    if large_groups.isEmpty():
        return _count_pairs(occurrences).where(col("shared") >= min_support)

    large_group_items = join_on(members, large_groups, ["group"], "inner")
    top_groups = get_top_n_per_key(
        large_group_items,
        ["item"],
        [desc("size"), col("group")],
        min_support - 1,
        "_rank",
    )
    deferred = materialize(top_groups.select("group", "item"), "set-aside")
    blocks = _split_into_blocks(
        join_on(large_group_items, deferred, ["group", "item"], "left_anti"), block_size
    )
    candidates = _count_pairs(
        occurrences.union(_generate_intra_block_pairs(blocks)).union(
            _generate_cross_block_pairs(blocks)
        )
    )
    return _add_deferred_group_counts(
        candidates, deferred, large_group_items, min_support
    )


def _count_pairs(occurrences: DataFrame) -> DataFrame:
    return occurrences.groupBy("item_a", "item_b").agg(count("*").alias("shared"))


def _generate_intra_block_pairs(blocks: DataFrame) -> DataFrame:
    exploded = blocks.select("items", posexplode("items").alias("position", "item_a"))
    return exploded.select(
        "item_a",
        explode(F.slice("items", col("position") + 2, size("items"))).alias("item_b"),
    )


def _split_into_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Hash-partition each group into blocks of about `block_size` items."""
    num_blocks = ceil(col("size") / block_size)
    hashed = members.withColumns(
        {"blocks": num_blocks, "block": pmod(xxhash64("item"), num_blocks)}
    )
    return hashed.groupBy("group", "blocks", "block").agg(
        sort_array(collect_list("item")).alias("items")
    )


def _generate_cross_block_pairs(blocks: DataFrame) -> DataFrame:
    later_block = explode(sequence(col("block") + 1, col("blocks") - 1))
    replicated = blocks.where(col("block") + 1 < col("blocks")).select(
        "group", later_block.alias("block"), "items"
    )
    block_pairs = replicated.join(
        blocks.select("group", "block", col("items").alias("others")),
        ["group", "block"],
    )
    item_pairs = (
        repartition_for_fanout(block_pairs, "items", "block")
        .withColumn("one", explode("items"))
        .withColumn("other", explode("others"))
    )
    return item_pairs.select(
        least("one", "other").alias("item_a"), greatest("one", "other").alias("item_b")
    )


def _add_deferred_group_counts(
    candidates: DataFrame, deferred: DataFrame, members: DataFrame, min_support: int
) -> DataFrame:
    """Add either item's deferred groups that contain both items to each pair's count, then filter by `min_support`."""
    pair_cols = ["item_a", "item_b"]
    groups_by_item = deferred.groupBy("item").agg(collect_list("group").alias("groups"))
    for item_col in pair_cols:
        candidates = join_on(
            candidates, groups_by_item.toDF(item_col, f"{item_col}_groups"), [item_col]
        )
    deferred_groups = array_union(
        *(coalesce(f"{item_col}_groups", array()) for item_col in pair_cols)
    )
    viable_candidates = candidates.where(
        col("shared") + size(deferred_groups) >= min_support
    )
    probes = viable_candidates.select(
        *pair_cols, "shared", explode_outer(deferred_groups).alias("group")
    )
    for item_col in pair_cols:
        membership = members.select(
            "group", col("item").alias(item_col), lit(1).alias(f"has_{item_col}")
        )
        probes = join_on(probes, membership, ["group", item_col])
    deferred_count = F.sum(col("has_item_a") * col("has_item_b"))
    totals = probes.groupBy(*pair_cols).agg(
        (F.max("shared") + fill_null(deferred_count)).alias("shared")
    )
    return totals.where(col("shared") >= min_support)
