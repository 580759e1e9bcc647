"""Exact Jaccard similarity self-join on word shingles using vertical partitioning (Rong et al., 2017).

The global shingle ordering is partitioned into fragments, which splits each set into segments. The overlap of two
sets is computed per fragment and summed per pair. Only candidate pairs that share a prefix token and pass the
positional and bitmap filters are verified; these filters have no false negatives. Identical sets are deduplicated.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_sort,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    inline,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tierhouse.llm.documents import (
    DocumentKey,
    pack_columns,
    unpack_columns,
    sanitize_text,
)
from tierhouse.llm.shingles import SIGNATURE_WORDS, build_ordered_sets
from tierhouse.llm.tasks import materialize_to_storage
from tierhouse.operators.components import connected_components
from tierhouse.operators.joins import join_on

# Sets that share a hot token are compared in tiles of about this many sets per side.
TILE_SIZE = 2048


class JaccardJoin:
    """Finds links in `docs` (`doc_id`, `text`, ...): pairs whose shingle sets have Jaccard similarity >= `threshold`.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A set contains the distinct shingles of `width`
    words; a shorter text is a single shingle. Null or blank text has an empty set and no links. Shingles are
    compared by 57-bit fingerprints. Rows with the same id but different text are separate documents, while duplicate
    rows count as one document.
    """

    def __init__(
        self,
        docs: DataFrame,
        width: int = 5,
        threshold: float = 0.8,
        tile_side: int = TILE_SIZE,
    ):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError("The width must be positive and the threshold in (0, 1]")
        self._docs = docs
        self._identity = DocumentKey.of(docs)
        self._tile_side = tile_side
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        texts = self._identity.at_most(
            1,
            docs.select(self._identity.key.alias("key"), sanitize_text().alias("text")),
        )
        self._sets = materialize_to_storage(
            build_ordered_sets(texts, width, self._threshold), "shingle-sets"
        )

        # One node represents all documents with the same set. Most documents share too few shingles to need a node.
        self._hopeful = self._sets.where(col("set_id").isNotNull())
        representatives = self._hopeful.groupBy("set_id").agg(
            F.min("key").alias("node")
        )
        members = join_on(
            self._hopeful.drop("segments"), representatives, ["set_id"], "inner"
        )
        self._members = materialize_to_storage(members.drop("set_id"), "equal-sets")
        self._nodes = self._members.where(col("key") == col("node"))

    def components(self) -> DataFrame:
        """Return each input row's `doc_id`, `n_shingles` and `component_id` (its connected component's smallest id).

        `component_id` is null only if every document in the component has a null id.
        """
        labelled = self._labelled(self._linked_members())
        return labelled.select(
            "doc_id", "n_shingles", col("first_id").alias("component_id")
        )

    def deduplicated(self) -> DataFrame:
        """Deduplicate the input, keeping the row with the smallest id in each connected component."""
        members = self._with_ids(self._linked_members())
        sort_key = struct(col("doc_id").isNull(), "doc_id", "key")
        representatives = members.groupBy("label").agg(
            F.min(sort_key)["key"].alias("keeper")
        )
        duplicate_keys = (
            join_on(members, representatives, ["label"])
            .where(col("key") != col("keeper"))
            .select("key")
            .distinct()
        )
        packed_df = self._identity.at_most(
            1, pack_columns(self._docs, key=self._identity.key)
        )
        return unpack_columns(
            join_on(
                packed_df,
                materialize_to_storage(duplicate_keys, "near-copies"),
                ["key"],
                "left_anti",
            )
        )

    def classes(self) -> DataFrame:
        """Return each input row's `doc_id`, `n_shingles` and `class_id` (smallest id with the same non-empty set)."""
        labelled = self._labelled(
            self._members.select("key", col("node").alias("label"))
        )
        return labelled.select(
            "doc_id", "n_shingles", col("first_id").alias("class_id")
        )

    def links(self) -> DataFrame:
        """Return one row per linked pair of `classes`, with `left_id`, `right_id`, `overlap` and `similarity`.

        Unlike the cost of `components`, the output grows quadratically with the size of a near-duplicate cluster.
        """
        links = self._verified(
            self._crossing_pairs(self._nodes.withColumn("component", col("node")))
        )
        class_ids = (
            self._with_ids(self._members.select("key", "node"))
            .groupBy("node")
            .agg(F.min("doc_id"))
        )
        for side in ("left", "right"):
            links = join_on(links, class_ids.toDF(side, f"{side}_id"), [side])
        sorted_ids = array_sort(array("left_id", "right_id"))
        similarity = col("overlap") / (col("sizes") - col("overlap"))
        links = links.select(sorted_ids[0], sorted_ids[1], "overlap", similarity)
        return links.toDF("left_id", "right_id", "overlap", "similarity")

    def _linked_members(self) -> DataFrame:
        """Return the `key` and component `label` of each document that has a node.

        Comparing each set with an anchor first connects a near-duplicate cluster in linear time. The remaining
        pairs only need to be checked if they would merge two components.
        """
        anchor_links = materialize_to_storage(
            self._verified(self._pairs_with_anchors()), "anchor-links"
        )
        initial_components = materialize_to_storage(
            self._connect(anchor_links), "gathered-sets"
        )
        cross_component_links = self._verified(
            self._crossing_pairs(join_on(self._nodes, initial_components, ["node"]))
        )
        edges = materialize_to_storage(
            cross_component_links.select("left", "right").union(initial_components),
            "links",
        )
        components = self._connect(edges).toDF("node", "label")
        return join_on(self._members.select("key", "node"), components, ["node"]).drop(
            "node"
        )

    def _connect(self, edges: DataFrame) -> DataFrame:
        endpoints = edges.select(
            explode(array("left", "right")).alias("node"), col("right").alias("link")
        )
        return connected_components(self._nodes.select("node"), endpoints).select(
            "node", "component"
        )

    def _pairs_with_anchors(self) -> DataFrame:
        """Pair each set with the anchor of its most frequent token and with its nearest anchor.

        A token's anchor is the set in which it appears earliest, relative to the set's size.
        """
        postings = _build_postings(self._nodes).select("token", "node", "size", "rest")
        anchors = postings.groupBy("token").agg(
            max_by("node", col("rest") / col("size")).alias("right"),
            count("*").alias("holders"),
        )
        pairs = join_on(postings, anchors.where(col("holders") > 1), ["token"], "inner")
        pairs = pairs.where(col("node") != col("right"))
        pairs = pairs.groupBy(col("node").alias("left"), "right").agg(
            F.max("holders").alias("holders")
        )
        for side in ("left", "right"):
            pairs = join_on(
                pairs, _select_join_side(self._nodes, side), [side], "inner"
            )
        pairs = pairs.where(self._close_enough(_min_symmetric_difference()))
        candidate = struct("right", _sizes().alias("sizes"))
        best_anchors = array(
            max_by(candidate, "holders"), min_by(candidate, _min_symmetric_difference())
        )
        return (
            pairs.groupBy("left")
            .agg(array_distinct(best_anchors).alias("chosen"))
            .select("left", inline("chosen"))
        )

    def _crossing_pairs(self, nodes: DataFrame) -> DataFrame:
        """Return all candidate pairs of `nodes` that differ in `component` and pass the filters.

        In a linked pair, the first common token appears early in the smaller set. Only a token's `early` postings
        are therefore joined with its other postings, and pairs within its largest (`main`) component are skipped.
        """
        is_early = self._is_link(col("rest"), 2 * col("size"))
        postings = _build_postings(nodes).withColumn("early", is_early)
        component_counts = postings.groupBy("token", "component")
        component_counts = component_counts.agg(
            count("*").alias("all"), count_if("early").alias("early")
        )
        token_stats = component_counts.groupBy("token").agg(
            struct(F.sum("all").alias("all"), F.sum("early").alias("early")).alias(
                "total"
            ),
            F.max(struct("all", "early", "component")).alias("main"),
        )
        shared_tokens = token_stats.where(
            (col("total.all") > col("main.all")) & (col("total.early") > 0)
        )
        shared_postings = materialize_to_storage(
            join_on(postings, shared_tokens, ["token"], "inner"), "contested-tokens"
        )

        in_main = col("component") == col("main.component")
        n_other, n_other_early = (
            col(f"total.{field}") - col(f"main.{field}") for field in ("all", "early")
        )
        left = self._tiled(
            shared_postings.where("early").withColumn("from_main", in_main),
            "left",
            own_rows=when(in_main, col("main.early")).otherwise(n_other_early),
            other_rows=when(in_main, n_other).otherwise(col("total.all")),
        )
        right = self._tiled(
            shared_postings.withColumn(
                "from_main",
                explode(when(in_main, lit([False])).otherwise(lit([False, True]))),
            ),
            "right",
            own_rows=when(col("from_main"), n_other).otherwise(col("total.all")),
            other_rows=when(col("from_main"), col("main.early")).otherwise(
                n_other_early
            ),
        )
        left_sort_key = struct(
            col("left_size").alias("size"), col("left").alias("node")
        )
        right_sort_key = struct(
            col("right_size").alias("size"), col("right").alias("node")
        )
        pairs = left.join(
            right, ["token", "from_main", "left_lane", "right_lane"]
        ).where(
            (col("left_component") != col("right_component"))
            & self._is_link(least("left_rest", "right_rest"), _sizes())
            & self._close_enough(_min_symmetric_difference())
            & (left_sort_key < right_sort_key)
        )
        return pairs.select("left", "right", _sizes().alias("sizes")).distinct()

    def _tiled(
        self, postings: DataFrame, side: str, own_rows: Column, other_rows: Column
    ) -> DataFrame:
        """Salt the join: hash each posting to one bucket on its side and replicate it to every bucket on the other."""
        own_buckets, other_buckets = (
            ceil(n_rows / self._tile_side) for n_rows in (own_rows, other_rows)
        )
        other_side = "right" if side == "left" else "left"
        return _select_join_side(
            postings.where(other_rows > 0),
            side,
            "token",
            "from_main",
            col("rest").alias(f"{side}_rest"),
            col("component").alias(f"{side}_component"),
            pmod(xxhash64("node"), own_buckets).alias(f"{side}_lane"),
            explode(sequence(lit(0), other_buckets - 1)).alias(f"{other_side}_lane"),
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Sum each candidate pair's overlap across fragments and keep the pairs that meet the threshold."""
        segments = self._hopeful.select("key", inline("segments"))
        joined = join_on(
            materialize_to_storage(pairs, "candidates"),
            segments.toDF("left", "fragment", "mine"),
            ["left"],
            "inner",
        )
        joined = join_on(
            joined,
            segments.toDF("right", "fragment", "theirs"),
            ["right", "fragment"],
            "inner",
        )
        partial_overlap = size(array_intersect("mine", "theirs"))
        overlaps = joined.groupBy("left", "right", "sizes").agg(
            F.sum(partial_overlap).alias("overlap")
        )
        return overlaps.where(self._is_link(col("overlap"), col("sizes")))

    def _is_link(self, overlap: Column, total_size: Column) -> Column:
        return (
            overlap * self._threshold.denominator
            >= (total_size - overlap) * self._threshold.numerator
        )

    def _close_enough(self, symmetric_difference: Column) -> Column:
        """Return whether two sets with a symmetric difference of this size can meet the threshold."""
        return self._is_link(_sizes() - symmetric_difference, 2 * _sizes())

    def _with_ids(self, keyed_df: DataFrame) -> DataFrame:
        return materialize_to_storage(
            join_on(keyed_df, self._identity.at_most(1, self._ids()), ["key"], "inner"),
            "members",
        )

    def _ids(self) -> DataFrame:
        return self._docs.select(self._identity.key.alias("key"), "doc_id")

    def _labelled(self, labels: DataFrame) -> DataFrame:
        """Return each input row with `n_shingles` and `first_id`: its label's smallest id, falling back to its own."""
        members = self._with_ids(labels)
        min_ids = members.groupBy("label").agg(F.min("doc_id").alias("first_id"))
        df = join_on(
            self._ids(),
            self._sets.select("key", col("size").alias("n_shingles")),
            ["key"],
        )
        df = join_on(df, join_on(members.drop("doc_id"), min_ids, ["label"]), ["key"])
        return df.withColumn("first_id", coalesce("first_id", "doc_id"))


def _build_postings(nodes: DataFrame) -> DataFrame:
    """Return one row per prefix `token`, with `rest` counting the set's tokens from that position onward."""
    exploded = nodes.select("*", posexplode("prefix").alias("position", "token"))
    return exploded.withColumn("rest", col("size") - col("own") - col("position")).drop(
        "key", "prefix", "position"
    )


def _select_join_side(
    nodes: DataFrame, side: str, *extra_cols: Column | str
) -> DataFrame:
    prefixed_cols = (
        col(name).alias(f"{side}_{name}") for name in ("size", "own", "signature")
    )
    return nodes.select(col("node").alias(side), *prefixed_cols, *extra_cols)


def _sizes() -> Column:
    return col("left_size") + col("right_size")


def _min_symmetric_difference() -> Column:
    """Lower-bound the symmetric difference: each set's exclusive shingles plus one per differing signature bit."""
    left = col("left_signature")
    right = col("right_signature")
    differing_bits = (
        bit_count(left[i].bitwiseXOR(right[i])) for i in range(SIGNATURE_WORDS)
    )
    return sum(differing_bits, col("left_own") + col("right_own"))
