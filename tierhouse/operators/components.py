"""Connected components using the large-star/small-star algorithm of Kiveris et al. (2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, when

from tierhouse.functions.amounts import fill_null
from tierhouse.operators.joins import join_on
from tierhouse.sources.scratch import materialize


def connected_components(nodes: DataFrame, memberships: DataFrame) -> DataFrame:
    """Label each of the distinct `nodes` with its `component` (the component's minimum node) and component `size`.

    `memberships` has (node, link) rows, and nodes that share a link are connected. Each node gets an edge to the
    link's minimum node rather than to every other node, so the edge count is linear instead of quadratic.
    The number of iterations is logarithmic in the length of the longest path, and each one is materialized.
    """
    link_bounds = memberships.groupBy("link").agg(
        F.min("node").alias("low"), F.max("node").alias("_last")
    )
    shared_links = link_bounds.where(col("low") < col("_last")).drop("_last")
    edges = join_on(memberships, shared_links, ["link"], "inner").select(
        col("node").alias("high"), "low"
    )
    edges = materialize(edges.where(col("high") > col("low")).distinct(), "edges")
    while not _is_forest_of_stars(edges):
        edges = materialize(_small_star(_large_star(edges)), "edges")

    labelled_df = join_on(nodes.toDF("node"), edges.toDF("node", "low"), ["node"])
    labelled_df = labelled_df.select("node", coalesce("low", "node").alias("component"))
    leaf_counts = edges.groupBy(col("low").alias("component")).count()
    size = fill_null(col("count")) + 1
    return join_on(labelled_df, leaf_counts, ["component"]).select(
        "node", "component", size.alias("size")
    )


def _find_min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(col("high").alias(key_col)).agg(
        F.min("low").alias("_smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined_df = join_on(edges, _find_min_neighbours(edges, "low"), ["low"])
    return joined_df.select("high", coalesce("_smallest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = join_on(edges, _find_min_neighbours(edges, "high"), ["high"])
    new_high = when(col("low") == col("_smallest"), col("high")).otherwise(col("low"))
    return joined_df.select(
        new_high.alias("high"), col("_smallest").alias("low")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node").groupBy("node")
    degrees = endpoints.agg(
        count("*").alias("edges"), bool_or(col("end") == "high").alias("has_smaller")
    )
    return degrees.where(col("has_smaller") & (col("edges") > 1)).isEmpty()
