"""Approximate distinct counts, key overlap, heavy hitters and quantiles using Spark's mergeable sketches."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    spark_partition_id,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    trunc,
    year,
)

from tierhouse.functions.dates import month_start
from tierhouse.operators.joins import lookup, materialize_with_stats
from tierhouse.reports.buyers import filter_valid_purchases
from tierhouse.sources.frames import create_summary_df, union_all

# Sketches with 2 ** 14 buckets have a standard error of 0.8%.
_SKETCH_LG_K = 14
# With this many counters, the error in a key's count is at most 0.022% of all rows.
_MAX_TRACKED_KEYS = 10_000
# A quantile's relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000
_NUM_MERGE_GROUPS = 64


def build_monthly_buyer_sketches(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Build a HyperLogLog sketch of buyers per category and month from silver sales and product dimension rows."""
    categories = products.select(
        col("product_number").alias("sls_prd_key"), "category"
    ).distinct()
    purchases = lookup(
        filter_valid_purchases(sales),
        materialize_with_stats(categories, "categories"),
        ["sls_prd_key"],
    )
    grouped = purchases.groupBy(
        "category", month_start(col("sls_order_dt")).alias("month")
    )
    return grouped.agg(hll_sketch_agg("sls_cust_id", _SKETCH_LG_K).alias("buyers"))


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category by month, by year and overall. Merging sketches avoids rescanning sales."""
    period_starts = {
        "month": col("month"),
        "year": trunc("month", "year"),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(grain).alias("grain"), start.alias("period_start"))
        for grain, start in period_starts.items()
    )
    exploded = sketches.select("category", "buyers", inline(array(*periods)))
    estimate = hll_sketch_estimate(hll_union_agg("buyers")).alias("approx_buyers")
    return exploded.groupBy("category", "grain", "period_start").agg(estimate)


def estimate_order_value_quantiles(sales: DataFrame) -> DataFrame:
    """Return the order count and the approximate median, 90th and 99th percentiles of order value per year."""
    orders = sales.dropna(subset="sls_ord_num").groupBy("sls_ord_num")
    orders = orders.agg(
        year(F.min("sls_order_dt")).alias("order_year"),
        F.sum("sls_sales").alias("value"),
    ).dropna()
    quantiles = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    yearly_stats = orders.groupBy("order_year").agg(
        count("*").alias("order_count"),
        percentile_approx("value", list(quantiles.values()), _RANK_ACCURACY).alias(
            "values"
        ),
    )
    quantile_columns = (
        get("values", i).alias(name) for i, name in enumerate(quantiles)
    )
    return yearly_stats.select("order_year", "order_count", *quantile_columns)


def find_heavy_hitters(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.0045
) -> DataFrame:
    """Find each column's non-null values with an estimated row share of at least `min_share`, in one scan."""
    max_tracked = lit(_MAX_TRACKED_KEYS)
    top_k = lit(int(1 / min_share) + 2)
    partial = df.groupBy(_merge_group_id()).agg(
        count("*").alias("_rows"),
        *(
            call_function("approx_top_k_accumulate", col(name), max_tracked).alias(name)
            for name in columns
        ),
    )

    def estimate_top_k(name: str) -> Column:
        merged = call_function("approx_top_k_combine", col(name), max_tracked)
        return call_function("approx_top_k_estimate", merged, top_k).cast(
            "array<struct<key:string,rows:bigint>>"
        )

    # Group by a constant: in a global aggregation, an empty partition emits an empty sketch that Spark cannot serialize.
    single_group = partial.groupBy(lit(True))
    merged = single_group.agg(
        F.sum("_rows").alias("_rows"),
        *(estimate_top_k(name).alias(name) for name in columns),
    )
    key_counts = merged.unpivot("_rows", list(columns), "column_name", "_top").select(
        "*", inline("_top")
    )
    heavy_hitters = key_counts.where(
        col("key").isNotNull() & (col("rows") >= col("_rows") * min_share)
    )
    return heavy_hitters.selectExpr(
        "column_name", "key AS key_value", "rows AS approx_rows"
    )


def estimate_key_overlap(
    lookups: Mapping[str, tuple[DataFrame, DataFrame]],
) -> DataFrame:
    """Estimate left, right and shared distinct counts for each pair of single-column DataFrames using theta sketches."""

    def build_partial_sketches(name: str, side: str, keys: DataFrame) -> DataFrame:
        partial = keys.groupBy(_merge_group_id()).agg(
            theta_sketch_agg(keys.columns[0], _SKETCH_LG_K).alias(side)
        )
        return partial.select(lit(name).alias("lookup"), side)

    sides = ("left", "right")
    partials = [
        build_partial_sketches(name, side, keys)
        for name, pair in lookups.items()
        for side, keys in zip(sides, pair)
    ]
    lookup_names = create_summary_df(
        partials[0].sparkSession, ([name] for name in lookups), "lookup string"
    )
    unions = (theta_union_agg(side, _SKETCH_LG_K).alias(side) for side in sides)
    merged = union_all([lookup_names, *partials]).groupBy("lookup").agg(*unions)
    left_count, right_count = (theta_sketch_estimate(side) for side in sides)
    shared_count = least(
        theta_sketch_estimate(theta_intersection(*sides)), left_count, right_count
    )
    return merged.select(
        "lookup",
        left_count.alias("left_keys"),
        right_count.alias("right_keys"),
        shared_count.alias("shared_keys"),
    )


def _merge_group_id() -> Column:
    """Return a group ID for two-stage aggregation, so no single task merges every input partition's sketch."""
    return (spark_partition_id() % _NUM_MERGE_GROUPS).alias("_merge_group")
