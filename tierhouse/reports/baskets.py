"""Market basket analysis of products and categories that are frequently bought together."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    array_sort,
    col,
    collect_set,
    count_distinct,
    lit,
    size,
    try_divide,
)

from tierhouse.operators.joins import join_on, lookup, materialize_with_stats
from tierhouse.operators.pairs import find_frequent_pairs
from tierhouse.operators.versions import filter_current_versions
from tierhouse.sources.scratch import materialize


def product_pairs(sales: DataFrame, min_orders: int = 3) -> DataFrame:
    """Return product pairs that co-occur in at least `min_orders` orders. Lift above 1 means more often than chance."""
    order_items = sales.select("sls_ord_num", "sls_prd_key").dropna().distinct()
    order_items = materialize(order_items.toDF("group", "item"), "orders")
    total_orders = order_items.agg(count_distinct("group")).scalar()
    item_counts = materialize_with_stats(
        order_items.groupBy("item").count().where(col("count") >= min_orders),
        "product-orders",
    )

    frequent_order_items = join_on(
        order_items, item_counts.select("item"), ["item"], "left_semi"
    )
    pairs = find_frequent_pairs(frequent_order_items, min_orders).toDF(
        "product_a", "product_b", "pair_orders"
    )
    for side in "ab":
        pairs = join_on(
            pairs,
            item_counts.toDF(f"product_{side}", f"orders_{side}"),
            [f"product_{side}"],
        )
    lift_denominator = col("orders_a").cast("double") * col("orders_b")
    return pairs.withColumn(
        "lift", col("pair_orders").cast("double") * total_orders / lift_denominator
    )


def category_sets(
    sales: DataFrame,
    products: DataFrame,
    min_orders: int = 10,
    min_support: Fraction = Fraction(1, 1000),
) -> DataFrame:
    """Mine category itemsets of any size that meet both `min_orders` and `min_support`, using parallel FP-growth."""
    categories = (
        filter_current_versions(products, "prd_end_dt")
        .select("sls_prd_key", "cat_id")
        .dropna()
        .distinct()
    )
    lines = sales.select("sls_ord_num", "sls_prd_key").dropna()
    lines = lookup(
        lines, materialize_with_stats(categories, "categories"), ["sls_prd_key"]
    )
    # A basket holds each category once, so its size doesn't depend on the number of lines.
    baskets = (
        lines.dropna()
        .groupBy("sls_ord_num")
        .agg(collect_set("cat_id").alias("items"))
        .select("items")
    )
    baskets = materialize(baskets, "baskets")
    basket_count = baskets.count()

    min_count = max(min_orders, ceil(basket_count * min_support))
    # FPGrowth uses ceil(support * count); subtract 0.5 so that floating-point error cannot raise the threshold.
    support = min((min_count - 0.5) / max(basket_count, 1), 1.0)
    itemsets = (
        FPGrowth(minSupport=support)
        .fit(baskets)
        .freqItemsets.where(col("freq") >= min_count)
    )
    return itemsets.select(
        array_join(array_sort("items"), ",").alias("category_ids"),
        size("items").alias("set_size"),
        col("freq").alias("order_count"),
        try_divide("freq", lit(basket_count)).alias("support"),
    )
