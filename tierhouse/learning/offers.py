"""Next-purchase product recommendations for each buyer."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    desc,
    explode,
    least,
    lit,
    try_divide,
    when,
)

from tierhouse.functions.amounts import fill_null
from tierhouse.operators.joins import join_on, materialize_with_stats
from tierhouse.operators.keys import add_surrogate_key
from tierhouse.operators.partitions import repeat_rows
from tierhouse.operators.versions import filter_current_versions, get_top_n_per_key
from tierhouse.sources.frames import union_all
from tierhouse.sources.scratch import materialize

# Sentinel for the candidate group that covers the whole catalog. It is too long to collide with a category id.
_ALL_PRODUCTS = "all products"
_MAX_LOYALTY = 0.9
_CUSTOMER_PRODUCT_KEY = ["customer_id", "product_number"]


def recommend(
    sales: DataFrame, products: DataFrame, cutoff: date, top_n: int = 5
) -> DataFrame:
    """Return the `top_n` current products that each buyer is most likely to buy for the first time after `cutoff`.

    The model is a Dirichlet-multinomial: a category is drawn from a blend of the buyer's and the global purchase
    distributions, then a product by its popularity in that category. The blend weight is estimated from history.

    Scores follow popularity within a category, so a buyer's best new products rank near the top of either a category
    they have bought from or the whole catalog. Only those candidates are scored, and the result is still exact.
    """
    catalog = filter_current_versions(products, "prd_end_dt").where(
        col("sls_prd_key") != ""
    )
    catalog = catalog.groupBy(col("sls_prd_key").alias("product_number")).agg(
        F.min("cat_id").alias("category")
    )
    catalog = materialize_with_stats(catalog, "catalog")
    purchases = (
        sales.where(col("sls_order_dt") < lit(cutoff))
        .select("sls_cust_id", "sls_prd_key")
        .toDF(*_CUSTOMER_PRODUCT_KEY)
    )
    history = materialize(
        join_on(purchases.dropna().distinct(), catalog, ["product_number"], "inner"),
        "history",
    )

    scored = _score_top_candidates(
        history, _rank_products_by_popularity(catalog, history), top_n
    )
    # Exclude past purchases in the same shuffle that merges a product's category and catalog-wide scores.
    owned = history.select(*_CUSTOMER_PRODUCT_KEY, lit(True).alias("owned"))
    merged = (
        union_all([scored, owned])
        .groupBy(*_CUSTOMER_PRODUCT_KEY)
        .agg(*(F.max(name).alias(name) for name in ("score", "owned")))
    )
    rank_order = [desc("score"), col("product_number")]
    offers = get_top_n_per_key(
        merged.where(col("owned").isNull()),
        ["customer_id"],
        rank_order,
        top_n,
        "offer_rank",
    )
    return offers.select("customer_id", "offer_rank", "product_number", "score")


def _candidate_groups() -> Column:
    """Explode each product into two candidate groups (`shelf`): its category and the whole catalog."""
    return explode(array("category", lit(_ALL_PRODUCTS))).alias("shelf")


def _rank_products_by_popularity(catalog: DataFrame, history: DataFrame) -> DataFrame:
    """Assign products a global row number, `place`, ordered by candidate group and descending buyer count."""
    popularity = join_on(
        catalog, history.groupBy("product_number").count(), ["product_number"]
    )
    buyer_count = fill_null(col("count"))
    group_products = popularity.select(
        _candidate_groups(),
        (-buyer_count).alias("rank_by"),
        "product_number",
        buyer_count.alias("buyers"),
    )
    return add_surrogate_key(
        group_products, ["shelf", "rank_by", "product_number"], "place"
    )


def _score_top_candidates(
    history: DataFrame, ranked_products: DataFrame, top_n: int
) -> DataFrame:
    """Score the top products in each of a buyer's candidate groups: `top_n` plus the number already bought there."""
    group_stats = ranked_products.groupBy("shelf").agg(
        F.min("place").alias("first_place"),
        F.count("*").alias("products"),
        F.sum("buyers").alias("shelf_buyers"),
    )
    purchase_counts = (
        history.select("customer_id", _candidate_groups())
        .groupBy("customer_id", "shelf")
        .agg(F.count("*").alias("picks"))
    )
    purchase_counts = materialize(purchase_counts, "picks")
    loyalty, total_purchases = _estimate_category_loyalty(purchase_counts)

    # `appeal` times a product's buyer count is its next-purchase probability, up to a per-customer constant.
    affinity = when(
        col("shelf") != _ALL_PRODUCTS, loyalty * col("picks") / col("shelf_buyers")
    ).otherwise(0.0)
    customer_groups = join_on(purchase_counts, group_stats, ["shelf"]).select(
        "customer_id",
        "first_place",
        (affinity + (1 - loyalty) / total_purchases).alias("appeal"),
        least(col("picks") + top_n, "products").alias("depth"),
    )
    positions = repeat_rows(customer_groups, "depth", "offset").withColumn(
        "place", col("first_place") + col("offset")
    )
    candidates = join_on(
        positions,
        ranked_products.select("place", "product_number", "buyers"),
        ["place"],
        "inner",
    )
    return candidates.select(
        *_CUSTOMER_PRODUCT_KEY, (col("appeal") * col("buyers")).alias("score")
    )


def _estimate_category_loyalty(purchase_counts: DataFrame) -> tuple[float, int]:
    """Return the chance-corrected rate at which two purchases by a buyer share a category, and the purchase total.

    Buyers are weighted equally, so a high-volume marketplace account cannot dominate the estimate.
    """
    category_counts = purchase_counts.where(col("shelf") != _ALL_PRODUCTS)
    count = col("picks").cast("decimal(19,0)")
    buyer_stats = category_counts.groupBy("customer_id").agg(
        F.sum(count * (count - 1)).alias("alike"), F.sum(count).alias("picks")
    )
    # Decimal sums are deterministic regardless of row order.
    same_category_rate = buyer_stats.agg(avg(try_divide("alike", count * (count - 1))))
    category_totals = category_counts.groupBy("shelf").agg(
        F.sum("picks").alias("picks")
    )
    sums = category_totals.agg(F.sum("picks"), F.sum(count * count))
    total_purchases, sum_of_squares, observed_rate = sums.withColumn(
        "alike", same_category_rate.scalar()
    ).first()
    if observed_rate is None or sum_of_squares == total_purchases**2:
        return 0.0, total_purchases or 1
    expected_rate = int(sum_of_squares) / total_purchases**2
    return (
        min(
            max((float(observed_rate) - expected_rate) / (1 - expected_rate), 0.0),
            _MAX_LOYALTY,
        ),
        total_purchases,
    )
