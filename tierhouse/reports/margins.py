"""Margin reports using the product cost as of the order date. The star schema holds only the current cost."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc_nulls_last,
    trunc,
    try_divide,
)

from tierhouse.operators.versions import as_of_lookup, get_latest_per_key
from tierhouse.plans.star import PRODUCT_COLUMN_MAP, SALES_COLUMN_MAP, select_and_rename


def join_product_versions(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per silver sales line, with the product version and margin as of its order date.

    Silver validity intervals have no gaps, so the effective version is the latest to start on or before that date.
    Ties on product number and start date are broken by highest product id, then cost, then category id.
    """
    has_valid_interval = col("end_date").isNull() | (
        col("end_date") >= col("start_date")
    )
    versions = select_and_rename(products, PRODUCT_COLUMN_MAP).where(has_valid_interval)
    versions = versions.selectExpr(
        "product_number",
        "product_id",
        "category_id",
        "start_date AS version_start",
        "cost AS unit_cost",
    )
    tiebreakers = [
        desc_nulls_last(name) for name in ("product_id", "unit_cost", "category_id")
    ]
    versions = get_latest_per_key(
        versions, ["product_number", "version_start"], tiebreakers
    )

    sales_lines = select_and_rename(sales, SALES_COLUMN_MAP).select(
        "order_number", "product_number", "order_date", "quantity", "sales"
    )
    sales_with_cost = as_of_lookup(
        sales_lines, versions, "product_number", "order_date", "version_start"
    )
    return sales_with_cost.withColumn(
        "margin", col("sales") - col("quantity").cast("bigint") * col("unit_cost")
    )


def quarterly_margins(sales_with_margin: DataFrame) -> DataFrame:
    """Compute gross margin per category and quarter from `join_product_versions` output, skipping null margins."""
    margin = col("margin")
    quarter = trunc("order_date", "quarter").alias("order_quarter")
    grouped = sales_with_margin.dropna(subset="margin").groupBy("category_id", quarter)
    return grouped.agg(
        count("*").alias("line_count"),
        F.sum("sales").alias("total_sales"),
        (F.sum("sales") - F.sum(margin)).alias("total_cost"),
        F.sum(margin).alias("total_margin"),
        try_divide(F.sum(margin), F.sum("sales")).alias("margin_rate"),
        count_if(margin < 0).alias("loss_lines"),
    )
