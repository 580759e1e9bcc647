"""Predefined approximate queries over the extract in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.estimates import sketches
from tierhouse.operators.versions import filter_current_versions
from tierhouse.plans.extract import derive_silver
from tierhouse.plans.star import build_product_rows
from tierhouse.sources.layers import read_full_extract
from tierhouse.sources.warehouse import GOLD, Warehouse


def approx_distinct_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Persist buyer sketches by category and month, and use them to estimate distinct buyers for every period."""
    silver = derive_silver(spark, data_dir)
    table = Warehouse.temporary(spark).table(GOLD, "monthly_buyer_sketches")
    table.replace(
        sketches.build_monthly_buyer_sketches(
            silver.sales, build_product_rows(silver.products, silver.categories)
        )
    )
    return sketches.estimate_distinct_buyers(table.read())


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of order value per year."""
    return sketches.estimate_order_value_quantiles(derive_silver(spark, data_dir).sales)


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer and product keys that each account for roughly 0.5% or more of the sales feed."""
    return sketches.find_heavy_hitters(
        read_full_extract(spark, data_dir).sales, ["sls_cust_id", "sls_prd_key"]
    )


def approx_key_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the join key overlap for each gold join without running it."""
    silver = derive_silver(spark, data_dir)
    current_products = filter_current_versions(silver.products, "prd_end_dt")
    customer_numbers = silver.customers.select("cst_key")
    return sketches.estimate_key_overlap(
        {
            "sales_customer": (
                silver.sales.select("sls_cust_id"),
                silver.customers.select("cst_id"),
            ),
            "sales_product": (
                silver.sales.select("sls_prd_key"),
                current_products.select("sls_prd_key"),
            ),
            "erp_customer": (customer_numbers, silver.erp_customers.select("cid")),
            "erp_location": (customer_numbers, silver.erp_locations.select("cid")),
            "category": (
                current_products.select("cat_id"),
                silver.categories.select("id"),
            ),
        }
    )
