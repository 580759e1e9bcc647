"""Predefined report queries over the extract in `data_dir`."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierhouse.plans.extract import derive_silver, derive_star_schema
from tierhouse.reports import baskets, buyers, fulfilment, margins
from tierhouse.sources.layers import AS_OF
from tierhouse.sources.warehouse import GOLD, Warehouse

REPORTING_PERIOD = (date(2021, 1, 1), date(2025, 12, 31))


def sales_at_product_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line with the product version, cost and margin as of its order date."""
    silver = derive_silver(spark, data_dir)
    return margins.join_product_versions(silver.sales, silver.products)


def margin_by_category_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gross margin per category and quarter, at historical cost."""
    return margins.quarterly_margins(sales_at_product_version(spark, data_dir))


def shipping_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lead times in days and the count of lines shipped after their due date, per country and month."""
    return fulfilment.lead_times(derive_star_schema(spark, data_dir))


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and value of unshipped lines for each day of the reporting period."""
    return fulfilment.compute_open_backlog(
        derive_silver(spark, data_dir).sales, *REPORTING_PERIOD
    )


def active_buyers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily counts of active, newly active and churned customers for the reporting period."""
    return buyers.count_active_buyers(
        derive_silver(spark, data_dir).sales, *REPORTING_PERIOD
    )


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly customer retention, with cohorts defined by month of first purchase."""
    return buyers.cohort_retention(derive_silver(spark, data_dir).sales)


def customer_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return recency, frequency and monetary (RFM) scores from 1 to 5 for each buyer."""
    return buyers.rfm_scores(derive_silver(spark, data_dir).sales, AS_OF)


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product pairs that co-occur in at least three orders, with their lift."""
    return baskets.product_pairs(derive_silver(spark, data_dir).sales)


def frequent_category_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return frequent subcategory itemsets that occur in at least ten orders and have at least 0.1% support."""
    silver = derive_silver(spark, data_dir)
    return baskets.category_sets(silver.sales, silver.products)
