"""Predefined ML jobs over the extract in `data_dir`. Predictive models hold out 2025 or its second half."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tierhouse.learning import buyers, demand, identity, offers, product_lines
from tierhouse.plans.extract import derive_silver, derive_star_schema
from tierhouse.plans.star import build_weighted_customer_rows
from tierhouse.sources.layers import AS_OF
from tierhouse.sources.scratch import materialize

FIRST_YEAR, HELD_BACK_YEAR = 2021, 2025
HOLDOUT_START = date(HELD_BACK_YEAR, 7, 1)


def customer_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster customer ids that are transitively linked by customer number or by name and birth date."""
    match_columns = ["customer_number", "first_name", "last_name", "birth_date"]
    customers = build_weighted_customer_rows(
        derive_silver(spark, data_dir), match_columns
    ).select("customer_id", *match_columns)
    return identity.cluster_exact_matches(materialize(customers, "customers"))


def fuzzy_customer_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each customer id to its master record, tolerating name typos and malformed ERP ids."""
    return identity.match_customers(derive_silver(spark, data_dir))


def impute_product_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the product line where it is missing and, for evaluation, for products started in the holdout year."""
    return product_lines.impute_product_lines(
        derive_star_schema(spark, data_dir).products, date(HELD_BACK_YEAR, 1, 1)
    )


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and spend."""
    return buyers.segment_buyers(derive_silver(spark, data_dir).sales, AS_OF)


def repeat_purchase_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each buyer's probability of ordering in the six-month holdout period, with the actual outcome."""
    return buyers.repeat_purchase_scores(
        derive_silver(spark, data_dir).sales, HOLDOUT_START, AS_OF - HOLDOUT_START
    )


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend five current products that each buyer has not yet purchased, ranked by score."""
    silver = derive_silver(spark, data_dir)
    return offers.recommend(silver.sales, silver.products, HOLDOUT_START)


def category_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast, actual and prior-year order line counts by category and month for the holdout year."""
    return demand.forecast_demand(
        derive_star_schema(spark, data_dir), FIRST_YEAR, HELD_BACK_YEAR
    )
