"""Predefined data quality checks and audits for the extract in `data_dir`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from tierhouse.plans.cleaning import PRODUCT_COLUMNS, clean_layer, clean_sales
from tierhouse.plans.extract import (
    derive_silver,
    derive_star_schema,
    build_scratch_warehouse,
)
from tierhouse.plans.star import DerivedStarSchema, Star
from tierhouse.quality import audits, checks
from tierhouse.quality.drift import compute_extract_drift
from tierhouse.quality.extracts import (
    check_delivery_volumes,
    summarize_sales_restatements,
)
from tierhouse.quality.profile import build_data_catalog, profile_columns
from tierhouse.schemas import FEEDS, GOLD_COLUMNS
from tierhouse.sources.layers import AS_OF, read_daily_extracts, read_full_extract
from tierhouse.sources.scratch import materialize
from tierhouse.sources.warehouse import GOLD, SILVER


def check_primary_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return null or duplicate customer and product ids, before and after cleaning."""
    bronze = read_full_extract(spark, data_dir)
    return checks.find_primary_key_violations(bronze, clean_layer(bronze, AS_OF))


def check_unwanted_spaces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver values that still have leading or trailing spaces."""
    return checks.find_untrimmed_values(derive_silver(spark, data_dir))


def check_value_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per value of the silver code columns to reveal inconsistent spellings."""
    return checks.count_code_values(derive_silver(spark, data_dir))


def check_raw_sales_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return integer dates in bronze sales that are zero, of the wrong length or out of range."""
    return checks.find_out_of_range_raw_dates(read_full_extract(spark, data_dir).sales)


def check_sales_date_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines whose order date is after their ship date or due date."""
    return checks.find_date_order_violations(read_full_extract(spark, data_dir).sales)


def check_lookup_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate keys in the gold build's lookup tables, with the number of extra rows each adds."""
    return checks.find_lookup_fanout(derive_silver(spark, data_dir))


def check_conflicting_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver customers, products and categories with conflicting attributes, and the most frequent value."""
    return checks.find_conflicting_attributes(derive_silver(spark, data_dir))


def profile_bronze_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile nulls, blanks, padding, distinct counts and value ranges for every bronze column."""
    bronze = read_full_extract(spark, data_dir)
    return profile_columns({table: bronze[table] for table in FEEDS})


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly sales row counts and amounts across layers, showing the effects of repairs and join fan-out."""
    bronze = read_full_extract(spark, data_dir)
    silver = clean_layer(bronze, AS_OF)
    return audits.reconcile_layers(
        bronze.sales, silver.sales, DerivedStarSchema(silver)
    )


def audit_sales_repairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the number of sales values affected by each cleaning rule and the net change in amounts."""
    return audits.summarize_sales_repairs(read_full_extract(spark, data_dir).sales)


def audit_dropped_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer records dropped during deduplication, with the reason for each."""
    return audits.find_dropped_customers(read_full_extract(spark, data_dir).customers)


def audit_product_end_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return product versions whose derived end date overrides the source end date."""
    return audits.find_overridden_end_dates(read_full_extract(spark, data_dir).products)


def audit_crm_erp_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return customer numbers missing from the CRM table or either ERP table."""
    return audits.find_unmatched_customer_numbers(derive_silver(spark, data_dir))


def audit_unmatched_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales with no customer or product match by cause: missing, misspelled, late-arriving or unknown key."""
    return audits.summarize_unmatched_sales(
        derive_silver(spark, data_dir), read_daily_extracts(spark, data_dir)
    )


def audit_gender_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often CRM and ERP gender values conflict, and which source supplies the gold value."""
    return audits.summarize_gender_sources(derive_silver(spark, data_dir))


def audit_repeated_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products on multiple lines of an order, distinguishing exact duplicates from distinct lines."""
    return audits.find_duplicate_sales_lines(derive_silver(spark, data_dir).sales)


def audit_contradictory_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders whose lines differ in customer, order date or due date."""
    return audits.find_inconsistent_orders(derive_silver(spark, data_dir).sales)


def audit_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales lines priced far from their product's median."""
    return audits.find_price_outliers(derive_silver(spark, data_dir).sales)


def audit_extract_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure distribution drift in each daily extract's amounts, quantities, prices and lead times."""
    return compute_extract_drift(
        derive_silver(spark, data_dir).sales,
        clean_sales(read_daily_extracts(spark, data_dir).sales),
    )


def check_extract_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily row counts per feed, flagging missing deliveries and unusually low or high volumes."""
    extracts = read_daily_extracts(spark, data_dir)
    return check_delivery_volumes(
        {table: extracts[table] for table, feed in FEEDS.items() if feed.updates}
    )


def audit_sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how late-arriving and resent orders in each daily extract restate each order month."""
    return summarize_sales_restatements(
        derive_silver(spark, data_dir).sales,
        clean_sales(read_daily_extracts(spark, data_dir).sales),
    )
