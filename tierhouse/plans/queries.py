"""Predefined layer queries and loads for the extract in `data_dir`. Loads write to a new temporary warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.joins import left_join
from tierhouse.plans import bronze, silver
from tierhouse.plans.cleaning import PRODUCT_COLUMNS
from tierhouse.plans.extract import (
    derive_silver,
    derive_star_schema,
    build_scratch_warehouse,
)
from tierhouse.plans.star import DerivedStarSchema, fact_sales, deduplicate_dimensions
from tierhouse.schemas import CATEGORIES
from tierhouse.sources.layers import AS_OF, LOAD_TIME, read_csv_lines
from tierhouse.sources.warehouse import GOLD, QUALITY, SILVER, Warehouse


def bronze_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each source CSV line against its feed definition and quarantine invalid lines with a reason."""
    quarantine = bronze.get_quarantine_table(Warehouse.temporary(spark))
    quarantine.replace(
        bronze.find_bad_lines(read_csv_lines(spark, data_dir)), partition_by="feed"
    )
    return quarantine.read()


def bronze_mended_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined lines with their repaired text, which is null unless the line only had formatting errors."""
    return bronze.preview_repairs(bronze_quarantine(spark, data_dir))


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each customer, with names trimmed and codes mapped to labels."""
    return derive_silver(spark, data_dir).customers


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all product versions, each valid until the day before the next version starts."""
    return derive_silver(spark, data_dir).products.select(*PRODUCT_COLUMNS)


def silver_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all sales lines with parsed dates and repaired amounts and prices."""
    return derive_silver(spark, data_dir).sales


def silver_erp_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ERP birth dates and genders, with IDs normalized to match CRM customer numbers."""
    return derive_silver(spark, data_dir).erp_customers


def silver_erp_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return standardized ERP countries, with IDs normalized to match CRM customer numbers."""
    return derive_silver(spark, data_dir).erp_locations


def silver_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the category mapping as stored in silver: unchanged source values plus audit columns."""
    return (
        build_scratch_warehouse(spark, data_dir, [CATEGORIES])
        .table(SILVER, CATEGORIES)
        .read()
    )


def load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six silver tables and return the number of rows read and written by each step."""
    warehouse = Warehouse.temporary(spark).attach_bronze(data_dir)
    run = silver.load_silver(warehouse, silver.SilverSettings(AS_OF, LOAD_TIME))
    return run.frame().select(
        "step_no", "table_name", "status", "rows_read", "rows_written"
    )


def load_silver_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load silver, failing the sales step on invalid calendar dates, and return the status of each step."""
    warehouse = Warehouse.temporary(spark).attach_bronze(data_dir)
    run = silver.load_silver(
        warehouse,
        silver.SilverSettings(AS_OF, LOAD_TIME, strict_dates=True),
        raise_errors=False,
    )
    return run.frame().selectExpr(
        "step_no",
        "table_name",
        "status",
        "rows_written",
        "rows_rejected AS refused_rows",
    )


def gold_dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer dimension: CRM customers enriched with ERP country, birth date and fallback gender."""
    return derive_star_schema(spark, data_dir).customers


def gold_dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the product dimension: current product versions with their categories."""
    return derive_star_schema(spark, data_dir).products


def gold_fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sales fact table: all sales lines with their customer and product surrogate keys."""
    return derive_star_schema(spark, data_dir).facts


def fact_sales_without_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one fact row per sales line, so totals match silver despite duplicate natural keys."""
    silver_layer = derive_silver(spark, data_dir)
    return fact_sales(
        silver_layer.sales,
        *deduplicate_dimensions(*DerivedStarSchema(silver_layer).dimensions()),
    )
