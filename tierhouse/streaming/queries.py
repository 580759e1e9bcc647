"""Predefined queries that stream an extract from `data_dir` into a temporary warehouse and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tierhouse.operators.versions import filter_current_versions
from tierhouse.plans.cleaning import PRODUCT_COLUMNS
from tierhouse.plans.extract import derive_silver
from tierhouse.plans.star import build_dim_customers, build_dim_products
from tierhouse.schemas import (
    CUSTOMERS,
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    EXTRACT_DT,
    FACT_SALES,
    FEEDS,
    PRODUCTS,
    SALES,
)
from tierhouse.session import run_in_parallel
from tierhouse.sources.layers import CSV_LINES, CSV_LINES_SCHEMA, get_extract_path
from tierhouse.sources.scratch import materialize, new_scratch_path
from tierhouse.sources.warehouse import GOLD, QUALITY, SILVER, Warehouse
from tierhouse.streaming import tables, totals
from tierhouse.streaming.batches import Schedule, read_parquet_stream


def stream_bronze_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream CSV lines into the bronze and quarantine tables, and return loaded and rejected counts per file."""
    warehouse = Warehouse.temporary(spark)
    lines = read_parquet_stream(
        spark, get_extract_path(data_dir, CSV_LINES), CSV_LINES_SCHEMA
    )
    tables.ingest_bronze(
        lines, warehouse, _available_now_config(spark)
    ).awaitTermination()
    return tables.summarize_ingested_files(warehouse)


def stream_latest_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver customers from a stream of records that may arrive out of order."""
    table = Warehouse.temporary(spark).table(SILVER, CUSTOMERS)
    tables.keep_latest_customers(
        _read_full_extract_stream(spark, data_dir, CUSTOMERS),
        table,
        _available_now_config(spark),
    ).awaitTermination()
    return tables.latest_customers_table(table).read()


def stream_product_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build silver product versions from a stream that may contain backdated versions."""
    table = Warehouse.temporary(spark).table(SILVER, PRODUCTS)
    tables.keep_product_versions(
        _read_full_extract_stream(spark, data_dir, PRODUCTS),
        table,
        _available_now_config(spark),
    ).awaitTermination()
    return tables.product_versions_table(table).read().select(*PRODUCT_COLUMNS)


def stream_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals per order date from a stream with late and duplicate sales lines."""
    table = Warehouse.temporary(spark).table(GOLD, "daily_sales")
    totals.maintain_daily_sales(
        _read_full_extract_stream(spark, data_dir, SALES),
        table,
        _available_now_config(spark),
    ).awaitTermination()
    return totals.daily_totals_table(table, "order_date").read()


def stream_order_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each order's current total from a stream in which corrected orders are resent in full."""
    table = Warehouse.temporary(spark).table(GOLD, "order_totals")
    totals.keep_order_totals(
        _read_sales_extract_stream(spark, data_dir), table, _available_now_config(spark)
    ).awaitTermination()
    return totals.order_totals(table)


def stream_quality_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rule violations per daily sales extract as its rows arrive."""
    table = Warehouse.temporary(spark).table(QUALITY, "sales_extract_monitor")
    silver = derive_silver(spark, data_dir)
    customer_ids = silver.customers.select("cst_id")
    product_numbers = (
        filter_current_versions(silver.products, "prd_end_dt")
        .select("sls_prd_key")
        .distinct()
    )
    lookup_dfs = run_in_parallel(
        spark,
        [
            lambda: materialize(customer_ids, "customer-ids"),
            lambda: materialize(product_numbers, "product-numbers"),
        ],
    )
    totals.monitor_quality(
        _read_sales_extract_stream(spark, data_dir),
        *lookup_dfs,
        table,
        _available_now_config(spark),
    ).awaitTermination()
    return totals.daily_totals_table(table, EXTRACT_DT).read()


def _available_now_config(spark: SparkSession) -> Schedule:
    return Schedule(new_scratch_path(spark, "stream"))


def _read_full_extract_stream(
    spark: SparkSession, data_dir: str, table: str
) -> DataFrame:
    return read_parquet_stream(
        spark, get_extract_path(data_dir, table), FEEDS[table].schema
    )


def _read_sales_extract_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet_stream(
        spark,
        get_extract_path(data_dir, FEEDS[SALES].updates),
        FEEDS[SALES].updates_schema,
    )
