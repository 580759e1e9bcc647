"""Predefined incremental jobs that load the full extract from `data_dir`, then apply the daily extracts."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierhouse.incremental import facts, history
from tierhouse.operators.keys import get_max_key
from tierhouse.plans import cleaning
from tierhouse.plans.extract import (
    derive_silver,
    derive_star_schema,
    build_scratch_warehouse,
)
from tierhouse.plans.silver import with_audit_columns
from tierhouse.plans.star import PRODUCT_KEY_SPEC, DerivedStarSchema, build_product_rows
from tierhouse.schemas import (
    CUSTOMERS,
    DELIVERED_ON,
    DIM_CUSTOMERS,
    EXTRACT_DT,
    FACT_SALES,
    ORDER_MONTH,
    PRODUCTS,
    SALES,
)
from tierhouse.session import run_in_parallel
from tierhouse.sources.frames import create_summary_df
from tierhouse.sources.layers import (
    AS_OF,
    LOAD_TIME,
    read_daily_extracts,
    read_full_extract,
)
from tierhouse.sources.tables import Table
from tierhouse.sources.warehouse import GOLD, SILVER, Warehouse

MERGE_TIME = datetime(2026, 2, 1)
# Latest extract date for each run of the daily job: the first two weeks, all extracts, then a rerun with no new data.
CUTOFF_DATES = (AS_OF + timedelta(days=13), date.max, date.max)


def customer_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each customer, with validity intervals."""
    table = Warehouse.temporary(spark).table(SILVER, "customer_history")
    table.replace(_load_customer_versions(spark, data_dir))
    return table.read()


def sales_at_customer_version(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales line with the customer's marital status and gender as of the order date."""
    return history.sales_at_customer_version(
        derive_silver(spark, data_dir).sales, _load_customer_versions(spark, data_dir)
    )


def _load_customer_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    full_extract = read_full_extract(spark, data_dir)
    daily_extracts = read_daily_extracts(spark, data_dir)
    return history.build_customer_versions(
        full_extract.customers, daily_extracts.customers
    )
