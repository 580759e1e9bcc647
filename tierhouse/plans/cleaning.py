"""Cleaning transformations from bronze to silver for each table."""

from __future__ import annotations

from datetime import date
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc_nulls_last, col, desc_nulls_last, translate, trim

from tierhouse import schemas
from tierhouse.functions.amounts import fill_null, repair_amount, repair_price
from tierhouse.functions.dates import int_to_date, is_impossible_date, null_if_after
from tierhouse.functions.text import (
    decode,
    remove_chars,
    split_key,
    standardize,
    strip_prefix,
)
from tierhouse.operators.versions import close_intervals, get_latest_per_key
from tierhouse.schemas import FEEDS, SALES_DATES
from tierhouse.sources.layers import Layer

# Mappings from source codes and spellings to standard values. The uppercase MALE for the ERP's M is
# intentional: downstream reports on silver depend on these exact strings.
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
CRM_GENDERS = {"M": "Male", "F": "Female"}
ERP_GENDERS = {"F": "Female", "M": "MALE"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {
    "USA": "United States",
    "US": "United States",
    "UNITED STATES": "United States",
    "DE": "Germany",
    "GERMANY": "Germany",
}
ERP_ID_PREFIX = "NAS"
CATEGORY_ID_LENGTH = 5

CUSTOMER_COLUMNS = FEEDS[schemas.CUSTOMERS].columns
CUSTOMER_ATTRIBUTES = [
    "cst_key",
    "cst_firstname",
    "cst_lastname",
    "cst_marital_status",
    "cst_gndr",
]
PRODUCT_COLUMNS = [
    "prd_id",
    "cat_id",
    "sls_prd_key",
    "prd_nm",
    "prd_cost",
    "prd_line",
    "prd_start_dt",
    "prd_end_dt",
]
SALES_COLUMNS = FEEDS[schemas.SALES].columns

# The original source product key. It groups the versions of a product, so it is retained for merges.
SOURCE_KEY = "dwh_source_key"


def clean_layer(bronze: Layer, as_of: date) -> Layer:
    """Return the silver layer as a lazy view of `bronze`, without audit columns."""
    return Layer(lambda table: clean_table(table, bronze[table], as_of))


def clean_table(table: str, raw_df: DataFrame, as_of: date) -> DataFrame:
    transforms = {
        schemas.CUSTOMERS: clean_customers,
        schemas.PRODUCTS: clean_products,
        schemas.SALES: clean_sales,
        schemas.ERP_CUSTOMERS: lambda df: clean_erp_customers(df, as_of),
        schemas.ERP_LOCATIONS: clean_erp_locations,
        schemas.CATEGORIES: lambda df: df,
    }
    return transforms[table](raw_df.select(*FEEDS[table].columns))


def clean_customer_records(raw_df: DataFrame) -> DataFrame:
    """Trim names and decode marital status and gender. Other columns are unchanged."""
    return raw_df.withColumns(
        {
            "cst_firstname": trim("cst_firstname"),
            "cst_lastname": trim("cst_lastname"),
            "cst_marital_status": decode(col("cst_marital_status"), MARITAL_STATUSES),
            "cst_gndr": decode(col("cst_gndr"), CRM_GENDERS),
        }
    )


def customer_dedup_order(delivery_col: str | None = None) -> list[Column]:
    """Return the deduplication sort order: latest create date, latest delivery if given, then attributes ascending."""
    recency_cols = (
        ["cst_create_date", delivery_col] if delivery_col else ["cst_create_date"]
    )
    return [
        *map(desc_nulls_last, recency_cols),
        *map(asc_nulls_last, CUSTOMER_ATTRIBUTES),
    ]


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Return the latest cleaned record for each customer ID, dropping records with a null ID."""
    return get_latest_per_key(
        clean_customer_records(raw_df), ["cst_id"], customer_dedup_order()
    )


def clean_product_records(raw_df: DataFrame) -> DataFrame:
    """Split the product key, fill null costs and decode the product line. Other columns are unchanged."""
    category_id, product_number = split_key(col("prd_key"), CATEGORY_ID_LENGTH)
    cleaned_df = raw_df.withColumns(
        {
            "cat_id": translate(category_id, "-", "_"),
            "sls_prd_key": product_number,
            "prd_cost": fill_null(col("prd_cost")),
            "prd_line": decode(col("prd_line"), PRODUCT_LINES),
        }
    )
    extra_cols = [
        name for name in raw_df.columns if name not in FEEDS[schemas.PRODUCTS].columns
    ]
    return cleaned_df.select(
        *PRODUCT_COLUMNS, col("prd_key").alias(SOURCE_KEY), *extra_cols
    )


def close_product_versions(
    versions_df: DataFrame, *extra_tiebreakers: str
) -> DataFrame:
    """Set each version's end date to the day before the next version starts, as source end dates are unreliable."""
    tiebreakers = ["prd_id", "prd_nm", "prd_cost", "prd_line", *extra_tiebreakers]
    return close_intervals(
        versions_df, [SOURCE_KEY], "prd_start_dt", tiebreakers, "prd_end_dt"
    )


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Return all cleaned product versions with their validity intervals."""
    return close_product_versions(clean_product_records(raw_df))


def clean_sales(raw_df: DataFrame) -> DataFrame:
    """Parse integer dates and repair sales amounts and prices. Other columns are unchanged."""
    return raw_df.withColumns(cleaned_sales_columns())


@cache
def cleaned_sales_columns() -> dict[str, Column]:
    """Return cleaning expressions by column name. Amount and price are repaired independently from raw values."""
    measures = [col(name) for name in ("sls_sales", "sls_quantity", "sls_price")]
    date_exprs = {name: int_to_date(col(name)) for name in SALES_DATES}
    return {
        **date_exprs,
        "sls_sales": repair_amount(*measures),
        "sls_price": repair_price(*measures),
    }


@cache
def has_impossible_date() -> Column:
    """Return a predicate matching raw sales lines with a date-like integer that is not a valid calendar date."""
    order_invalid, ship_invalid, due_invalid = (
        is_impossible_date(col(name)) for name in SALES_DATES
    )
    return order_invalid | ship_invalid | due_invalid


def clean_erp_customers(raw_df: DataFrame, as_of: date) -> DataFrame:
    """Normalize IDs to the CRM format, set birth dates after `as_of` to null and expand gender codes."""
    return raw_df.withColumns(
        {
            "cid": strip_prefix(col("cid"), ERP_ID_PREFIX),
            "bdate": null_if_after(col("bdate"), as_of),
            "gen": standardize(col("gen"), ERP_GENDERS, trim_others=False),
        }
    )


def clean_erp_locations(raw_df: DataFrame) -> DataFrame:
    """Normalize IDs to the CRM format and standardize the country names listed in `COUNTRIES`."""
    return raw_df.withColumns(
        {
            "cid": remove_chars(col("cid"), "-"),
            "cntry": standardize(col("cntry"), COUNTRIES, trim_others=True),
        }
    )
