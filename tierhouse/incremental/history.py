"""Change tracking for the customer and product dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, date_sub, lag, lead, row_number, struct, when

from tierhouse.operators.versions import as_of_lookup, get_latest_per_key
from tierhouse.plans.cleaning import (
    CUSTOMER_ATTRIBUTES,
    clean_customer_records,
    customer_dedup_order,
)
from tierhouse.plans.star import PRODUCT_COLUMNS, SALES_COLUMN_MAP, select_and_rename
from tierhouse.schemas import EXTRACT_DT
from tierhouse.sources.frames import union_all


def build_customer_versions(raw_customers: DataFrame, extracts: DataFrame) -> DataFrame:
    """Build SCD Type 2 customer history with contiguous validity intervals; silver keeps only the latest state.

    Records are first deduplicated to one per customer and day, which bounds the size of each window partition.
    """
    records = clean_customer_records(union_all([raw_customers, extracts]))
    daily = get_latest_per_key(
        records, ["cst_id", "cst_create_date"], customer_dedup_order(EXTRACT_DT)
    )
    window = Window.partitionBy("cst_id").orderBy("cst_create_date")
    attributes = struct(*CUSTOMER_ATTRIBUTES)
    changes = daily.withColumn(
        "_same", attributes.eqNullSafe(lag(attributes).over(window))
    ).where(~col("_same"))
    next_change_date = lead("cst_create_date").over(window)
    return changes.select(
        "cst_id",
        row_number().over(window).alias("version_no"),
        *CUSTOMER_ATTRIBUTES,
        col("cst_create_date").alias("valid_from"),
        date_sub(next_change_date, 1).alias("valid_to"),
        next_change_date.isNull().alias("is_current"),
    )


def sales_at_customer_version(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Join silver sales to `build_customer_versions` output as of the order date, returning one row per sales line.

    The star schema uses current customer attributes, so a change in marital status alters its historical reports.
    """
    lines = select_and_rename(sales, SALES_COLUMN_MAP).select(
        "order_number", "customer_id", "order_date", "sales"
    )
    customer_versions = versions.selectExpr(
        "cst_id AS customer_id",
        "version_no",
        "valid_from",
        "is_current",
        "cst_marital_status AS marital_status",
        "cst_gndr AS gender",
    )
    return as_of_lookup(
        lines, customer_versions, "customer_id", "order_date", "valid_from"
    )


def diff_product_dimensions(old: DataFrame, new: DataFrame) -> DataFrame:
    """Classify each product number as added, removed, changed, renumbered or the same after a rebuild.

    Duplicate product numbers are resolved by keeping the row with the smallest surrogate key.
    """

    def deduplicate_products(dimension: DataFrame, side: str) -> DataFrame:
        deduplicated = get_latest_per_key(
            dimension, ["product_number"], [col("product_key")]
        )
        attributes = struct(*PRODUCT_COLUMNS[1:]).alias(side)
        return deduplicated.select(
            "product_number", col("product_key").alias(f"{side}_key"), attributes
        )

    change_type = (
        when(col("old_key").isNull(), "added")
        .when(col("new_key").isNull(), "removed")
        .when(col("old") != col("new"), "changed")
        .when(col("old_key") != col("new_key"), "renumbered")
        .otherwise("same")
    )
    joined = deduplicate_products(old, "old").join(
        deduplicate_products(new, "new"), "product_number", "full"
    )
    id_columns = (
        col(f"{side}.product_id").alias(f"{side}_product_id") for side in ("old", "new")
    )
    return joined.select(
        "product_number", change_type.alias("change"), "old_key", "new_key", *id_columns
    )
