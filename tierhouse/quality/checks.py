"""Data quality checks that span multiple columns or tables and return their findings in a single DataFrame."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from tierhouse import schemas
from tierhouse.functions.amounts import fill_null
from tierhouse.operators import rules
from tierhouse.operators.rules import ValueRule
from tierhouse.operators.versions import filter_current_versions
from tierhouse.plans.cleaning import clean_sales
from tierhouse.plans.star import CUSTOMER_KEY_SPEC, PRODUCT_KEY_SPEC, DerivedStarSchema
from tierhouse.quality.suites import plausible_raw_date
from tierhouse.sources.frames import union_all
from tierhouse.sources.layers import Layer
from tierhouse.sources.warehouse import BRONZE, SILVER

PRIMARY_KEYS = {schemas.CUSTOMERS: "cst_id", schemas.PRODUCTS: "prd_id"}
# String columns that are loaded into silver without trimming.
UNTRIMMED_COLUMNS = {
    schemas.CUSTOMERS: ["cst_key"],
    schemas.PRODUCTS: ["prd_nm"],
    schemas.CATEGORIES: ["cat", "subcat", "maintenance"],
}
# Categorical columns that are expected to have low cardinality.
CODE_COLUMNS = {
    schemas.CUSTOMERS: ["cst_marital_status"],
    schemas.PRODUCTS: ["prd_line"],
    schemas.ERP_CUSTOMERS: ["gen"],
    schemas.ERP_LOCATIONS: ["cntry"],
    schemas.CATEGORIES: ["maintenance"],
}
# (table, key, column): the star schema assumes that each key maps to a single value of the column.
FUNCTIONAL_DEPENDENCIES = [
    (schemas.CUSTOMERS, "cst_key", "cst_id"),
    (schemas.PRODUCTS, "prd_id", "sls_prd_key"),
    (schemas.PRODUCTS, "sls_prd_key", "cat_id"),
    (schemas.ERP_CUSTOMERS, "cid", "bdate"),
    (schemas.ERP_CUSTOMERS, "cid", "gen"),
    (schemas.ERP_LOCATIONS, "cid", "cntry"),
    (schemas.CATEGORIES, "id", "cat"),
    (schemas.CATEGORIES, "id", "subcat"),
]


def find_primary_key_violations(bronze: Layer, silver: Layer) -> DataFrame:
    """Return null and duplicate customer and product ids in bronze and silver, with their row counts."""

    def find_violations(layer_name: str, layer: Layer, table: str) -> DataFrame:
        violations = (
            rules.unique_not_null(PRIMARY_KEYS[table])
            .findings(layer[table])
            .toDF("key_value", "row_count")
        )
        return violations.select(
            lit(layer_name).alias("layer"), lit(table).alias("table_name"), "*"
        )

    layers = {BRONZE: bronze, SILVER: silver}
    return union_all(
        find_violations(name, layer, table)
        for name, layer in layers.items()
        for table in PRIMARY_KEYS
    )


def find_untrimmed_values(silver: Layer) -> DataFrame:
    """Return values that still have leading or trailing spaces, with their row counts."""
    rule = ValueRule(
        ["table_name", "column_name", "value"], rules.trimmed("value").offends
    )
    return rule.findings(_unpivot_columns(silver, UNTRIMMED_COLUMNS))


def count_code_values(silver: Layer) -> DataFrame:
    """Count rows per distinct value of the code columns, sorted by table, column and value."""
    columns = ["table_name", "column_name", "value"]
    return (
        ValueRule(columns, lit(True))
        .findings(_unpivot_columns(silver, CODE_COLUMNS))
        .orderBy(*columns)
    )


def find_conflicting_attributes(silver: Layer) -> DataFrame:
    """Return keys with conflicting values and the most frequent one. Unlike exact duplicates, these need resolving."""

    def find_conflicts(table: str, key: str, column: str) -> DataFrame:
        violations = rules.functional_dependency(key, column).findings(silver[table])
        return violations.select(
            lit(table).alias("table_name"),
            lit(key).alias("key_column"),
            col(key).cast("string").alias("key_value"),
            lit(column).alias("column_name"),
            "value_count",
            "row_count",
            col("usual_value").cast("string"),
            "usual_rows",
        )

    return union_all(
        find_conflicts(*dependency) for dependency in FUNCTIONAL_DEPENDENCIES
    )


def find_out_of_range_raw_dates(
    sales: DataFrame, columns: Sequence[str] = schemas.SALES_DATES
) -> DataFrame:
    """Return raw integer dates outside the plausible range, with their row counts. Zero is reported as null."""
    invalid_rows = sales.where(
        rules.any_of(plausible_raw_date(name).offends for name in columns)
    )
    unpivoted = invalid_rows.unpivot([], list(columns), "column_name", "raw_value")
    violations = ValueRule(
        ["column_name", "raw_value"], plausible_raw_date("raw_value").offends
    ).findings(unpivoted)
    return violations.withColumn("raw_value", nullif("raw_value", lit(0)))


def find_date_order_violations(raw_sales: DataFrame) -> DataFrame:
    """Return cleaned sales lines whose order date is after their ship date or due date.

    Integer dates sort chronologically, so only lines that already violate the rule in the raw data are cleaned.
    """
    date_order_rule = rules.ordered(*schemas.SALES_DATES)
    return date_order_rule.findings(clean_sales(date_order_rule.findings(raw_sales)))


def get_join_key_counts(silver: Layer) -> dict[str, tuple[DataFrame, DataFrame]]:
    """Return row counts per join key for the source and lookup sides of each join in the gold build."""
    customer_key_counts = silver.customers.groupBy("cst_key").count()
    star = DerivedStarSchema(silver)
    current_products = filter_current_versions(silver.products, "prd_end_dt")
    return {
        "erp_customer": (
            customer_key_counts,
            silver.erp_customers.groupBy("cid").count(),
        ),
        "erp_location": (
            customer_key_counts,
            silver.erp_locations.groupBy("cid").count(),
        ),
        "category": (
            current_products.groupBy("cat_id").count(),
            silver.categories.groupBy("id").count(),
        ),
        "dim_customer": (
            silver.sales.groupBy("sls_cust_id").count(),
            star.counted(CUSTOMER_KEY_SPEC),
        ),
        "dim_product": (
            silver.sales.groupBy("sls_prd_key").count(),
            star.counted(PRODUCT_KEY_SPEC),
        ),
    }


def find_lookup_fanout(silver: Layer) -> DataFrame:
    """Return duplicate keys in lookup tables, with the number of extra rows each adds to its join."""

    def compute_fanout(
        name: str, source_counts: DataFrame, lookup_counts: DataFrame
    ) -> DataFrame:
        duplicate_keys = (
            lookup_counts.toDF("key", "lookup_rows")
            .dropna()
            .where(col("lookup_rows") > 1)
        )
        joined = duplicate_keys.join(source_counts.toDF("key", "count"), "key", "left")
        source_rows = fill_null(col("count"))
        return joined.select(
            lit(name).alias("lookup"),
            col("key").cast("string").alias("key_value"),
            "lookup_rows",
            source_rows.alias("seeking_rows"),
            (source_rows * (col("lookup_rows") - 1)).alias("extra_rows"),
        )

    return union_all(
        compute_fanout(name, *key_counts)
        for name, key_counts in get_join_key_counts(silver).items()
    )


def _unpivot_columns(layer: Layer, columns_by_table: dict[str, list[str]]) -> DataFrame:
    return union_all(
        layer[table]
        .unpivot([], columns, "column_name", "value")
        .withColumn("table_name", lit(table))
        for table, columns in columns_by_table.items()
    )
