"""Audits of how cleaning rules and joins affect the data, and of issues they do not catch."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    least,
    lit,
    struct,
    trim,
    upper,
    when,
)

from tierhouse.functions.amounts import fill_null, line_amount, total
from tierhouse.functions.dates import has_date_length, month_start
from tierhouse.functions.text import UNKNOWN, survivorship
from tierhouse.operators.joins import join_on, materialize_with_stats
from tierhouse.operators.partitions import repeat_rows
from tierhouse.operators.quantiles import exact_quantiles
from tierhouse.operators.rules import any_of
from tierhouse.operators.versions import filter_current_versions, get_latest_per_key
from tierhouse.plans import cleaning
from tierhouse.plans.star import WEIGHT, Star
from tierhouse.schemas import SALES_DATES
from tierhouse.sources.frames import union_all
from tierhouse.sources.layers import Layer


def reconcile_layers(raw_sales: DataFrame, sales: DataFrame, star: Star) -> DataFrame:
    """Reconcile row counts and sales amounts per order month across bronze, silver and gold.

    Silver differs from bronze because of repairs, and gold differs from silver because of join fan-out.
    """

    def aggregate_by_month(
        layer: str, df: DataFrame, order_date: Column, amount_col: str, weight: Column
    ) -> DataFrame:
        return df.groupBy(month_start(order_date).alias("order_month")).agg(
            F.sum(weight).alias(f"{layer}_rows"),
            F.sum(col(amount_col) * weight).alias(f"{layer}_amount"),
        )

    layer_totals = [
        aggregate_by_month(
            "bronze",
            raw_sales,
            cleaning.cleaned_sales_columns()["sls_order_dt"],
            "sls_sales",
            lit(1),
        ),
        aggregate_by_month("silver", sales, col("sls_order_dt"), "sls_sales", lit(1)),
        aggregate_by_month(
            "gold",
            star.weighted_sales("order_date", "sales"),
            col("order_date"),
            "sales",
            col(WEIGHT),
        ),
    ]
    measures = [
        f"{layer}_{measure}"
        for measure in ("rows", "amount")
        for layer in ("bronze", "silver", "gold")
    ]
    monthly_totals = (
        union_all(layer_totals)
        .groupBy("order_month")
        .agg(*(total(name).alias(name) for name in measures))
    )
    return monthly_totals.withColumns(
        {
            "repair_effect": col("silver_amount") - col("bronze_amount"),
            "fanout_effect": col("gold_amount") - col("silver_amount"),
        }
    )


def summarize_sales_repairs(raw_sales: DataFrame) -> DataFrame:
    """Summarize affected rows, nulls after cleaning and net monetary change per cleaned column and cause.

    Each column's scan reads only the inputs its rule needs and filters out valid values.
    """

    def find_invalid_values(name: str, cleaned: Column) -> DataFrame:
        change = (
            lit(None)
            if name in SALES_DATES
            else fill_null(cleaned) - fill_null(col(name))
        )
        return raw_sales.select(
            lit(name).alias("column_name"),
            _classify_invalid_value(name, cleaned).alias("cause"),
            cleaned.isNull().alias("nulled"),
            change.cast("bigint").alias("change"),
        ).dropna(subset="cause")

    invalid = union_all(
        find_invalid_values(name, cleaned)
        for name, cleaned in cleaning.cleaned_sales_columns().items()
    )
    return invalid.groupBy("column_name", "cause").agg(
        count("*").alias("row_count"),
        count_if("nulled").alias("null_after"),
        F.sum("change").alias("net_change"),
    )


def _classify_invalid_value(name: str, cleaned: Column) -> Column:
    """Return the reason a raw sales value is invalid, or null if it is valid."""
    raw = col(name)
    cause = when(raw.isNull(), "missing").when(raw == 0, "zero")
    if name in SALES_DATES:
        return cause.when(~has_date_length(raw), "wrong_length").when(
            cleaned.isNull(), "impossible"
        )
    cause = cause.when(raw < 0, "negative")
    if name == "sls_sales":
        return cause.when(
            raw != line_amount(col("sls_quantity"), col("sls_price")), "mismatch"
        )
    return cause


def find_dropped_customers(raw_customers: DataFrame) -> DataFrame:
    """Return cleaned customer records excluded from silver, with the reason and the surviving record's date."""
    columns = cleaning.CUSTOMER_COLUMNS
    records = (
        cleaning.clean_customer_records(raw_customers)
        .groupBy(*columns)
        .agg(count("*").alias("_copies"))
    )
    latest = get_latest_per_key(records, ["cst_id"], cleaning.customer_dedup_order())
    joined = join_on(
        records, latest.select("cst_id", struct(*columns).alias("_kept")), ["cst_id"]
    )
    is_latest = struct(*columns).eqNullSafe(col("_kept"))
    latest_date = col("_kept.cst_create_date")
    reason = (
        when(col("cst_id").isNull(), "null_id")
        .when(is_latest, "repeat")
        .when(col("cst_create_date").eqNullSafe(latest_date), "tie")
        .otherwise("older")
    )
    dropped_count = (col("_copies") - is_latest.cast("int")).alias("_dropped")
    classified = joined.select(
        *columns, reason.alias("reason"), latest_date.alias("kept_date"), dropped_count
    )
    return repeat_rows(classified, "_dropped", "_copy").drop("_copy")


def find_overridden_end_dates(raw_products: DataFrame) -> DataFrame:
    """Return product versions whose derived and source end dates differ. Gold treats reopened versions as current."""
    records = cleaning.clean_product_records(
        raw_products.withColumn("source_end_dt", col("prd_end_dt"))
    )
    source_end = col("source_end_dt")
    silver_end = col("prd_end_dt")
    change_type = (
        when(silver_end.isNull(), "reopened")
        .when(source_end.isNull(), "closed")
        .otherwise("redated")
    )
    return (
        cleaning.close_product_versions(records, "source_end_dt")
        .where(~source_end.eqNullSafe(silver_end))
        .select(
            "prd_id",
            col(cleaning.SOURCE_KEY).alias("prd_key"),
            "prd_start_dt",
            source_end,
            silver_end.alias("silver_end_dt"),
            change_type.alias("change"),
            coalesce(source_end < col("prd_start_dt"), lit(False)).alias(
                "source_inverted"
            ),
        )
    )


def find_unmatched_customer_numbers(silver: Layer) -> DataFrame:
    """Return customer numbers missing from the CRM table or either ERP table, with their row count in each."""
    sources = {
        "crm_rows": silver.customers.select("cst_key"),
        "erp_customer_rows": silver.erp_customers.select("cid"),
        "erp_location_rows": silver.erp_locations.select("cid"),
    }
    keys = union_all(
        df.toDF("customer_number").dropna().withColumn(name, lit(1))
        for name, df in sources.items()
    )
    counts = keys.groupBy("customer_number").agg(
        *(count(name).alias(name) for name in sources)
    )
    return counts.where(least(*sources) == 0)


def summarize_unmatched_sales(silver: Layer, extracts: Layer) -> DataFrame:
    """Summarize the keys, lines and sales amounts with no customer or product match, by dimension and cause.

    The cause helps assign the fix. `missing`: the key is null. `misspelled`: it matches once trimmed and
    uppercased. `arrives_later`: it appears in the raw daily `extracts`. `unknown`: none of these apply.
    """
    lookups = {
        "customer": (
            "sls_cust_id",
            silver.customers.select("cst_id"),
            extracts.customers.select("cst_id"),
        ),
        "product": (
            "sls_prd_key",
            filter_current_versions(silver.products, "prd_end_dt").select(
                "sls_prd_key"
            ),
            cleaning.clean_product_records(extracts.products).select("sls_prd_key"),
        ),
    }
    unmatched_keys = union_all(
        _find_unmatched_keys(silver.sales, *args).withColumn("dimension", lit(name))
        for name, args in lookups.items()
    )
    return unmatched_keys.groupBy("dimension", "cause").agg(
        count("key").alias("key_count"),
        F.sum("lines").alias("line_count"),
        total("sales").alias("total_sales"),
    )


def _find_unmatched_keys(
    sales: DataFrame, key_col: str, dimension_keys: DataFrame, late_keys: DataFrame
) -> DataFrame:
    """Classify sales keys with no dimension match. Aggregating by key first keeps the joins small and avoids skew."""

    def flag_distinct_keys(df: DataFrame, key: str, flag_col: str) -> DataFrame:
        return (
            df.select(col(df.columns[0]).cast("string").alias(key))
            .distinct()
            .withColumn(flag_col, lit(True))
        )

    key_totals = sales.groupBy(col(key_col).alias("key")).agg(
        count("*").alias("lines"), F.sum("sls_sales").alias("sales")
    )
    unmatched = key_totals.join(
        dimension_keys.toDF("key").distinct(), "key", "left_anti"
    )
    key_string = col("key").cast("string")
    unmatched = unmatched.withColumns(
        {"key": key_string, "tidied": upper(trim(key_string))}
    )
    unmatched = join_on(
        unmatched,
        flag_distinct_keys(dimension_keys, "tidied", "is_misspelled"),
        ["tidied"],
    )
    unmatched = join_on(
        unmatched, flag_distinct_keys(late_keys, "key", "arrives"), ["key"]
    )
    cause = (
        when(col("key").isNull(), "missing")
        .when(col("is_misspelled"), "misspelled")
        .when(col("arrives"), "arrives_later")
        .otherwise("unknown")
    )
    return unmatched.select("key", cause.alias("cause"), "lines", "sales")


def summarize_gender_sources(silver: Layer) -> DataFrame:
    """Count each CRM and ERP gender combination, with the resulting gold value, its source and a conflict flag."""
    crm = silver.customers.groupBy(
        col("cst_key").alias("cid"), col("cst_gndr").alias("crm_gender")
    )
    erp = silver.erp_customers.groupBy("cid", col("gen").alias("erp_gender"))
    pairs = join_on(
        crm.agg(count("*").alias("crm_rows")),
        erp.agg(count("*").alias("erp_rows")),
        ["cid"],
    )
    counts = pairs.groupBy("crm_gender", "erp_gender").agg(
        F.sum(col("crm_rows") * fill_null(col("erp_rows"), 1)).alias("pair_count")
    )
    crm_gender = col("crm_gender")
    erp_gender = col("erp_gender")
    has_conflict = (
        (crm_gender != UNKNOWN)
        & (erp_gender != UNKNOWN)
        & (upper(trim(crm_gender)) != upper(trim(erp_gender)))
    )
    return counts.select(
        crm_gender,
        erp_gender,
        survivorship(crm_gender, erp_gender).alias("gender"),
        when(crm_gender != UNKNOWN, "crm")
        .when(erp_gender != UNKNOWN, "erp")
        .otherwise("none")
        .alias("source"),
        coalesce(has_conflict, lit(False)).alias("conflict"),
        "pair_count",
    )


def find_duplicate_sales_lines(sales: DataFrame) -> DataFrame:
    """Return order and product pairs with multiple lines, and the sales overstated if exact duplicates are errors."""
    keys = ["sls_ord_num", "sls_prd_key"]
    line_counts = sales.dropna(subset=keys).groupBy(*cleaning.SALES_COLUMNS).count()
    key_totals = line_counts.groupBy(*keys).agg(
        F.sum("count").alias("line_count"),
        count("*").alias("distinct_lines"),
        total(col("sls_sales") * (col("count") - 1)).alias("copied_sales"),
    )
    return key_totals.where(col("line_count") > 1)


def find_inconsistent_orders(sales: DataFrame) -> DataFrame:
    """Return orders whose lines differ in customer, order date or due date, with the min and max of each.

    The feed repeats these order-level attributes on every line. When they differ, reports count the order
    under multiple customers or months. Nulls are ignored.
    """
    header_columns = {
        "customer_id": "sls_cust_id",
        "order_date": "sls_order_dt",
        "due_date": "sls_due_dt",
    }
    min_max_exprs = []
    for name, column in header_columns.items():
        min_max_exprs += [
            F.min(column).alias(f"min_{name}"),
            F.max(column).alias(f"max_{name}"),
        ]
    orders = sales.dropna(subset="sls_ord_num").groupBy(
        col("sls_ord_num").alias("order_number")
    )
    orders = orders.agg(
        count("*").alias("line_count"),
        total("sls_sales").alias("total_sales"),
        *min_max_exprs,
    )
    return orders.where(
        any_of(col(f"min_{name}") < col(f"max_{name}") for name in header_columns)
    )


def find_price_outliers(sales: DataFrame, factor: int = 5) -> DataFrame:
    """Return lines priced above `factor` times their product's median, or below the median divided by `factor`.

    These lines can be internally consistent, so the amount repair rule does not catch them.
    """
    price = col("sls_price")
    median = col("median_price")
    priced_lines = sales.where(col("sls_prd_key").isNotNull() & (price > 0))
    medians = exact_quantiles(
        priced_lines, ["sls_prd_key"], "sls_price", {"median_price": Fraction(1, 2)}
    )
    joined = join_on(
        priced_lines,
        materialize_with_stats(medians, "median-prices"),
        ["sls_prd_key"],
        "inner",
    )
    outliers = joined.where((price > median * factor) | (price * factor < median))
    return outliers.select(
        "sls_ord_num", "sls_prd_key", "sls_order_dt", "sls_quantity", price, median
    )
