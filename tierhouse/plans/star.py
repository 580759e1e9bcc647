"""Build the star schema from silver: the customer and product dimensions and the sales fact table."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, desc_nulls_last, lit, when

from tierhouse.functions.amounts import fill_null, total
from tierhouse.functions.text import UNKNOWN, survivorship
from tierhouse.operators.joins import (
    JoinKeySample,
    expanding_lookup,
    join_on,
    left_join,
    lookup,
    materialize_with_stats,
    prefilter_by_keys,
)
from tierhouse.operators.keys import (
    find_changed_groups,
    add_surrogate_key,
    add_stable_surrogate_key,
)
from tierhouse.operators.versions import filter_current_versions, get_latest_per_key
from tierhouse.schemas import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES, GOLD_COLUMNS
from tierhouse.session import run_in_parallel
from tierhouse.sources.layers import Layer
from tierhouse.sources.scratch import materialize

CUSTOMER_COLUMNS = list(GOLD_COLUMNS[DIM_CUSTOMERS])
PRODUCT_COLUMNS = list(GOLD_COLUMNS[DIM_PRODUCTS])
FACT_COLUMNS = list(GOLD_COLUMNS[FACT_SALES])

# Mappings from silver column names to business names. Join keys get the same name on both sides.
CUSTOMER_COLUMN_MAP = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cst_marital_status": "marital_status",
    "cst_gndr": "crm_gender",
    "cst_create_date": "create_date",
}
ERP_CUSTOMER_COLUMN_MAP = {
    "cid": "customer_number",
    "bdate": "birth_date",
    "gen": "erp_gender",
}
ERP_LOCATION_COLUMN_MAP = {"cid": "customer_number", "cntry": "country"}
PRODUCT_COLUMN_MAP = {
    "prd_id": "product_id",
    "cat_id": "category_id",
    "sls_prd_key": "product_number",
    "prd_nm": "product_name",
    "prd_cost": "cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
    "prd_end_dt": "end_date",
}
CATEGORY_COLUMN_MAP = {
    "id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
}
SALES_COLUMN_MAP = {
    "sls_ord_num": "order_number",
    "sls_prd_key": "product_number",
    "sls_cust_id": "customer_id",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "ship_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

# Sort order for surrogate keys. It covers every column that can distinguish two rows, so rebuilds are deterministic.
CUSTOMER_SORT_COLUMNS = ["customer_id", "country", "gender", "birth_date"]
PRODUCT_SORT_COLUMNS = [
    "start_date",
    "product_number",
    "product_id",
    "product_name",
    "category_id",
    "category",
    "subcategory",
    "maintenance",
    "cost",
    "product_line",
]

# Number of fact rows represented by a row of `Star.weighted_sales`.
WEIGHT = "weight"
# Number of dimension rows represented by a row or matched by a join key.
ROW_COUNT = "_rows"


@dataclass(frozen=True)
class SurrogateKeySpec:
    """Surrogate key assignment rules for a dimension. `link` names the column that joins it to sales.

    `identity` lists the columns, besides the natural key, that identify a changed row as the same dimension member.
    """

    key: str
    natural_key: str
    link: str
    order: Sequence[str]
    identity: Sequence[str]

    def afresh(self, df: DataFrame) -> DataFrame:
        return add_surrogate_key(df, self.order, self.key)

    def continued(
        self, df: DataFrame, previous_df: DataFrame, last_key: int
    ) -> DataFrame:
        """Preserve the surrogate keys of members in `previous_df` and assign new members keys after `last_key`.

        Only changed members are sorted and matched; unchanged members pass through.
        """
        natural_keys, df = [self.natural_key], materialize(df, "unnumbered")
        changed_df = materialize(
            find_changed_groups(previous_df, df, self.natural_key), "changed-members"
        )
        changed_sides = (
            join_on(side, changed_df, natural_keys, "left_semi", nulls_match=True)
            for side in (df, previous_df)
        )
        new_df, old_df = run_in_parallel(
            df.sparkSession,
            (partial(materialize, side, "changed-rows") for side in changed_sides),
        )
        keyed_df = add_stable_surrogate_key(
            new_df,
            old_df,
            [[*natural_keys, *self.identity], natural_keys],
            self.order,
            self.key,
            last_key + 1,
        )
        return keyed_df.union(
            join_on(
                previous_df, changed_df, natural_keys, "left_anti", nulls_match=True
            ).select(*keyed_df.columns)
        )


CUSTOMER_KEY_SPEC = SurrogateKeySpec(
    "customer_key",
    "customer_id",
    "_customer",
    CUSTOMER_SORT_COLUMNS,
    ["country", "birth_date"],
)
PRODUCT_KEY_SPEC = SurrogateKeySpec(
    "product_key", "product_number", "_product", PRODUCT_SORT_COLUMNS, ["category_id"]
)
SURROGATE_KEY_SPECS = (CUSTOMER_KEY_SPEC, PRODUCT_KEY_SPEC)


def select_and_rename(df: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Select the columns in `column_map` and rename them to their business names."""
    return df.select(*column_map).toDF(*column_map.values())


def build_customer_rows(silver: Layer) -> DataFrame:
    """Build the customer dimension without surrogate keys. Duplicate IDs in an ERP table produce one row per match."""
    df = select_and_rename(silver.customers, CUSTOMER_COLUMN_MAP)
    df = lookup(
        df,
        select_and_rename(silver.erp_customers, ERP_CUSTOMER_COLUMN_MAP),
        ["customer_number"],
    )
    df = lookup(
        df,
        select_and_rename(silver.erp_locations, ERP_LOCATION_COLUMN_MAP),
        ["customer_number"],
    )
    gender = survivorship(col("crm_gender"), col("erp_gender"))
    return df.withColumn("gender", gender).select(*CUSTOMER_COLUMNS[1:])


def build_weighted_customer_rows(
    silver: Layer, columns: Sequence[str] = ()
) -> DataFrame:
    """Return `customer_id` and `columns` of the customer dimension, each row representing `ROW_COUNT` identical rows.

    Each ERP table is pre-aggregated by the required columns to avoid multiplying their duplicates in the joins.
    """
    required_cols = {*columns, "erp_gender"} if "gender" in columns else set(columns)
    df = select_and_rename(silver.customers, CUSTOMER_COLUMN_MAP).withColumn(
        ROW_COUNT, lit(1).cast("bigint")
    )
    for erp_df, column_map in (
        (silver.erp_customers, ERP_CUSTOMER_COLUMN_MAP),
        (silver.erp_locations, ERP_LOCATION_COLUMN_MAP),
    ):
        join_key, *attributes = column_map.values()
        counts_df = (
            select_and_rename(erp_df, column_map)
            .groupBy(join_key, *(name for name in attributes if name in required_cols))
            .count()
        )
        df = join_on(df, counts_df, [join_key]).withColumn(
            ROW_COUNT, col(ROW_COUNT) * fill_null(col("count"), 1)
        )
        df = df.drop("count")
    if "gender" in columns:
        df = df.withColumn("gender", survivorship(col("crm_gender"), col("erp_gender")))
    return df.select(
        "customer_id", *(name for name in columns if name != "customer_id"), ROW_COUNT
    )


def build_product_rows(products_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    """Build the product dimension without surrogate keys by joining current versions to their categories."""
    current_df = select_and_rename(
        filter_current_versions(products_df, "prd_end_dt"), PRODUCT_COLUMN_MAP
    )
    return lookup(
        current_df,
        select_and_rename(categories_df, CATEGORY_COLUMN_MAP),
        ["category_id"],
    ).select(*PRODUCT_COLUMNS[1:])


def build_dim_customers(silver: Layer) -> DataFrame:
    return CUSTOMER_KEY_SPEC.afresh(build_customer_rows(silver))


def build_dim_products(products_df: DataFrame, categories_df: DataFrame) -> DataFrame:
    return PRODUCT_KEY_SPEC.afresh(build_product_rows(products_df, categories_df))


def fact_sales(
    sales_df: DataFrame,
    customers_df: DataFrame,
    products_df: DataFrame,
    carry: Sequence[str] = (),
    join: Callable[..., DataFrame] = expanding_lookup,
) -> DataFrame:
    """Replace the natural keys in silver sales with surrogate keys and append the passthrough columns in `carry`.

    All sales lines are retained: an unmatched customer or product gets a null key, and a duplicate natural key
    produces one row per match. For small batches, pass `lookup` as `join` to skip counting the dimension keys.
    """
    fact_df = sales_df.withColumnsRenamed(SALES_COLUMN_MAP)
    lookups = {
        "customer_id": customers_df.select("customer_id", "customer_key"),
        "product_number": products_df.select("product_number", "product_key"),
    }
    key_sample = JoinKeySample.for_joins(fact_df, lookups)
    for natural_key, lookup_df in lookups.items():
        fact_df = join(fact_df, lookup_df, [natural_key], origin=key_sample)
    return fact_df.select(*FACT_COLUMNS, *carry)


def deduplicate_dimensions(
    customers_df: DataFrame, products_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate each dimension by natural key to prevent join fan-out in `fact_sales`.

    Keep the most complete row per customer and the latest row per product, breaking ties by lowest surrogate key.
    """
    attributes = (
        col(name).cast("string") for name in ("country", "gender", "birth_date")
    )
    missing_count = sum(
        (value.isNull() | (value == UNKNOWN)).cast("int") for value in attributes
    )
    return (
        get_latest_per_key(
            customers_df, ["customer_id"], [missing_count, col("customer_key")]
        ),
        get_latest_per_key(
            products_df,
            ["product_number"],
            [desc_nulls_last("start_date"), col("product_key")],
        ),
    )


def build_key_lookups(
    sales_df: DataFrame, customers_df: DataFrame, products_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Prefilter both dimensions to the keys that `fact_sales` needs for a small batch of silver sales."""
    renamed_df = sales_df.withColumnsRenamed(SALES_COLUMN_MAP)
    return (
        prefilter_by_keys(
            customers_df.select("customer_id", "customer_key"),
            renamed_df.select("customer_id"),
        ),
        prefilter_by_keys(
            products_df.select("product_number", "product_key"),
            renamed_df.select("product_number"),
        ),
    )


def weighted_total(measure: str) -> Column:
    """Return the sum of `measure` weighted by `WEIGHT`, which equals its total over the underlying fact rows."""
    return total(col(measure) * col(WEIGHT))


class Star:
    """The three gold tables: the customer and product dimensions and the sales fact table."""

    def __init__(self, customers: DataFrame, products: DataFrame, facts: DataFrame):
        self.customers = customers
        self.products = products
        self.facts = facts

    def sales(self, *columns: str) -> DataFrame:
        """Return the requested fact and dimension columns, with one row per fact row."""
        df = self.facts
        for dim_df, (key, *attributes) in (
            (self.customers, CUSTOMER_COLUMNS),
            (self.products, PRODUCT_COLUMNS),
        ):
            if selected_cols := [name for name in attributes if name in columns]:
                df = left_join(
                    df, dim_df.select(key, *selected_cols), [key], origin=self.facts
                )
        return df.select(*columns)

    def weighted_sales(self, *columns: str) -> DataFrame:
        """Return `sales` for aggregation with `weighted_total`. Each row represents `WEIGHT` identical fact rows.

        A dimension's join key (`SurrogateKeySpec.link`) can be requested instead of its columns. The weight then
        applies to each matching dimension row. Group by the join key, then use `members` or `with_row_counts`.
        """
        surrogate_keys = {
            key_spec.link: key_spec.key for key_spec in SURROGATE_KEY_SPECS
        }
        df = self.sales(*(surrogate_keys.get(name, name) for name in columns)).toDF(
            *columns
        )
        return df.withColumn(WEIGHT, lit(1).cast("bigint"))

    def line_count(self) -> int:
        """Estimate the row count of `weighted_sales`, for sizing tasks."""
        return self.facts.count()

    def members(self, key_spec: SurrogateKeySpec) -> DataFrame:
        """Return the dimension with its join key column (`key_spec.link`) added."""
        return self._dimension(key_spec).withColumn(key_spec.link, col(key_spec.key))

    def with_row_counts(self, df: DataFrame, key_spec: SurrogateKeySpec) -> DataFrame:
        """Add `ROW_COUNT`: the number of surrogate keys matching each join key, or null if unmatched."""
        return df.withColumn(ROW_COUNT, when(col(key_spec.link).isNotNull(), 1))

    def _dimension(self, key_spec: SurrogateKeySpec) -> DataFrame:
        return self.customers if key_spec is CUSTOMER_KEY_SPEC else self.products


class DerivedStarSchema(Star):
    """A star schema computed lazily from silver, with the same rows that a gold load would write."""

    def __init__(self, silver: Layer):
        self._silver = silver

    @cached_property
    def customers(self) -> DataFrame:
        return build_dim_customers(self._silver)

    @cached_property
    def products(self) -> DataFrame:
        return build_dim_products(self._silver.products, self._silver.categories)

    @cached_property
    def facts(self) -> DataFrame:
        return self.sales(*FACT_COLUMNS)

    def dimensions(self) -> list[DataFrame]:
        """Return both dimensions, assigning their surrogate keys in parallel."""
        return run_in_parallel(
            self._silver.sales.sparkSession,
            [lambda: self.customers, lambda: self.products],
        )

    def sales(self, *columns: str) -> DataFrame:
        """Join dimension attributes as part of the key lookups, assigning surrogate keys only if requested."""
        sales_df = self._lines()
        lookups = dict(self._sides(SURROGATE_KEY_SPECS, columns, weighted=False))
        key_sample = JoinKeySample.for_joins(sales_df, lookups)
        for join_key, lookup_df in lookups.items():
            sales_df = expanding_lookup(
                sales_df, lookup_df, [join_key], origin=key_sample
            )
        return sales_df.select(*columns)

    def weighted_sales(self, *columns: str) -> DataFrame:
        """Weight each sale by the number of dimension rows with the same requested values, instead of duplicating it.

        If no columns are requested from a dimension, only its duplicate keys are joined. There are few of these,
        so the join usually avoids shuffling the sales.
        """
        sales_df = source_df = self._lines().withColumn(WEIGHT, lit(1).cast("bigint"))
        specs_to_join = [
            key_spec for key_spec in SURROGATE_KEY_SPECS if key_spec.link not in columns
        ]
        for join_key, lookup_df in self._sides(specs_to_join, columns, weighted=True):
            sales_df = lookup(sales_df, lookup_df, [join_key], origin=source_df)
            if ROW_COUNT in lookup_df.columns:
                sales_df = sales_df.withColumn(
                    WEIGHT, col(WEIGHT) * fill_null(col(ROW_COUNT), 1)
                ).drop(ROW_COUNT)
        return sales_df.select(*columns, WEIGHT)

    def line_count(self) -> int:
        return self._silver.sales.count()

    def members(self, key_spec: SurrogateKeySpec) -> DataFrame:
        """Return the dimension with its natural key as the join key, so rows sharing that key match the same sales."""
        return self._dimension(key_spec).withColumn(
            key_spec.link, col(key_spec.natural_key)
        )

    def with_row_counts(self, df: DataFrame, key_spec: SurrogateKeySpec) -> DataFrame:
        counts_df = self.counted(key_spec).toDF(key_spec.link, ROW_COUNT)
        return join_on(
            df, materialize_with_stats(counts_df, key_spec.natural_key), [key_spec.link]
        )

    def counted(
        self, key_spec: SurrogateKeySpec, columns: Sequence[str] = ()
    ) -> DataFrame:
        """Return a dimension's natural key and `columns`, with the number of rows sharing them as `ROW_COUNT`."""
        if key_spec is CUSTOMER_KEY_SPEC:
            return build_weighted_customer_rows(self._silver, columns)
        grouped = self._unnumbered(key_spec).groupBy(
            *dict.fromkeys([key_spec.natural_key, *columns])
        )
        return grouped.agg(count("*").alias(ROW_COUNT))

    def _lines(self) -> DataFrame:
        """Return sales with natural keys renamed to join keys, so a dimension's natural key is null if unmatched."""
        join_key_map = {
            key_spec.natural_key: key_spec.link for key_spec in SURROGATE_KEY_SPECS
        }
        return select_and_rename(
            self._silver.sales, SALES_COLUMN_MAP
        ).withColumnsRenamed(join_key_map)

    def _unnumbered(self, key_spec: SurrogateKeySpec) -> DataFrame:
        silver = self._silver
        return (
            build_customer_rows(silver)
            if key_spec is CUSTOMER_KEY_SPEC
            else build_product_rows(silver.products, silver.categories)
        )

    def _sides(
        self,
        key_specs: Sequence[SurrogateKeySpec],
        columns: Sequence[str],
        *,
        weighted: bool,
    ) -> list[tuple[str, DataFrame]]:
        tasks = (
            partial(self._side, key_spec, columns, weighted) for key_spec in key_specs
        )
        return run_in_parallel(self._silver.sales.sparkSession, tasks)

    def _side(
        self, key_spec: SurrogateKeySpec, columns: Sequence[str], weighted: bool
    ) -> tuple[str, DataFrame]:
        """Return a dimension's join key name and a lookup DataFrame with that key and the requested columns."""
        dim_cols = (
            CUSTOMER_COLUMNS if key_spec is CUSTOMER_KEY_SPEC else PRODUCT_COLUMNS
        )
        join_key = col(key_spec.natural_key).alias(key_spec.link)
        selected_cols = [name for name in dim_cols if name in columns]
        # Surrogate key assignment makes the rows unique and materializes them, so their size is already known.
        if key_spec.key in selected_cols:
            return key_spec.link, self._dimension(key_spec).select(
                join_key, *selected_cols
            )
        if weighted:
            lookup_df = self.counted(key_spec, selected_cols).select(
                join_key, *selected_cols, ROW_COUNT
            )
            lookup_df = (
                lookup_df if selected_cols else lookup_df.where(col(ROW_COUNT) > 1)
            )
        else:
            lookup_df = self._unnumbered(key_spec).select(join_key, *selected_cols)
        return key_spec.link, materialize_with_stats(lookup_df, key_spec.natural_key)
