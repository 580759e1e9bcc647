"""Incremental updates to a stored fact table and its customer keys."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit

from tierhouse.functions.amounts import total
from tierhouse.incremental.deliveries import Redelivery
from tierhouse.operators.joins import join_on, materialize_with_stats
from tierhouse.operators.keys import add_surrogate_key
from tierhouse.operators.versions import get_latest_per_key
from tierhouse.plans.cleaning import (
    clean_customer_records,
    clean_sales,
    customer_dedup_order,
)
from tierhouse.plans.gold import (
    ADDED_ON,
    AWAITING_CUSTOMER,
    FACT_PARTITIONS,
    LAST_KEY,
    LATE_CUSTOMER,
    described,
    last_key,
    stored_facts,
)
from tierhouse.plans.star import (
    CUSTOMER_COLUMN_MAP,
    build_key_lookups,
    select_and_rename,
)
from tierhouse.schemas import DIM_CUSTOMERS, EXTRACT_DT, ORDER_MONTH
from tierhouse.sources.frames import create_summary_df, union_all
from tierhouse.sources.scratch import job_scratch, materialize
from tierhouse.sources.tables import Table

# Date on which a late-arriving customer was added and the fact's customer key was resolved.
RESOLVED_DATE_COLUMN = "dwh_resolved_dt"


def refresh_facts(
    table: Table, extracts: DataFrame, customers: DataFrame, products: DataFrame
) -> set[str | None]:
    """Upsert raw sales extracts into a partitioned fact table, looking up keys in the given dimensions.

    Redelivered orders are replaced in full. Returns the rewritten partitions; no other files are modified.
    """
    partition_by = _get_partition_column(table)
    with job_scratch(table.spark):
        updates = extracts.withColumnRenamed("sls_ord_num", "order_number")
        redelivery = Redelivery(table.read(), updates, "order_number", partition_by)
        sales = clean_sales(redelivery.incoming)
        fact_rows = stored_facts(
            sales, *build_key_lookups(sales, customers, products), partition_by
        )
        return redelivery.apply_by_partition(table, fact_rows)


def compare_months(
    before: DataFrame, after: DataFrame, rewritten_months: Iterable[str | None]
) -> DataFrame:
    """Compare monthly row counts and sales between two fact table versions, flagging rewritten months."""

    def aggregate_by_month(facts: DataFrame, suffix: str) -> DataFrame:
        return facts.groupBy(ORDER_MONTH).agg(
            count("*").alias(f"rows_{suffix}"), F.sum("sales").alias(f"sales_{suffix}")
        )

    flags = create_summary_df(
        before.sparkSession, ([month] for month in rewritten_months), "month string"
    )
    flags = flags.select(
        col("month").cast("date").alias(ORDER_MONTH), lit(True).alias("rewritten")
    )
    measures = (
        total(name).alias(name)
        for name in ("rows_before", "rows_after", "sales_before", "sales_after")
    )
    by_month = union_all(
        [
            aggregate_by_month(before, "before"),
            aggregate_by_month(after, "after"),
            flags,
        ]
    ).groupBy(ORDER_MONTH)
    return by_month.agg(*measures, (count("rewritten") > 0).alias("rewritten"))


def add_late_customers(dimension: Table, extracts: DataFrame) -> None:
    """Append late-arriving customers to the stored dimension, assigning the next surrogate keys in arrival order.

    The dimension is the only source of keys, so facts that use them retain referential integrity and key-preserving
    loads respect them. ERP attributes are filled in by the first such load after the customer reaches silver.
    """
    existing = dimension.read()
    existing_ids = existing.select(col("customer_id").alias("cst_id")).distinct()
    with job_scratch(dimension.spark):
        records = join_on(
            clean_customer_records(extracts.dropna(subset="cst_id")),
            existing_ids,
            ["cst_id"],
            "left_anti",
        )
        records = materialize(records, "late-customers")
        if records.isEmpty():
            return
        earliest_records = get_latest_per_key(
            records, ["cst_id"], [col(EXTRACT_DT), *customer_dedup_order()]
        )
        new_customers = select_and_rename(
            earliest_records,
            CUSTOMER_COLUMN_MAP | {"cst_gndr": "gender", EXTRACT_DT: ADDED_ON},
        )
        max_key = last_key(dimension, "customer_key")
        keyed = add_surrogate_key(
            new_customers, [ADDED_ON, "customer_id"], "customer_key", first=max_key + 1
        )
        draft = dimension.draft(
            described(union_all([existing.limit(0), keyed]), DIM_CUSTOMERS)
        )
        dimension.publish_partitions(draft, (), {LAST_KEY: max_key + draft.rows})


def get_customer_key_map(customers: DataFrame) -> DataFrame:
    """Return customer keys and ids, with `added_dt` set for keys assigned by `add_late_customers`."""
    added_date = (
        col(ADDED_ON) if ADDED_ON in customers.columns else lit(None).cast("date")
    )
    return customers.select("customer_key", "customer_id", added_date.alias("added_dt"))


def rekey_late_facts(table: Table, key_map: DataFrame) -> None:
    """Backfill the keys of late-arriving customers in the fact table, using `key_map` from `get_customer_key_map`.

    Only affected partitions are rewritten: a single small one if the table is partitioned by
    `AWAITING_CUSTOMER`.
    """
    partition_by = _get_partition_column(table)
    late_customers = key_map.dropna(subset="added_dt").select(
        "customer_id", "customer_key", "added_dt"
    )
    resolved_columns = {
        "customer_key": coalesce("customer_key", "_key"),
        RESOLVED_DATE_COLUMN: col("_added"),
    }

    def backfill_keys(facts: DataFrame) -> DataFrame:
        keyed = (
            join_on(facts, late_keys, [LATE_CUSTOMER])
            .withColumns(resolved_columns)
            .drop("_key", "_added")
        )
        return keyed.withColumn(partition_by, FACT_PARTITIONS[partition_by]())

    with job_scratch(table.spark):
        late_keys = materialize_with_stats(
            late_customers.toDF(LATE_CUSTOMER, "_key", "_added"), "late-keys"
        )
        candidates = table.read([1] if partition_by == AWAITING_CUSTOMER else None)
        resolvable = join_on(
            candidates.where(col("customer_key").isNull()),
            late_keys,
            [LATE_CUSTOMER],
            "left_semi",
        )
        table.update(
            backfill_keys,
            [row[0] for row in resolvable.select(partition_by).distinct().collect()],
        )


def get_late_facts(facts: DataFrame) -> DataFrame:
    """Return facts loaded before their customer, with the days until resolution. Call after `rekey_late_facts`."""
    return facts.where(col(LATE_CUSTOMER).isNotNull()).select(
        "order_number",
        col(LATE_CUSTOMER).alias("customer_id"),
        "customer_key",
        "product_key",
        "order_date",
        "sales",
        col(RESOLVED_DATE_COLUMN).alias("resolved_dt"),
        datediff(RESOLVED_DATE_COLUMN, "order_date").alias("days_waited"),
    )


def _get_partition_column(table: Table) -> str:
    column = table.version().partition_column
    if column not in FACT_PARTITIONS:
        raise ValueError(
            f"{table.name} must be loaded with partition_facts_by to be maintained in place"
        )
    return column
