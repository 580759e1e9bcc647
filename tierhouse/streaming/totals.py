"""Streaming jobs that maintain running totals of incoming sales lines.

None of them uses a watermark: lines can arrive months late, and one mistyped year would advance it past all valid data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_sort,
    col,
    collect_set,
    flatten,
    lit,
    size,
    struct,
)
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.amounts import total
from tierhouse.operators import rules
from tierhouse.operators.joins import join_on, prefilter_by_keys
from tierhouse.plans.cleaning import clean_sales
from tierhouse.quality.suites import SALES_AMOUNTS, plausible_raw_date
from tierhouse.schemas import EXTRACT_DT, SALES_DATES
from tierhouse.session import session_settings
from tierhouse.sources.tables import Table
from tierhouse.streaming.batches import (
    MicroBatch,
    Schedule,
    UpsertTable,
    deduplicate_stream,
    start,
)

# Keep unbounded state on disk, and use changelog checkpointing so that only each batch's changes are saved.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def maintain_daily_sales(
    raw_sales: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Deduplicate sales lines and maintain line count, sales and quantity totals per order date in `table`."""
    lines = clean_sales(deduplicate_stream(raw_sales)).select(
        col("sls_order_dt").alias("order_date"),
        lit(1).alias("line_count"),
        col("sls_sales").alias("total_sales"),
        col("sls_quantity").alias("total_quantity"),
    )
    with session_settings(raw_sales.sparkSession, _ROCKSDB_STATE_SETTINGS):
        return start(
            lines,
            schedule,
            lambda batch: batch.upsert(
                daily_totals_table(table, "order_date"), batch.rows
            ),
        )


def keep_order_totals(
    raw_sales: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Maintain each order's totals from its latest extract, along with all its extract dates, in `table`."""
    lines = clean_sales(raw_sales.dropna(subset="sls_ord_num")).select(
        col("sls_ord_num").alias("order_number"),
        EXTRACT_DT,
        array(EXTRACT_DT).alias("delivery_days"),
        col("sls_order_dt").alias("order_date"),
        lit(1).alias("line_count"),
        col("sls_sales").alias("total_sales"),
    )
    return start(
        lines, schedule, lambda batch: batch.upsert(_orders_table(table), batch.rows)
    )


def order_totals(table: Table) -> DataFrame:
    """Read the output of `keep_order_totals` as one row per order, replacing the extract dates with their count."""
    extract_count = size("delivery_days").cast("bigint").alias("deliveries")
    orders = _orders_table(table).read()
    return orders.select(
        "order_number",
        EXTRACT_DT,
        extract_count,
        "order_date",
        "line_count",
        "total_sales",
    )


def daily_totals_table(table: Table, date_column: str) -> UpsertTable:
    """Return an upsert table that sums all other columns by `date_column`. With one row per date, it stays small."""

    def sum_by_date(rows: DataFrame) -> DataFrame:
        return rows.groupBy(date_column).agg(
            *(total(name).alias(name) for name in rows.columns if name != date_column)
        )

    return UpsertTable(table, [date_column], sum_by_date, small=True)


def monitor_quality(
    raw_sales: DataFrame,
    customer_ids: DataFrame,
    product_numbers: DataFrame,
    table: Table,
    schedule: Schedule,
) -> StreamingQuery:
    """Maintain violation counts per rule and extract date in `table`.

    `customer_ids` and `product_numbers` must each have a single column of all known keys, without duplicates.
    """
    has_invalid_raw_date = rules.any_of(
        plausible_raw_date(name).offends for name in SALES_DATES
    )
    lines = clean_sales(raw_sales.withColumn("_bad_raw_dates", has_invalid_raw_date))
    customers = customer_ids.toDF("sls_cust_id").withColumn("_customer", lit(True))
    products = product_numbers.toDF("sls_prd_key").withColumn("_product", lit(True))
    metric_conditions = {
        "row_count": lit(True),
        "bad_raw_dates": col("_bad_raw_dates"),
        "bad_date_order": rules.ordered(*SALES_DATES).offends,
        "bad_amounts": rules.consistent_amount(*SALES_AMOUNTS).offends,
        "unknown_customers": col("_customer").isNull(),
        "unknown_products": col("_product").isNull(),
    }

    def write_batch(batch: MicroBatch) -> None:
        joined_df = batch.rows
        for lookup_df, join_key in (
            (customers, "sls_cust_id"),
            (products, "sls_prd_key"),
        ):
            joined_df = join_on(
                joined_df,
                prefilter_by_keys(lookup_df, batch.rows.select(join_key)),
                [join_key],
            )
        flags_df = joined_df.select(
            EXTRACT_DT,
            *(
                condition.cast("int").alias(name)
                for name, condition in metric_conditions.items()
            ),
        )
        batch.upsert(daily_totals_table(table, EXTRACT_DT), flags_df)

    return start(lines, schedule, write_batch)


def _orders_table(table: Table) -> UpsertTable:
    return UpsertTable(table, ["order_number"], _get_latest_delivery)


def _get_latest_delivery(rows: DataFrame) -> DataFrame:
    """Merge new lines and stored rows into one row per order, with its latest totals and distinct extract dates."""
    extract_dates = array_sort(
        array_distinct(flatten(collect_set("delivery_days")))
    ).alias("delivery_days")
    extract_totals = rows.groupBy("order_number", EXTRACT_DT).agg(
        extract_dates,
        F.min("order_date").alias("order_date"),
        total("line_count").alias("line_count"),
        total("total_sales").alias("total_sales"),
    )
    latest = F.max(struct(EXTRACT_DT, "order_date", "line_count", "total_sales")).alias(
        "_latest"
    )
    return (
        extract_totals.groupBy("order_number")
        .agg(latest, extract_dates)
        .select("order_number", "_latest.*", "delivery_days")
    )
