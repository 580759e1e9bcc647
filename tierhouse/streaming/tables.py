"""Streaming jobs that load the bronze, silver and gold tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from tierhouse.functions.amounts import total
from tierhouse.operators.joins import lookup
from tierhouse.operators.versions import get_latest_per_key
from tierhouse.plans import cleaning
from tierhouse.plans.bronze import get_quarantine_table
from tierhouse.plans.star import fact_sales, build_key_lookups
from tierhouse.schemas import EXTRACT_DT, FEEDS, Feed
from tierhouse.session import run_in_parallel
from tierhouse.sources.csv import REASONS, bad_lines, stage_lines, parse_delivered_lines
from tierhouse.sources.frames import union_all
from tierhouse.sources.tables import Table
from tierhouse.sources.warehouse import BRONZE, Warehouse
from tierhouse.streaming.batches import MicroBatch, Schedule, UpsertTable, start

SOURCE_FILE = "dwh_file_name"


def ingest_bronze(
    lines: DataFrame, warehouse: Warehouse, schedule: Schedule
) -> StreamingQuery:
    """Append a stream of (feed, file_name, line_no, line_text) to the bronze and quarantine tables."""

    def append_feed(batch: MicroBatch, feed: Feed) -> DataFrame:
        table = warehouse.table(BRONZE, feed.table)
        parsed_df = parse_delivered_lines(batch.rows, feed).withColumn(
            SOURCE_FILE, col("file_name")
        )
        staged_valid, staged_rejected = stage_lines(table, parsed_df)
        batch.append_draft(table, staged_valid.select([*feed.columns, SOURCE_FILE]))
        return bad_lines(table.read_draft(staged_rejected))

    def write_batch(batch: MicroBatch) -> None:
        rejected_dfs = run_in_parallel(
            warehouse.spark,
            (partial(append_feed, batch, feed) for feed in FEEDS.values()),
        )
        batch.append(
            get_quarantine_table(warehouse),
            union_all(rejected_dfs),
            partition_by="feed",
        )

    return start(lines, schedule, write_batch)


def summarize_ingested_files(warehouse: Warehouse) -> DataFrame:
    """For each ingested file, count the loaded rows and the quarantined lines by reason."""
    loaded_dfs = (
        warehouse.table(BRONZE, table)
        .read()
        .select(lit(table).alias("feed"), col(SOURCE_FILE).alias("file_name"))
        for table in FEEDS
    )
    lines = union_all(
        [
            get_quarantine_table(warehouse)
            .read()
            .select("feed", "file_name", "reason"),
            *loaded_dfs,
        ]
    )
    return lines.groupBy("feed", "file_name").agg(
        count_if(col("reason").isNull()).alias("rows_loaded"),
        *(
            count_if(col("reason") == reason).alias(f"{reason}_lines")
            for reason in REASONS
        ),
    )


def append_facts(
    raw_sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    table: Table,
    schedule: Schedule,
) -> StreamingQuery:
    """Clean incoming sales lines, look up their dimension keys and append them to `table` as a log of all extracts."""

    def write_batch(batch: MicroBatch) -> None:
        lines = cleaning.clean_sales(batch.rows)
        key_lookups = build_key_lookups(lines, customers, products)
        batch.append(
            table, fact_sales(lines, *key_lookups, carry=[EXTRACT_DT], join=lookup)
        )

    return start(raw_sales, schedule, write_batch)


def latest_customers_table(table: Table) -> UpsertTable:
    """Return an upsert table holding the latest record and the number of records seen for each customer."""

    def merge_records(records: DataFrame) -> DataFrame:
        latest_df = get_latest_per_key(
            records.select(*cleaning.CUSTOMER_COLUMNS),
            ["cst_id"],
            cleaning.customer_dedup_order(),
        )
        return latest_df.join(
            records.groupBy("cst_id").agg(total("records_seen").alias("records_seen")),
            "cst_id",
        )

    return UpsertTable(table, ["cst_id"], merge_records)


def keep_latest_customers(
    raw_customers: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Clean incoming customer records and upsert them into `latest_customers_table(table)`."""
    customers_with_id = raw_customers.dropna(subset="cst_id")
    records = cleaning.clean_customer_records(customers_with_id).withColumn(
        "records_seen", lit(1)
    )
    return start(
        records,
        schedule,
        lambda batch: batch.upsert(latest_customers_table(table), batch.rows),
    )


def product_versions_table(table: Table) -> UpsertTable:
    """Return an upsert table of all product versions. A new version recomputes its product's validity intervals."""
    return UpsertTable(table, [cleaning.SOURCE_KEY], cleaning.close_product_versions)


def keep_product_versions(
    raw_products: DataFrame, table: Table, schedule: Schedule
) -> StreamingQuery:
    """Clean incoming product records and upsert them into `product_versions_table(table)`."""
    records = cleaning.clean_product_records(raw_products)
    return start(
        records,
        schedule,
        lambda batch: batch.upsert(product_versions_table(table), batch.rows),
    )
