"""Streaming jobs produce the same tables regardless of arrival order, batch boundaries or crashes."""

from __future__ import annotations

from datetime import date
from random import Random

import pytest
from pyspark.errors import StreamingQueryException

from tests.made_up import generate_edge_case_tables
from tests.support import (
    SCHEMAS,
    assert_tables_equal,
    get_expected_result,
    write_parquet,
)
from tierhouse.plans.cleaning import PRODUCT_COLUMNS
from tierhouse.plans.extract import derive_star_schema
from tierhouse.schemas import CUSTOMERS, EXTRACT_DT, FEEDS, PRODUCTS, SALES
from tierhouse.sources.layers import CSV_LINES
from tierhouse.sources.warehouse import BRONZE, GOLD
from tierhouse.streaming import tables, totals
from tierhouse.streaming.batches import Schedule, read_parquet_stream

SALES_EXTRACTS = FEEDS[SALES].updates


@pytest.fixture
def table(warehouse):
    return warehouse.table(GOLD, "streamed")


@pytest.fixture(scope="module")
def star(spark, odd_extract):
    return derive_star_schema(spark, odd_extract)


@pytest.fixture
def deliver(spark, tmp_path, monkeypatch):
    """Stream a table's shuffled rows in three batches, restarting the query for each.

    The second batch fails just before the commit to `failing_table`, and the third just after.
    """

    def run(source: str, start_query, failing_table, copies: int = 1) -> None:
        rows = generate_edge_case_tables()[source] * copies
        input_dir = tmp_path / "inbox"
        publish = failing_table.publish_partitions
        Random(2).shuffle(rows)

        def process_available() -> None:
            stream = read_parquet_stream(spark, str(input_dir), SCHEMAS[source])
            start_query(stream, Schedule(str(tmp_path / "progress"))).awaitTermination()

        def crash(*args) -> None:
            raise OSError("power cut")

        def publish_and_crash(*args) -> None:
            publish(*args)
            crash()

        for batch_id, failure in enumerate([None, crash, publish_and_crash]):
            write_parquet(
                input_dir / f"{batch_id}.parquet", SCHEMAS[source], rows[batch_id::3]
            )
            if failure:
                with monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException, match="power cut"
                ):
                    patch.setattr(failing_table, "publish_partitions", failure)
                    process_available()
            process_available()

    return run


def test_bronze_ingest(deliver, warehouse, odd_extract):
    sales = warehouse.table(BRONZE, SALES)
    deliver(
        CSV_LINES,
        lambda lines, config: tables.ingest_bronze(lines, warehouse, config),
        sales,
    )
    assert_tables_equal(
        tables.summarize_ingested_files(warehouse),
        get_expected_result(odd_extract, "stream_bronze_ingest"),
    )
    assert sales.read().drop(tables.SOURCE_FILE).schema == FEEDS[SALES].schema


def test_latest_customers(deliver, table, odd_extract):
    deliver(
        CUSTOMERS,
        lambda df, config: tables.keep_latest_customers(df, table, config),
        table,
    )
    assert_tables_equal(
        tables.latest_customers_table(table).read(),
        get_expected_result(odd_extract, "stream_latest_customers"),
    )


def test_product_versions(deliver, table, odd_extract):
    deliver(
        PRODUCTS,
        lambda df, config: tables.keep_product_versions(df, table, config),
        table,
    )
    versions = tables.product_versions_table(table).read()
    assert_tables_equal(
        versions.select(*PRODUCT_COLUMNS),
        get_expected_result(odd_extract, "stream_product_versions"),
    )


def test_daily_sales_deduplicates_lines(deliver, table, odd_extract):
    deliver(
        SALES,
        lambda df, config: totals.maintain_daily_sales(df, table, config),
        table,
        copies=2,
    )
    assert_tables_equal(
        totals.daily_totals_table(table, "order_date").read(),
        get_expected_result(odd_extract, "stream_daily_sales"),
    )


def test_order_totals(deliver, table, odd_extract):
    deliver(
        SALES_EXTRACTS,
        lambda df, config: totals.keep_order_totals(df, table, config),
        table,
    )
    assert_tables_equal(
        totals.order_totals(table),
        get_expected_result(odd_extract, "stream_order_totals"),
    )


def test_quality_monitor(deliver, table, star, odd_extract):
    dimension_keys = (
        star.customers.select("customer_id").distinct(),
        star.products.select("product_number").distinct(),
    )
    deliver(
        SALES_EXTRACTS,
        lambda df, config: totals.monitor_quality(df, *dimension_keys, table, config),
        table,
    )
    assert_tables_equal(
        totals.daily_totals_table(table, EXTRACT_DT).read(),
        get_expected_result(odd_extract, "stream_quality_monitor"),
    )


DAY = date(2026, 1, 1)
# For each upsert stream: functions to start the query, read its output and build a source row for a key.
UPSERTS = {
    CUSTOMERS: (
        tables.keep_latest_customers,
        lambda table: tables.latest_customers_table(table).read(),
        lambda key: (key, "KN", "Ada", "Quill", "M", "F", DAY),
    ),
    PRODUCTS: (
        tables.keep_product_versions,
        lambda table: tables.product_versions_table(table)
        .read()
        .where("prd_end_dt IS NULL"),
        lambda key: (key, f"SH-TP-{key}", "Tent", 5, "M", DAY, None),
    ),
    SALES_EXTRACTS: (
        totals.keep_order_totals,
        totals.order_totals,
        lambda key: (f"SO{key}", "AA-1", 1, 20260101, None, None, 10, 1, 10, DAY),
    ),
}


@pytest.mark.parametrize("source", UPSERTS)
def test_upsert_has_low_write_amplification(spark, table, tmp_path, source):
    start_query, read_output, make_row = UPSERTS[source]
    rows_written = []
    for batch_id, keys in enumerate(
        [range(50_000), range(50_000, 50_040), range(49_990, 50_030)]
    ):
        write_parquet(
            tmp_path / "inbox" / f"{batch_id}.parquet",
            SCHEMAS[source],
            map(make_row, keys),
        )
        stream = read_parquet_stream(spark, str(tmp_path / "inbox"), SCHEMAS[source])
        start_query(
            stream, table, Schedule(str(tmp_path / "progress"))
        ).awaitTermination()
        rows_written.append(
            spark.read.parquet(f"{table.location}/data").count() - sum(rows_written)
        )
    # The third batch is compacted with the second, with which it shares 30 keys. Products keep both versions.
    compacted_rows = 80 if source == PRODUCTS else 50
    assert (
        rows_written == [50_000, 40, 40 + compacted_rows]
        and len(table.version().folders) == 2
    )
    assert read_output(table).count() == 50_040
