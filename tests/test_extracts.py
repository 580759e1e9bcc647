"""Tests for data quality checks on the daily extracts."""

from __future__ import annotations

from datetime import date

from tests.support import assert_rows_equal, query_rows
from tierhouse.quality.extracts import (
    check_delivery_volumes,
    summarize_sales_restatements,
)
from tierhouse.quality.queries import audit_sales_restatements
from tierhouse.sources.frames import create_summary_df

MARCH, APRIL = date(2025, 3, 1), date(2025, 4, 1)
SALES_LINES_SCHEMA = "sls_ord_num string, sls_order_dt date, sls_sales bigint"


def day(day_of_month: int) -> date:
    return date(2026, 1, day_of_month)


def test_flags_missing_low_and_high_volume_deliveries(spark):
    row_counts = {1: 10, 2: 4, 4: 21, 5: 5, 6: 20}
    rows = [
        (day(day_of_month),)
        for day_of_month, count in row_counts.items()
        for _ in range(count)
    ]
    feeds = {
        name: create_summary_df(spark, feed_rows, "extract_dt date")
        for name, feed_rows in (("busy", rows), ("silent", []))
    }
    statuses = enumerate(["usual", "low", "missing", "high", "usual", "usual"], start=1)
    expected_active_feed = [
        ("busy", day(day_of_month), row_counts.get(day_of_month, 0), 10.0, status)
        for day_of_month, status in statuses
    ]
    expected_empty_feed = [
        ("silent", day(day_of_month), 0, None, "missing")
        for day_of_month in range(1, 7)
    ]
    assert_rows_equal(
        check_delivery_volumes(feeds), expected_active_feed + expected_empty_feed
    )
    after_last_delivery_df = check_delivery_volumes(feeds, through=day(8)).where(
        "extract_dt > '2026-01-06'"
    )
    assert_rows_equal(after_last_delivery_df.select("status"), [("missing",)] * 4)


def test_restatement_reverses_only_the_previous_delivery(spark):
    existing_rows = [
        ("SO1", MARCH, 10),
        ("SO1", MARCH, 10),
        ("SO2", MARCH, 99),
        (None, MARCH, 7),
    ]
    update_rows = [
        ("SO1", APRIL, 15, day(1)),
        ("SO1", APRIL, None, day(3)),
        (None, None, 1, day(1)),
        (None, None, 2, day(3)),
    ]
    input_dfs = create_summary_df(
        spark, existing_rows, SALES_LINES_SCHEMA
    ), create_summary_df(spark, update_rows, f"{SALES_LINES_SCHEMA}, extract_dt date")
    assert_rows_equal(
        summarize_sales_restatements(*input_dfs),
        [
            (day(1), MARCH, 0, 0, 2, 20, -20),
            (day(1), APRIL, 1, 15, 0, 0, 15),
            (day(1), None, 1, 1, 0, 0, 1),
            (day(3), APRIL, 1, 0, 1, 15, -15),
            (day(3), None, 1, 2, 0, 0, 2),
        ],
    )


def test_restatements_reconcile_with_merge_net_change(spark, odd_extract):
    net_change_sql = """
        SELECT date_trunc('month', sls_order_dt)::DATE, sum(sls_sales)::BIGINT AS change
        FROM (SELECT sls_order_dt, sls_sales FROM merge_sales_orders
            UNION ALL SELECT sls_order_dt, -sls_sales FROM silver_sales)
        GROUP BY 1 HAVING change <> 0
    """
    monthly_df = (
        audit_sales_restatements(spark, odd_extract)
        .groupBy("order_month")
        .sum("net_change")
    )
    assert_rows_equal(
        monthly_df.where(monthly_df[1] != 0), query_rows(odd_extract, net_change_sql)
    )
