"""End-to-end CLI tests, from CSV ingestion to reports."""

from __future__ import annotations

from functools import partial

import pytest

from tests.made_up import generate_edge_case_tables, write_csv_files
from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    get_expected_result,
    query_rows,
)
from tierhouse.cli import FAILURE, SUCCESS, main
from tierhouse.quality.stored import AUDITS
from tierhouse.session import run_in_parallel
from tierhouse.sources.layers import CSV_LINES, get_extract_path
from tierhouse.sources.warehouse import GOLD, QUALITY
from tierhouse.streaming.tables import summarize_ingested_files

# The SQL definition for each analysis. Daily snapshots are excluded because they cover a different period.
ANALYSIS_SQL = {
    "quarterly_margins": "margin_by_category_quarter",
    "lead_times": "shipping_lead_times",
    "cohort_retention": "customer_cohort_retention",
    "rfm_scores": "customer_rfm_scores",
    "product_pairs": "products_bought_together",
    "category_sets": "frequent_category_sets",
}


@pytest.fixture
def run(warehouse):
    return lambda *args: main(["--warehouse", warehouse.location, *args])


def test_daily_workflow_end_to_end(
    spark, run, warehouse, odd_extract, tmp_path, capsys
):
    source_dir = write_csv_files(tmp_path / "source", generate_edge_case_tables())
    assert (
        run(
            "build",
            source_dir,
            "--as-of",
            "2026-01-01",
            "--error-limit",
            "none",
            "--sales-by-month",
        )
        == SUCCESS
    )
    assert [
        warehouse.table(QUALITY, f"{layer}_checks").count()
        for layer in ("silver", "gold")
    ] == [16, 6]
    assert run("check", "gold") == FAILURE
    assert run("check", "silver", "--findings", "birth_dates") == SUCCESS
    assert "1923-12-31" in capsys.readouterr().out

    assert set(
        run_in_parallel(spark, (partial(run, "audit", name) for name in AUDITS))
    ) == {SUCCESS}
    assert_tables_equal(
        warehouse.table(QUALITY, "audit_reconciliation").read(),
        get_expected_result(odd_extract, "layer_reconciliation"),
    )
    fact_count = warehouse.table(GOLD, "fact_sales").count()
    assert run("gate") == SUCCESS
    assert (
        f"held_back_sales: {fact_count - warehouse.table(GOLD, 'valid_sales').count()} rows"
        in capsys.readouterr().out
    )
    assert run("export") == SUCCESS
    assert (
        spark.read.parquet(*capsys.readouterr().out.splitlines()).count() == fact_count
    )

    assert run("daily", odd_extract, "--through", "2026-01-14") == SUCCESS
    assert "crm_sales_details: 3 extracts" in capsys.readouterr().out
    assert [run("gold"), run("reports"), run("compact"), run("log")] == [SUCCESS] * 4
    assert "load_reports" in capsys.readouterr().out

    fact_count = warehouse.table(GOLD, "fact_sales").count()
    assert run("--catalog-prefix", "cli_", "views") == SUCCESS
    assert spark.table("cli_gold.fact_sales").count() == fact_count


def test_aborted_load_exits_with_failure_and_can_be_resumed(run, tmp_path, capsys):
    assert (
        run("bronze", write_csv_files(tmp_path / "source", generate_edge_case_tables()))
        == SUCCESS
    )
    assert run("silver", "--strict-dates") == FAILURE
    assert "ImpossibleDates" in capsys.readouterr().err
    assert [run("resume"), run("resume")] == [SUCCESS, SUCCESS]
    assert capsys.readouterr().out.count("kept") == 9


def test_empty_tables_pass_checks_and_unknown_check_fails(run, tmp_path):
    assert run("build", write_csv_files(tmp_path / "source", {})) == SUCCESS
    assert [run("check", "silver"), run("check", "gold")] == [SUCCESS, SUCCESS]
    assert run("check", "gold", "--findings", "no_such_check") == FAILURE


def test_ingest_processes_each_line_exactly_once(run, warehouse, odd_extract):
    assert [
        run("ingest", get_extract_path(odd_extract, CSV_LINES)) for _ in range(2)
    ] == [SUCCESS, SUCCESS]
    assert_tables_equal(
        summarize_ingested_files(warehouse),
        get_expected_result(odd_extract, "stream_bronze_ingest"),
    )


def test_incremental_fact_refresh_is_idempotent(run, warehouse, odd_extract, capsys):
    warehouse.attach_bronze(odd_extract)
    assert (
        run("resume", "--as-of", "2026-01-01", "--partition-facts-by", "order_month")
        == SUCCESS
    )
    assert [
        run("facts", odd_extract, *cutoff_args)
        for cutoff_args in (["--through", "2026-01-14"], [], [])
    ] == [SUCCESS] * 3
    assert capsys.readouterr().out.count(" 0 partitions rewritten") == 1
    assert_rows_equal(
        warehouse.table(GOLD, "fact_sales").read().groupBy("order_month").count(),
        query_rows(
            odd_extract,
            "SELECT order_month, rows_after FROM refresh_fact_months WHERE rows_after > 0",
        ),
    )


def run_all(warehouse, command: str, names) -> set[int]:
    arg_lists = (
        ["--warehouse", warehouse.location, command, name, "--as-of", "2026-01-01"]
        for name in names
    )
    return set(
        run_in_parallel(warehouse.spark, (partial(main, argv) for argv in arg_lists))
    )
