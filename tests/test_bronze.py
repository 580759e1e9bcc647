"""Tests for loading CSV files into bronze. All file contents, including the corrupt ones, are synthetic."""

from __future__ import annotations

import gzip
from datetime import date

import pytest

from tests.made_up import csv_line, generate_edge_case_tables, write_csv_files
from tests.support import assert_rows_equal, write_extract
from tierhouse.plans import queries
from tierhouse.plans.bronze import TooManyBadLines, load_bronze, get_quarantine_table
from tierhouse.plans.runs import RunLog
from tierhouse.schemas import CUSTOMERS, ERP_LOCATIONS, FEEDS, PRODUCTS, SALES
from tierhouse.session import session_settings
from tierhouse.sources.csv import parse_lines
from tierhouse.sources.frames import create_summary_df
from tierhouse.sources.layers import CSV_LINES
from tierhouse.sources.warehouse import BRONZE

PRODUCT_HEADER = ",".join(FEEDS[PRODUCTS].columns)


@pytest.fixture
def source(tmp_path):
    source_dir = tmp_path / "source files"
    for system in ("source_crm", "source_erp"):
        (source_dir / system).mkdir(parents=True)
    return source_dir


def test_reports_first_parse_error_per_line(spark):
    expected_errors = {
        "+7,k,n,-0,R ,2024-02-29,\r": (None, None),
        ",,,,,,": (None, None),
        f"1,{'😀' * 50},n,1,R,,": (None, None),
        "1,k,n,1,R,": ("field_count", None),
        '1,k,"a,b",1,R,,': ("field_count", None),
        " ": ("field_count", None),
        " 1,k,n,1,R,,": ("bad_integer", "prd_id"),
        "١,k,n,1,R,,": ("bad_integer", "prd_id"),
        "2147483648,k,n,2147483648,R,,": ("bad_integer", "prd_cost"),
        f"1,{'k' * 51},n,1.0,R,never,": ("bad_integer", "prd_cost"),
        "1,k,n,1,R,2023-02-29,2023-02-30": ("bad_date", "prd_start_dt"),
        "1,k,n,1,R,,2023-2-1": ("bad_date", "prd_end_dt"),
        "1,k,n,1,R,0000-01-01,": ("bad_date", "prd_start_dt"),
        "1,k,n,1,R,,2023-02-01\r\r": ("bad_date", "prd_end_dt"),
        f"1,k,{'n' * 51},1,R,,": ("too_long", "prd_nm"),
    }
    parsed_df = parse_lines(
        create_summary_df(spark, zip(expected_errors), "line_text string"),
        FEEDS[PRODUCTS],
    )
    assert_rows_equal(
        parsed_df.select("line_text", "reason", "bad_column"),
        [(line, *error) for line, error in expected_errors.items()],
    )


def test_all_feeds_round_trip_and_reload_overwrites(warehouse, source):
    load_bronze(warehouse, write_csv_files(source, generate_edge_case_tables(seed=2)))
    tables = generate_edge_case_tables()
    run = load_bronze(warehouse, write_csv_files(source, tables))
    for name in FEEDS:
        rows = [
            tuple(None if value == "" else value for value in row)
            for row in tables[name]
        ]
        assert_rows_equal(warehouse.table(BRONZE, name).read(), rows)
        assert warehouse.table(BRONZE, name).read().schema == FEEDS[name].schema
    assert [(step.rows_written, step.rows_rejected) for step in run.steps] == [
        (len(tables[name]), 0) for name in FEEDS
    ]


def test_only_the_first_line_of_each_file_is_a_header(warehouse, source):
    erp_dir = source / "source_erp"
    (erp_dir / "LOC_A101.csv").write_bytes(
        '\ufeffCID,CNTRY\r\na,"x"\r\n\r\ncid,cntry\r\nb, '.encode()
    )
    (erp_dir / "loc_a101_blank_header.csv").write_text("\nc,\n")
    (erp_dir / "loc_a101_header_only.csv").write_text("cid,cntry")
    (erp_dir / "loc_a101_empty.csv").write_text("")
    load_bronze(warehouse, str(source), tables=[ERP_LOCATIONS])
    rows = [("a", '"x"'), ("cid", "cntry"), ("b", " "), ("c", None)]
    assert_rows_equal(warehouse.table(BRONZE, ERP_LOCATIONS).read(), rows)
    assert get_quarantine_table(warehouse).count() == 0


def test_loads_feed_from_directory_of_compressed_files(warehouse, source):
    (source / PRODUCTS / "2026").mkdir(parents=True)
    (source / PRODUCTS / "2026" / "a+b c.gz").write_bytes(
        gzip.compress(f"{PRODUCT_HEADER}\n1,,,,,,\nbad".encode())
    )
    load_bronze(warehouse, str(source), tables=[PRODUCTS])
    assert warehouse.table(BRONZE, PRODUCTS).count() == 1
    assert_rows_equal(
        get_quarantine_table(warehouse).read(),
        [(PRODUCTS, "2026/a+b c.gz", 3, "bad", "field_count", None)],
    )


def test_preserves_line_numbers_across_input_splits(spark, warehouse, source):
    line_numbers = range(2, 3000)
    lines = [
        f"bad {n}" if n % 97 == 0 else f"{n},key,name,1,R,2024-01-01,"
        for n in line_numbers
    ]
    (source / "source_crm" / "prd_info.csv").write_text(
        "\n".join([PRODUCT_HEADER, *lines])
    )
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "7000"}):
        load_bronze(warehouse, str(source), tables=[PRODUCTS], error_limit=None)
    bronze_df = warehouse.table(BRONZE, PRODUCTS).read()
    assert len(bronze_df.inputFiles()) > 10
    assert_rows_equal(
        bronze_df,
        [
            (n, "key", "name", 1, "R", date(2024, 1, 1), None)
            for n in line_numbers
            if n % 97
        ],
    )
    assert_rows_equal(
        get_quarantine_table(warehouse)
        .read()
        .select("file_name", "line_no", "line_text"),
        [
            ("source_crm/prd_info.csv", n, f"bad {n}")
            for n in line_numbers
            if n % 97 == 0
        ],
    )


def test_error_limit_applies_per_file_and_stops_the_load(warehouse, source):
    tables = generate_edge_case_tables()
    load_bronze(warehouse, write_csv_files(source, tables))
    write_csv_files(source, {})
    for name, bad_line_count in (
        ("cust_info_1", 2),
        ("cust_info_2", 2),
        ("prd_info_1", 3),
        ("prd_info_2", 4),
    ):
        (source / "source_crm" / f"{name}.csv").write_text(
            "header" + "\nbad" * bad_line_count
        )

    with pytest.raises(TooManyBadLines, match="prd_info_1.csv has 3 bad lines"):
        load_bronze(warehouse, str(source), error_limit=2)
    run_entry, *steps = RunLog(warehouse).entries("load_bronze", 2)
    assert [step.status for step in steps] == ["loaded", "failed", *["skipped"] * 4]
    assert (
        run_entry.error_kind == steps[1].error_kind == "TooManyBadLines"
        and run_entry.seconds > 0
    )
    row_counts = {name: warehouse.table(BRONZE, name).count() for name in FEEDS}
    assert row_counts == {
        name: 0 if name == CUSTOMERS else len(tables[name]) for name in FEEDS
    }
    assert_rows_equal(
        get_quarantine_table(warehouse).read().groupBy("feed").count(),
        [(CUSTOMERS, 4), (PRODUCTS, 7)],
    )


def test_missing_files_fail_the_load_without_writing_an_empty_table(warehouse, source):
    run = load_bronze(warehouse, str(source), tables=[SALES], raise_errors=False)
    assert (run.steps[0].status, run.steps[0].error_kind) == (
        "failed",
        "PATH_NOT_FOUND",
    )
    assert not warehouse.table(BRONZE, SALES).exists()


def test_repairs_only_formatting_errors(spark, tmp_path):
    expected_repairs = {
        (SALES, "SO1;P ;7;2024-05-06;0;;10;1;10\r"): "SO1,P ,7,20240506,0,,10,1,10",
        (SALES, "NULL,1.0, 7 ,1,2,3,10.00,1,null,,"): "NULL,1.0,7,1,2,3,10,1,",
        (SALES, "SO1,P,guest,1,2,3,10,1,10"): None,
        (SALES, "SO1,P,2024-05-06,1,2,3,10,1,10"): None,
        (SALES, "SO1,P,7,1,2,3,10.50,1,10"): None,
        (SALES, "SO1,P,7,1,2,3,1.000,1,10"): None,
        (SALES, "SO1,P,7,1,2,3,10,1"): None,
        (PRODUCTS, "1,k,a;b,1,R,0000-00-00,Unknown"): "1,k,a;b,1,R,,",
        (PRODUCTS, "1,k,Tent 2,5,100,,2024-01-01,"): None,
        (PRODUCTS, "1,k,n,1,R,01/03/2020,"): None,
        (PRODUCTS, f"1,k,{'n' * 51},1,R,,"): None,
        (PRODUCTS, PRODUCT_HEADER): None,
        (ERP_LOCATIONS, "KN-1,Chile,"): "KN-1,Chile",
        (ERP_LOCATIONS, 'KN-1,"Chile, south"'): None,
    }
    lines = [
        (feed, f"{feed}.csv", line_no, text)
        for line_no, (feed, text) in enumerate(expected_repairs, start=2)
    ]
    repaired_df = queries.bronze_mended_lines(
        spark, write_extract(tmp_path, {CSV_LINES: lines})
    )
    assert_rows_equal(
        repaired_df.select("feed", "line_text", "mended_text"),
        [(*line, text) for line, text in expected_repairs.items()],
    )


def test_repairable_lines_round_trip(warehouse, source):
    rows = [
        tuple(None if value == "" else value for value in row)
        for row in generate_edge_case_tables()[SALES]
    ]
    formatters = [
        csv_line,
        lambda row: csv_line(row).replace(",", ";"),
        lambda row: csv_line(
            (
                *row[:2],
                *("NULL" if value is None else f" {value} " for value in row[2:]),
            )
        ),
    ]
    lines = [formatters[i % len(formatters)](row) for i, row in enumerate(rows)]
    (source / "source_crm" / "sales_details.csv").write_text(
        "\n".join(["header", "hopeless", *lines]), "utf-8"
    )
    (step,) = load_bronze(
        warehouse, str(source), tables=[SALES], error_limit=1, mend=True
    ).steps
    assert_rows_equal(warehouse.table(BRONZE, SALES).read(), rows)
    assert_rows_equal(
        get_quarantine_table(warehouse).read().select("line_no", "line_text"),
        [(2, "hopeless")],
    )
    assert (step.rows_written, step.rows_rejected) == (len(rows), 1)
