"""Table-driven tests for the data cleaning rules."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql.functions import col, struct

from tierhouse.functions import amounts, dates, text
from tierhouse.plans import cleaning
from tierhouse.session import session_settings
from tierhouse.sources.frames import create_summary_df


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(request, spark):
    """Yield a helper that checks a column function against {arguments: expected} cases, with ANSI mode on and off."""

    def assert_cases(column_fn, input_types: str, cases: dict) -> None:
        rows = [key if isinstance(key, tuple) else (key,) for key in cases]
        df = create_summary_df(
            spark,
            rows,
            ", ".join(
                f"c{i} {data_type}" for i, data_type in enumerate(input_types.split())
            ),
        )
        results = [
            row[0] for row in df.select(column_fn(*map(col, df.columns))).collect()
        ]
        assert dict(zip(cases, results)) == cases

    with session_settings(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_cases


def test_decode(check):
    cases = {
        "M": "Married",
        " s ": "Single",
        "\tM": "n/a",
        "X": "n/a",
        "": "n/a",
        None: "n/a",
    }
    check(lambda code: text.decode(code, cleaning.MARITAL_STATUSES), "string", cases)


def test_standardize_preserves_unmapped_values(check):
    cases = {
        "m": "MALE",
        " F ": "Female",
        " Male ": " Male ",
        "\t": "\t",
        "  ": "n/a",
        None: "n/a",
    }
    check(
        lambda value: text.standardize(value, cleaning.ERP_GENDERS, trim_others=False),
        "string",
        cases,
    )


def test_standardize_can_trim_unmapped_values(check):
    cases = {
        " usa": "United States",
        "de": "Germany",
        " chile ": "chile",
        "U.S.": "U.S.",
        "": "n/a",
        None: "n/a",
    }
    check(
        lambda value: text.standardize(value, cleaning.COUNTRIES, trim_others=True),
        "string",
        cases,
    )


def test_strip_prefix_strips_once_and_is_case_sensitive(check):
    cases = {
        "NASK1": "K1",
        "NASNASK1": "NASK1",
        "nasK1": "nasK1",
        " NASK1": " NASK1",
        "NAS": "",
        None: None,
    }
    check(lambda value: text.strip_prefix(value, "NAS"), "string", cases)


def test_remove_chars(check):
    check(
        lambda value: text.remove_chars(value, "-"),
        "string",
        {"K-N--1 ": "KN1 ", "-": "", None: None},
    )


def test_split_key(check):
    cases = {
        " SH-TP-TA-1 ": ("SH-TP", "TA-1"),
        "SH-TP-": ("SH-TP", ""),
        "SH": ("SH", ""),
        None: (None, None),
    }
    check(lambda key: struct(*text.split_key(key, 5)), "string", cases)


def test_only_spaces_count_as_padding(check):
    cases = {
        "a": False,
        "a ": True,
        " a": True,
        " ": True,
        "": False,
        "a b": False,
        "\ta": False,
        "a\xa0": False,
    }
    check(text.is_padded, "string", cases)


def test_survivorship(check):
    cases = {
        ("Male", "Female"): "Male",
        ("n/a", "MALE"): "MALE",
        ("n/a", None): "n/a",
        ("n/a", "n/a"): "n/a",
    }
    check(text.survivorship, "string string", cases)


def test_amount_and_price_repairs_use_only_raw_values(check):
    cases = {
        (100, 2, 50): (100, 50),
        (None, 2, 50): (100, 50),
        (0, 2, 50): (100, 50),
        (90, 2, 50): (100, 50),
        (100, 2, -50): (100, 50),
        (101, 2, None): (101, 50),
        (-100, 2, None): (None, -50),
        (None, 2, None): (None, None),
        (-21, 1, -21): (21, -21),
        (10, 0, None): (10, None),
        (25, 2, -10): (20, 12),
        (10, None, 5): (10, 5),
        (0, 0, 0): (0, None),
        (-7, 2, 0): (0, -3),
        (1, 2**31 - 1, -(2**31)): (2**62 - 2**31, 0),
        (-(2**31), -1, 0): (0, 2**31),
    }
    check(
        lambda *raw_cols: struct(
            amounts.repair_amount(*raw_cols), amounts.repair_price(*raw_cols)
        ),
        "int int int",
        cases,
    )


def test_is_inconsistent_amount_never_returns_null(check):
    cases = {
        (6, 2, 3): False,
        (7, 2, 3): True,
        (6, -2, -3): True,
        (None, 2, 3): True,
        (0, 4, 2**62): True,
    }
    check(amounts.is_inconsistent_amount, "bigint int bigint", cases)


def test_int_to_date_matches_python_date(check):
    def parse_date(value: int) -> date | None:
        try:
            return (
                date(value // 10_000, value // 100 % 100, value % 100)
                if len(str(value)) == 8
                else None
            )
        except ValueError:
            return None

    years = (999, 1000, 1582, 1900, 2000, 2023, 2024, 9999, 10_000)
    values = [
        year * 10_000 + month * 100 + day
        for year in years
        for month in range(14)
        for day in range(33)
    ]
    values += [0, -1, -2024010, -20240101, 99999999, 2**31 - 1, -(2**31)]
    check(
        dates.int_to_date,
        "int",
        {None: None} | {value: parse_date(value) for value in values},
    )


def test_is_impossible_date_flags_only_invalid_eight_character_values(check):
    cases = {
        20230229: True,
        99999999: True,
        -2024010: True,
        20240229: False,
        0: False,
        2023022: False,
        None: None,
    }
    check(dates.is_impossible_date, "int", cases)


def test_null_if_after_keeps_cutoff_date(check):
    cutoff = date(2026, 1, 1)
    check(
        lambda day: dates.null_if_after(day, cutoff),
        "date",
        {cutoff: cutoff, date(2026, 1, 2): None, None: None},
    )


def test_age_in_years_counts_completed_years(check):
    cases = {
        date(2000, 2, 28): 25,
        date(2000, 2, 29): 24,
        date(2025, 2, 28): 0,
        None: None,
    }
    check(
        lambda birth_date: dates.age_in_years(birth_date, date(2025, 2, 28)),
        "date",
        cases,
    )
