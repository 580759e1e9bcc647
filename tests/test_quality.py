"""Tests for data quality rules, suites and column statistics."""

from __future__ import annotations

from datetime import date

import pytest

from tests.support import (
    LARGE_TABLE_CONF,
    assert_rows_equal,
    get_physical_plan,
    write_extract,
)
from tierhouse.operators import rules
from tierhouse.operators.joins import unmatched_keys
from tierhouse.quality import queries
from tierhouse.schemas import FEEDS, SALES
from tierhouse.session import session_settings
from tierhouse.sources.frames import create_summary_df
from tierhouse.sources.scratch import materialize

EARLY, LATE = date(1924, 1, 1), date(2026, 1, 1)

# Maps each rule name to (rule factory, schema, valid rows, invalid rows).
ROW_RULES = {
    "not_null": (
        lambda: rules.not_null("a", "b"),
        "a int, b int",
        [(0, 0)],
        [(None, 1), (1, None)],
    ),
    "trimmed": (
        lambda: rules.trimmed("a"),
        "a string",
        [("a b",), ("",), ("\t",), (None,)],
        [(" a",), ("a ",)],
    ),
    "non_negative": (
        lambda: rules.non_negative_not_null("a"),
        "a int",
        [(0,)],
        [(-1,), (-1,), (None,)],
    ),
    "ordered": (
        lambda: rules.ordered("a", "b", "c"),
        "a int, b int, c int",
        [(1, 1, 1), (1, 3, 2), (None, 0, 0)],
        [(2, 1, 1), (2, None, 1)],
    ),
    "int_date": (
        lambda: rules.valid_int_date("a", 19000101, 20500101),
        "a int",
        [(19000101,), (20500101,), (20231301,), (None,)],
        [(0,), (5489,), (20500102,), (-2024010,)],
    ),
    "amount": (
        lambda: rules.consistent_amount("a", "b", "c"),
        "a int, b int, c int",
        [(6, 2, 3)],
        [(0, 0, 3), (5, 2, 3), (6, None, 3)],
    ),
}


@pytest.mark.parametrize("name", ROW_RULES)
def test_row_rules(spark, name):
    make_rule, schema, valid_rows, invalid_rows = ROW_RULES[name]
    assert_rows_equal(
        make_rule().findings(
            create_summary_df(spark, valid_rows + invalid_rows, schema)
        ),
        invalid_rows,
    )


def test_uniqueness_rules(spark):
    keys_df = create_summary_df(spark, [(1,), (2,), (2,), (None,)], "k int")
    assert_rows_equal(rules.unique("k").findings(keys_df), [(2, 2)])
    assert_rows_equal(rules.unique_not_null("k").findings(keys_df), [(2, 2), (None, 1)])


def test_domain_and_date_range_rules(spark):
    df = create_summary_df(
        spark,
        [("Yes", EARLY), ("yes", LATE), (None, date.min), (None, None)],
        "v string, d date",
    )
    assert_rows_equal(
        rules.domain("v").findings(df), [("Yes", 1), ("yes", 1), (None, 2)]
    )
    assert_rows_equal(
        rules.domain("v", ["Yes", "No"]).findings(df), [("yes", 1), (None, 2)]
    )
    assert_rows_equal(
        rules.date_between("d", EARLY, LATE).findings(df), [(date.min, 1)]
    )


def test_functional_dependency_rule(spark):
    rows = [
        (1, "b"),
        (1, "b"),
        (1, "a"),
        (2, "b"),
        (2, "a"),
        (3, "a"),
        (3, "a"),
        (3, None),
        (None, "a"),
        (None, "b"),
    ]
    violations_df = rules.functional_dependency("k", "v").findings(
        create_summary_df(spark, rows, "k int, v string")
    )
    assert_rows_equal(violations_df, [(1, 2, 3, "b", 2), (2, 2, 2, "a", 1)])


@pytest.mark.parametrize(
    "settings", [{}, LARGE_TABLE_CONF], ids=["small dimensions", "large dimensions"]
)
def test_foreign_key_rule(spark, settings):
    facts_df = create_summary_df(
        spark,
        [(1, 2), (2, 2), (2, 2), (1, 1), (None, 2), (3, None)],
        "a bigint, b bigint",
    )
    dim_a_df = create_summary_df(spark, [(1,), (1,), (None,)], "a bigint")
    dim_b_df = create_summary_df(spark, [(2,)], "b bigint")
    with session_settings(spark, settings):
        assert_rows_equal(
            rules.references(no_a=("a", dim_a_df), no_b=("b", dim_b_df)).findings(
                facts_df
            ),
            [
                *[(2, 2, True, False)] * 2,
                (1, 1, False, True),
                (None, 2, True, False),
                (3, None, True, True),
            ],
        )


def test_foreign_key_rule_compares_only_out_of_range_keys_for_contiguous_dimension(
    spark, monkeypatch
):
    captured_args = []
    monkeypatch.setattr(
        rules,
        "unmatched_keys",
        lambda *args: captured_args.extend(args) or unmatched_keys(*args),
    )
    facts_df = materialize(spark.range(103).selectExpr("nullif(id, 102) AS k"), "facts")
    with session_settings(spark, LARGE_TABLE_CONF):
        violations_df = rules.references(
            missing=("k", spark.range(1, 101).toDF("k"))
        ).findings(facts_df)
        assert_rows_equal(violations_df, [(0, True), (101, True), (None, True)])
    fact_keys_df, dim_keys_df = captured_args
    assert_rows_equal(fact_keys_df, [("k", 0), ("k", 101)])
    assert (
        dim_keys_df.isEmpty()
        and "Or(LessThan(k,1),GreaterThan(k,100))" in get_physical_plan(fact_keys_df)
    )


@pytest.mark.parametrize(
    ("kind", "values", "members"),
    [
        ("bigint", [1, 2, 2, 3, None], [1, 1, 3]),
        ("bigint", [1, 2, 3, None], [1, None, 3]),
        ("bigint", [1, None], [None]),
        ("bigint", [1, None], []),
        ("bigint", [], [1, 2]),
        ("double", [1.0, 1.5, None], [1, 2]),
    ],
    ids=[
        "repeat beside a gap",
        "null beside a gap",
        "only null",
        "no members",
        "no rows",
        "fractions",
    ],
)
def test_foreign_key_rule_detects_orphans_in_key_range_gaps(
    spark, kind, values, members
):
    facts_df = create_summary_df(
        spark, [(value, 1) for value in values], f"a {kind}, b bigint"
    )
    dim_a_df = create_summary_df(spark, [(key,) for key in members], "a bigint")
    dim_b_df = spark.range(3).toDF("b")
    with session_settings(spark, LARGE_TABLE_CONF):
        violations_df = rules.references(
            no_a=("a", dim_a_df), no_b=("b", dim_b_df)
        ).findings(facts_df)
        assert_rows_equal(
            violations_df,
            [
                (value, 1, True, False)
                for value in values
                if value is None or value not in members
            ],
        )


def test_drift_audit_flags_extract_with_prices_in_cents(spark, tmp_path):
    def make_sales_lines(price_factor: int) -> list[tuple]:
        prices = range(10 * price_factor, 200 * price_factor, price_factor)
        return [
            ("SO1", "P", 1, 20250101, 20250104, 20250113, price, 1, price)
            for price in prices
        ]

    normal_date = date(2026, 1, 1)
    drift_date = date(2026, 1, 2)
    updates = [(*line, normal_date) for line in make_sales_lines(1)[::3]] + [
        (*line, drift_date) for line in make_sales_lines(100)
    ]
    folder = write_extract(
        tmp_path, {SALES: make_sales_lines(1), FEEDS[SALES].updates: updates}
    )
    drifted_df = (
        queries.audit_extract_drift(spark, folder)
        .where("drifted")
        .select("extract_dt", "measure", "distance")
    )
    assert_rows_equal(
        drifted_df, [(drift_date, "amount", 1.0), (drift_date, "price", 1.0)]
    )
