"""Tests for the silver and gold load jobs: tables written, run logs, and data left unchanged."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest
from tests.support import DEFINITIONS, assert_tables_equal, get_expected_result
from tierhouse.plans.runs import RunLog
from tierhouse.plans.silver import (
    ImpossibleDates,
    SilverSettings,
    get_invalid_dates_table,
    load_silver,
)
from tierhouse.schemas import CUSTOMERS, ERP_LOCATIONS, FEEDS, PRODUCTS, SALES
from tierhouse.sources.layers import AS_OF
from tierhouse.sources.warehouse import SILVER, Warehouse

SETTINGS = SilverSettings(AS_OF, datetime(2026, 1, 2, 3, 4, 5))


def assert_star_matches_expected(star, folder):
    assert_tables_equal(
        star.customers, get_expected_result(folder, "gold_dim_customers")
    )
    assert_tables_equal(star.products, get_expected_result(folder, "gold_dim_products"))
    assert_tables_equal(star.facts, get_expected_result(folder, "gold_fact_sales"))


def get_step_statuses(run):
    return [step.status for step in run.steps]


def test_strict_load_fails_on_invalid_sales_dates_and_keeps_earlier_tables(
    warehouse, odd_extract
):
    with pytest.raises(ImpossibleDates):
        load_silver(
            warehouse.attach_bronze(odd_extract), replace(SETTINGS, strict_dates=True)
        )
    assert [table.name for table in warehouse.tables(SILVER)] == list(FEEDS)[:2]
    failed_entry = RunLog(warehouse).entries("load_silver", 1)[3]
    assert (failed_entry.error_kind, failed_entry.rows_rejected) == (
        "ImpossibleDates",
        get_invalid_dates_table(warehouse).count(),
    )
