"""Tests that incremental merges produce the same tables when extracts are rebatched, replayed or interrupted."""

from __future__ import annotations

from collections import Counter
from datetime import date, datetime

import pytest
from pyspark.sql import DataFrame

from tests.support import write_extract
from tierhouse.incremental import facts, queries
from tierhouse.plans.silver import SilverSettings, load_silver
from tierhouse.schemas import (
    CUSTOMERS,
    FACT_SALES,
    PRODUCTS,
    SALES,
)
from tierhouse.sources.tables import Table
from tierhouse.sources.warehouse import GOLD, Warehouse

MERGED_AT = datetime(2026, 2, 1)
LATER = datetime(2026, 3, 1)
BEFORE_ALL = date(2025, 12, 31)
FIRST_DAY = date(2026, 1, 1)
MID_MONTH = date(2026, 1, 14)


def make_sales_line(order: str, order_date: int) -> tuple:
    return order, "AA-1", 1, order_date, None, None, 10, 1, 10


@pytest.fixture
def moving_orders(tmp_path):
    """Extract where January is unchanged, February's only order moves to April, and a March order arrives late."""
    existing = [
        make_sales_line("jan", 20250110),
        make_sales_line("feb", 20250210),
        make_sales_line("feb", 20250210),
        make_sales_line("mar", 20250310),
    ]
    updates = [
        (*make_sales_line("feb", 20250410), FIRST_DAY),
        (*make_sales_line("late", 20250311), FIRST_DAY),
    ]
    return write_extract(tmp_path, {SALES: existing, "crm_sales_updates": updates})


def assert_keys_are_stable(
    before_df: DataFrame, after_df: DataFrame, natural_key: str
) -> None:
    """Assert that surrogate keys are unique and never reassigned to another natural key.

    Unchanged rows must retain their surrogate key, as must natural keys with exactly one row before and after.
    """
    old, new = (
        {key: tuple(values) for key, *values in df.collect()}
        for df in (before_df, after_df)
    )
    natural_key_idx = before_df.columns.index(natural_key) - 1
    assert len(new) == after_df.count() and all(
        old[key][natural_key_idx] == new[key][natural_key_idx]
        for key in old.keys() & new.keys()
    )
    unchanged = Counter(values for key, values in new.items() if old.get(key) == values)
    assert unchanged == Counter(old.values()) & Counter(new.values())
    old_counts, new_counts = (
        Counter(values[natural_key_idx] for values in snapshot.values())
        for snapshot in (old, new)
    )
    assert all(
        key in new
        for key, row in old.items()
        if old_counts[row[natural_key_idx]] == new_counts[row[natural_key_idx]] == 1
    )


def test_rekey_late_facts_rejects_unpartitioned_table(spark, warehouse):
    table = warehouse.table(GOLD, FACT_SALES)
    table.replace(spark.range(1))
    with pytest.raises(ValueError, match="partition_facts_by"):
        facts.rekey_late_facts(table, spark.range(1))
