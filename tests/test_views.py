"""Tests for what the gold views and upstream silver load read, and their output for edge-case keys."""

from __future__ import annotations

import pytest

from tests.support import write_extract
from tests.test_plans import SCALED_DOWN_CONF
from tierhouse import schemas
from tierhouse.operators.keys import build_surrogate_key_sql
from tierhouse.plans import queries
from tierhouse.plans.silver import SilverSettings, load_silver
from tierhouse.session import session_settings
from tierhouse.sources.warehouse import Warehouse


@pytest.fixture(scope="module")
def awkward_keys(tmp_path_factory):
    """Synthetic extract with null, empty, unmatched, duplicate and slashed keys, and a 12,000-row customer fan-out."""
    product_numbers = ["AA", "AA", "AA", "AA/", "AA/0", "AA/0/", "", "BB", "BB"]
    sales_keys = [
        (number, customer_id)
        for number in [*product_numbers, "AA/1", "ZZ/", None]
        for customer_id in (-3, 2, 404, None)
    ] + [("ZZ", 1)]
    tables = {
        schemas.CUSTOMERS: [
            (customer_id, number, *[None] * 5)
            for customer_id, number in [(1, "KN1"), (2, "KN2"), (-3, None)]
        ],
        schemas.ERP_CUSTOMERS: [("KN1", None, "F")] * 120 + [(None, None, "M")] * 2,
        schemas.ERP_LOCATIONS: [("KN-1", "DE")] * 100
        + [("KN-2", "DE"), ("KN-2", "US")],
        schemas.PRODUCTS: [
            (i, f"{i:05}-{number}", *[None] * 5)
            for i, number in enumerate(product_numbers)
        ]
        + [(None,) * 7],
        schemas.SALES: [
            ("SO1", *keys, None, None, None, 10, 1, 10) for keys in sales_keys
        ],
    }
    return write_extract(tmp_path_factory.mktemp("awkward"), tables)


@pytest.fixture(scope="module")
def loaded(spark, awkward_keys):
    warehouse = Warehouse.temporary(spark, in_catalog=True).attach_bronze(awkward_keys)
    load_silver(warehouse, SilverSettings())
    return warehouse


def test_surrogate_key_generation_distributes_skewed_rows_across_tasks(spark):
    query = build_surrogate_key_sql(
        "SELECT id AS k FROM range(50000)",
        ["k"],
        ["k"],
        "key",
        copies="IF(k = 7, 2000001, 1)",
    )
    with session_settings(spark, SCALED_DOWN_CONF):
        result = (
            spark.sql(query)
            .selectExpr("*", "spark_partition_id() AS task")
            .toPandas()
            .sort_values("key")
        )
    assert (
        result["key"].tolist() == list(range(1, 2_050_001))
        and result["k"].is_monotonic_increasing
    )
    assert result["task"].value_counts(normalize=True).max() < 0.3
