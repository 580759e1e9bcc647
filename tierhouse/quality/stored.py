"""Registry of named audits that run against a loaded warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from tierhouse.plans.gold import read_star
from tierhouse.plans.silver import read_silver
from tierhouse.quality import audits, checks
from tierhouse.quality.profile import build_data_catalog, profile_columns
from tierhouse.schemas import FEEDS, GOLD_COLUMNS
from tierhouse.sources.layers import Layer
from tierhouse.sources.warehouse import BRONZE, GOLD, Warehouse


def _read_bronze(warehouse: Warehouse) -> Layer:
    return warehouse.read_layer(BRONZE)


AUDITS: dict[str, Callable[[Warehouse], DataFrame]] = {
    "bronze_profile": lambda warehouse: profile_columns(
        {name: warehouse.table(BRONZE, name).read() for name in FEEDS}
    ),
    "sales_repairs": lambda warehouse: audits.summarize_sales_repairs(
        _read_bronze(warehouse).sales
    ),
    "dropped_customers": lambda warehouse: audits.find_dropped_customers(
        _read_bronze(warehouse).customers
    ),
    "product_end_dates": lambda warehouse: audits.find_overridden_end_dates(
        _read_bronze(warehouse).products
    ),
    "crm_erp_keys": lambda warehouse: audits.find_unmatched_customer_numbers(
        read_silver(warehouse)
    ),
    "gender_sources": lambda warehouse: audits.summarize_gender_sources(
        read_silver(warehouse)
    ),
    "conflicting_attributes": lambda warehouse: checks.find_conflicting_attributes(
        read_silver(warehouse)
    ),
    "lookup_fanout": lambda warehouse: checks.find_lookup_fanout(
        read_silver(warehouse)
    ),
    "repeated_sales_lines": lambda warehouse: audits.find_duplicate_sales_lines(
        read_silver(warehouse).sales
    ),
    "contradictory_orders": lambda warehouse: audits.find_inconsistent_orders(
        read_silver(warehouse).sales
    ),
    "price_outliers": lambda warehouse: audits.find_price_outliers(
        read_silver(warehouse).sales
    ),
    "reconciliation": lambda warehouse: audits.reconcile_layers(
        _read_bronze(warehouse).sales,
        read_silver(warehouse).sales,
        read_star(warehouse),
    ),
    "gold_catalog": lambda warehouse: build_data_catalog(
        {name: warehouse.table(GOLD, name).read() for name in GOLD_COLUMNS}
    ),
}
