"""Registry of named reports, each a function of a loaded warehouse and an as-of date."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tierhouse.plans.gold import read_star
from tierhouse.plans.silver import read_silver
from tierhouse.reports import baskets, buyers, fulfilment, margins, sales
from tierhouse.sources.warehouse import Warehouse

# Lookback window for the daily snapshot reports.
SNAPSHOT_PERIOD = timedelta(days=365)


def _report_quarterly_margins(warehouse: Warehouse, as_of: date) -> DataFrame:
    silver = read_silver(warehouse)
    return margins.quarterly_margins(
        margins.join_product_versions(silver.sales, silver.products)
    )


def _report_category_itemsets(warehouse: Warehouse, as_of: date) -> DataFrame:
    silver = read_silver(warehouse)
    return baskets.category_sets(silver.sales, silver.products)


def _get_snapshot_date_range(as_of: date) -> tuple[date, date]:
    return as_of - SNAPSHOT_PERIOD, as_of - timedelta(days=1)


ANALYSES: dict[str, Callable[[Warehouse, date], DataFrame]] = {
    "sales_cube": lambda warehouse, as_of: sales.sales_cube(read_star(warehouse)),
    "top_products": lambda warehouse, as_of: sales.top_products(read_star(warehouse)),
    "growth_bridge": lambda warehouse, as_of: sales.growth_bridge(read_star(warehouse)),
    "quarterly_margins": _report_quarterly_margins,
    "lead_times": lambda warehouse, as_of: fulfilment.lead_times(read_star(warehouse)),
    "open_backlog": lambda warehouse, as_of: fulfilment.compute_open_backlog(
        read_silver(warehouse).sales, *_get_snapshot_date_range(as_of)
    ),
    "active_buyers": lambda warehouse, as_of: buyers.count_active_buyers(
        read_silver(warehouse).sales, *_get_snapshot_date_range(as_of)
    ),
    "cohort_retention": lambda warehouse, as_of: buyers.cohort_retention(
        read_silver(warehouse).sales
    ),
    "rfm_scores": lambda warehouse, as_of: buyers.rfm_scores(
        read_silver(warehouse).sales, as_of
    ),
    "product_pairs": lambda warehouse, as_of: baskets.product_pairs(
        read_silver(warehouse).sales
    ),
    "category_sets": _report_category_itemsets,
}
