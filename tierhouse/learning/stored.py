"""Registry of models by name. Each is a function of a loaded warehouse and an as-of date."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import DataFrame

from tierhouse.learning import buyers, demand, identity, offers, product_lines
from tierhouse.plans.gold import read_star
from tierhouse.plans.silver import read_silver
from tierhouse.sources.warehouse import Warehouse

REPEAT_HORIZON = timedelta(days=184)
# Products that started within this period are held out to evaluate the product line predictions.
TEST_PERIOD = timedelta(days=365)
TRAINING_YEARS = 4


def _predict_repeat_purchases(warehouse: Warehouse, as_of: date) -> DataFrame:
    return buyers.repeat_purchase_scores(
        read_silver(warehouse).sales, as_of, REPEAT_HORIZON
    )


def _recommend_offers(warehouse: Warehouse, as_of: date) -> DataFrame:
    silver = read_silver(warehouse)
    return offers.recommend(silver.sales, silver.products, as_of)


def _forecast_demand(warehouse: Warehouse, as_of: date) -> DataFrame:
    return demand.forecast_demand(
        read_star(warehouse), as_of.year - TRAINING_YEARS, as_of.year
    )


MODELS: dict[str, Callable[[Warehouse, date], DataFrame]] = {
    "master_customers": lambda warehouse, as_of: identity.match_customers(
        read_silver(warehouse)
    ),
    "product_lines": lambda warehouse, as_of: product_lines.impute_product_lines(
        read_star(warehouse).products, as_of - TEST_PERIOD
    ),
    "segments": lambda warehouse, as_of: buyers.segment_buyers(
        read_silver(warehouse).sales, as_of
    ),
    "repeat_purchases": _predict_repeat_purchases,
    "offers": _recommend_offers,
    "demand": _forecast_demand,
}
