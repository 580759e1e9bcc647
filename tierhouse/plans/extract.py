"""Build warehouse layers from a Parquet extract directory for the packages' predefined queries."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import SparkSession

from tierhouse.plans.cleaning import clean_layer
from tierhouse.plans.silver import SilverSettings, load_silver
from tierhouse.plans.star import DerivedStarSchema
from tierhouse.schemas import FEEDS
from tierhouse.sources.layers import AS_OF, LOAD_TIME, Layer, read_full_extract
from tierhouse.sources.warehouse import Warehouse


def derive_silver(spark: SparkSession, data_dir: str) -> Layer:
    """Return the silver layer, computed lazily from the extract."""
    return clean_layer(read_full_extract(spark, data_dir), AS_OF)


def derive_star_schema(spark: SparkSession, data_dir: str) -> DerivedStarSchema:
    """Return the star schema, computed lazily from the extract."""
    return DerivedStarSchema(derive_silver(spark, data_dir))


def build_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    tables: Iterable[str] = tuple(FEEDS),
    *,
    sales_by_month: bool = False,
) -> Warehouse:
    """Create a temporary warehouse in the shared directory and load the given tables into silver."""
    warehouse = Warehouse.temporary(spark).attach_bronze(data_dir)
    load_silver(
        warehouse,
        SilverSettings(AS_OF, LOAD_TIME, sales_by_month=sales_by_month),
        tables=tables,
    )
    return warehouse
