"""Accessors for a layer's six tables, and readers for the Parquet extracts that serve as a prebuilt bronze layer."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierhouse import schemas
from tierhouse.schemas import FEEDS

# Cutoff date of the full extract. Queries use it instead of the current date to keep results reproducible.
AS_OF = date(2026, 1, 1)
LOAD_TIME = datetime(2026, 1, 1)

CSV_LINES = "source_csv_lines"
CSV_LINES_SCHEMA = (
    StructType()
    .add("feed", "string")
    .add("file_name", "string")
    .add("line_no", "long")
    .add("line_text", "string")
)


class Layer:
    """Bronze or silver tables by name, loaded lazily on first access."""

    def __init__(self, read_table: Callable[[str], DataFrame]):
        self._open = cache(read_table)

    def __getitem__(self, table: str) -> DataFrame:
        return self._open(table)

    @property
    def customers(self) -> DataFrame:
        return self[schemas.CUSTOMERS]

    @property
    def products(self) -> DataFrame:
        return self[schemas.PRODUCTS]

    @property
    def sales(self) -> DataFrame:
        return self[schemas.SALES]

    @property
    def erp_customers(self) -> DataFrame:
        return self[schemas.ERP_CUSTOMERS]

    @property
    def erp_locations(self) -> DataFrame:
        return self[schemas.ERP_LOCATIONS]

    @property
    def categories(self) -> DataFrame:
        return self[schemas.CATEGORIES]


def get_extract_path(data_dir: str, name: str) -> str:
    """Return the path of an extract, which may be a Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_full_extract(spark: SparkSession, data_dir: str) -> Layer:
    """Read the typed, uncleaned tables in `data_dir` as a bronze layer."""
    return Layer(
        lambda table: spark.read.schema(FEEDS[table].schema).parquet(
            get_extract_path(data_dir, table)
        )
    )


def read_daily_extracts(spark: SparkSession, data_dir: str) -> Layer:
    """Read the daily extracts in `data_dir`, keyed by target table name."""

    def read_updates(table: str) -> DataFrame:
        feed = FEEDS[table]
        return spark.read.schema(feed.updates_schema).parquet(
            get_extract_path(data_dir, feed.updates)
        )

    return Layer(read_updates)


def read_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read raw CSV content that was delivered as a table with one row per line."""
    return spark.read.schema(CSV_LINES_SCHEMA).parquet(
        get_extract_path(data_dir, CSV_LINES)
    )
