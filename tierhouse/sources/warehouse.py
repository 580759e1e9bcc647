"""Warehouse layout: one folder per layer, one table per subfolder, optionally registered in Spark's catalog."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import SparkSession

from tierhouse.schemas import FEEDS
from tierhouse.sources.catalog import quote_sql_string
from tierhouse.sources.exports import Export
from tierhouse.sources.files import FileSystemClient
from tierhouse.sources.layers import Layer, get_extract_path
from tierhouse.sources.scratch import new_scratch_path
from tierhouse.sources.tables import Table

BRONZE, SILVER, GOLD = "bronze", "silver", "gold"
# Rejected rows and data quality check results.
QUALITY = "quality"
# The star schema as documented for analysts in the data catalog.
DOCUMENTED = "documented"
LAYERS = (BRONZE, SILVER, GOLD, QUALITY, DOCUMENTED)


class Warehouse:
    """Provides access to the tables under `location`.

    With a `catalog_prefix`, a namespace per layer (`<prefix>bronze`, `<prefix>silver` and so on) is created if
    missing, and every table committed afterwards can be queried in SQL. An empty prefix gives the plain layer names.

    `progress` is called with a message whenever a table load starts or finishes, possibly from several threads. By
    default the message goes to the `tierhouse` logger.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        catalog_prefix: str | None = None,
        progress: Callable[[str], None] = logging.getLogger("tierhouse").info,
    ):
        self.progress = progress
        self.spark = spark
        self.files = FileSystemClient(spark, location)
        self.location = self.files.qualified(location)
        self.catalog_prefix = catalog_prefix
        self.table = cache(self._open_table)
        if catalog_prefix is not None:
            for layer in LAYERS:
                quoted_location = quote_sql_string(f"{self.location}/{layer}")
                spark.sql(
                    f"CREATE NAMESPACE IF NOT EXISTS {self.namespace(layer)} LOCATION {quoted_location}"
                )

    @classmethod
    def temporary(cls, spark: SparkSession, *, in_catalog: bool = False) -> Warehouse:
        """Create an empty warehouse in the cluster's shared scratch directory."""
        location = new_scratch_path(spark, "warehouse")
        return cls(spark, location, f"w{location[-12:]}_" if in_catalog else None)

    def namespace(self, layer: str) -> str:
        if self.catalog_prefix is None:
            raise ValueError("This warehouse was opened without a catalog prefix")
        return f"`{self.catalog_prefix}{layer}`"

    def catalog_name(self, layer: str, table: str) -> str:
        return f"{self.namespace(layer)}.`{table}`"

    def tables(self, layer: str) -> list[Table]:
        """List the committed tables in a layer."""
        candidates = (
            self.table(layer, name)
            for name in self.files.names(f"{self.location}/{layer}")
        )
        return [table for table in candidates if table.exists()]

    def export(self, name: str) -> Export:
        return Export(self.spark, f"{self.location}/exports/{name}")

    def read_layer(self, layer: str) -> Layer:
        """Return a `Layer` backed by the stored bronze or silver tables."""
        return Layer(lambda table: self.table(layer, table).read())

    def attach_bronze(self, data_dir: str) -> Warehouse:
        """Use the typed Parquet extract in `data_dir` as the bronze layer, without copying it."""
        for feed in FEEDS.values():
            self.table(BRONZE, feed.table).attach(
                [get_extract_path(data_dir, feed.table)], feed.schema
            )
        return self

    def register(self, layer: str) -> None:
        """Register a layer's stored tables in the catalog. Sessions without a metastore need this at startup."""
        for table in self.tables(layer):
            table.register()

    def _open_table(self, layer: str, name: str) -> Table:
        catalog_name = (
            None if self.catalog_prefix is None else self.catalog_name(layer, name)
        )
        return Table(self.spark, f"{self.location}/{layer}/{name}", catalog_name)
