"""Plain Parquet exports at a fixed path, for tools that cannot read versioned tables."""

from __future__ import annotations

import json
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tierhouse.sources.files import FileSystemClient, escape_glob

# Also marks a directory as written by an export. Parquet readers skip names that start with an underscore.
_SCHEMA_FILE = "_export_schema.json"


class Export:
    """A Parquet export. Readers point at `folder`, which contains only the latest version.

    Each export is written to a staging directory and swapped in with two renames. The previous export is archived
    under `location`/replaced; nothing is deleted. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._files = FileSystemClient(spark, location)
        self.location = self._files.qualified(location)
        self.folder = f"{self.location}/current"

    def replace(self, df: DataFrame, partition_by: str | None = None) -> None:
        target_exists = self._files.exists(self.folder)
        if target_exists and not self._files.exists(f"{self.folder}/{_SCHEMA_FILE}"):
            raise FileExistsError(f"{self.folder} was not written by an export")
        staging_dir, archive_dir = (
            f"{self.location}/{subdir}/{uuid4().hex}"
            for subdir in ("staged", "replaced")
        )
        df.write.parquet(staging_dir, partitionBy=partition_by)
        self._files.create_text(f"{staging_dir}/{_SCHEMA_FILE}", df.schema.json())
        if target_exists:
            self._files.rename(self.folder, archive_dir)
        try:
            self._files.rename(staging_dir, self.folder)
        except BaseException:
            if target_exists:
                self._files.rename(archive_dir, self.folder)
            raise

    def read(self) -> DataFrame:
        """Read the latest export in its original column order. The result is valid until the next export."""
        schema = StructType.fromJson(
            json.loads(self._files.read_text(f"{self.folder}/{_SCHEMA_FILE}"))
        )
        return (
            self._spark.read.schema(schema)
            .parquet(escape_glob(self.folder))
            .select(*schema.names)
        )
