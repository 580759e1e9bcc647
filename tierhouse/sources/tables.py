"""Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before it writes the new ones, so a failed job leaves the table
empty. Here every write goes to its own folder, and a small versioned JSON manifest then lists the folders
that make up the table. Readers use the latest manifest, so they never see a partial write. Nothing is deleted;
`Table.unused_folders` lists what a retention job can remove. Concurrent writers to a table are not supported.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import asdict, dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, when
from pyspark.sql.types import StructType

from tierhouse.sources.catalog import register_external_table
from tierhouse.sources.files import FileSystemClient, escape_glob
from tierhouse.sources.frames import create_summary_df

WRITE_ID = "dwh_write"
_SIDE = "dwh_side"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# What has been applied to a table, such as extract dates or a stream's last batch ID. Stored with each version.
CommitMetadata = Mapping[str, Any] | None


@dataclass(frozen=True)
class TableVersion:
    """A table snapshot. The schema is None before the first write and while the table is replaced by a view."""

    number: int = 0
    schema: dict[str, Any] | None = None
    folders: list[str] = field(default_factory=list)
    partition_column: str | None = None
    marks: dict[str, Any] = field(default_factory=dict)

    def folders_of(self, partitions: Collection) -> list[str]:
        values = {None if value is None else str(value) for value in partitions}
        return [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in values
        ]

    def scattered_partitions(self, min_folders: int) -> set[str | None]:
        """Return the partitions that are fragmented across at least `min_folders` folders."""
        counts = Counter(map(_parse_partition_value, self.folders))
        return {value for value, count in counts.items() if count >= min_folders}


@dataclass(frozen=True)
class StagedWrite:
    """Data that has been written but is not visible to readers until it is committed."""

    schema: StructType
    folders: list[str]
    partition_column: str | None = None
    rows: int | None = None

    @property
    def partitions(self) -> set[str | None]:
        """The values of the non-empty partitions, as strings."""
        return set(map(_parse_partition_value, self.folders))

    def select(self, columns: Iterable[str]) -> StagedWrite:
        """Project the schema to `columns` without rewriting the files."""
        return replace(self, schema=StructType([self.schema[name] for name in columns]))

    def union(self, other: StagedWrite) -> StagedWrite:
        """Combine two staged writes, using this one's schema."""
        return replace(
            self, folders=self.folders + other.folders, rows=self.rows + other.rows
        )


class Table:
    """A versioned table at `location`. With a `catalog_name`, each commit is also registered in the catalog."""

    def __init__(
        self, spark: SparkSession, location: str, catalog_name: str | None = None
    ):
        self.spark = spark
        self.location = location
        self.catalog_name = catalog_name
        self.name = location.rpartition("/")[2]
        self._files = FileSystemClient(spark, location)

    def version(self) -> TableVersion:
        """Return the current version, or version 0 if nothing has been committed."""
        latest_manifest = self._files.last_name(f"{self.location}/versions", "*.json")
        if latest_manifest is None:
            return TableVersion()
        return TableVersion(
            **json.loads(
                self._files.read_text(f"{self.location}/versions/{latest_manifest}")
            )
        )

    def exists(self) -> bool:
        return self.version().schema is not None

    def is_view(self) -> bool:
        version = self.version()
        return version.number > 0 and version.schema is None

    def yield_to_view(self) -> None:
        """Mark the table as replaced by a view of the same name, to prevent stale reads."""
        self._store(TableVersion(self.version().number + 1))

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the current snapshot, optionally limited to `partitions`. Later writes don't affect the result."""
        version = self.version()
        if version.schema is None:
            raise FileNotFoundError(f"No table has been published at {self.location}")
        folders = (
            version.folders if partitions is None else version.folders_of(partitions)
        )
        return self.read_draft(
            StagedWrite(
                StructType.fromJson(version.schema), folders, version.partition_column
            )
        )

    def read_draft(self, staged: StagedWrite) -> DataFrame:
        if not staged.folders:
            return create_summary_df(self.spark, [], staged.schema)
        reader = self.spark.read.schema(staged.schema).options(
            **self._read_options(staged)
        )
        paths = (escape_glob(self._resolve(folder)) for folder in staged.folders)
        return reader.parquet(*paths).select(*staged.schema.names)

    def count(self) -> int:
        return self.read().count()

    def draft(self, df: DataFrame, partition_by: str | None = None) -> StagedWrite:
        """Stage `df` without committing it. Partition values must be dates, integers or simple strings.

        Each task writes one file per partition value it holds, so apply `clustered` to data with many partitions.
        """
        folder, counts = self._write(df, partition_by, F.count("*").alias("rows"))
        if partition_by:
            folders = [
                f"{folder}/{partition_dir}"
                for partition_dir in self._files.names(
                    self._resolve(folder), f"{partition_by}=*"
                )
            ]
        else:
            folders = [folder] if counts["rows"] else []
        return StagedWrite(df.schema, folders, partition_by, counts["rows"])

    def draft_apart(
        self, df: DataFrame, condition: Column
    ) -> tuple[StagedWrite, StagedWrite]:
        """Split `df` into two staged writes in a single pass: the rows matching `condition`, and the rest."""
        labels = ("met", "other")
        labeled_df = df.withColumn(
            _SIDE, when(condition, labels[0]).otherwise(labels[1])
        )
        folder, counts = self._write(
            labeled_df,
            _SIDE,
            *(count_if(col(_SIDE) == label).alias(label) for label in labels),
        )
        matched, unmatched = (
            StagedWrite(
                df.schema,
                [f"{folder}/{_SIDE}={label}"] if counts[label] else [],
                rows=counts[label],
            )
            for label in labels
        )
        return matched, unmatched

    def publish(self, staged: StagedWrite, marks: CommitMetadata = None) -> None:
        """Commit a staged write, overwriting the table's data, schema and commit metadata."""
        self._commit(self.version(), staged, [], dict(marks or {}))

    def publish_partitions(
        self,
        staged: StagedWrite,
        overwrite_partitions: Collection,
        marks: CommitMetadata = None,
    ) -> None:
        """Commit a staged write, adding its rows and dropping the existing rows in `overwrite_partitions`."""
        current = self.version()
        if current.schema and current.partition_column != staged.partition_column:
            raise ValueError(
                f"{self.name} is partitioned by {current.partition_column}"
            )
        dropped_folders = set(current.folders_of(overwrite_partitions))
        retained_folders = [
            folder for folder in current.folders if folder not in dropped_folders
        ]
        self._commit(
            current, staged, retained_folders, {**current.marks, **(marks or {})}
        )

    def replace(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        marks: CommitMetadata = None,
    ) -> None:
        """Overwrite the table with `df` (full refresh)."""
        self.publish(self.draft(df, partition_by), marks)

    def append(
        self,
        df: DataFrame,
        partition_by: str | None = None,
        marks: CommitMetadata = None,
    ) -> None:
        self.publish_partitions(self.draft(df, partition_by), (), marks)

    def update(
        self,
        transform: Callable[[DataFrame], DataFrame],
        partitions: Collection | None = None,
        marks: CommitMetadata = None,
    ) -> None:
        """Rewrite the given partitions, or the whole table, by applying `transform`."""
        current = self.version()
        staged = self.draft(transform(self.read(partitions)), current.partition_column)
        if partitions is None:
            self.publish(staged, {**current.marks, **(marks or {})})
        else:
            self.publish_partitions(staged, partitions, marks)

    def compact(self, min_folders: int = 2) -> None:
        """Compact each partition, or an unpartitioned table, that spans at least `min_folders` folders."""
        current = self.version()
        if current.partition_column is None:
            if len(current.folders) >= min_folders:
                self.update(clustered)
        elif fragmented_partitions := current.scattered_partitions(min_folders):
            self.update(
                lambda df: clustered(df, current.partition_column),
                fragmented_partitions,
            )

    def attach(self, paths: Collection[str], schema: StructType) -> None:
        """Point the table at existing external Parquet data without copying it."""
        self.publish(
            StagedWrite(
                schema,
                [FileSystemClient(self.spark, path).qualified(path) for path in paths],
            )
        )

    def folders(self) -> list[str]:
        """Return the current version's data paths, for tools that read Parquet directly."""
        return list(map(self._resolve, self.version().folders))

    def unused_folders(self) -> list[str]:
        """List unreferenced folders left by earlier versions, overwritten partitions and failed writes.

        Delete them only when there are no active readers or writers.
        """
        used, unused = set(self.version().folders), []
        partly_used = {folder.rpartition("/")[0] for folder in used}
        for write_dir in (
            f"data/{name}" for name in self._files.names(f"{self.location}/data")
        ):
            if write_dir in partly_used:
                unused += (
                    f"{write_dir}/{partition_dir}"
                    for partition_dir in self._files.names(
                        self._resolve(write_dir), "*=*"
                    )
                )
            else:
                unused.append(write_dir)
        return [self._resolve(folder) for folder in unused if folder not in used]

    def register(self) -> None:
        """Register the current version in the catalog as an external table."""
        version = self.version()
        schema = StructType.fromJson(version.schema)
        if version.partition_column and version.folders:
            schema.add(WRITE_ID, "string")
        paths = [escape_glob(self._resolve(folder)) for folder in version.folders]
        location = _build_glob_pattern(paths or [f"{self.location}/data/empty"])
        register_external_table(
            self.spark, self.catalog_name, location, schema, self._read_options(version)
        )

    def _write(
        self, df: DataFrame, partition_by: str | None, *counts: Column
    ) -> tuple[str, dict[str, int]]:
        folder = f"data/{WRITE_ID}=w{uuid4().hex}"
        observation = Observation()
        df.observe(observation, *counts).write.parquet(
            self._resolve(folder), partitionBy=partition_by
        )
        return folder, observation.get

    def _commit(
        self,
        current: TableVersion,
        staged: StagedWrite,
        retained_folders: list[str],
        marks: dict[str, Any],
    ) -> None:
        schema = staged.schema.toNullable().jsonValue()
        self._store(
            TableVersion(
                current.number + 1,
                schema,
                retained_folders + staged.folders,
                staged.partition_column,
                marks,
            )
        )
        if self.catalog_name:
            self.register()

    def _store(self, version: TableVersion) -> None:
        self._files.create_text(
            f"{self.location}/versions/{version.number:012d}.json",
            json.dumps(asdict(version)),
        )

    def _read_options(self, manifest: TableVersion | StagedWrite) -> dict[str, str]:
        return (
            {"basePath": f"{self.location}/data"}
            if manifest.partition_column and manifest.folders
            else {}
        )

    def _resolve(self, folder: str) -> str:
        return f"{self.location}/{folder}" if folder.startswith("data/") else folder


def clustered(df: DataFrame, *columns: str) -> DataFrame:
    """Rebalance rows to avoid small files, while still splitting skewed partitions across tasks."""
    return df.hint("rebalance", *columns)


def _parse_partition_value(folder: str) -> str | None:
    value = folder.rpartition("=")[2]
    return None if value == _NULL_PARTITION else value


def _build_glob_pattern(paths: list[str]) -> str:
    """Build one glob pattern matching all `paths`, since a catalog table has only one location."""
    if len(paths) == 1:
        return paths[0]
    parent = paths[0]
    while not all(path.startswith(f"{parent}/") for path in paths):
        parent = parent.rpartition("/")[0]
        if not parent:
            raise ValueError("A catalog table cannot span file systems")
    return f"{parent}/{{{','.join(path.removeprefix(f'{parent}/') for path in paths)}}}"
