"""Table writes are atomic, and intermediate results are stored in the shared checkpoint directory."""

from __future__ import annotations

from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest
from pyspark.sql.functions import col, raise_error, when

from tests.support import assert_rows_equal
from tierhouse.session import run_in_parallel
from tierhouse.sources.catalog import create_or_replace_view
from tierhouse.sources.frames import create_summary_df
from tierhouse.sources.scratch import CHECKPOINT_DIR_KEY, job_scratch, materialize
from tierhouse.sources.warehouse import GOLD, Warehouse


@pytest.fixture
def table(warehouse):
    return warehouse.table(GOLD, "numbers")


@pytest.fixture
def frame(spark):
    return lambda *rows: create_summary_df(spark, rows, "part int, n int")


def test_read_missing_table_raises(table):
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_replace_overwrites_data_and_schema_with_snapshot_isolation(
    spark, table, frame
):
    table.replace(frame((1, 1)))
    snapshot = table.read()
    table.replace(spark.range(2))
    assert_rows_equal(table.read(), [(0,), (1,)])
    assert_rows_equal(snapshot, [(1, 1)])


def test_failed_write_leaves_table_unchanged(spark, table, frame):
    table.replace(frame((1, 1)))
    with pytest.raises(Exception, match="halfway"):
        table.replace(
            spark.range(100).select(
                when(col("id") == 50, raise_error("halfway")).otherwise(0)
            )
        )
    assert_rows_equal(table.read(), [(1, 1)])


def test_update_rewrites_only_specified_partitions(table, frame):
    table.replace(
        frame((1, 1), (2, 2), (None, 3), (None, 4)),
        partition_by="part",
        marks={"first": 1},
    )
    original_files = table.read([1]).inputFiles()
    table.update(lambda df: df.where("n = 4"), [2, None], {"second": 2})
    assert_rows_equal(table.read(), [(1, 1), (None, 4)])
    assert table.read([1]).inputFiles() == original_files
    assert table.version().marks == {"first": 1, "second": 2}


def test_append_rejects_mismatched_partitioning(table, frame):
    table.replace(frame((1, 1)), partition_by="part")
    with pytest.raises(ValueError, match="partitioned by part"):
        table.append(frame((1, 2)))


def test_draft_apart_treats_null_predicate_as_false(table, frame):
    matched, unmatched = table.draft_apart(
        frame((1, 1), (2, 2), (None, 3)), col("part") == 1
    )
    assert (matched.rows, unmatched.rows) == (1, 2) and not table.exists()
    table.publish(unmatched.select(["n"]))
    assert_rows_equal(table.read(), [(2,), (3,)])


@pytest.mark.parametrize(("partition_by", "folders"), [(None, 1), ("part", 2)])
def test_compact_preserves_rows_and_commit_metadata(
    table, frame, partition_by, folders
):
    for n in range(3):
        table.append(frame((n // 2, n)), partition_by, {"last": n})
    table.compact()
    assert_rows_equal(table.read(), [(0, 0), (0, 1), (1, 2)])
    assert len(table.version().folders) == folders and table.version().marks == {
        "last": 2
    }
    assert len(table.unused_folders()) == 4 - folders


def test_conflicting_version_write_is_rejected(warehouse):
    path = f"{warehouse.location}/versions/1.json"
    warehouse.files.create_text(path, "first")
    with pytest.raises(FileExistsError):
        warehouse.files.create_text(path, "second")
    assert warehouse.files.read_text(path) == "first"


@pytest.mark.parametrize("partition_by", [None, "part"])
def test_catalog_tracks_latest_version(spark, frame, partition_by):
    table = Warehouse.temporary(spark, in_catalog=True).table(GOLD, "numbers")
    query = f"SELECT part, n FROM {table.catalog_name}"
    table.replace(frame(), partition_by)
    assert_rows_equal(spark.sql(query), [])
    table.append(frame((1, 1)), partition_by)
    table.append(frame((None, 2)), partition_by)
    assert_rows_equal(spark.sql(query), [(1, 1), (None, 2)])


@pytest.mark.parametrize(
    ("column", "failing"), [("n", "SET LOCATION"), ("m", "new_"), ("m", "old_")]
)
def test_failed_registration_keeps_previous_version_in_catalog(
    spark, frame, monkeypatch, column, failing
):
    table = Warehouse.temporary(spark, in_catalog=True).table(GOLD, "numbers")
    original_sql = spark.sql
    table.replace(frame((1, 1)))

    def failing_sql(statement: str):
        if failing in statement:
            raise OSError("the metastore went away")
        return original_sql(statement)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(spark, "sql", failing_sql)
        table.replace(frame((2, 2)).toDF("part", column))
    assert_rows_equal(spark.table(table.catalog_name), [(1, 1)])
    table.register()
    assert_rows_equal(
        spark.sql(f"SELECT part, {column} FROM {table.catalog_name}"), [(2, 2)]
    )


def test_replaced_partition_is_listed_as_unused(table, frame):
    table.replace(frame((1, 1), (2, 2)), partition_by="part")
    _, replaced_dir = table.folders()
    table.update(lambda df: df, [2])
    assert table.unused_folders() == [replaced_dir]


def test_parquet_reader_sees_only_latest_successful_export(spark, warehouse, frame):
    export = warehouse.export("numbers")
    export.replace(frame((2024, 1), (2025, 2), (None, 3)), "part")
    export.replace(frame((2025, 4)), "part")
    with pytest.raises(Exception, match="halfway"):
        export.replace(
            frame((2026, 5)).withColumn("n", raise_error("halfway").cast("int")), "part"
        )
    assert_rows_equal(spark.read.parquet(export.folder), [(4, 2025)])
    assert warehouse.files.names(export.folder, "*=*") == ["part=2025"]


def test_export_does_not_overwrite_unrelated_directory(warehouse, frame):
    export = warehouse.export("numbers")
    warehouse.files.create_text(f"{export.folder}/notes.txt", "mine")
    with pytest.raises(FileExistsError):
        export.replace(frame((1, 1)))
    assert warehouse.files.read_text(f"{export.folder}/notes.txt") == "mine"


def test_managed_tables_are_never_dropped(spark):
    spark.range(1).write.saveAsTable("somebody_elses")
    with pytest.raises(ValueError, match="managed"):
        create_or_replace_view(spark, "somebody_elses", {"n": "One"}, "SELECT 1")
    assert spark.table("somebody_elses").count() == 1


def test_location_supports_spaces_and_glob_characters(spark, tmp_path, frame):
    table = Warehouse(spark, str(tmp_path / "a [b] {c}")).table(GOLD, "numbers")
    table.replace(frame((1, 1)), partition_by="part")
    assert_rows_equal(table.read(), [(1, 1)])


def test_job_removes_only_its_own_intermediate_results(spark):
    def write_scratch_file() -> Path:
        return Path(
            unquote(urlparse(materialize(spark.range(1), "test").inputFiles()[0]).path)
        )

    existing_file = write_scratch_file()
    with job_scratch(spark):
        job_files = [
            write_scratch_file(),
            *run_in_parallel(spark, [write_scratch_file]),
        ]
        assert all(file.exists() for file in job_files)
    assert not any(file.exists() for file in job_files)
    assert existing_file.exists() and write_scratch_file().exists()
    assert existing_file.is_relative_to(spark.conf.get(CHECKPOINT_DIR_KEY))
