"""Register and replace Spark catalog tables and views with minimal downtime for SQL readers."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from uuid import uuid4

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

VIEW, TABLE = "VIEW", "TABLE"


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    options: Mapping[str, str],
) -> None:
    """Register `name` as an external table over the Parquet files at `path`. Atomic if the schema is unchanged."""
    if get_table_type(spark, name) == TABLE and _describe_columns(spark, name) == [
        (f.name, f.dataType.simpleString()) for f in schema
    ]:
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_sql_string(path)}")
    else:
        _replace_catalog_entry(
            spark,
            name,
            lambda table_name: spark.catalog.createTable(
                table_name, path, "parquet", schema, **options
            ),
        )


def create_or_replace_view(
    spark: SparkSession, name: str, column_comments: Mapping[str, str], query: str
) -> None:
    """Create the view `name` with the columns in `column_comments`. Atomic when replacing another view."""
    columns_ddl = ", ".join(
        f"{column} COMMENT {quote_sql_string(comment)}"
        for column, comment in column_comments.items()
    )

    def create_view(view_name: str) -> None:
        spark.sql(f"CREATE OR REPLACE VIEW {view_name} ({columns_ddl}) AS {query}")

    if get_table_type(spark, name) == TABLE:
        _replace_catalog_entry(spark, name, create_view)
    else:
        create_view(name)


def get_table_type(spark: SparkSession, name: str) -> str | None:
    """Return `VIEW`, `TABLE` or None. Raise for a managed table, since replacing it would delete its files."""
    if not spark.catalog.tableExists(name):
        return None
    table_type = spark.catalog.getTable(name).tableType
    if table_type not in (VIEW, "EXTERNAL"):
        raise ValueError(
            f"{name} is a {table_type.lower()} table that the warehouse did not create"
        )
    return VIEW if table_type == VIEW else TABLE


def quote_sql_string(text: str) -> str:
    """Escape and quote `text` as a Spark SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _describe_columns(spark: SparkSession, name: str) -> list[tuple[str, str]]:
    return [
        (row.col_name, row.data_type)
        for row in spark.sql(f"DESCRIBE TABLE {name}").collect()
    ]


def _replace_catalog_entry(
    spark: SparkSession, name: str, create_entry: Callable[[str], object]
) -> None:
    """Replace a catalog entry that Spark cannot alter in place.

    The new entry is created under a staging name and then swapped in. If the swap fails, the old entry is
    restored. `name` is unavailable only between the two renames.
    """
    existing_type = get_table_type(spark, name)
    if existing_type is None:
        create_entry(name)
        return
    namespace = "".join(name.rpartition(".")[:2])
    staging_name, backup_name = (
        f"{namespace}{prefix}_{uuid4().hex}" for prefix in ("new", "old")
    )
    create_entry(staging_name)
    promote_sql = (
        f"ALTER {get_table_type(spark, staging_name)} {staging_name} RENAME TO {name}"
    )
    spark.sql(f"ALTER {existing_type} {name} RENAME TO {backup_name}")
    try:
        spark.sql(promote_sql)
    except BaseException:
        spark.sql(f"ALTER {existing_type} {backup_name} RENAME TO {name}")
        raise
    spark.sql(f"DROP {existing_type} {backup_name}")
