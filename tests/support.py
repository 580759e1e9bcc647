"""Shared test helpers."""

from __future__ import annotations

import io
import os
import re
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tierhouse.definitions import SqlDefinitions
from tierhouse.schemas import FEEDS
from tierhouse.session import build_session
from tierhouse.sources.layers import CSV_LINES, CSV_LINES_SCHEMA

SCHEMAS = {
    **{feed.table: feed.schema for feed in FEEDS.values()},
    **{feed.updates: feed.updates_schema for feed in FEEDS.values() if feed.updates},
    CSV_LINES: CSV_LINES_SCHEMA,
}
DEFINITIONS = SqlDefinitions()

# Force small test datasets to use the same physical plans as large ones.
LARGE_TABLE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "3",
}


def data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.001, sf0.01 and sf0.1"
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_local_session(temp_dir: Path) -> SparkSession:
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(temp_dir / "shared"),
        "spark.sql.warehouse.dir": str(temp_dir / "catalog"),
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("OFF")
    return spark


def write_parquet(path: Path, schema: StructType, rows: Iterable[Sequence]) -> None:
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(records, to_arrow_schema(schema)), path)


def write_extract(extract_dir: Path, tables: Mapping[str, Iterable[Sequence]]) -> str:
    """Write every table of an extract as Parquet. Tables missing from `tables` are written empty."""
    for name, schema in SCHEMAS.items():
        write_parquet(extract_dir / f"{name}.parquet", schema, tables.get(name, ()))
    return str(extract_dir)


def run_sql(extract_dir: str, sql: str) -> pa.Table:
    """Run a query in DuckDB over the extract in `extract_dir`."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(extract_dir, f"{table}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {table} AS FROM '{files}'")
        return connection.sql(sql).to_arrow_table()


def get_expected_result(extract_dir: str, name: str) -> pa.Table:
    """Compute the expected result by running the named SQL definition in DuckDB."""
    return run_sql(extract_dir, DEFINITIONS.sql(name))


def query_rows(extract_dir: str, sql: str) -> list[tuple]:
    """Return the rows of an ad hoc query, which may reference any SQL definition by name."""
    dependencies = sorted(
        {word for word in re.findall(r"\w+", sql) if word in DEFINITIONS}
    )
    ctes = ", ".join(f"{name} AS ({DEFINITIONS.sql(name)})" for name in dependencies)
    table = run_sql(extract_dir, f"WITH {ctes} {sql}" if dependencies else sql)
    return list(zip(*(column.to_pylist() for column in table.columns)))


def run_queries(
    spark: SparkSession, extract_dir: str, queries: Mapping[str, Callable]
) -> dict[str, Future[pa.Table]]:
    """Run queries concurrently, since query planning dominates the runtime on small tables."""
    with ThreadPoolExecutor(5) as pool:
        return {
            name: pool.submit(lambda q: q(spark, extract_dir).toArrow(), query)
            for name, query in queries.items()
        }


def to_multiset(table: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, with floats rounded to 12 significant digits."""
    columns = (
        (
            [
                value if value is None else float(f"{value:.12g}")
                for value in column.to_pylist()
            ]
            if pa.types.is_floating(column.type)
            else column.to_pylist()
        )
        for column in _to_arrow_table(table).columns
    )
    return Counter(zip(*columns))


def assert_rows_equal(actual: DataFrame | pa.Table, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts and ignoring order."""
    actual_counts = to_multiset(actual)
    expected_counts = Counter(expected)
    extra = actual_counts - expected_counts
    missing = expected_counts - actual_counts
    assert (
        not extra and not missing
    ), f"extra: {extra.most_common(3)}, missing: {missing.most_common(3)}"


def assert_tables_equal(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names, types and order match, and that the rows are equal as multisets."""
    actual, expected = _to_arrow_table(actual), _to_arrow_table(expected)
    columns = [
        list(zip(table.schema.names, table.schema.types))
        for table in (actual, expected)
    ]
    assert columns[0] == columns[1], columns
    assert_rows_equal(actual, to_multiset(expected).elements())


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as text. After an action on `df`, this is the final adaptive (AQE) plan."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def get_executed_nodes(df: DataFrame) -> list:
    """Return the executed plan nodes after an action on `df`, excluding subqueries. A reused shuffle counts once."""

    def collect_nodes(node) -> list:
        if node.nodeName().endswith("QueryStage"):
            return collect_nodes(node.plan())
        children = node.children()
        return [
            node,
            *(
                descendant
                for i in range(children.size())
                for descendant in collect_nodes(children.apply(i))
            ),
        ]

    return collect_nodes(df._jdf.queryExecution().executedPlan().executedPlan())


def _to_arrow_table(table: DataFrame | pa.Table) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table
