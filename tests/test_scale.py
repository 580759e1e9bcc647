"""Tests for shuffle volume, partition skew and broadcasts when dimensions exceed the broadcast threshold."""

from __future__ import annotations

import re
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tests.support import (
    SCHEMAS,
    assert_rows_equal,
    assert_tables_equal,
    get_expected_result,
    get_physical_plan,
    write_parquet,
)
from tests.test_plans import get_max_partition_share
from tierhouse import schemas
from tierhouse.incremental import queries as incremental
from tierhouse.operators import rules
from tierhouse.operators.joins import JoinKeySample, fits_broadcast, left_join
from tierhouse.operators.keys import add_stable_surrogate_key
from tierhouse.plans import queries
from tierhouse.plans.silver import SilverSettings, load_silver
from tierhouse.quality import queries as checks
from tierhouse.session import session_settings
from tierhouse.sources.scratch import materialize
from tierhouse.sources.warehouse import Warehouse

LINES, MEMBERS, FILES = 60_000, 10_000, 8

LARGE_DIMENSIONS_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "8k",
    "spark.sql.shuffle.partitions": "12",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.files.maxPartitionBytes": "512k",
}


@pytest.fixture(autouse=True)
def large_dimensions(spark):
    with session_settings(spark, LARGE_DIMENSIONS_CONF):
        yield


@pytest.fixture(scope="module")
def marketplace(tmp_path_factory):
    """Synthetic skewed extract where one customer has half of the sales and one product has a third.

    Some foreign keys are null or unmatched.
    """

    def make_sales_line(index: int) -> tuple:
        customer_id, product_id = (
            index * 7 % (MEMBERS + 51) if index % interval else 0 for interval in (2, 3)
        )
        keys = (
            f"AA-{product_id}" if index % 97 else None,
            customer_id if index % 89 else None,
        )
        return (
            f"SO{index // 4}",
            *keys,
            20240105 + index % 5 // 3 * 10_000,
            None,
            None,
            10,
            1,
            10,
        )

    def make_customer(
        customer_id: int, status: str = "S", create_date: date = date(2020, 1, 1)
    ) -> tuple:
        return customer_id, f"KN{customer_id}", "Ada", "Quill", status, "F", create_date

    tables = {
        schemas.CUSTOMERS: [
            *map(make_customer, range(MEMBERS)),
            make_customer(0, "M", date(2025, 1, 1)),
        ],
        schemas.FEEDS[schemas.CUSTOMERS].updates: [
            (*make_customer(MEMBERS + i), date(2026, 1, 2)) for i in range(20)
        ],
        schemas.ERP_LOCATIONS: [
            (f"KN-{i}", "DE" if i % 2 else "US") for i in [*range(MEMBERS), 7]
        ],
        schemas.PRODUCTS: [
            (i, f"SH-TP-AA-{i}", f"Tarp {i}", 4, "M", None, None)
            for i in range(MEMBERS)
        ],
        schemas.CATEGORIES: [("SH_TP", "Shelter", "Tarps", "No")],
    }
    folder = tmp_path_factory.mktemp("marketplace")
    for name in SCHEMAS.keys() - {schemas.SALES}:
        write_parquet(folder / f"{name}.parquet", SCHEMAS[name], tables.get(name, ()))
    for offset in range(0, LINES, LINES // FILES):
        lines = map(make_sales_line, range(offset, offset + LINES // FILES))
        write_parquet(
            folder / f"{schemas.SALES}.parquet" / f"{offset}.parquet",
            SCHEMAS[schemas.SALES],
            lines,
        )
    return str(folder)


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the total number of shuffle records written for `df`. Run an action on `df` first."""

    def sum_shuffle_records(node) -> int:
        name, children = node.nodeName(), node.children()
        if name.endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if name == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def test_stable_surrogate_key_matches_changed_rows_without_broadcast(
    spark, monkeypatch
):
    plans = []

    def capture_plan_and_materialize(df: DataFrame, purpose: str) -> DataFrame:
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return materialize(df, purpose)

    monkeypatch.setattr(
        "tierhouse.operators.keys.materialize", capture_plan_and_materialize
    )
    previous_df = spark.range(100).selectExpr("id + 1 AS key", "id AS k", "0L AS v")
    current_df = spark.range(110).selectExpr("id AS k", "id % 2 AS v")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        keyed_df = add_stable_surrogate_key(
            current_df, previous_df, [["k"]], ["k", "v"], "key", first_new=101
        )
    assert_rows_equal(keyed_df, [(i + 1, i, i % 2) for i in range(110)])
    assert not any("Broadcast" in plan for plan in plans)
    assert sum("rangepartitioning" in plan for plan in plans) == 1


def test_stable_surrogate_key_handles_hot_key_with_few_previous_rows(spark):
    previous_df = spark.range(3).selectExpr("id + 1 AS key", "0 AS k")
    keyed_df = add_stable_surrogate_key(
        spark.range(200_000).selectExpr("0 AS k"),
        previous_df,
        [],
        ["k"],
        "key",
        first_new=4,
    )
    assert_rows_equal(keyed_df, [(i + 1, 0) for i in range(200_000)])


def test_foreign_key_rule_does_not_broadcast_large_dimension_keys(spark):
    dim_df = materialize(
        spark.range(5000).selectExpr("id AS k", "sha1(string(id)) AS v"), "members"
    )
    facts_df = spark.range(4990, 5003).selectExpr("nullif(id, 5002) AS k")
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "150k"}):
        assert fits_broadcast(dim_df.select("k")) and not fits_broadcast(dim_df)
        violations_df = rules.references(missing=("k", dim_df)).findings(facts_df)
        assert_rows_equal(violations_df, [(5000, True), (5001, True), (None, True)])
    assert "Broadcast" in get_physical_plan(violations_df) and not set(
        violations_df.inputFiles()
    ) & set(dim_df.inputFiles())


@pytest.mark.parametrize("size", [0, 3000])
def test_joins_with_shared_sample_preserve_null_unmatched_and_duplicate_keys(
    spark, size
):
    left_df = spark.range(size).selectExpr(
        "nullif(id % 50, 1) - 5 AS a", "IF(id % 2 = 0, NULL, id % 700) AS b"
    )
    lookup_dfs = {
        key: spark.range(1200).selectExpr(
            f"nullif(id div 2, 3) AS {key}", f"id AS {key}_key"
        )
        for key in "ab"
    }
    key_sample = JoinKeySample.for_joins(left_df, lookup_dfs)
    joined_df = left_df
    expected_df = left_df
    for key, lookup_df in lookup_dfs.items():
        joined_df = left_join(joined_df, lookup_df, [key], origin=key_sample)
        expected_df = expected_df.join(lookup_df, key, "left")
    assert_tables_equal(joined_df, expected_df.select(*joined_df.columns))
    assert key_sample.sample.inputFiles()


def test_customer_version_join_splits_hot_key(spark, marketplace):
    sales_df = incremental.sales_at_customer_version(spark, marketplace)
    assert get_max_partition_share(sales_df) < 0.15
    assert_tables_equal(
        sales_df, get_expected_result(marketplace, "sales_at_customer_version")
    )


def test_profiling_reads_one_column_per_task_and_avoids_sort_aggregate(
    spark, marketplace
):
    profile_df = checks.profile_bronze_columns(spark, marketplace)
    plan = get_physical_plan(profile_df)
    assert (
        "ReadSchema: struct<sls_ord_num:string>" in plan
        and "SortAggregate(key=[column_no" not in plan
    )
    assert_tables_equal(
        profile_df, get_expected_result(marketplace, "profile_bronze_columns")
    )
