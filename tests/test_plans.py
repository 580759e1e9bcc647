"""Tests for the physical plan properties that the jobs need to scale to a large cluster."""

from __future__ import annotations

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    input_file_name,
    lit,
    pmod,
    spark_partition_id,
)

from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    data_dir,
    get_physical_plan,
    write_extract,
)
from tierhouse import schemas
from tierhouse.learning.queries import customer_identity_clusters
from tierhouse.operators.joins import expanding_lookup, join_on, lookup
from tierhouse.operators.keys import add_surrogate_key
from tierhouse.operators.versions import close_intervals
from tierhouse.plans import queries
from tierhouse.plans.extract import derive_star_schema
from tierhouse.plans.silver import SilverSettings, load_silver
from tierhouse.quality import queries as checks
from tierhouse.session import session_settings
from tierhouse.sources.warehouse import Warehouse

NUM_ROWS = 120_000

# Scale the AQE skew thresholds down to match the size of the test data.
SCALED_DOWN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "48",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.fixture
def skewed(spark):
    """DataFrame in which a third of the rows share one hot key."""
    with session_settings(spark, SCALED_DOWN_CONF):
        yield spark.range(NUM_ROWS, numPartitions=16).selectExpr(
            "IF(id % 3 = 0, 0, id) AS k", "sha1(string(id)) AS v"
        )


def get_max_partition_share(df: DataFrame, partition_id_fn=spark_partition_id) -> float:
    """Return the fraction of rows in the largest partition, as identified by `partition_id_fn`."""
    shares = (
        df.withColumn("unit", partition_id_fn())
        .toPandas()["unit"]
        .value_counts(normalize=True)
    )
    return shares.max()


def test_join_to_aggregate_splits_hot_key(skewed):
    counts_df = skewed.groupBy("k").count()
    assert get_max_partition_share(skewed.join(counts_df, "k", "left")) > 0.3
    assert get_max_partition_share(join_on(skewed, counts_df, ["k"])) < 0.1


def test_consecutive_lookups_split_hot_key(spark, skewed):
    first_df, second_df = (
        spark.range(NUM_ROWS).selectExpr("id AS k", f"id AS {name}") for name in "ab"
    )
    assert (
        get_max_partition_share(
            lookup(lookup(skewed, first_df, ["k"]), second_df, ["k"])
        )
        < 0.1
    )


def test_lookup_splits_hot_key_in_lookup_table(spark, skewed):
    assert (
        get_max_partition_share(
            lookup(spark.range(NUM_ROWS).toDF("k"), skewed, ["k"], crowded_rows=1000)
        )
        < 0.1
    )


@pytest.mark.parametrize("broadcast", ["10m", "-1"])
def test_expanding_lookup_balances_fan_out_of_duplicate_rows(spark, broadcast):
    left_df = spark.range(3000, numPartitions=1).selectExpr(
        "IF(id % 3 = 0, 0, nullif(id, 1)) AS k", "'same' AS v"
    )
    key_expr = "CASE WHEN id < 300 THEN 0 WHEN id < 500 THEN -1 WHEN id >= 700 THEN id div 2 END AS k"
    right_df = spark.range(1000).selectExpr(key_expr, "id % 2 AS w")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": broadcast,
        "spark.sql.shuffle.partitions": "48",
    }
    with session_settings(spark, settings):
        baseline_df = left_df.join(right_df, "k", "left")
        result_df = expanding_lookup(left_df, right_df, ["k"], tile_side=32)
        assert (
            get_max_partition_share(baseline_df) > 0.9
            and get_max_partition_share(result_df) < 0.1
        )
        assert_tables_equal(result_df, baseline_df)
        assert expanding_lookup(left_df.limit(0), right_df, ["k"]).collect() == []


def test_surrogate_key_distributes_duplicate_rows_across_partitions(skewed):
    assert (
        get_max_partition_share(
            add_surrogate_key(skewed.select("k"), ["k"], "key"), input_file_name
        )
        < 0.1
    )


@pytest.mark.parametrize("days", [3, 200])
def test_close_intervals_splits_hot_key(skewed, days):
    versions_df = skewed.withColumn(
        "start", date_from_unix_date(pmod(F.hash("v"), lit(days)))
    )
    assert (
        get_max_partition_share(
            close_intervals(versions_df, ["k"], "start", ["v"], "end")
        )
        < 0.1
    )


def test_sales_are_cleaned_in_single_codegen_stage(spark):
    plan = get_physical_plan(queries.silver_sales(spark, data_dir("sf0.001")))
    assert "Exchange" not in plan and "Python" not in plan and "*(1) Project" in plan


def test_customers_are_deduplicated_before_shuffle(spark):
    pre_shuffle_plan = get_physical_plan(
        queries.silver_customers(spark, data_dir("sf0.001"))
    ).partition("Exchange")[2]
    assert (
        "WindowGroupLimit" in pre_shuffle_plan
        and "PushedFilters: [IsNotNull(cst_id)]" in pre_shuffle_plan
    )


def test_dimensions_are_broadcast_only_below_threshold(spark):
    assert (
        get_physical_plan(queries.gold_fact_sales(spark, data_dir("sf0.001"))).count(
            "BroadcastHashJoin"
        )
        == 2
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100"}):
        plan = get_physical_plan(queries.gold_fact_sales(spark, data_dir("sf0.001")))
    assert "Broadcast" not in plan and "SinglePartition" not in plan


@pytest.fixture
def crowded_star(spark, tmp_path):
    """Synthetic star schema with 30 sales for one customer (200 ERP matches) and one product (100 ERP matches)."""
    tables = {
        schemas.CUSTOMERS: [
            (i, f"KN{i}", None, None, None, None, None) for i in range(20_000)
        ],
        schemas.ERP_LOCATIONS: [("KN-1", "DE")] * 150 + [("KN-1", None)] * 50,
        schemas.PRODUCTS: [(1, "SH-TP-AA-1", None, None, None, None, None)],
        schemas.CATEGORIES: [("SH_TP", "Shelter", None, None)] * 100,
        schemas.SALES: [("SO1", "AA-1", 1, None, None, None, 10, 1, 10)] * 30
        + [(None,) * 9],
    }
    return derive_star_schema(spark, write_extract(tmp_path, tables))


def test_fact_table_uses_salted_join_for_fan_out_from_both_dimensions(crowded_star):
    facts_df = crowded_star.facts
    counts_df = facts_df.groupBy("customer_key", "product_key").count()
    assert_rows_equal(
        counts_df.groupBy(col("count").alias("copies")).count(), [(30, 20_000), (1, 1)]
    )
    assert "_left_lane" in get_physical_plan(facts_df)


def test_weighted_sales_counts_duplicate_dimension_rows_instead_of_duplicating_sales(
    crowded_star,
):
    assert_rows_equal(
        crowded_star.weighted_sales("country", "category"),
        [("Germany", "Shelter", 15_000), ("n/a", "Shelter", 5_000)] * 30
        + [(None, None, 1)],
    )


def test_weighted_sales_avoids_shuffle_join_when_no_dimension_columns_are_selected(
    spark, crowded_star
):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        assert "Exchange hashpartitioning(" in get_physical_plan(
            crowded_star.sales("sales")
        )
        weighted_df = crowded_star.weighted_sales("sales")
        assert "SortMergeJoin" not in get_physical_plan(
            weighted_df
        ) and "ShuffledHashJoin" not in get_physical_plan(weighted_df)
        assert_rows_equal(weighted_df, [(10, 20_000)] * 30 + [(None, 1)])


def test_raw_date_filter_is_pushed_down(spark):
    assert "PushedFilters: [Or(" in get_physical_plan(
        checks.check_raw_sales_dates(spark, data_dir("sf0.001"))
    )
