"""Tests for approximate aggregations against exact results from DuckDB."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import pytest

from tests.support import LARGE_TABLE_CONF, data_dir, query_rows
from tierhouse.estimates import queries, sketches
from tierhouse.schemas import SALES
from tierhouse.session import session_settings

CURRENT_PRODUCTS_SQL = "silver_products WHERE prd_end_dt IS NULL"
LOOKUPS = {
    "sales_customer": ("sls_cust_id FROM silver_sales", "cst_id FROM silver_customers"),
    "sales_product": (
        "sls_prd_key FROM silver_sales",
        f"sls_prd_key FROM {CURRENT_PRODUCTS_SQL}",
    ),
    "erp_customer": ("cst_key FROM silver_customers", "cid FROM silver_erp_customers"),
    "erp_location": ("cst_key FROM silver_customers", "cid FROM silver_erp_locations"),
    "category": (f"cat_id FROM {CURRENT_PRODUCTS_SQL}", "id FROM silver_categories"),
}


@pytest.fixture(params=["given", "odd", "empty"])
def folder(request, spark, odd_extract, empty_extract):
    with session_settings(spark, LARGE_TABLE_CONF):
        yield {"given": data_dir("sf0.01"), "odd": odd_extract, "empty": empty_extract}[
            request.param
        ]


def test_distinct_buyers(spark, folder):
    exact_sql = """
        SELECT category, grain, period_start, count(DISTINCT sls_cust_id)
        FROM silver_sales LEFT JOIN gold_dim_products ON product_number = sls_prd_key, (
            VALUES ('month', date_trunc('month', sls_order_dt)::DATE), ('year', date_trunc('year', sls_order_dt)::DATE),
                ('all', NULL)
        ) periods (grain, period_start)
        WHERE sls_cust_id IS NOT NULL AND sls_order_dt IS NOT NULL
        GROUP BY ALL
    """
    estimates = {
        row[:3]: row[3]
        for row in queries.approx_distinct_buyers(spark, folder).collect()
    }
    assert estimates == pytest.approx(
        {row[:3]: row[3] for row in query_rows(folder, exact_sql)}, rel=0.05, abs=2
    )


def test_order_value_quantiles(spark, folder):
    exact_sql = """
        SELECT order_year, list(amount ORDER BY amount)
        FROM (
            SELECT year(min(sls_order_dt)) AS order_year, sum(sls_sales)::BIGINT AS amount
            FROM silver_sales WHERE sls_ord_num IS NOT NULL GROUP BY sls_ord_num
        )
        WHERE order_year IS NOT NULL AND amount IS NOT NULL
        GROUP BY order_year
    """
    amounts_by_year = dict(query_rows(folder, exact_sql))
    quantile_rows = queries.approx_order_value_quantiles(spark, folder).collect()
    assert {row.order_year: row.order_count for row in quantile_rows} == {
        year: len(amounts) for year, amounts in amounts_by_year.items()
    }
    for year, count, *estimates in quantile_rows:
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            min_rank = bisect_left(amounts_by_year[year], estimate) + 1
            max_rank = bisect_right(amounts_by_year[year], estimate)
            tolerance = count / 1000 + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_heavy_hitters(spark, folder):
    [(total_rows,)] = query_rows(folder, f"SELECT count(*) FROM {SALES}")
    exact_counts = {
        (column, key): count
        for column in ("sls_cust_id", "sls_prd_key")
        for key, count in query_rows(
            folder,
            f"SELECT {column}::VARCHAR, count({column}) FROM {SALES} GROUP BY ALL",
        )
    }
    estimates = {
        row[:2]: row[2] for row in queries.approx_heavy_keys(spark, folder).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total_rows
    } <= set(estimates)
    assert all(
        exact_counts[key] >= 0.004 * total_rows
        and abs(estimate - exact_counts[key]) <= 0.001 * total_rows
        for key, estimate in estimates.items()
    )


def test_key_overlap(spark, folder):
    estimates = {
        lookup: counts
        for lookup, *counts in queries.approx_key_overlap(spark, folder).collect()
    }
    assert set(estimates) == set(LOOKUPS)
    for lookup, join_sides in LOOKUPS.items():
        left_keys, right_keys = (
            set(query_rows(folder, f"SELECT DISTINCT {side}")) - {(None,)}
            for side in join_sides
        )
        assert estimates[lookup] == pytest.approx(
            [len(left_keys), len(right_keys), len(left_keys & right_keys)],
            rel=0.05,
            abs=2,
        )


def test_sketches_stay_accurate_when_cardinality_exceeds_capacity(spark):
    overlap_df = sketches.estimate_key_overlap(
        {"ids": (spark.range(1_000_000), spark.range(600_000, 1_400_000))}
    )
    assert overlap_df.first()[1:] == pytest.approx(
        (1_000_000, 800_000, 400_000), rel=0.05
    )

    keys_df = spark.range(1_000_000).selectExpr(
        "IF(id % 200 = 0, -1, IF(id % 260 = 1, -2, id)) AS key"
    )
    [(_, key, estimate)] = sketches.find_heavy_hitters(keys_df, ["key"]).collect()
    assert key == "-1" and estimate == pytest.approx(5000, abs=1000)
