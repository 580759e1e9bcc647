"""Tests for the ML models: holdout accuracy against simple baselines, data leakage, and edge-case input."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import date
from itertools import islice
from random import Random
from string import ascii_lowercase

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from tests.support import (
    assert_rows_equal,
    assert_tables_equal,
    data_dir,
    get_expected_result,
    query_rows,
    run_queries,
    write_extract,
)
from tierhouse import schemas
from tierhouse.learning import buyers, demand, offers, product_lines, queries
from tierhouse.learning.queries import FIRST_YEAR, HOLDOUT_START, HELD_BACK_YEAR
from tierhouse.plans.extract import derive_silver, derive_star_schema
from tierhouse.plans.star import Star
from tierhouse.sources.frames import create_summary_df
from tierhouse.sources.layers import AS_OF

MODELS = {
    query.__name__: query
    for query in (
        queries.fuzzy_customer_matching,
        queries.impute_product_line,
        queries.customer_segments,
        queries.repeat_purchase_scores,
        queries.product_recommendations,
        queries.category_demand_forecast,
    )
}


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def results(spark, folder):
    return {
        name: future.result()
        for name, future in run_queries(spark, folder, MODELS).items()
    }


@pytest.fixture(scope="module")
def history(spark, folder):
    return derive_silver(spark, folder).sales.where(col("sls_order_dt") < HOLDOUT_START)


def area_under_curve(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_models_handle_edge_case_and_empty_input(spark, odd_extract, empty_extract):
    for name, future in run_queries(spark, odd_extract, MODELS).items():
        result_pdf = future.result().to_pandas()
        predictions = (
            result_pdf["master_id"]
            if "master_id" in result_pdf
            else result_pdf.iloc[:, -1]
        )
        assert len(result_pdf) and predictions.notna().all(), name
    for name, future in run_queries(spark, empty_extract, MODELS).items():
        assert future.result().num_rows == 0, name


def test_segment_inertia_does_not_exceed_monetary_score_baseline(results, folder):
    rfm_scores = get_expected_result(folder, "customer_rfm_scores")
    feature_cols = ["recency_days", "order_count", "total_sales"]
    assert_tables_equal(
        results["customer_segments"].drop_columns("segment"),
        rfm_scores.select(["customer_id", *feature_cols]),
    )
    segments_pdf = (
        results["customer_segments"].to_pandas().merge(rfm_scores.to_pandas())
    )
    log_features = np.log1p(segments_pdf[feature_cols].clip(lower=0))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)

    def compute_inertia(labels: pd.Series) -> float:
        return (
            ((scaled_features - scaled_features.groupby(labels).transform("mean")) ** 2)
            .to_numpy()
            .sum()
        )

    centroids = scaled_features.groupby(segments_pdf.segment).mean()
    nearest_centroid = (
        ((scaled_features.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert list(centroids.index) == [0, 1, 2, 3, 4]
    assert (nearest_centroid == segments_pdf.segment).mean() >= 0.95
    assert compute_inertia(segments_pdf.segment) <= compute_inertia(
        segments_pdf.monetary_score
    )


def test_repeat_purchase_scores_beat_recency_and_constant_baselines(results, folder):
    labels_sql = f"""
        SELECT sls_cust_id, max(sls_order_dt) FILTER (sls_order_dt < '{HOLDOUT_START}') AS last_order,
            bool_or(sls_order_dt >= '{HOLDOUT_START}' AND sls_order_dt < '{AS_OF}')
        FROM silver_sales WHERE sls_cust_id IS NOT NULL GROUP BY ALL HAVING last_order IS NOT NULL
    """
    assert_rows_equal(
        results["repeat_purchase_scores"].drop_columns("probability"),
        query_rows(folder, labels_sql),
    )
    scores_pdf = results["repeat_purchase_scores"].to_pandas()
    labels = scores_pdf.bought_again
    assert scores_pdf.probability.between(0, 1).all()
    assert area_under_curve(scores_pdf.probability, labels) >= area_under_curve(
        scores_pdf.last_order_date, labels
    )
    assert ((scores_pdf.probability - labels) ** 2).mean() <= 0.85 * labels.var(ddof=0)


def test_repeat_purchase_scores_ignore_holdout_sales(results, history):
    scores_df = buyers.repeat_purchase_scores(
        history, HOLDOUT_START, AS_OF - HOLDOUT_START
    )
    assert_tables_equal(
        scores_df.drop("bought_again"),
        results["repeat_purchase_scores"].drop_columns("bought_again"),
    )


def test_recommendations_exclude_past_purchases_and_beat_best_seller_hit_rate(
    results, folder
):
    purchases_sql = f"""
        SELECT DISTINCT sls_order_dt < '{HOLDOUT_START}', sls_cust_id, sls_prd_key
        FROM silver_sales SEMI JOIN gold_dim_products ON product_number = sls_prd_key
        WHERE sls_order_dt < '{AS_OF}' AND sls_cust_id IS NOT NULL AND sls_prd_key <> ''
    """
    past_purchases = defaultdict(set)
    holdout_purchases = defaultdict(set)
    for is_history, customer, product in query_rows(folder, purchases_sql):
        (past_purchases if is_history else holdout_purchases)[customer].add(product)
    buyer_counts = Counter(
        product for products in past_purchases.values() for product in products
    )
    best_sellers = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations_pdf = (
        results["product_recommendations"]
        .to_pandas()
        .sort_values("offer_rank")
        .groupby("customer_id")
        .agg(list)
    )
    assert set(recommendations_pdf.index) == set(past_purchases)
    hits = baseline_hits = 0
    for customer, ranks, products, scores in recommendations_pdf.itertuples():
        baseline = list(
            islice(
                (
                    product
                    for product in best_sellers
                    if product not in past_purchases[customer]
                ),
                5,
            )
        )
        assert (
            ranks == list(range(1, len(ranks) + 1))
            and len(baseline) <= len(set(products)) == len(ranks) <= 5
        )
        assert scores == sorted(scores, reverse=True) and past_purchases[
            customer
        ].isdisjoint(products)
        hits += not holdout_purchases[customer].isdisjoint(products)
        baseline_hits += not holdout_purchases[customer].isdisjoint(baseline)
    assert hits > baseline_hits


def test_recommendations_ignore_holdout_sales(spark, results, folder, history):
    recommendations_df = offers.recommend(
        history, derive_silver(spark, folder).products, HOLDOUT_START
    )
    assert_tables_equal(recommendations_df, results["product_recommendations"])


def test_top_k_recommendations_match_full_catalog_ranking(spark):
    silver = derive_silver(spark, data_dir("sf0.001"))
    top_k_df, full_ranking_df = (
        offers.recommend(silver.sales, silver.products, HOLDOUT_START, k)
        for k in (3, 900)
    )
    assert_tables_equal(top_k_df, full_ranking_df.where("offer_rank <= 3"))


def test_forecast_beats_seasonal_naive_baseline(results, folder):
    monthly_sql = "SELECT category, order_month, count(*) FROM star_rows GROUP BY ALL"
    line_counts = Counter(
        {
            (category, month): count
            for category, month, count in query_rows(folder, monthly_sql)
        }
    )
    forecast_pdf = results["category_demand_forecast"].to_pandas()
    train_categories = {
        name
        for name, month in line_counts
        if name and month and FIRST_YEAR <= month.year < HELD_BACK_YEAR
    }
    assert (
        Counter(forecast_pdf.category) == dict.fromkeys(train_categories, 12)
        and (forecast_pdf.forecast_lines >= 0).all()
    )
    for category, month, actual, prior, _ in forecast_pdf.itertuples(index=False):
        assert (actual, prior) == (
            line_counts[category, month],
            line_counts[category, month.replace(year=HELD_BACK_YEAR - 1)],
        )
    errors = (
        forecast_pdf[["forecast_lines", "prior_year_lines"]]
        .sub(forecast_pdf.actual_lines, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_lines < errors.prior_year_lines


def test_forecast_ignores_holdout_year(spark, results, folder):
    star = derive_star_schema(spark, folder)
    train_star = Star(
        star.customers,
        star.products,
        star.facts.where(F.year("order_date") < HELD_BACK_YEAR),
    )
    forecast_df = demand.forecast_demand(train_star, FIRST_YEAR, HELD_BACK_YEAR)
    assert_tables_equal(
        forecast_df.drop("actual_lines"),
        results["category_demand_forecast"].drop_columns("actual_lines"),
    )


@pytest.mark.parametrize("year", [FIRST_YEAR + 1, HELD_BACK_YEAR - 1])
def test_forecast_is_robust_to_single_day_spike(spark, folder, year):
    star = derive_star_schema(spark, folder)
    spike_df = star.facts.where(F.hash("order_number") % 2 == 0).withColumn(
        "order_date", lit(date(year, 3, 15))
    )
    star_with_spike = Star(star.customers, star.products, star.facts.union(spike_df))
    forecast_pdf = demand.forecast_demand(
        star_with_spike, FIRST_YEAR, HELD_BACK_YEAR
    ).toPandas()
    errors = (
        forecast_pdf[["forecast_lines", "prior_year_lines"]]
        .sub(forecast_pdf.actual_lines, axis=0)
        .abs()
        .sum()
    )
    assert errors.forecast_lines < errors.prior_year_lines


def test_forecast_handles_single_month_of_history_at_any_volume(spark, tmp_path):
    line_counts = {"AA": 1, "BB": 20, "CC": 21, "DD": 10_000}
    tables = {
        schemas.PRODUCTS: [
            (1, f"{name}-XX-{name}", None, None, None, None, None)
            for name in line_counts
        ],
        schemas.CATEGORIES: [(f"{name}_XX", name, None, None) for name in line_counts],
        schemas.SALES: [
            ("SO1", name, 1, 20241205, None, None, 1, 1, 1)
            for name in Counter(line_counts).elements()
        ],
    }
    forecast = (
        queries.category_demand_forecast(spark, write_extract(tmp_path, tables))
        .toPandas()
        .groupby("category")
    )
    assert forecast.forecast_lines.count().to_dict() == dict.fromkeys(line_counts, 12)
    assert all(
        count / 2 <= forecast.forecast_lines.sum()[name] <= 2 * count
        for name, count in line_counts.items()
    )


def test_imputation_learns_rare_tokens_in_large_vocabulary(spark):
    names = [
        " ".join(f"w{i // 12}x{word}" for word in range(1000)) for i in range(1200)
    ]
    rows = [(name, "Road" if i % 2 else "Mountain") for i, name in enumerate(names)]
    rows += [("rare", "Road"), ("scarce", "Mountain")] * 10 + [
        ("rare", "n/a"),
        ("scarce", "n/a"),
    ]
    products_df = create_summary_df(
        spark, rows, "product_name string, product_line string"
    ).selectExpr(
        "*",
        "1 AS product_key",
        "product_name AS product_number",
        "'C' AS category_id",
        "1 AS cost",
    )
    predictions_df = product_lines.impute_product_lines(
        products_df.withColumn("start_date", lit(date(2020, 1, 1))), AS_OF
    )
    assert_rows_equal(
        predictions_df.select("product_number", "predicted_line"),
        [("rare", "Road"), ("scarce", "Mountain")],
    )


def test_imputation_accuracy_is_comparable_to_category_mode_baseline(spark):
    folder = data_dir("sf0.1")
    test_start = date(HELD_BACK_YEAR, 1, 1)
    products_pdf = get_expected_result(folder, "gold_dim_products").to_pandas()
    joined_pdf = products_pdf.merge(
        queries.impute_product_line(spark, folder).toPandas(),
        on="product_key",
        how="left",
    )
    train_pdf = joined_pdf[joined_pdf.role.isna()]
    test_pdf = joined_pdf[joined_pdf.role == "test"]
    assert ((joined_pdf.role == "missing") == (joined_pdf.product_line == "n/a")).all()
    assert (
        len(test_pdf) > 50
        and test_pdf.start_date.min()
        >= test_start
        > train_pdf.start_date.dropna().max()
    )
    category_modes = train_pdf.groupby("category_id").product_line.agg(
        lambda lines: lines.mode()[0]
    )
    baseline_accuracy = (
        test_pdf.category_id.map(category_modes) == test_pdf.product_line
    ).mean()
    assert (
        test_pdf.predicted_line == test_pdf.product_line
    ).mean() >= baseline_accuracy - 0.03


def test_imputation_ignores_holdout_labels(spark, results, folder):
    test_start = date(HELD_BACK_YEAR, 1, 1)
    label = col("product_line")
    corrupted_label = when(
        (col("start_date") >= test_start) & (label != "n/a"), "Other Sales"
    ).otherwise(label)
    relabelled_df = derive_star_schema(spark, folder).products.withColumn(
        "product_line", corrupted_label
    )
    assert_tables_equal(
        product_lines.impute_product_lines(relabelled_df, test_start),
        results["impute_product_line"],
    )


def test_fuzzy_matching_merges_duplicates_but_not_distinct_customers_with_same_name(
    spark, tmp_path
):
    # Generate customers with random names. The first 100 get a duplicate record, corrupted in one of several ways.
    rng = Random(3)
    tables = defaultdict(list)
    expected_master_ids = {}

    def add_customer(
        customer_id,
        master_id,
        first_name,
        last_name,
        birth_date,
        number=None,
        erp_id=None,
    ):
        number = number or f"KN{customer_id}"
        expected_master_ids[customer_id] = master_id
        create_date = date(2020 + (customer_id != master_id), 1, 1)
        tables[schemas.CUSTOMERS].append(
            (customer_id, number, first_name, last_name, "M", None, create_date)
        )
        tables[schemas.ERP_CUSTOMERS].append((erp_id or number, birth_date, "f"))
        tables[schemas.ERP_LOCATIONS].append((number, "DE"))

    for base_id in range(600):
        first_name, last_name = (
            "".join(rng.sample(ascii_lowercase, 7)).title() for _ in range(2)
        )
        birth_date, variant_id = (
            date(rng.randrange(1950, 2000), rng.randrange(1, 13), rng.randrange(1, 29)),
            base_id + 1000,
        )
        add_customer(base_id, base_id, first_name, last_name, birth_date)
        match base_id // 20:
            case 0:
                add_customer(
                    variant_id,
                    base_id,
                    first_name,
                    last_name[:3] + last_name[4:],
                    birth_date,
                )
            case 1:
                add_customer(
                    variant_id,
                    base_id,
                    first_name,
                    last_name[:2] + last_name[3] + last_name[2] + last_name[4:],
                    birth_date,
                )
            case 2:
                add_customer(
                    variant_id,
                    base_id,
                    first_name.upper(),
                    f"{last_name}\t",
                    birth_date,
                    erp_id=f" NASNASkn{variant_id}/OLD",
                )
            case 3:
                add_customer(
                    variant_id,
                    base_id,
                    None,
                    "Married-Name",
                    birth_date,
                    number=f" kn{base_id}",
                )
            case 4:
                add_customer(variant_id, base_id, first_name, last_name, None)
            case 5:
                add_customer(
                    variant_id, variant_id, first_name[::-1], last_name, birth_date
                )
        if base_id == 500:
            add_customer(
                variant_id, variant_id, first_name, last_name, date(2001, 1, 1)
            )

    matched_df = queries.fuzzy_customer_matching(spark, write_extract(tmp_path, tables))
    assert_rows_equal(
        matched_df.select("customer_id", "master_id"), expected_master_ids.items()
    )
    merged_row = matched_df.where("customer_id = 60").first()
    assert merged_row.first_name is not None
    assert (merged_row.merged_ids, merged_row.last_name, merged_row.gender) == (
        2,
        "Married-Name",
        "Female",
    )
