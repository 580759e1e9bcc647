"""Purchase behaviour reports keyed on the sales feed's customer ids, including ids with no CRM match."""

from __future__ import annotations

from datetime import date
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    date_sub,
    datediff,
    greatest,
    inline,
    lag,
    lead,
    lit,
    months_between,
    struct,
)

from tierhouse.functions.amounts import total
from tierhouse.functions.dates import month_start
from tierhouse.operators.quantiles import exact_quantiles
from tierhouse.sources.frames import build_date_spine, union_all
from tierhouse.sources.scratch import materialize

_NUM_RFM_BUCKETS = 5
# Days after a purchase during which a buyer counts as recently active and as active, respectively.
_RECENT_DAYS, _ACTIVE_DAYS = 30, 365


def filter_valid_purchases(sales: DataFrame) -> DataFrame:
    """Return the silver sales lines with a non-null customer id and order date."""
    return sales.dropna(subset=["sls_cust_id", "sls_order_dt"])


def cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute monthly active customers, retention and sales for cohorts defined by first purchase month."""
    month = month_start(col("sls_order_dt")).alias("month")
    activity = (
        filter_valid_purchases(sales)
        .groupBy("sls_cust_id", month)
        .agg(total("sls_sales").alias("sales"))
    )
    with_cohort = activity.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("sls_cust_id"))
    )
    month_offset = (
        months_between("month", "cohort_month").cast("int").alias("month_offset")
    )
    cohort_totals = with_cohort.groupBy("cohort_month", month_offset).agg(
        count("*").alias("active_customers"), F.sum("sales").alias("total_sales")
    )
    # Every customer is active in their first month, so the maximum active count is the cohort size.
    cohort_size = F.max("active_customers").over(Window.partitionBy("cohort_month"))
    return cohort_totals.select(
        "cohort_month",
        "month_offset",
        "active_customers",
        cohort_size.alias("cohort_size"),
        (col("active_customers") / cohort_size).alias("retention"),
        "total_sales",
    )


def count_active_buyers(
    sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Count rolling 30-day and 365-day distinct buyers, plus new, reactivated and lapsed buyers, for each date.

    Active counts are running sums of +1 when a buyer's active period starts and -1 when it ends, which avoids
    exploding each purchase into the days it covers. Each buyer's window partition has at most one row per day.
    """
    order_date = col("sls_order_dt")
    buyer_window = Window.partitionBy("sls_cust_id").orderBy("sls_order_dt")
    purchase_dates = (
        filter_valid_purchases(sales)
        .where(order_date <= lit(end_date))
        .select("sls_cust_id", order_date)
        .distinct()
    )
    gaps = purchase_dates.withColumns(
        {
            "since": datediff(order_date, lag(order_date).over(buyer_window)),
            "until": datediff(lead(order_date).over(buyer_window), order_date),
        }
    )

    def count_gaps_over(gap_col: str, days: int) -> Column:
        return count_if(col(gap_col).isNull() | (col(gap_col) > days))

    measures = [
        "active_30d",
        "active_365d",
        "new_buyers",
        "returned_buyers",
        "lapsed_buyers",
    ]

    def build_delta(offset_days: int, **increments: Column) -> Column:
        fields = (
            increments.get(name, lit(0)).cast("bigint").alias(name) for name in measures
        )
        return struct(date_add(order_date, offset_days).alias("snapshot_date"), *fields)

    activations = build_delta(
        0,
        active_30d=count_gaps_over("since", _RECENT_DAYS),
        active_365d=count_gaps_over("since", _ACTIVE_DAYS),
        new_buyers=count_if(col("since").isNull()),
        returned_buyers=count_if(col("since") > _ACTIVE_DAYS),
    )
    recent_expirations = build_delta(
        _RECENT_DAYS, active_30d=-count_gaps_over("until", _RECENT_DAYS)
    )
    lapsed_count = count_gaps_over("until", _ACTIVE_DAYS)
    lapses = build_delta(
        _ACTIVE_DAYS, active_365d=-lapsed_count, lapsed_buyers=lapsed_count
    )
    deltas = (
        gaps.groupBy(order_date)
        .agg(array(activations, recent_expirations, lapses).alias("changes"))
        .select(inline("changes"))
    )

    # Roll earlier deltas up to the day before the period, so that history adds one row to the unpartitioned window.
    clamped_date = greatest("snapshot_date", date_sub(lit(start_date), 1)).alias(
        "snapshot_date"
    )
    with_spine = union_all(
        [
            deltas,
            build_date_spine(sales.sparkSession, start_date, end_date, "snapshot_date"),
        ]
    )
    daily_deltas = with_spine.groupBy(clamped_date).agg(
        *(total(name).alias(name) for name in measures)
    )
    running_totals = daily_deltas.withColumns(
        {
            name: F.sum(name).over(Window.orderBy("snapshot_date"))
            for name in measures[:2]
        }
    )
    return running_totals.where(col("snapshot_date").between(start_date, end_date))


def compute_rfm_metrics(sales: DataFrame, as_of: date) -> DataFrame:
    """Compute days since the last order, order count and total sales per customer from purchases before `as_of`."""
    prior_purchases = filter_valid_purchases(sales).where(
        col("sls_order_dt") < lit(as_of)
    )
    return prior_purchases.groupBy(col("sls_cust_id").alias("customer_id")).agg(
        datediff(lit(as_of), F.max("sls_order_dt")).alias("recency_days"),
        count_distinct("sls_ord_num").alias("order_count"),
        total("sls_sales").alias("total_sales"),
    )


def rfm_scores(sales: DataFrame, as_of: date) -> DataFrame:
    """Score recency, frequency and monetary value from 1 to 5 by the share of buyers with a strictly worse value.

    Scores start at 1 and increase by one for each exact quintile cutoff exceeded, which avoids a global ranking.
    """
    buyers = materialize(compute_rfm_metrics(sales, as_of), "buyers")
    metrics = {
        "recency_score": -col("recency_days"),
        "frequency_score": col("order_count"),
        "monetary_score": col("total_sales"),
    }
    unpivoted = buyers.withColumns(metrics).unpivot([], list(metrics), "score", "merit")
    quintiles = {
        f"q{i}": Fraction(i, _NUM_RFM_BUCKETS) for i in range(1, _NUM_RFM_BUCKETS)
    }
    cutoffs = {
        name: values
        for name, *values in exact_quantiles(
            unpivoted, ["score"], "merit", quintiles
        ).collect()
    }

    def compute_score(name: str) -> Column:
        return sum(
            ((metrics[name] > cutoff).cast("int") for cutoff in cutoffs.get(name, ())),
            lit(1),
        )

    return buyers.withColumns({name: compute_score(name) for name in metrics})
