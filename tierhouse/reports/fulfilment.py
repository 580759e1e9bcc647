"""Order fulfilment reports: shipping lead times and open order backlog."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from tierhouse.functions.amounts import total
from tierhouse.functions.dates import month_start
from tierhouse.plans.star import WEIGHT, Star
from tierhouse.sources.frames import build_date_spine, union_all


def lead_times(star: Star) -> DataFrame:
    """Compute the mean, median and 90th percentile of days from order to shipment, per country and month.

    Percentiles are exact. They are derived from a histogram of lead times, whose size is bounded by the date range.
    """
    order_date = col("order_date")
    ship_date = col("ship_date")
    lead_days = col("days")
    line_count = col("lines")
    shipments = star.weighted_sales(
        "country", "order_date", "ship_date", "due_date"
    ).where(ship_date >= order_date)
    histogram = shipments.groupBy(
        "country",
        month_start(order_date).alias("order_month"),
        datediff(ship_date, order_date).alias("days"),
    ).agg(
        total(WEIGHT).alias("lines"),
        total(when(ship_date > col("due_date"), col(WEIGHT))).alias("late"),
    )

    window = Window.partitionBy("country", "order_month")
    cumulative_df = histogram.withColumns(
        {
            "reached": F.sum(line_count).over(window.orderBy(lead_days)),
            "all": F.sum(line_count).over(window),
        }
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("reached") * 100 >= col("all") * percent, lead_days))

    return cumulative_df.groupBy("country", "order_month").agg(
        F.sum(line_count).alias("line_count"),
        (F.sum(lead_days * line_count) / F.sum(line_count)).alias("avg_days"),
        percentile(50).alias("median_days"),
        percentile(90).alias("p90_days"),
        F.sum("late").alias("shipped_after_due"),
    )


def compute_open_backlog(
    sales: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute daily snapshots of ordered but unshipped silver sales lines: count, value and overdue count.

    Uses a running sum of deltas (added on the order date, subtracted on the ship date) to avoid exploding each
    line into one row per day.
    """
    order_date = col("sls_order_dt")
    ship_date = col("sls_ship_dt")
    intervals = sales.where(order_date < ship_date).groupBy(
        order_date, ship_date, "sls_due_dt"
    )
    intervals = intervals.agg(
        count("*").alias("lines"), total("sls_sales").alias("sales")
    )
    line_count = col("lines")
    sales_amount = col("sales")
    zero = lit(0)
    overdue_from = greatest(order_date, date_add("sls_due_dt", 1))
    overdue_count = when(
        col("sls_due_dt").isNotNull() & (overdue_from < ship_date), line_count
    ).otherwise(zero)
    measures = ["open_lines", "open_sales", "past_due_lines"]

    def build_delta(event_date: Column, *amounts: Column) -> Column:
        measure_cols = (
            amount.cast("bigint").alias(name) for amount, name in zip(amounts, measures)
        )
        return struct(
            greatest(event_date, lit(start_date)).alias("snapshot_date"), *measure_cols
        )

    delta_structs = [
        build_delta(order_date, line_count, sales_amount, zero),
        build_delta(overdue_from, zero, zero, overdue_count),
        build_delta(ship_date, -line_count, -sales_amount, -overdue_count),
    ]
    deltas = intervals.select(inline(array(*delta_structs))).where(
        col("snapshot_date") <= lit(end_date)
    )
    date_spine = build_date_spine(
        sales.sparkSession, start_date, end_date, "snapshot_date"
    )
    daily_deltas = (
        union_all([deltas, date_spine])
        .groupBy("snapshot_date")
        .agg(*(total(name).alias(name) for name in measures))
    )
    # The unpartitioned window is safe: it holds only one row per day in the date range.
    return daily_deltas.withColumns(
        {name: F.sum(name).over(Window.orderBy("snapshot_date")) for name in measures}
    )
