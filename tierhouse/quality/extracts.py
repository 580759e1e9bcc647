"""Checks on the daily extracts: delivery completeness and restatements of previously reported months."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    greatest,
    lag,
    lit,
    median,
    sequence,
    when,
)

from tierhouse.functions.amounts import fill_null, total
from tierhouse.functions.dates import month_start
from tierhouse.operators.joins import join_on, materialize_with_stats
from tierhouse.schemas import EXTRACT_DT, ORDER_MONTH
from tierhouse.sources.frames import union_all


def check_delivery_volumes(
    extracts: Mapping[str, DataFrame], factor: int = 2, through: date | None = None
) -> DataFrame:
    """Compare each feed's daily row count with its median, from the first extract date of any feed to the last.

    A day is `missing` if it has no rows, and `low` or `high` if it deviates from the median by more than a factor of
    `factor`. Row-level rules cannot detect missing, truncated or duplicated files. If `through` is set, extracts are
    expected at least until that date, which also detects an outage of all feeds.
    """
    keys = ["table_name", EXTRACT_DT]
    row_count = col("row_count")
    delivered = union_all(
        df.select(lit(name).alias("table_name"), EXTRACT_DT)
        for name, df in extracts.items()
    )
    counts = delivered.groupBy(*keys).agg(count("*").alias("row_count"))
    end_date = greatest(F.max(EXTRACT_DT), lit(through).cast("date"))
    date_range = counts.agg(
        sequence(coalesce(F.min(EXTRACT_DT), end_date), end_date).alias("days")
    )
    expected = date_range.select(explode("days").alias(EXTRACT_DT)).withColumn(
        "table_name", explode(lit(list(extracts)))
    )
    daily_counts = (
        union_all([counts, expected])
        .groupBy(*keys)
        .agg(F.sum(row_count).alias("row_count"))
    )

    # Each window partition holds only one row per day.
    median_count = median(row_count).over(Window.partitionBy("table_name"))
    status = (
        when(row_count.isNull(), "missing")
        .when(row_count * factor < median_count, "low")
        .when(row_count > median_count * factor, "high")
        .otherwise("usual")
    )
    return daily_counts.select(
        *keys,
        fill_null(row_count).alias("row_count"),
        median_count.alias("usual_rows"),
        status.alias("status"),
    )


def summarize_sales_restatements(sales: DataFrame, extracts: DataFrame) -> DataFrame:
    """Summarize the lines and sales added, and those superseded by resent orders, per extract date and order month.

    Both inputs must be cleaned; `sales` is the full extract. A month's net changes sum to the effect of the daily
    merges on its total, so they explain why a previously reported figure has changed.
    """
    join_keys = ["sls_ord_num", EXTRACT_DT]
    delivery_date = col("_sent")
    deliveries = (
        extracts.select(*join_keys)
        .dropna()
        .distinct()
        .withColumnRenamed(EXTRACT_DT, "_sent")
    )
    # An order's first daily delivery replaces its lines in the full extract, which have a null extract date.
    replaced = deliveries.withColumn(
        EXTRACT_DT,
        lag(delivery_date).over(
            Window.partitionBy("sls_ord_num").orderBy(delivery_date)
        ),
    )
    lines = union_all([sales, extracts])
    superseded = join_on(
        lines,
        materialize_with_stats(replaced, "replaced-deliveries"),
        join_keys,
        "inner",
        nulls_match=True,
    )

    def aggregate_changes(df: DataFrame, change_type: str) -> DataFrame:
        grouped = df.groupBy(
            EXTRACT_DT, month_start(col("sls_order_dt")).alias(ORDER_MONTH)
        )
        return grouped.agg(
            count("*").alias(f"lines_{change_type}"),
            F.sum("sls_sales").alias(f"sales_{change_type}"),
        )

    changes = union_all(
        [
            aggregate_changes(extracts, "added"),
            aggregate_changes(
                superseded.withColumn(EXTRACT_DT, delivery_date), "withdrawn"
            ),
        ]
    )
    totals = changes.groupBy(EXTRACT_DT, ORDER_MONTH).agg(
        *(total(name).alias(name) for name in changes.columns[2:])
    )
    return totals.withColumn("net_change", col("sales_added") - col("sales_withdrawn"))
