"""Distribution drift detection for daily sales extracts against historical sales.

An extract can pass row-level rules even if its prices are suddenly in cents or all its ship dates are missing.
Comparing value distributions catches these cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    floor,
    greatest,
    lit,
    log2,
    sqrt,
    when,
)

from tierhouse.functions.amounts import fill_null
from tierhouse.schemas import EXTRACT_DT

# Sentinel buckets for values whose logarithm is undefined.
_NOT_POSITIVE, _MISSING = -1, -2


def compute_extract_drift(
    sales: DataFrame, extracts: DataFrame, tolerance: float = 0.1
) -> DataFrame:
    """Compute the drift of the cleaned `extracts` from the silver `sales` baseline, per extract date and measure.

    Values are grouped into log2 buckets. `distance` is the total variation distance, from 0 to 1: the share of the
    day's lines that would have to change bucket to match the baseline. `drifted` is true when it exceeds the
    expected sampling noise by more than `tolerance`.
    """
    baseline = _build_histogram(sales).select(
        "measure", "band", col("share").alias("usual_share")
    )
    buckets = _build_histogram(extracts, EXTRACT_DT).join(
        baseline, ["measure", "band"], "left"
    )
    # Cast to decimal so that the sum does not depend on row order.
    excess_share = greatest(col("share") - fill_null(col("usual_share")), lit(0)).cast(
        "decimal(13,12)"
    )
    distance = F.round(F.sum(excess_share), 4).cast("double")
    line_count = F.sum("lines")
    sampling_noise = sqrt(count("*") / line_count) / 2
    return buckets.groupBy(EXTRACT_DT, "measure").agg(
        line_count.alias("line_count"),
        distance.alias("distance"),
        (distance > sampling_noise + tolerance).alias("drifted"),
    )


def _build_histogram(sales: DataFrame, *group_cols: str) -> DataFrame:
    """Compute line counts and shares per group, measure and bucket in one scan. A measure has at most 66 buckets."""
    measures = {
        "amount": col("sls_sales"),
        "quantity": col("sls_quantity"),
        "price": col("sls_price"),
        "days_to_ship": datediff("sls_ship_dt", "sls_order_dt"),
        "days_to_pay": datediff("sls_due_dt", "sls_order_dt"),
    }
    bucketed = sales.select(
        *group_cols,
        *(_log2_bucket(value).alias(name) for name, value in measures.items()),
    )
    unpivoted = bucketed.unpivot(list(group_cols), list(measures), "measure", "band")
    counts = unpivoted.groupBy(*group_cols, "measure", "band").agg(
        count("*").alias("lines")
    )
    return counts.withColumn(
        "share",
        col("lines") / F.sum("lines").over(Window.partitionBy(*group_cols, "measure")),
    )


def _log2_bucket(value: Column) -> Column:
    """Return the log2 bucket of a value. Adding 0.5 avoids rounding errors at exact powers of two."""
    return (
        when(value > 0, floor(log2(value + 0.5)))
        .when(value <= 0, _NOT_POSITIVE)
        .otherwise(_MISSING)
    )
