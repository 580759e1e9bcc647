"""Exact quantiles computed from value counts, so that no task has to hold all of a group's values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    col,
    count,
    floor,
    log1p,
    signum,
    when,
)

from tierhouse.operators.joins import join_on

# Log-scale buckets per factor of e. Each spans 0.4% of its values' magnitude; 23,000 cover all 64-bit integers.
_BUCKETS_PER_LOG_UNIT = 256


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    weight_col: str | None = None,
) -> DataFrame:
    """Compute each quantile q per group as the value at rank ceil(q * n) of its n non-null values, ascending.

    Returns the keys and one column per entry of `quantiles`. If given, `weight_col` holds each row's frequency.
    A log-scale histogram identifies the buckets that contain the target ranks; only those buckets are sorted.
    """
    value = col(value_col)
    frequency = F.sum(weight_col) if weight_col else count("*")
    value_counts = (
        df.where(value.isNotNull())
        .groupBy(*keys, value_col)
        .agg(frequency.alias("_rows"))
    )
    as_double = value.cast("double")
    value_counts = value_counts.withColumn(
        "_band",
        floor(signum(as_double) * log1p(F.abs(as_double)) * _BUCKETS_PER_LOG_UNIT),
    )

    def reaches_quantile(rank: Column, quantile: Fraction) -> Column:
        return rank * quantile.denominator >= col("_total") * quantile.numerator

    group_window = Window.partitionBy(*keys)
    buckets = value_counts.groupBy(*keys, "_band").agg(
        F.sum("_rows").alias("_band_rows")
    )
    cumulative_count = F.sum("_band_rows").over(group_window.orderBy("_band"))
    buckets = buckets.withColumns(
        {
            "_before": cumulative_count - col("_band_rows"),
            "_total": F.sum("_band_rows").over(group_window),
        }
    )
    bucket_offset = col("_before")
    bucket_end = col("_before") + col("_band_rows")
    contains_quantile = array(
        *(
            reaches_quantile(bucket_end, q) & ~reaches_quantile(bucket_offset, q)
            for q in quantiles.values()
        )
    )
    buckets = buckets.where(array_contains(contains_quantile, True))
    candidates = join_on(
        value_counts, buckets, [*keys, "_band"], "inner", nulls_match=True
    )

    rank_in_bucket = F.sum("_rows").over(
        Window.partitionBy(*keys, "_band").orderBy(value_col)
    )
    ranked = candidates.withColumn("_position", bucket_offset + rank_in_bucket)
    quantile_exprs = (
        F.min(when(reaches_quantile(col("_position"), q), value)).alias(name)
        for name, q in quantiles.items()
    )
    return ranked.groupBy(*keys).agg(*quantile_exprs)
