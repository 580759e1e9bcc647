"""Demand forecasting: next year's order line counts by category and month."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    ceil,
    col,
    element_at,
    explode,
    greatest,
    least,
    lit,
    make_date,
    nth_value,
    try_divide,
    when,
)

from tierhouse.functions.amounts import total
from tierhouse.plans.star import WEIGHT, Star
from tierhouse.sources.frames import union_all
from tierhouse.sources.scratch import materialize

_MONTHS = range(1, 13)
# Expected Pearson chi-squared statistic over twelve months for a category that follows the global seasonality.
_NOISE_THRESHOLD = len(_MONTHS) - 1.0
# A month's line count is only damped above this multiple of its baseline from comparable months, plus this margin.
_SPIKE_FACTOR, _SPIKE_MARGIN = 2, 20


class _GlobalForecastParams(NamedTuple):
    """Parameters shared by all categories: next year's growth, historical monthly shares and their corrections."""

    growth: float
    season: list[float]
    drift: list[float]


def forecast_demand(star: Star, first_year: int, forecast_year: int) -> DataFrame:
    """Return monthly forecasts and actuals for `forecast_year`, training on the years since `first_year`.

    Each category's prior-year demand is scaled by the global damped trend and allocated to months by seasonal
    share. Trend and seasonality are fitted across all categories. A category's own seasonality is shrunk toward the
    global one to the extent that sampling noise explains the difference, so small categories shrink the most. Spikes
    are damped. Every category with training data gets twelve rows.
    """
    counts = _with_smoothed_demand(
        _count_monthly_lines(star, first_year, forecast_year), forecast_year
    )
    counts = materialize(counts, "monthly-lines")
    training_df = (
        counts.where(col("year") < forecast_year).groupBy("year", "month").sum("demand")
    )
    totals = {(year, month): lines for year, month, lines in training_df.collect()}
    history = [
        [totals.get((year, month), 0) for month in _MONTHS]
        for year in range(first_year, forecast_year)
    ]
    params = _fit_global_params(history)

    # Order the window to make floating-point sums deterministic.
    window = Window.partitionBy("category").orderBy("month")
    window = window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    month = col("month")
    trained_total = col("trained_total")
    monthly = _aggregate_by_calendar_month(counts, forecast_year).withColumns(
        {
            "trained_total": F.sum("trained").over(window),
            "was_sold": bool_or("was_sold").over(window),
        }
    )

    global_share = element_at(lit(params.season), month)
    category_share = try_divide("trained", trained_total)
    chi_squared = F.sum(
        try_divide(
            trained_total * F.pow(category_share - global_share, 2), global_share
        )
    ).over(window)
    category_weight = 1 - _NOISE_THRESHOLD / greatest(
        chi_squared, lit(_NOISE_THRESHOLD)
    )
    share = (
        global_share + category_weight * (category_share - global_share)
    ) * element_at(lit(params.drift), month)
    return monthly.where("was_sold").select(
        "category",
        make_date(lit(forecast_year), month, lit(1)).alias("forecast_month"),
        "actual_lines",
        "prior_year_lines",
        (F.sum("last_trained").over(window) * params.growth * share).alias(
            "forecast_lines"
        ),
    )


def _count_monthly_lines(star: Star, first_year: int, last_year: int) -> DataFrame:
    year = F.year("order_date")
    month = F.month("order_date")
    lines = (
        star.weighted_sales("category", "order_date")
        .dropna()
        .where(year.between(first_year, last_year))
    )
    return lines.groupBy("category", year.alias("year"), month.alias("month")).agg(
        total(WEIGHT).alias("lines")
    )


def _with_smoothed_demand(counts: DataFrame, forecast_year: int) -> DataFrame:
    """Add `demand`: each training month's line count, with spikes shrunk toward the mean of the year's other months.

    A spike far exceeds both the rest of its year and the same month in other years, e.g. when a source uses a
    default date or sends many duplicate lines. Damping increases gradually with the size of the spike, and a month
    with no baseline is never damped.
    """
    lines = when(col("year") < forecast_year, col("lines"))

    def get_second_largest(partition_column: str) -> Column:
        window = Window.partitionBy("category", partition_column).orderBy(lines.desc())
        return nth_value(lines, 2).over(
            window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )

    baseline = greatest(get_second_largest("year"), get_second_largest("month"))
    other_months_mean = (
        F.sum(lines).over(Window.partitionBy("category", "year")) - lines
    ) / (len(_MONTHS) - 1)
    weight = F.pow(
        least(lit(1.0), (baseline * _SPIKE_FACTOR + _SPIKE_MARGIN) / lines), 3
    )
    return counts.repartition("category").withColumn(
        "demand", ceil(weight * lines + (1 - weight) * other_months_mean)
    )


def _aggregate_by_calendar_month(counts: DataFrame, forecast_year: int) -> DataFrame:
    """Return twelve rows per category with total and last-year training demand, plus actual and prior-year counts."""
    year, lines = col("year"), col("lines")
    month_spine = (
        counts.select("category")
        .distinct()
        .withColumn("month", explode(lit(list(_MONTHS))))
    )
    grouped = union_all([counts, month_spine]).groupBy("category", "month")
    return grouped.agg(
        bool_or(year < forecast_year).alias("was_sold"),
        total("demand").alias("trained"),
        total(when(year == forecast_year - 1, col("demand"))).alias("last_trained"),
        total(when(year == forecast_year, lines)).alias("actual_lines"),
        total(when(year == forecast_year - 1, lines)).alias("prior_year_lines"),
    )


def _fit_global_params(history: list[list[int]]) -> _GlobalForecastParams:
    """Fit the global trend and seasonality from total line counts by year and month.

    The year-over-year change is damped by its historical decay rate. Growth also skews seasonal shares toward
    later months; the drift correction replaces the historical skew with the one expected next year.
    """
    totals = [sum(year) for year in history]
    deltas = [current - previous for previous, current in pairwise(totals)] or [0]
    damping = sum(a * b for a, b in pairwise(deltas)) / (
        sum(a * a for a in deltas[:-1]) or 1
    )
    next_delta = min(max(damping, 0.0), 1.0) * deltas[-1]
    growth = max(1 + next_delta / (totals[-1] or 1), 0.0)

    seasonal_shares = [
        sum(year[month - 1] for year in history) / (sum(totals) or 1)
        for month in _MONTHS
    ]
    past_rate = sum(deltas) / len(deltas) / (sum(totals) / len(totals) or 1)
    next_rate = next_delta / (totals[-1] + next_delta or 1)
    rate_change = min(max(next_rate - past_rate, -1.0), 1.0)
    return _GlobalForecastParams(
        growth,
        seasonal_shares,
        [1 + rate_change * (month - 6.5) / 12 for month in _MONTHS],
    )
