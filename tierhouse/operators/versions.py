"""Operators for records with multiple versions per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    explode,
    floor,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
)

from tierhouse.operators.joins import skew_aware_join, join_on, materialize_with_stats
from tierhouse.operators.partitions import salt
from tierhouse.sources.scratch import materialize

# A key with more versions than this has its history split into date buckets of this many days.
_DATE_BUCKET_SIZE = 64


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], n: int, rank_col: str
) -> DataFrame:
    """Return the first `n` rows per key by `order`, with their row number in `rank_col`.

    Spark applies the limit in every task before the shuffle, so a hot key shuffles only a few rows per task.
    """
    ranked = df.withColumn(
        rank_col, row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked.where(col(rank_col) <= n)


def get_latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column]
) -> DataFrame:
    """Return the first row per key by `order`, typically newest first. Rows with a null key are dropped."""
    non_null_df = df
    for key in keys:
        non_null_df = non_null_df.where(col(key).isNotNull())
    return get_top_n_per_key(non_null_df, keys, order, 1, "_rank").drop("_rank")


def close_intervals(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    tiebreakers: Sequence[str],
    end_col: str,
) -> DataFrame:
    """Set `end_col` to the day before the key's next version starts, or to null for its latest version.

    Versions are ordered by `start_col`, then `tiebreakers`, ascending with nulls first; null keys form one group.
    A version superseded on the same day can be closed without the rest of the history. Such versions are
    detected in salted groups, so the window over a whole key sees at most one version per day and salt.
    """
    salted = df.withColumn("_salt", salt())
    same_day_window = Window.partitionBy(*keys, start_col, "_salt").orderBy(
        *tiebreakers
    )
    flagged = salted.withColumn(
        "_superseded", lead(lit(True), 1, False).over(same_day_window)
    )
    is_superseded = col("_superseded")
    # Superseded versions don't need the second window, so keep them in their small salted groups.
    superseded_bucket = when(is_superseded, F.hash(start_col, "_salt"))
    history_window = Window.partitionBy(*keys, superseded_bucket).orderBy(
        start_col, *tiebreakers
    )
    next_start = when(is_superseded, col(start_col)).otherwise(
        lead(start_col).over(history_window)
    )
    return flagged.withColumn(end_col, date_sub(next_start, 1)).drop(
        "_salt", "_superseded"
    )


def filter_current_versions(df: DataFrame, end_col: str) -> DataFrame:
    """Return the versions whose validity interval is still open."""
    return df.where(col(end_col).isNull())


def as_of_lookup(
    events: DataFrame, versions: DataFrame, key: str, date_col: str, start_col: str
) -> DataFrame:
    """Join each event to the latest version of its key that starts on or before the event date.

    `versions` must have at most one row per key and start date. Unmatched events get nulls; no event is duplicated.
    Each event is compared with at most `_DATE_BUCKET_SIZE` versions, regardless of the length of its key's history.
    """
    key_window = Window.partitionBy(key)
    min_start = F.min(start_col).over(key_window)
    max_start = F.max(start_col).over(key_window)
    has_long_history = count("*").over(key_window) > _DATE_BUCKET_SIZE
    intervals = versions.dropna(subset=[key, start_col]).withColumns(
        {
            "_until": lead(start_col).over(key_window.orderBy(start_col)),
            "_first": when(has_long_history, min_start),
            "_last": when(has_long_history, max_start),
        }
    )
    end_date = coalesce(date_sub("_until", 1), col(start_col))
    buckets = explode(sequence(_date_bucket(col(start_col)), _date_bucket(end_date)))
    bucketed_versions = materialize(
        intervals.withColumn("_page", buckets), "version-pages"
    )

    long_histories = (
        bucketed_versions.where(col("_first").isNotNull())
        .select(key, "_first", "_last")
        .distinct()
    )
    if long_histories.isEmpty():
        bucketed_events = events.withColumn("_page", lit(0).cast("bigint"))
    else:
        events_with_bounds = join_on(
            events, materialize_with_stats(long_histories, "long-histories"), [key]
        )
        bucketed_events = events_with_bounds.withColumn(
            "_page", _date_bucket(col(date_col))
        )
    join_conditions = [
        col(key) == col("_their_key"),
        col("_page") == col("_their_page"),
        col(date_col) >= col(start_col),
        col("_until").isNull() | (col(date_col) < col("_until")),
    ]

    def join_effective_version(rows: DataFrame, candidates: DataFrame) -> DataFrame:
        candidates = candidates.withColumnsRenamed(
            {key: "_their_key", "_page": "_their_page"}
        )
        return rows.join(candidates, join_conditions, "left").select(
            *events.columns, *versions.drop(key).columns
        )

    return skew_aware_join(
        bucketed_events,
        bucketed_versions.drop("_first", "_last"),
        [key],
        join_effective_version,
        origin=events,
    )


def _date_bucket(date: Column) -> Column:
    """Return the bucket index of a date within a long history, or 0 for a short history."""
    day_offset = datediff(least(date, col("_last")), col("_first"))
    return coalesce(floor(day_offset / _DATE_BUCKET_SIZE), lit(0))
