"""Repair rejected CSV lines that have only formatting errors. Values are never truncated or imputed."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    col,
    regexp_replace,
    split,
    struct,
    transform,
    translate,
    trim,
    upper,
    when,
)
from pyspark.sql.types import StringType

from tierhouse.schemas import SALES_DATES, Feed
from tierhouse.sources.csv import REJECT_COLUMNS, parse_lines

REPAIRED_TEXT = "mended_text"
# Placeholders that the source systems use for a missing number or date, in uppercase.
NULL_MARKERS = ("NULL", "N/A", "UNKNOWN", "0000-00-00")


def repair_lines(rejected_df: DataFrame, feed: Feed) -> DataFrame:
    """Normalize and reparse a feed's rejected lines, adding typed columns and `mended_text` (null if still invalid).

    Fixes fully semicolon-delimited lines and trailing commas after a complete record. In numeric and date fields,
    strips padding, null markers, a trailing `.0` or `.00`, and hyphens in dates that should be integers. A trailing
    `.000` is kept, since `1.000` may mean one thousand.
    """
    normalized_df = rejected_df.select(
        struct(*REJECT_COLUMNS).alias("_rejected"),
        _normalize_line(feed).alias("line_text"),
    )
    repaired_text = when(col("reason").isNull(), col("line_text")).alias(REPAIRED_TEXT)
    return parse_lines(normalized_df, feed).select(
        "_rejected.*", repaired_text, *feed.columns
    )


def _normalize_line(feed: Feed) -> Column:
    text = regexp_replace("line_text", r"\r\z", "")
    text = when(text.contains(","), text).otherwise(translate(text, ";", ","))
    # Strip trailing commas only if no field is empty; otherwise they could result from a comma inside a value.
    complete_record_pattern = ",".join(["[^,]+"] * len(feed.fields))
    text = regexp_replace(text, rf"\A({complete_record_pattern}),+\z", "$1")
    return array_join(transform(split(text, ","), partial(_normalize_field, feed)), ",")


def _normalize_field(feed: Feed, value: Column, position: Column) -> Column:
    string_positions = [
        i for i, field in enumerate(feed.fields) if field.type == StringType()
    ]
    integer_date_positions = [
        i for i, name in enumerate(feed.columns) if name in SALES_DATES
    ]
    trimmed = trim(value)
    return (
        when(position.isin(string_positions), value)
        .when(upper(trimmed).isin(*NULL_MARKERS), "")
        .when(
            position.isin(integer_date_positions),
            regexp_replace(trimmed, r"\A(\d{4})-(\d\d)-(\d\d)\z", "$1$2$3"),
        )
        .otherwise(regexp_replace(trimmed, r"(?<=\d)\.00?\z", ""))
    )
