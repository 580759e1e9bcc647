"""Parse and validate the feeds' CSV files (comma-delimited, unquoted, with a header row).

The files are read as text and split with built-in expressions. Spark's CSV reader would drop whitespace-only lines,
accept over-length strings and loosely formatted dates, and report neither line numbers nor reject reasons.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    get,
    inline,
    left,
    length,
    lit,
    min_by,
    monotonically_increasing_id,
    replace,
    size,
    split,
    struct,
    substr,
    url_decode,
    when,
)
from pyspark.sql.types import DateType, StringType

from tierhouse.operators.joins import join_on
from tierhouse.schemas import FEEDS, Feed, Field
from tierhouse.sources.files import FileSystemClient, escape_glob
from tierhouse.sources.scratch import materialize
from tierhouse.sources.tables import StagedWrite, Table

# Reject reasons, in order of precedence.
REASONS = ("field_count", "bad_integer", "bad_date", "too_long")
REJECT_COLUMNS = ("feed", "file_name", "line_no", "line_text", "reason", "bad_column")

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Parse each `line_text` using the feed's schema, without raising on malformed data.

    Adds the feed's columns plus `reason` and `bad_column`, which are both null for valid lines.
    """
    typed_df = _with_fields(lines).withColumns(_typed_values(feed))
    return typed_df.select(
        *lines.columns,
        *feed.columns,
        inline(array(_first_validation_error(feed, typed=True))),
    )


def parse_delivered_lines(lines: DataFrame, feed: Feed) -> DataFrame:
    """Apply `parse_lines` to one feed's data lines in a table of (feed, file_name, line_no, line_text)."""
    return parse_lines(lines.where((col("feed") == feed.table) & _is_data_line()), feed)


def validate_delivered_lines(lines: DataFrame) -> DataFrame:
    """Add `reason` and `bad_column` to the data lines of all feeds in one scan, without adding typed columns."""
    error = lit(None)
    for feed in FEEDS.values():
        error = when(
            col("feed") == feed.table, _first_validation_error(feed, typed=False)
        ).otherwise(error)
    return _with_fields(lines.where(_is_data_line())).select(
        *lines.columns, inline(array(error))
    )


def bad_lines(parsed_df: DataFrame) -> DataFrame:
    return parsed_df.where(col("reason").isNotNull()).select(*REJECT_COLUMNS)


def stage_lines(table: Table, parsed_df: DataFrame) -> tuple[StagedWrite, StagedWrite]:
    """Stage valid and rejected lines separately in a single write. Only rejected lines keep their raw text."""
    is_valid = col("reason").isNull()
    return table.draft_apart(
        parsed_df.withColumn("line_text", when(~is_valid, col("line_text"))), is_valid
    )


def stage_feed(
    table: Table, source_dir: str, feed: Feed
) -> tuple[StagedWrite, DataFrame]:
    """Parse a feed's files in one pass; return the staged valid rows and the rejects with file and line number.

    Large files are read in parallel splits whose starting line numbers are unknown. Each line is therefore staged
    with its position, and headers and line numbers are derived from each split's first position and line count.
    """
    base_path, lines = _scan_files(table.spark, source_dir, feed)
    staged_valid, staged_rejects = stage_lines(table, parse_lines(lines, feed))
    valid_df = table.read_draft(staged_valid)
    rejected_df = table.read_draft(staged_rejects)
    split_stats = materialize(
        _describe_splits(valid_df.union(rejected_df)), "csv-splits"
    )

    # A header passes validation only if all of the feed's columns are strings. Only then is a rewrite needed.
    valid_headers = split_stats.where((col("_split") == 0) & col("_first_is_good"))
    if not valid_headers.isEmpty():
        data_rows = valid_df.join(
            valid_headers, col("_position") == col("_first"), "left_anti"
        )
        staged_valid = table.draft(data_rows.select(*feed.columns))

    decoded_path = url_decode(replace("_path", lit("+"), lit("%2B")))
    numbered_rejects = join_on(
        rejected_df, split_stats, ["_path", "_split"]
    ).withColumns(
        {
            "feed": lit(feed.table),
            "file_name": substr(decoded_path, lit(len(base_path) + 2)),
            "line_no": col("_lines_before") + col("_position") - col("_first") + 1,
        }
    )
    return staged_valid.select(feed.columns), bad_lines(
        numbered_rejects.where(_is_data_line())
    )


def _describe_splits(lines: DataFrame) -> DataFrame:
    """Return, per file split, the position and validity of its first line and the number of preceding lines."""
    split_stats = lines.groupBy("_path", "_split").agg(
        F.min("_position").alias("_first"),
        min_by(col("reason").isNull(), "_position").alias("_first_is_good"),
        count("*").alias("_lines"),
    )
    cumulative_lines = F.sum("_lines").over(
        Window.partitionBy("_path").orderBy("_split")
    )
    return split_stats.withColumn("_lines_before", cumulative_lines - col("_lines"))


def _is_data_line() -> Column:
    return (col("line_no") > 1) & ~col("line_text").isin("", "\r")


def _scan_files(
    spark: SparkSession, source_dir: str, feed: Feed
) -> tuple[str, DataFrame]:
    """Return the base path and lines of the files in the feed's directory, or matching its glob if there is none."""
    fs = FileSystemClient(spark, source_dir)
    base_path = fs.qualified(f"{source_dir}/{feed.table}")
    pattern = escape_glob(base_path)
    if not fs.exists(base_path):
        base_path = fs.qualified(source_dir)
        case_insensitive_glob = "".join(
            f"[{char.lower()}{char.upper()}]" if char.isalpha() else char
            for char in feed.files
        )
        pattern = f"{escape_glob(base_path)}/{case_insensitive_glob}"
    lines = spark.read.text(pattern, lineSep="\n", recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("_path"),
        col("_metadata.file_block_start").alias("_split"),
        monotonically_increasing_id().alias("_position"),
        col("value").alias("line_text"),
    )
    return base_path, lines


def _with_fields(lines: DataFrame) -> DataFrame:
    """Split `line_text` into a `_fields` array.

    Generator functions keep the optimizer from re-evaluating the split or the checks in every downstream filter.
    """
    text = col("line_text")
    stripped_text = when(text.endswith("\r"), left(text, length(text) - 1)).otherwise(
        text
    )
    return lines.withColumn("_fields", explode(array(split(stripped_text, ","))))


def _raw_fields(feed: Feed) -> dict[Field, Column]:
    return {
        field: get("_fields", position) for position, field in enumerate(feed.fields)
    }


@cache
def _typed_values(feed: Feed) -> dict[str, Column]:
    return {
        field.name: when(raw_value != "", raw_value.try_cast(field.type))
        for field, raw_value in _raw_fields(feed).items()
    }


@cache
def _first_validation_error(feed: Feed, *, typed: bool) -> Column:
    """Return the reason and column of a split line's first error. If `typed`, reuse the already cast columns."""

    def build_error(reason: str, column: str | None) -> Column:
        return struct(
            lit(reason).alias("reason"), lit(column).cast("string").alias("bad_column")
        )

    raw_values = _raw_fields(feed)
    error = when(size("_fields") != len(feed.fields), build_error("field_count", None))
    for field in sorted(
        feed.fields, key=lambda field: REASONS.index(_reject_reason(field))
    ):
        typed_value = (
            col(field.name) if typed else raw_values[field].try_cast(field.type)
        )
        error = error.when(
            _is_invalid(field, raw_values[field], typed_value),
            build_error(_reject_reason(field), field.name),
        )
    return error


def _reject_reason(field: Field) -> str:
    return {StringType(): "too_long", DateType(): "bad_date"}.get(
        field.type, "bad_integer"
    )


def _is_invalid(field: Field, raw_value: Column, typed_value: Column) -> Column:
    if field.type == StringType():
        return length(raw_value) > field.max_length
    # Casts accept surrounding whitespace and partial dates, so validate the raw format as well.
    if field.type == DateType():
        is_malformed = ~raw_value.rlike(_DATE_PATTERN)
    else:
        # Nearly all integers round-trip to the same string, which is cheaper to check than a regex match.
        is_malformed = (typed_value.cast("string") != raw_value) & ~raw_value.rlike(
            _INTEGER_PATTERN
        )
    return (raw_value != "") & (typed_value.isNull() | is_malformed)
