"""Column statistics for profiling raw tables and building the data catalog of curated tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    date_from_unix_date,
    inline,
    length,
    lit,
    struct,
    unix_date,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField

from tierhouse.functions.text import is_blank, is_padded
from tierhouse.sources.frames import create_summary_df, union_all

_STATISTICS = ("row_count", "null_count", "distinct_count", "min_value", "max_value")
_COLUMNS_SCHEMA = "column_no int, table_name string, position int, column_name string, data_type string, description string"


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Profile string, date and integer columns: nulls, exact distinct counts, min and max, blanks and padding."""
    is_string = col("data_type") == StringType().simpleString()
    string_stats = (
        when(is_string, col(name)).alias(name)
        for name in ("blank_count", "padded_count", "max_length")
    )
    return _profile(tables).select(
        "table_name", "column_name", *_STATISTICS, *string_stats
    )


def build_data_catalog(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return each column's position, data type, stored description and summary statistics."""
    return _profile(tables).select(
        "table_name",
        "position",
        "column_name",
        "data_type",
        "description",
        *_STATISTICS,
    )


def _profile(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute column metadata and statistics. Intended for stored tables, since each column is read twice.

    All statistics except the distinct count are aggregated in a single scan. For distinct counts, each task reads
    one column and deduplicates it before the shuffle, without sorting.
    """
    column_metadata, value_dfs, stats_dfs = [], [], []
    for table, df in tables.items():
        indexed_fields = list(enumerate(df.schema, start=len(column_metadata)))
        value_dfs += [
            df.select(lit(idx).alias("column_no"), *_as_text_and_number(field))
            for idx, field in indexed_fields
        ]
        table_stats = df.agg(
            array(*(_column_stats(idx, field) for idx, field in indexed_fields)).alias(
                "columns"
            )
        )
        stats_dfs.append(table_stats.select(inline("columns")))
        column_metadata += [
            (
                idx,
                table,
                position,
                field.name,
                field.dataType.simpleString(),
                field.metadata.get("comment"),
            )
            for position, (idx, field) in enumerate(indexed_fields, start=1)
        ]
    distinct_values = (
        union_all(value_dfs).dropna(how="all", subset=["text", "number"]).distinct()
    )
    return (
        create_summary_df(
            distinct_values.sparkSession, column_metadata, _COLUMNS_SCHEMA
        )
        .join(union_all(stats_dfs), "column_no", "left")
        .join(
            distinct_values.groupBy("column_no").agg(
                count("*").alias("distinct_count")
            ),
            "column_no",
            "left",
        )
        .fillna(0, subset=["distinct_count"])
        .withColumns(
            {
                "min_value": _format_min_max(col("least")),
                "max_value": _format_min_max(col("greatest")),
            }
        )
    )


def _column_stats(column_no: int, field: StructField) -> Column:
    text, number = _as_text_and_number(field)
    return struct(
        lit(column_no).alias("column_no"),
        count("*").alias("row_count"),
        count_if(text.isNull() & number.isNull()).alias("null_count"),
        struct(F.min(text).alias("text"), F.min(number).alias("number")).alias("least"),
        struct(F.max(text).alias("text"), F.max(number).alias("number")).alias(
            "greatest"
        ),
        count_if(is_blank(text)).alias("blank_count"),
        count_if(is_padded(text) & ~is_blank(text)).alias("padded_count"),
        F.max(length(text)).alias("max_length"),
    )


def _as_text_and_number(field: StructField) -> tuple[Column, Column]:
    """Return a field as (string, bigint) columns, with the unused one null, to preserve its type's sort order."""
    value = col(field.name)
    null_literal = lit(None)
    text = value if field.dataType == StringType() else null_literal
    number = {StringType(): null_literal, DateType(): unix_date(value)}.get(
        field.dataType, value
    )
    return text.cast("string").alias("text"), number.cast("bigint").alias("number")


def _format_min_max(bound: Column) -> Column:
    date_string = date_from_unix_date(bound["number"].cast("int")).cast("string")
    is_date = col("data_type") == DateType().simpleString()
    formatted = when(is_date, date_string).otherwise(bound["number"].cast("string"))
    return coalesce(bound["text"], formatted)
