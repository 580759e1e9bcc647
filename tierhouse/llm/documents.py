"""Helpers for keying document rows and passing input columns through an operator."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
)


def sanitize_text(column: str = "text") -> Column:
    """Prepare text for tasks: convert nulls to empty strings and invalid UTF-8 bytes to replacement characters."""
    return coalesce(make_valid_utf8(column), lit(""))


def text_byte_length(column: str = "text") -> Column:
    return coalesce(octet_length(column), lit(0)).cast("long")


def pack_columns(
    df: DataFrame, without: str | None = None, **columns: Column
) -> DataFrame:
    """Nest the input columns in a `row` struct to avoid name collisions with the intermediate `columns`."""
    input_cols = (
        col(f"`{name.replace('`', '``')}`")
        for name in df.columns
        if name.lower() != without
    )
    return df.select(
        struct(*input_cols).alias("row"),
        *(value.alias(name) for name, value in columns.items()),
    )


def unpack_columns(df: DataFrame, *names: str, **columns: Column) -> DataFrame:
    """Flatten the `row` struct and add result columns, replacing any input columns of the same name."""
    result_cols = {**{name: col(name) for name in names}, **columns}
    output_cols = {
        name.lower(): col("row")[name].alias(name)
        for name in df.schema["row"].dataType.names
    }
    output_cols.update({name: value.alias(name) for name, value in result_cols.items()})
    return df.select(*output_cols.values())


@dataclass(frozen=True)
class DocumentKey:
    """Join key for a table with `doc_id` and `text`, used to identify rows in stages that don't carry the text."""

    unique_ids: bool

    @classmethod
    def of(cls, docs: DataFrame) -> DocumentKey:
        n_rows, n_distinct_ids = docs.agg(
            count("*"), count_distinct(col("doc_id").try_cast("long"))
        ).first()
        return cls(n_rows == n_distinct_ids)

    @property
    def key(self) -> Column:
        """`doc_id` if it is unique, otherwise a hash of id and text that only duplicate rows share."""
        return (
            col("doc_id").cast("long")
            if self.unique_ids
            else xxhash64("doc_id", "text")
        )

    def at_most(self, max_copies: int, keyed_df: DataFrame) -> DataFrame:
        """Keep at most `max_copies` rows per `key`. Excess duplicates are dropped before the shuffle."""
        if self.unique_ids:
            return keyed_df
        row_number = F.row_number().over(Window.partitionBy("key").orderBy("key"))
        return (
            keyed_df.withColumn("copy", row_number)
            .where(col("copy") <= max_copies)
            .drop("copy")
        )
