"""Declarative data-quality rules. Each rule returns the rows or values of a table that violate it."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct, when
from pyspark.sql.types import IntegralType

from tierhouse.functions.amounts import is_inconsistent_amount
from tierhouse.functions.text import is_padded
from tierhouse.operators.joins import fits_broadcast, join_on, unmatched_keys
from tierhouse.sources.frames import union_all
from tierhouse.sources.scratch import materialize


class Rule(Protocol):
    def findings(self, df: DataFrame) -> DataFrame: ...


@dataclass(frozen=True)
class RowRule:
    """Finds the rows for which `offends` is true. Any number of row rules can be counted in a single scan."""

    offends: Column

    def findings(self, df: DataFrame) -> DataFrame:
        return df.where(self.offends)


@dataclass(frozen=True)
class ValueRule:
    """Finds the distinct values of `columns`, with their row counts, among the rows for which `offends` is true."""

    columns: Sequence[str]
    offends: Column

    def findings(self, df: DataFrame) -> DataFrame:
        return (
            df.where(self.offends)
            .groupBy(*self.columns)
            .agg(count("*").alias("row_count"))
        )


@dataclass(frozen=True)
class KeyRule:
    """Finds duplicate values of `column` and, unless it is `nullable`, nulls."""

    column: str
    nullable: bool

    def findings(self, df: DataFrame) -> DataFrame:
        is_duplicate = col("row_count") > 1
        counts = df.groupBy(self.column).agg(count("*").alias("row_count"))
        return counts.where(
            is_duplicate if self.nullable else is_duplicate | col(self.column).isNull()
        )


@dataclass(frozen=True)
class DependencyRule:
    """Finds each `key` with conflicting values in `column` and reports the most frequent one (the smallest on ties)."""

    key: str
    column: str

    def findings(self, df: DataFrame) -> DataFrame:
        value_counts = (
            df.select(self.key, self.column)
            .dropna()
            .groupBy(self.key, self.column)
            .count()
        )
        key_stats = value_counts.groupBy(self.key).agg(
            count("*").alias("value_count"),
            F.sum("count").alias("row_count"),
            min_by(self.column, struct(-col("count"), self.column)).alias(
                "usual_value"
            ),
            F.max("count").alias("usual_rows"),
        )
        return key_stats.where(col("value_count") > 1)


@dataclass(frozen=True)
class ReferenceRule:
    """Finds rows with a foreign key that is missing from its dimension, and adds a violation flag per dimension.

    `links` maps each flag name to its foreign key column and dimension.
    """

    links: Mapping[str, tuple[str, DataFrame]]

    def findings(self, df: DataFrame) -> DataFrame:
        can_broadcast = all(
            fits_broadcast(dimension) for _, dimension in self.links.values()
        )
        flagged = (
            self._flag_unless_known(df) if can_broadcast else self._flag_if_dangling(df)
        )
        return flagged.where(any_of(map(col, self.links)))

    def _flag_unless_known(self, df: DataFrame) -> DataFrame:
        for flag, (key, dimension) in self.links.items():
            dimension_keys = (
                dimension.select(key).distinct().withColumn(flag, lit(False))
            )
            df = join_on(df, dimension_keys, [key]).fillna(True, subset=[flag])
        return df

    def _flag_if_dangling(self, df: DataFrame) -> DataFrame:
        """Check only distinct keys against the dimensions, then flag rows by joining to the few orphan keys."""
        needs_lookup = self._keys_in_doubt(df)
        masked_keys = (
            when(condition, col(key)).alias(key)
            for key, condition in needs_lookup.items()
        )
        foreign_keys = (
            df.where(any_of(needs_lookup.values()))
            .select(*masked_keys)
            .unpivot([], list(needs_lookup), "link", "value")
        )
        dimension_keys = union_all(
            dimension.where(needs_lookup[key]).unpivot([], key, "link", "value")
            for key, dimension in self.links.values()
        )
        orphan_keys = materialize(
            unmatched_keys(foreign_keys, dimension_keys), "dangling-keys"
        )
        for flag, (key, _) in self.links.items():
            orphan_flags = orphan_keys.where(col("link") == key).select(
                col("value").alias(key), lit(True).alias(flag)
            )
            df = join_on(df, orphan_flags, [key]).withColumn(
                flag, coalesce(flag, col(key).isNull())
            )
        return df

    def _keys_in_doubt(self, df: DataFrame) -> dict[str, Column]:
        """Return a predicate per key column that selects the values to look up in the dimension.

        If the dimension's keys are contiguous integers, any value between their minimum and maximum is valid.
        Parquet statistics then let the scan skip row groups that contain only values in that range.
        """
        needs_lookup = {key: lit(True) for key, _ in self.links.values()}
        dimension_keys = union_all(
            dimension.unpivot([], key, "link", "value")
            for key, dimension in self.links.values()
        )
        fields = [dimension_keys.schema["value"], *df.select(*needs_lookup).schema]
        if all(isinstance(field.dataType, IntegralType) for field in fields):
            key_ranges = (
                dimension_keys.dropna()
                .distinct()
                .groupBy("link")
                .agg(F.min("value"), F.max("value"), count("*"))
            )
            for key, min_key, max_key, key_count in key_ranges.collect():
                if key_count == max_key - min_key + 1:
                    needs_lookup[key] = ~col(key).between(min_key, max_key)
        return needs_lookup


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions)


def any_earlier(columns: Sequence[str], than: str) -> Column:
    """Return whether any of `columns` is earlier than the column `than`. Comparisons with null never match."""
    return any_of(col(name) < col(than) for name in columns)


def unique(column: str) -> KeyRule:
    return KeyRule(column, nullable=True)


def unique_not_null(column: str) -> KeyRule:
    return KeyRule(column, nullable=False)


def not_null(*columns: str) -> RowRule:
    return RowRule(any_of(col(name).isNull() for name in columns))


def trimmed(*columns: str) -> RowRule:
    """Require values to have no leading or trailing spaces."""
    return RowRule(any_of(is_padded(col(name)) for name in columns))


def domain(column: str, allowed: Iterable[str] = ()) -> ValueRule:
    """Report the column's values that are not in `allowed`, including null."""
    return ValueRule([column], ~coalesce(col(column).isin(*allowed), lit(False)))


def non_negative_not_null(column: str) -> RowRule:
    return RowRule(col(column).isNull() | (col(column) < 0))


def ordered(first: str, *later_columns: str) -> RowRule:
    """Require that none of `later_columns` is earlier than `first`."""
    return RowRule(any_earlier(later_columns, than=first))


def valid_int_date(column: str, min_date: int, max_date: int) -> RowRule:
    """Require a yyyymmdd integer to be within the eight-digit bounds, which also rejects zero and wrong lengths."""
    return RowRule(~col(column).between(min_date, max_date))


def consistent_amount(sales: str, quantity: str, price: str) -> RowRule:
    """Require the sales amount to equal quantity times price, and all three to be positive."""
    return RowRule(is_inconsistent_amount(col(sales), col(quantity), col(price)))


def date_between(column: str, min_date: date, max_date: date) -> ValueRule:
    return ValueRule([column], ~col(column).between(lit(min_date), lit(max_date)))


def functional_dependency(key: str, column: str) -> DependencyRule:
    """Require rows with the same `key` to have the same value in `column`, ignoring nulls."""
    return DependencyRule(key, column)


def references(**links: tuple[str, DataFrame]) -> ReferenceRule:
    return ReferenceRule(links)
