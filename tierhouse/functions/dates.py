"""Cleaning rules for dates, including the CRM's yyyymmdd integer dates."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, last_day, lit, make_date, trunc, when

from tierhouse.functions.amounts import integer_divide


def int_to_date(value: Column) -> Column:
    """Convert an eight-digit yyyymmdd integer to a date, returning null for invalid values.

    Uses arithmetic because format-based parsing costs several times more per row and throws an exception
    for every invalid value.
    """
    year = integer_divide(value, lit(10_000))
    month = integer_divide(value, lit(100)) % 100
    day = value % 100
    in_month = (day <= 28) | (
        day <= dayofmonth(last_day(make_date(year, month, lit(1))))
    )
    in_range = value.between(10_000_101, 99_991_231) & month.between(1, 12) & (day >= 1)
    return when(in_range, when(in_month, make_date(year, month, day)))


def has_date_length(value: Column) -> Column:
    """Return whether the integer is eight characters long as a string, including any minus sign."""
    return value.between(10_000_000, 99_999_999) | value.between(-9_999_999, -1_000_000)


def is_impossible_date(value: Column) -> Column:
    """Return whether the integer has eight characters but is not a valid date, such as 20230229."""
    return has_date_length(value) & int_to_date(value).isNull()


def null_if_after(date_col: Column, max_date: date) -> Column:
    return when(date_col <= lit(max_date), date_col)


def month_start(date_col: Column) -> Column:
    return trunc(date_col, "month")


def age_in_years(birth_date: Column, as_of: date) -> Column:
    """Return the age on `as_of`. A 29 February birthday counts as 1 March in non-leap years."""
    is_before_birthday = (
        F.month(birth_date) * 100 + dayofmonth(birth_date)
        > as_of.month * 100 + as_of.day
    )
    return as_of.year - F.year(birth_date) - is_before_birthday.cast("int")
