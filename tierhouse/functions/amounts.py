"""Cleaning rules for amounts and quantities. Uses 64-bit arithmetic because multiplication can overflow 32 bits."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, coalesce, lit, try_multiply, when


def fill_null(value: Column, default: int = 0) -> Column:
    return coalesce(value, lit(default))


def total(value: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return fill_null(F.sum(value))


def integer_divide(dividend: Column, divisor: Column) -> Column:
    """Integer division that truncates toward zero."""
    return call_function("div", dividend, divisor)


def line_amount(quantity: Column, price: Column) -> Column:
    """Return quantity times absolute price, treating a negative price as a sign error."""
    return quantity.cast("bigint") * F.abs(price.cast("bigint"))


def repair_amount(sales: Column, quantity: Column, price: Column) -> Column:
    """Return quantity times absolute price. If either is null, fall back to the source amount when positive."""
    return coalesce(line_amount(quantity, price), when(sales > 0, sales))


def repair_price(sales: Column, quantity: Column, price: Column) -> Column:
    """Return the source price if positive, otherwise the source amount per unit, truncated toward zero."""
    return when(price > 0, price).when(quantity != 0, integer_divide(sales, quantity))


def is_inconsistent_amount(sales: Column, quantity: Column, price: Column) -> Column:
    """Return whether any input is null or non-positive, or the amount isn't quantity times price. Never null."""
    is_valid = (
        (quantity > 0)
        & (price > 0)
        & (sales == try_multiply(quantity.cast("bigint"), price))
    )
    return ~coalesce(is_valid, lit(False))
