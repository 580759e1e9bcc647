"""Cleaning rules for codes, keys and names. Trimming removes spaces only, and strings compare by code point."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    substr,
    substring,
    translate,
    trim,
    try_element_at,
    upper,
    when,
)

UNKNOWN = "n/a"


def is_blank(text: Column) -> Column:
    """Return whether the text is empty or only spaces, or null for null input."""
    return trim(text) == ""


def is_padded(text: Column) -> Column:
    """Return whether the text has leading or trailing spaces, or null for null input."""
    return text != trim(text)


def null_if_blank(text: Column) -> Column:
    return when(~is_blank(text), text)


def _map_code(code: Column, mapping: Mapping[str, str]) -> Column:
    literals = (lit(item) for pair in mapping.items() for item in pair)
    return try_element_at(create_map(*literals), upper(trim(code)))


def decode(code: Column, mapping: Mapping[str, str], default: str = UNKNOWN) -> Column:
    """Map a code to its label, ignoring case and padding. Null and unmapped codes return `default`.

    The keys of `mapping` must be uppercase.
    """
    return coalesce(_map_code(code, mapping), lit(default))


def standardize(
    text: Column, mapping: Mapping[str, str], *, trim_others: bool, blank: str = UNKNOWN
) -> Column:
    """Map known variants to canonical values and keep all others. Null and blank text return `blank`.

    The keys of `mapping` must be uppercase.
    """
    fallback = trim(text) if trim_others else text
    return coalesce(
        _map_code(text, mapping), when(~is_blank(text), fallback), lit(blank)
    )


def strip_prefix(text: Column, prefix: str) -> Column:
    """Remove one leading occurrence of `prefix` (case-sensitive), if present."""
    return when(text.startswith(prefix), substr(text, lit(len(prefix) + 1))).otherwise(
        text
    )


def remove_chars(text: Column, chars: str) -> Column:
    return translate(text, chars, "")


def split_key(key: Column, prefix_length: int) -> tuple[Column, Column]:
    """Split a trimmed composite key into its first `prefix_length` characters and the suffix after the separator."""
    trimmed = trim(key)
    return substring(trimmed, 1, prefix_length), substr(trimmed, lit(prefix_length + 2))


def survivorship(primary: Column, fallback: Column, unknown: str = UNKNOWN) -> Column:
    """Return the primary source's value, or `fallback` if the primary is `unknown` and `fallback` is not null."""
    return when(primary == unknown, coalesce(fallback, primary)).otherwise(primary)
