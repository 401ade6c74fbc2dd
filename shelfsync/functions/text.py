"""String helpers for IDs, names and URLs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_replace,
    split,
    substring,
    trim,
    when,
)

from shelfsync.schemas import MISSING_ID

_WHITESPACE_PATTERN = r"[ \t\r\n]"


def to_platform_id(raw_id: Column) -> Column:
    """Convert a numeric marketplace ID to the catalog's `platform_id`, using `MISSING_ID` for nulls."""
    return coalesce(raw_id.cast("string"), lit(MISSING_ID))


def has_id() -> Column:
    """Return whether a product row has a real ID rather than the placeholder shared by listings without one."""
    return col("platform_id") != MISSING_ID


def null_if_empty(text: Column) -> Column:
    """Convert empty strings to null."""
    return when(text != "", text)


def first_non_empty(values: Column) -> Column:
    """Return the first array element that is neither null nor empty."""
    return get(array_remove(array_compact(values), ""), 0)


def is_blank(text: Column) -> Column:
    """Return whether `text` is empty or contains only spaces, tabs and line breaks."""
    return text.rlike(rf"\A{_WHITESPACE_PATTERN}*\z")


def fold_name(name: Column) -> Column:
    """Lowercase a name and normalize its whitespace so that listings match regardless of case and spacing."""
    return trim(regexp_replace(lower(name), f"{_WHITESPACE_PATTERN}+", " "))


def name_words(name: Column) -> Column:
    """Split a normalized name into distinct words. Return an empty array for a null or empty name."""
    return array_remove(array_distinct(split(coalesce(name, lit("")), " ")), "")


def truncate_text(text: Column, length: int) -> Column:
    """Truncate `text` for display and append an ellipsis. Null or empty values become `None...`."""
    return concat(
        coalesce(substring(null_if_empty(text), 1, length), lit("None")), lit("...")
    )
