"""Integer arithmetic that stays exact beyond the 53-bit precision of a double."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import call_function, lit, when


def int_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide two integers, truncating towards zero."""
    return call_function("div", dividend, lit(divisor))


def pages_needed(record_count: Column, page_size: Column) -> Column:
    """Return the page count for `record_count` records. An empty catalog still produces one response page."""
    return when(record_count > 0, int_divide(record_count - 1, page_size) + 1).when(
        record_count <= 0, 1
    )
