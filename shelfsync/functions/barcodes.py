"""GTIN validation and normalization. The barcode field may also contain internal SKUs, placeholders and typos."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import lpad, trim, when

from shelfsync.functions.numbers import int_divide

_GTIN_DIGITS = 14
_GTIN_PATTERN = r"\A([0-9]{8}|[0-9]{12,14})\z"


def _has_valid_check_digit(number: Column) -> Column:
    # The weighted sum is taken modulo 10, so the higher-order digits at each position need no masking.
    weighted_sum = sum(
        int_divide(number, 10**position) * (3 if position % 2 else 1)
        for position in range(_GTIN_DIGITS)
    )
    return weighted_sum % 10 == 0


def barcode_status(barcode: Column) -> Column:
    """Trim a barcode and classify it as `missing`, `not_gtin`, `placeholder`, `bad_check_digit` or `valid`."""
    trimmed = trim(barcode)
    number = trimmed.try_cast("bigint")
    return (
        when(trimmed.isNull() | (trimmed == ""), "missing")
        .when(~trimmed.rlike(_GTIN_PATTERN), "not_gtin")
        .when(number == 0, "placeholder")
        .when(~_has_valid_check_digit(number), "bad_check_digit")
        .otherwise("valid")
    )


def gtin(barcode: Column) -> Column:
    """Zero-pad a valid GTIN to 14 digits for comparison. Return null for any other value."""
    return when(
        barcode_status(barcode) == "valid", lpad(trim(barcode), _GTIN_DIGITS, "0")
    )
