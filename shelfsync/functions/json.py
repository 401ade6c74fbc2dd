"""Strict JSON parsing. By default, Spark accepts single quotes, NaN and trailing content."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    lit,
    regexp_substr,
    transform,
    when,
)

# The corrupt-record field, which Spark populates when it recovers from a parse error.
_ERROR_FIELD = "recovered"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": _ERROR_FIELD,
}

# Input is parsed as the array `[text, sentinel]`. The sentinel is the second element only if the input is
# exactly one JSON value.
_SENTINEL_FIELD = "shelfsync_end_of_text"
_SENTINEL_JSON = f'{{"{_SENTINEL_FIELD}":true}}'


def _append_sentinel(text: Column) -> Column:
    return concat(lit("["), text, lit(f",{_SENTINEL_JSON}]"))


def parse_object(text: Column, fields_ddl: str) -> Column:
    """Parse `text` into a struct with schema `fields_ddl`. Return null unless it is exactly one JSON object.

    A type mismatch sets the field to null. Spark recovers from some syntax errors in the same way, so the
    few inputs that trigger any parse error are revalidated.
    """

    def extract_if_valid(parsed: Column) -> Column:
        has_sentinel = get(parsed["entries"], 1)[_SENTINEL_FIELD]
        return when(
            has_sentinel & (parsed[_ERROR_FIELD].isNull() | is_json(text)),
            get(parsed["entries"], 0),
        )

    document = concat(lit('{"entries":'), _append_sentinel(text), lit("}"))
    schema = f"entries array<struct<{fields_ddl}, {_SENTINEL_FIELD} boolean>>, {_ERROR_FIELD} string"
    # `transform` binds the parsed value to a lambda variable, so all references share one `from_json` evaluation.
    return get(
        transform(
            array(from_json(document, schema, _STRICT_JSON_OPTIONS)), extract_if_valid
        ),
        0,
    )


def is_json(text: Column) -> Column:
    """Return whether `text` is exactly one JSON value. The result is never null."""
    return get(
        from_json(_append_sentinel(text), "array<string>", _STRICT_JSON_OPTIONS), 1
    ).eqNullSafe(_SENTINEL_JSON)


def json_type(text: Column) -> Column:
    """Infer the type of a valid JSON value from its first non-whitespace character."""
    first_char = regexp_substr(text, lit(r"\S"))
    return (
        when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(first_char.isin("t", "f"), "boolean")
        .when(first_char == "n", "null")
        .otherwise("number")
    )


def json_integer(value: Column) -> Column:
    """Cast a JSON field read as a string to bigint. Quoted integers are accepted; non-integers become null."""
    number = value.try_cast("bigint")
    # The cast alone would also accept whitespace, a plus sign and leading zeros.
    return when((number.cast("string") == value) | (value == "-0"), number)
