"""UTC arithmetic on TIMESTAMP_NTZ columns, independent of the session time zone."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_add,
    floor,
    hour,
    lit,
    regexp_extract,
    when,
)

_EPOCH = datetime(1970, 1, 1)
_SECONDS_PER_DAY = 86_400

# Capture groups: the local timestamp, then the sign, hours and minutes of its UTC offset.
_ISO_8601 = r"\A(\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d{1,6})?)(?:Z|([+-])([01]\d|2[0-3]):([0-5]\d))?\z"


def timestamp_literal(value: datetime) -> Column:
    """Build a TIMESTAMP_NTZ literal in UTC. Naive datetimes are assumed to be UTC."""
    if value.tzinfo:
        value = value.astimezone(timezone.utc).replace(tzinfo=None)
    return lit(value.isoformat()).cast("timestamp_ntz")


def parse_iso_time(text: Column) -> Column:
    """Parse an ISO 8601 timestamp to UTC. A missing offset means UTC; other formats and invalid dates return null."""
    local_time, sign, hours, minutes = (
        regexp_extract(text, _ISO_8601, group) for group in range(1, 5)
    )
    offset_minutes = (hours.try_cast("int") * 60 + minutes.try_cast("int")) * when(
        sign == "-", -1
    ).otherwise(1)
    return local_time.try_cast("timestamp_ntz") - lit(timedelta(minutes=1)) * coalesce(
        offset_minutes, lit(0)
    )


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional seconds."""
    return (end - start).cast("decimal(24, 6)").cast("double")


def hour_start(timestamp: Column) -> Column:
    """Truncate `timestamp` to the hour."""
    return timestamp.cast("date").cast("timestamp_ntz") + lit(
        timedelta(hours=1)
    ) * hour(timestamp)


def unix_time_to_date(seconds: Column) -> Column:
    """Convert Unix seconds to a UTC date."""
    return date_add(
        lit(_EPOCH.date()), floor(seconds / _SECONDS_PER_DAY).try_cast("int")
    )


def to_unix_time(timestamp: Column) -> Column:
    """Convert `timestamp` to Unix seconds, rounding down."""
    return floor((timestamp - timestamp_literal(_EPOCH)).cast("decimal(24, 6)")).cast(
        "bigint"
    )
