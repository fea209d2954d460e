"""Arithmetic on epoch milliseconds, independent of the session time zone."""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    convert_timezone,
    date_from_unix_date,
    expr,
    lit,
    pmod,
    regexp_replace,
    timestamp_add,
)

SECOND_MS = 1000
MINUTE_MS = 60 * SECOND_MS
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS


def epoch_ms(iso_timestamp: str) -> int:
    """Convert an ISO 8601 timestamp to epoch milliseconds, assuming UTC if it has no offset."""
    parsed = datetime.datetime.fromisoformat(iso_timestamp)
    return round(
        parsed.replace(tzinfo=parsed.tzinfo or datetime.UTC).timestamp() * SECOND_MS
    )


def floor_div(value: Column, divisor: int) -> Column:
    """Perform exact integer division, rounding down even for negative (pre-1970) values."""
    divisor_col = lit(divisor)
    return call_function("div", value - pmod(value, divisor_col), divisor_col)


def utc_day(ms: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor_div(ms, DAY_MS).cast("int"))


def day_in_zone(ms: Column, time_zone: str) -> Column:
    """Return the date of a timestamp in a named time zone, accounting for daylight saving."""
    utc_timestamp = timestamp_add(
        "MILLISECOND", ms, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    return convert_timezone(lit("UTC"), lit(time_zone), utc_timestamp).cast("date")


def wall_clock_ms(ms: Column, offset_min: Column) -> Column:
    """Shift a timestamp so that reading it as UTC gives the local time at the given offset."""
    return ms + offset_min.cast("long") * MINUTE_MS


def hour_of_day(ms: Column) -> Column:
    """Return the hour, from 0 to 23."""
    return pmod(floor_div(ms, HOUR_MS), lit(24))


def minute_of_hour(ms: Column) -> Column:
    """Return the minute, from 0 to 59."""
    return pmod(floor_div(ms, MINUTE_MS), lit(60))


def second_of_minute(ms: Column) -> Column:
    """Return the whole second, from 0 to 59."""
    return pmod(floor_div(ms, SECOND_MS), lit(60))


def format_month(date: Column) -> Column:
    """Format a date as ``yyyy-MM``."""
    return regexp_replace(date.cast("string"), r"-\d\d$", "")
