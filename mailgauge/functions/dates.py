"""Column expressions for parsing the Date header."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    length,
    lit,
    map_from_arrays,
    regexp_replace,
    split,
    struct,
    try_element_at,
    unix_date,
    when,
)

from mailgauge.functions.arrays import let
from mailgauge.functions.clock import DAY_MS, HOUR_MS, MINUTE_MS, SECOND_MS
from mailgauge.functions.headers import ascii_lower

MONTHS = (
    "jan",
    "feb",
    "mar",
    "apr",
    "may",
    "jun",
    "jul",
    "aug",
    "sep",
    "oct",
    "nov",
    "dec",
)

# RFC 5322 time zone names and their UTC offsets.
NAMED_ZONES = {
    "UT": "+0000",
    "GMT": "+0000",
    "EST": "-0500",
    "EDT": "-0400",
    "CST": "-0600",
    "CDT": "-0500",
    "MST": "-0700",
    "MDT": "-0600",
    "PST": "-0800",
    "PDT": "-0700",
}

# Capture groups: day, month, year, hour, minute, second, zone.
_DATE_PATTERN = (
    r"(?is)\A\s*(?:[a-z]+,\s+)?"
    rf"(\d\d?)\s+({'|'.join(MONTHS)})\s+(?!0000)(\d{{4}}|\d\d)\s+"
    r"([01]\d|2[0-3]):([0-5]\d)(?::([0-5]\d))?\s+"
    rf"([+-](?:[01]\d|2[0-3])[0-5]\d|{'|'.join(NAMED_ZONES)})"
    r"(?:\s+\((?:[^()]++|\([^()]*+\))*+\))?\s*\z"
)


def parse_date(header_value: Column) -> Column:
    """Parse a Date header value into ``struct<sent_ms, tz_offset_min, sent_day>``.

    ``sent_day`` is the date as written. Missing, invalid or unrecognized dates yield null.
    """
    # Unrecognized text matches the second alternative, which leaves all capture groups empty.
    parts = ascii_lower(
        regexp_replace(header_value, rf"{_DATE_PATTERN}|\A.*", "$1 $2 $3 $4 $5 0$6 $7")
    )
    return let(split(parts, " "), _build_sent_time)


def _build_sent_time(parts: Column) -> Column:
    day, month, year, hour, minute, second, time_zone = (
        parts[index] for index in range(7)
    )
    month_number = array_position(lit(list(MONTHS)), month).cast("string")
    sent_day = concat_ws("-", _expand_year(year), month_number, day).try_cast("date")
    offset_min = _offset_minutes(time_zone)
    sent_ms = (
        unix_date(sent_day).cast("long") * DAY_MS
        + hour.cast("int") * HOUR_MS
        + (minute.cast("int") - offset_min) * MINUTE_MS
        + second.cast("int") * SECOND_MS
    )
    parsed = struct(
        sent_ms.alias("sent_ms"),
        offset_min.alias("tz_offset_min"),
        sent_day.alias("sent_day"),
    )
    return when(sent_day.isNotNull(), parsed)


def _expand_year(year: Column) -> Column:
    century = when(length(year) == 4, "").when(year < "50", "20").otherwise("19")
    return concat(century, year)


def _offset_minutes(time_zone: Column) -> Column:
    zone_names = [name.lower() for name in NAMED_ZONES]
    zone_offsets = map_from_arrays(lit(zone_names), lit(list(NAMED_ZONES.values())))
    hhmm = coalesce(try_element_at(zone_offsets, time_zone), time_zone).cast("int")
    return (hhmm / 100).cast("int") * 60 + hhmm % 100
