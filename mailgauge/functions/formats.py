"""Format timestamps and durations for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    lit,
    lpad,
    pmod,
    rtrim,
    when,
)

from mailgauge.functions import clock


def format_iso_timestamp(ms: Column) -> Column:
    """Format a timestamp in UTC, e.g. ``2024-05-10T13:51:00Z``, with milliseconds if nonzero."""
    return concat(_format_datetime(ms, "T"), _format_millis(ms), lit("Z"))


def format_local_timestamp(ms: Column, offset_min: Column) -> Column:
    """Format a timestamp as local time with its UTC offset, e.g. ``2024-03-05 19:23:00-08:00``."""
    abs_offset = F.abs(offset_min)
    sign = when(offset_min < 0, "-").otherwise("+")
    offset = format_string(
        "%s%02d:%02d", sign, clock.floor_div(abs_offset, 60), abs_offset % 60
    )
    return concat(_format_datetime(clock.wall_clock_ms(ms, offset_min), " "), offset)


def format_iso_duration(ms: Column) -> Column:
    """Format a positive duration without zero components, e.g. ``PT3M56S`` or ``PT0.004S``."""
    hours = clock.floor_div(ms, clock.HOUR_MS)
    minutes = clock.minute_of_hour(ms)
    fraction = rtrim(_format_millis(ms), lit("0"))
    seconds = concat(clock.second_of_minute(ms).cast("string"), fraction)
    return concat_ws(
        "",
        lit("PT"),
        when(hours > 0, concat(hours.cast("string"), lit("H"))),
        when(minutes > 0, concat(minutes.cast("string"), lit("M"))),
        when(ms % clock.MINUTE_MS > 0, concat(seconds, lit("S"))),
    )


def format_clock_duration(ms: Column) -> Column:
    """Format a positive duration truncated to whole seconds, e.g. ``0:03:56``."""
    hours = clock.floor_div(ms, clock.HOUR_MS)
    return concat(hours.cast("string"), _format_minutes_seconds(ms))


def _format_datetime(ms: Column, separator: str) -> Column:
    return concat(
        clock.utc_day(ms).cast("string"),
        lit(separator),
        _zero_pad(clock.hour_of_day(ms), 2),
        _format_minutes_seconds(ms),
    )


def _format_minutes_seconds(ms: Column) -> Column:
    minutes = clock.minute_of_hour(ms)
    seconds = clock.second_of_minute(ms)
    return concat(lit(":"), _zero_pad(minutes, 2), lit(":"), _zero_pad(seconds, 2))


def _format_millis(ms: Column) -> Column:
    millis = pmod(ms, lit(clock.SECOND_MS))
    return when(millis > 0, concat(lit("."), _zero_pad(millis, 3))).otherwise("")


def _zero_pad(number: Column, width: int) -> Column:
    return lpad(number.cast("string"), width, "0")
