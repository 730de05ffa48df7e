"""Helpers for the date and time formats in the source data. All are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    day,
    hour,
    left,
    length,
    lit,
    make_timestamp_ntz,
    month,
    pmod,
    regexp_extract_all,
    struct,
    substring_index,
    to_date,
    when,
    year,
)

from starmill.functions.lists import SEPARATOR

MINUTES_PER_DAY = 24 * 60

UNKNOWN_PERIOD = "unknown"

_TIMESTAMP_PATTERN = r"(?!0000)\d\d\d\d-\d\d-\d\d (?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
# Matches once per separator and captures the following element only if it is a well-formed timestamp.
_LIST_ELEMENT_PATTERN = rf"{SEPARATOR}({_TIMESTAMP_PATTERN}(?={SEPARATOR}|\z))?"
_TIME_PATTERN = r"(?:[01]?\d|2[0-3]):[0-5]?\d"
_OPENING_HOURS_PATTERN = rf"\A{_TIME_PATTERN}-{_TIME_PATTERN}\z"


def split_timestamps(packed: Column | str) -> Column:
    """Split a delimited string, replacing elements that don't exactly match yyyy-MM-dd HH:mm:ss with empty strings.

    Splitting and validation happen in a single pass.
    """
    return regexp_extract_all(
        concat(lit(SEPARATOR), packed), lit(_LIST_ELEMENT_PATTERN), 1
    )


def stamp_date(piece: Column) -> Column:
    """Return the date of a `split_timestamps` element, or null if it is empty or not a valid calendar date."""
    return piece.try_cast("date")


def stamp_minute(piece: Column) -> Column:
    """Return the minutes since midnight for a `split_timestamps` element."""
    return piece.substr(12, 2).try_cast("int") * 60 + piece.substr(15, 2).try_cast(
        "int"
    )


def hour_start(stamp: Column | str) -> Column:
    """Truncate a TIMESTAMP_NTZ to the hour. `date_trunc` would shift it at daylight saving transitions."""
    zero = lit(0)
    return make_timestamp_ntz(
        year(stamp), month(stamp), day(stamp), hour(stamp), zero, zero
    )


def month_label(date: Column | str) -> Column:
    """Format a date as yyyy-MM, or return 'unknown' for null."""
    date_str = to_date(date).cast("string")
    return coalesce(left(date_str, length(date_str) - len("-dd")), lit(UNKNOWN_PERIOD))


def opening_interval(text: Column) -> Column:
    """Parse 'H:M-H:M' opening hours into a struct of `open_minute` and `minutes_open`, or null if malformed.

    A closing time at or before the opening time falls on the next day, so '18:0-2:0' lasts
    480 minutes and '0:0-0:0' lasts the whole day.
    """
    open_minute, close_minute = (
        _parse_minute_of_day(substring_index(text, "-", side)) for side in (1, -1)
    )
    duration = pmod(close_minute - open_minute - 1, MINUTES_PER_DAY) + 1
    return when(
        text.rlike(_OPENING_HOURS_PATTERN),
        struct(open_minute.alias("open_minute"), duration.alias("minutes_open")),
    )


def _parse_minute_of_day(time_str: Column) -> Column:
    return substring_index(time_str, ":", 1).cast("int") * 60 + substring_index(
        time_str, ":", -1
    ).cast("int")
