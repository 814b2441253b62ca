"""Parsing of dates, months and timestamps from strings. All results are independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    date_from_unix_date,
    floor,
    lit,
    make_date,
    regexp_extract,
    regexp_replace,
    substring,
    timestamp_micros,
    trunc,
    try_to_date,
    try_to_timestamp,
    unix_micros,
    upper,
    when,
)

from shopgrade.functions.text import PADDING, is_empty, map_lookup

MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

_YEAR = r"(?!0000)\d{4}"
_ISO_DAY = rf"{_YEAR}-(?:\d\d-\d\d|\d\d?-\d\d?(?={PADDING}\z))"
_COMPACT_DAY = rf"{_YEAR}\d{{4}}(?={PADDING}\z)"
_COMMENT = r"(?:\s*\([^()]*\))?"
_RFC_TIME = rf"\s+(?:[01]?\d|2[0-3]):[0-5]\d(?::[0-5]\d)?\s*(?:[+-]\d{{4}}|[A-Za-z]{{1,3}})?{_COMMENT}"
_RFC_DAY = rf"\d\d?\s+[A-Za-z]{{3}}\s+(?:{_YEAR}|1?\d\d)(?={_RFC_TIME}{PADDING}\z)"
_RFC_WEEKDAY = rf"(?:(?i:Mon|Tue|Wed|Thu|Fri|Sat|Sun)\s*,\s*(?={_RFC_DAY}))?"

_ANY_DAY = rf"^{PADDING}{_RFC_WEEKDAY}({_ISO_DAY}|{_COMPACT_DAY}|{_RFC_DAY})"
_DAY_FORMAT = "[yyyy-M-d][d MMM yyyy][yyyyMMdd]"

# RFC 2822 named time zones, in hours behind UTC. Per the RFC, single-letter zones are treated as UTC.
_UTC_OFFSET_HOURS_WEST = {
    "EDT": 4,
    "EST": 5,
    "CDT": 5,
    "CST": 6,
    "MDT": 6,
    "MST": 7,
    "PDT": 7,
    "PST": 8,
}

# Capture groups of `_ANY_TIMESTAMP`: date, hour, minute, second, fraction, offset and zone name.
_TIME = r"(\d\d|\d(?=:))(?::?(\d\d)(?::?(\d\d)(?:[.,](\d{1,6})\d*)?)?)?"
_ZONE = r"(?:([+-]\d\d(?::?\d\d)?)|((?i:UTC?|GMT|[ECMP][DS]T|[A-IK-Z])))?"
_TIMESTAMP_DAY = rf"{_YEAR}(?:-\d\d-\d\d|\d{{4}})|{_RFC_DAY}"
_ANY_TIMESTAMP = rf"^{PADDING}{_RFC_WEEKDAY}({_TIMESTAMP_DAY})(?:(?:T|\s+){_TIME}\s*{_ZONE}{_COMMENT})?{PADDING}\z"
_TIMESTAMP_FORMAT = f"{_DAY_FORMAT}/[H]:[mm]:[ss].[SSSSSS][XXX][XX][X]['Z']"

# Fast path for the most common formats: a cast is ten times faster than a format with optional sections.
_PLAIN_DAY = rf"^{_YEAR}-\d\d-\d\d"
_PLAIN_TIMESTAMP = rf"{_PLAIN_DAY}[T ]\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:?\d\d)\z"


def is_period(text: Column) -> Column:
    """Return whether the string is a valid six-digit YYYYMM period."""
    return text.rlike(rf"^{_YEAR}(?:0[1-9]|1[0-2])\z")


def parse_period(text: Column) -> Column:
    """Parse YYYYMM as the first day of that month. Return null for any other input."""
    year = substring(text, 1, 4).try_cast("int")
    month = substring(text, 5, 2).try_cast("int")
    return when(is_period(text), make_date(year, month, lit(1)))


def parse_compact_date(text: Column) -> Column:
    """Parse an eight-digit YYYYMMDD string as a date. Return null for any other input."""
    iso_text = concat_ws(
        "-", substring(text, 1, 4), substring(text, 5, 2), substring(text, 7, 2)
    )
    return when(text.rlike(rf"^{_YEAR}\d{{4}}\z"), iso_text.try_cast("date"))


def _normalize_rfc_date(text: Column) -> Column:
    """Collapse whitespace in an RFC 2822 date and expand short years to four digits as the RFC specifies."""
    single_spaced = regexp_replace(text, r"\s+", " ")
    with_2000s_expanded = regexp_replace(
        single_spaced, r" (?:([0-4]\d)|1(\d\d))\b", " 20$1$2"
    )
    return regexp_replace(with_2000s_expanded, r" (\d\d)\b", " 19$1")


def parse_date(text: Column) -> Column:
    """Parse a year-month-day, YYYYMMDD or RFC 2822 string as a date. Return null for empty or invalid input.

    Trailing text is allowed after a zero-padded YYYY-MM-DD date, but not after an unpadded one.
    UTC offsets are ignored, so a late-night sale stays in the shop's local month.
    """
    fast_path = substring(text, 1, 10).try_cast("date")
    fallback = try_to_date(
        _normalize_rfc_date(regexp_extract(text, _ANY_DAY, 1)), _DAY_FORMAT
    )
    return when(text.rlike(_PLAIN_DAY), fast_path).when(text.rlike(_ANY_DAY), fallback)


def classify_date_format(text: Column, parsed_date: Column) -> Column:
    """Classify a date string as empty, unreadable, iso, compact or rfc, given its `parse_date` result."""
    return (
        when(is_empty(text), "empty")
        .when(parsed_date.isNull(), "unreadable")
        .when(text.rlike(f"^{PADDING}{_ISO_DAY}"), "iso")
        .when(text.rlike(f"^{PADDING}{_COMPACT_DAY}"), "compact")
        .otherwise("rfc")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601, YYYYMMDD or RFC 2822 string as a timestamp. Return null for empty or invalid input.

    A date without a time defaults to midnight, and epoch seconds are not supported. A time without an offset defaults
    to UTC: a `Z` is appended during normalization, and the format ignores it after an explicit offset.
    """
    normalized = _normalize_rfc_date(
        regexp_replace(text, _ANY_TIMESTAMP, "$1/$2:$3:$4.$5$6Z")
    )
    zone = upper(regexp_extract(text, _ANY_TIMESTAMP, 7))
    offset_micros = (
        coalesce(map_lookup(zone, _UTC_OFFSET_HOURS_WEST), lit(0)) * MICROS_PER_HOUR
    )
    fallback = timestamp_micros(
        unix_micros(try_to_timestamp(normalized, lit(_TIMESTAMP_FORMAT)))
        + offset_micros
    )
    return when(text.rlike(_PLAIN_TIMESTAMP), text.try_cast("timestamp")).when(
        text.rlike(_ANY_TIMESTAMP), fallback
    )


def time_bucket(instant: Column, bucket_micros: int) -> Column:
    """Return the index of the timestamp's bucket, counting buckets of `bucket_micros` microseconds from the epoch."""
    return floor(unix_micros(instant) / bucket_micros)


def utc_day(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(time_bucket(instant, MICROS_PER_DAY).cast("int"))


def subtract_days(instant: Column, days: int) -> Column:
    """Subtract `days` 24-hour days from a timestamp."""
    return timestamp_micros(unix_micros(instant) - days * MICROS_PER_DAY)


def days_between(start: Column, end: Column) -> Column:
    """Return the elapsed time from `start` to `end` in fractional 24-hour days."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_DAY


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_index(date_col: Column | str) -> Column:
    """Return a sequential calendar month index for range and adjacency checks."""
    return F.year(date_col) * 12 + F.month(date_col)
