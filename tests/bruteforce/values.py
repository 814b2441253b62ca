"""Scalar parsers and aggregation helpers. Each parser returns None for invalid input."""

import math
import re
from collections import defaultdict
from datetime import UTC, date, datetime
from email.utils import parsedate_to_datetime


def is_empty(value):
    return value is None or value == ""


def text(value):
    return "" if value is None else str(value)


def decimal(value):
    if is_empty(value):
        return 0.0
    if re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", str(value).strip(), re.ASCII
    ):
        return float(value) if math.isfinite(float(value)) else None
    return None


def integer(value):
    if is_empty(value):
        return 0
    if type(value) in (int, float) or re.fullmatch(
        r"[+-]?\d+", str(value).strip(), re.ASCII
    ):
        return int(value) if -(2**63) <= int(value) < 2**63 else None
    return None


def _date_from_match(match):
    try:
        return date(*map(int, match.groups())) if match else None
    except ValueError:
        return None


def parse_compact_date(value):
    return _date_from_match(re.fullmatch(r"(\d{4})(\d\d)(\d\d)", text(value)))


def period(value):
    return parse_compact_date(text(value) + "01")


def _parse_timestamp_text(value):
    stripped = text(value).strip()
    parse = (
        datetime.fromisoformat
        if re.match(r"\d{4}-\d\d-\d\d|\d{8}$", stripped)
        else parsedate_to_datetime
    )
    try:
        return parse(stripped)
    except ValueError:
        return None


def day(value):
    if match := re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", text(value).strip()[:10]):
        return _date_from_match(match)
    timestamp = _parse_timestamp_text(value)
    return timestamp and timestamp.date()


def parse_utc_timestamp(value):
    timestamp = _parse_timestamp_text(value)
    return timestamp and timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(
        UTC
    )


def months_between(start, end):
    return (end.year - start.year) * 12 + end.month - start.month


def clamp_to_unit_interval(value):
    return min(1.0, max(0.0, value))


def safe_divide(numerator, denominator):
    return numerator / denominator if denominator else 0.0


def groups(rows, *columns):
    """Group rows by the given columns. Keys are scalars for one column and tuples for several."""
    grouped = defaultdict(list)
    for row in rows:
        key = tuple(row[name] for name in columns)
        grouped[key if len(columns) > 1 else key[0]].append(row)
    return grouped


def column_sum(rows, name):
    return sum(row[name] for row in rows)
