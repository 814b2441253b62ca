"""Base types and helpers shared by all platform modules."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, isnull, when

from shopgrade.platforms.layout import Layout


@dataclass(frozen=True)
class Platform:
    """A snapshot source, with its layout, parser and validator.

    Attributes:
        code: Platform identifier used in gold tables, cursors and requests.
        folders: Folders that hold its snapshots, in priority order.
        layout: Schema covering every key read from its documents.
        read: Converts a parsed document, or a chunk of one, into typed content, with null marking unparseable
            values. Data taken from JSON arrays must stay in arrays so that per-chunk results can be concatenated.
        check: Returns the rejection reason for that content, or null if it is valid.
    """

    code: str
    folders: tuple[str, ...]
    layout: dict[str, Layout] = field(compare=False)
    read: Callable[[Column], Column]
    check: Callable[[Column], Column]


@dataclass(frozen=True)
class Extract:
    """A dataset extracted from a platform's accepted snapshots; `rows` maps each one's content to an array of structs."""

    name: str
    platform: Platform
    rows: Callable[[Column], Column]


def get_rejection_reason(**conditions: Column) -> Column:
    """Return the name of the first rejection condition that is true, or null if none is."""
    return coalesce(
        *[when(condition, reason) for reason, condition in conditions.items()]
    )


def has_invalid_numbers(record: Column, fields: Iterable[str]) -> Column:
    """Return whether any of the given numeric struct fields failed to parse."""
    return reduce(or_, [isnull(record[name]) for name in fields])


def upload_time() -> Column:
    """Return the snapshot's upload time, the fallback for a missing fetch time that keeps keys stable across reloads."""
    return col("updated_at")
