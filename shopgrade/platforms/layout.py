"""Schema types that describe the fields read from a platform's JSON documents.

A layout is a `ScalarKind`, a dict mapping object keys to layouts, a `ListOf`, a `MapOf`, or a tuple of alternatives.
"""

from dataclasses import dataclass
from enum import Enum, auto


class ScalarKind(Enum):
    """Scalar field types.

    `ANY` preserves the JSON type, while `TEXT` is read as a string regardless of type. `DAY` is a value starting with
    YYYYMMDD and is required: its parent object is invalid without it.
    """

    ANY = auto()
    TEXT = auto()
    DECIMAL = auto()
    INTEGER = auto()
    DATE = auto()
    DAY = auto()


@dataclass(frozen=True)
class ListOf:
    """A JSON array."""

    item: "Layout"


@dataclass(frozen=True)
class MapOf:
    """A JSON object with dynamic keys, treated as an array of its values ordered by key."""

    item: "Layout"


Layout = ScalarKind | ListOf | MapOf | dict[str, "Layout"] | tuple["Layout", ...]


def get_container_layouts(layout: Layout) -> dict[str, Layout]:
    """Return the array and object layouts that `layout` allows, keyed by their opening JSON bracket."""
    options = (
        ()
        if isinstance(layout, ScalarKind)
        else layout if isinstance(layout, tuple) else (layout,)
    )
    return {"[" if isinstance(option, ListOf) else "{": option for option in options}


def to_ddl_fields(layout: dict[str, Layout]) -> str:
    """Convert an object layout to DDL struct fields: STRING where the JSON type is irrelevant, otherwise VARIANT."""
    string_kinds = (
        ScalarKind.TEXT,
        ScalarKind.DECIMAL,
        ScalarKind.DATE,
        ScalarKind.DAY,
    )
    return ", ".join(
        f"{key} {'string' if field_layout in string_kinds else 'variant'}"
        for key, field_layout in layout.items()
    )
