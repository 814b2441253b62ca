"""Helpers for reading loosely typed JSON through Spark's VARIANT type.

VARIANT preserves distinctions that a fixed schema would lose: 0 versus "0", and a missing key versus JSON null.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    from_json,
    get,
    is_variant_null,
    isnotnull,
    lit,
    map_values,
    schema_of_variant,
    to_json,
    transform,
    try_parse_json,
    try_variant_get,
    when,
)

from shopgrade.functions.arrays import let
from shopgrade.functions.dates import parse_timestamp
from shopgrade.functions.numbers import parse_integer

# Matches the falsy JSON values as Spark serializes them.
_FALSY = r'^(?:null|""|0|-?0\.0|false|\[]|\{})\z'

# Spark stops parsing after the first value and would accept `{} junk`. To detect trailing content, the body is wrapped
# in an array followed by a sentinel, and is valid only if the parser reaches the sentinel. The sentinel is random, so
# no body can contain it.
_END_SENTINEL = f"end_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# In a chunk of a large document, an object with this key is a placeholder for a list. The key's value is used to look
# up the chunk's elements in the `CHUNKED_LISTS` map column. That column is null for documents that are not chunked.
STUB_KEY = f"cut_{uuid.uuid4().hex}"
CHUNKED_LISTS = "cut_lists"


def _append_end_sentinel(body: Column) -> Column:
    return concat(lit("["), body, lit(f',{{"{_END_SENTINEL}":true}}]'))


def parse_document(body: Column) -> Column:
    """Parse a string holding exactly one JSON object. Return null for other input or a VARIANT over 128 MiB."""

    def unwrap(wrapped: Column) -> Column:
        return when(
            value_at(wrapped, f"$[1].{_END_SENTINEL}").isNotNull()
            & is_object(wrapped, "$[0]"),
            value_at(wrapped, "$[0]"),
        )

    return let(try_parse_json(_append_end_sentinel(body)), unwrap)


def is_document(body: Column) -> Column:
    """Check whether a string of any size is exactly one JSON object, without materializing its contents."""
    wrapped = from_json(
        _append_end_sentinel(body),
        f"array<struct<{_END_SENTINEL}: boolean>>",
        _STRICT_JSON_OPTIONS,
    )
    return (body.rlike(r"^[ \t\r\n]*+\{") & get(wrapped, 1)[_END_SENTINEL]).eqNullSafe(
        True
    )


def value_at(parent: Column, path: str) -> Column:
    """Return the VARIANT at `path`, or SQL null if it is missing."""
    return try_variant_get(parent, path, "variant")


def text_at(parent: Column, path: str = "$") -> Column:
    """Return the value at `path` cast to a string (numbers included), or null if it is missing or JSON null."""
    return try_variant_get(parent, path, "string")


def timestamp_at(parent: Column, path: str = "$") -> Column:
    """Parse the timestamp at `path`, returning null if it is empty or unparseable."""
    return let(text_at(parent, path), parse_timestamp)


def is_object(parent: Column, path: str = "$") -> Column:
    """Check whether the value at `path` is a JSON object."""
    return isnotnull(try_variant_get(parent, path, "struct<>"))


def is_array(parent: Column, path: str = "$") -> Column:
    """Check whether the value at `path` is a JSON array."""
    return isnotnull(try_variant_get(parent, path, "array<struct<>>"))


def has_elements(parent: Column, path: str = "$") -> Column:
    """Check whether the value at `path` is a non-empty JSON array. A leading object is detected without copying it."""
    return is_object(parent, f"{path}[0]") | isnotnull(value_at(parent, f"{path}[0]"))


def truthy(value: Column) -> Column:
    """Check that a value is not missing, null, "", false, the number 0, [] or {}. The string "0" is truthy."""
    return to_json(value).rlike(_FALSY).eqNullSafe(False)


def first_truthy(*aliases: Column) -> Column:
    """Return the first truthy value among a field's aliases, or null if there is none."""
    return coalesce(*[when(truthy(value), value) for value in aliases])


def integer(value: Column) -> Column:
    """Parse a JSON number (truncated) or an integer string. Empty values become 0 and invalid values become null."""
    number = coalesce(value.try_cast("bigint"), parse_integer(text_at(value)))
    return when(schema_of_variant(value) == "BOOLEAN", None).otherwise(number)


def _is_invalid_container(value: Column, allow_null: bool) -> Column:
    """Check whether a value found in place of an object or array is a type error rather than just empty."""
    return truthy(value) if allow_null else truthy(value) | is_variant_null(value)


def is_malformed_object(
    parent: Column, path: str = "$", allow_null: bool = True
) -> Column:
    """Check whether `path` holds a truthy non-object value, or JSON null when `allow_null` is false."""
    return ~is_object(parent, path) & _is_invalid_container(
        value_at(parent, path), allow_null
    )


def _resolve_chunked_list(
    inline_items: Column, parent: Column, stub_path: str, item_type: str
) -> Column:
    """Return this chunk's list elements if there is a stub at `stub_path`, otherwise `inline_items`."""
    chunked_lists = col(CHUNKED_LISTS)
    list_key = text_at(parent, f"{stub_path}.{STUB_KEY}")
    chunk_items = transform(
        chunked_lists[list_key], lambda item: try_variant_get(item, "$", item_type)
    )
    return when(
        chunked_lists.isNotNull() & list_key.isNotNull(), coalesce(chunk_items, array())
    ).otherwise(inline_items)


def values_at(parent: Column, path: str) -> Column:
    """Return the values of the object at `path` in key order, or null if there is no object."""
    return _resolve_chunked_list(
        map_values(try_variant_get(parent, path, "map<string, variant>")),
        parent,
        path,
        "variant",
    )


def objects(
    parent: Column, *paths: str, fields: str, allow_null: bool = True
) -> Column:
    """Parse the first truthy value among `paths` as an array of structs with the schema `fields`.

    Returns null if no path has a truthy value. A type mismatch, whether in one element or the whole array, produces
    a null element, so a single check detects any malformed list. Unless `allow_null` is set, JSON null in place of
    the array counts as a type mismatch.
    """

    def parse_array(path: str) -> Column:
        inline_items = try_variant_get(parent, path, f"array<struct<{fields}>>")
        items = _resolve_chunked_list(
            inline_items, parent, f"{path}[0]", f"struct<{fields}>"
        )
        is_malformed = _is_invalid_container(value_at(parent, path), allow_null)
        return when(has_elements(parent, path), items).when(
            is_malformed, array(lit(None))
        )

    return coalesce(*[parse_array(path) for path in paths or ("$",)])


def transform_objects(items: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to each element returned by `objects`, preserving the nulls that mark type mismatches."""
    return coalesce(
        transform(items, lambda item: when(isnotnull(item), func(item))), array()
    )
