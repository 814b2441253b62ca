"""Lossless parsing of arbitrarily large JSON text, one nesting level at a time.

Spark can return the children of an array or object as text, but it unquotes strings, rounds floats and can't
distinguish null from a missing key. To avoid this, a document is first *marked*: every string is prefixed with an
apostrophe, and every null and float becomes a string with a trailing apostrophe. A *child* is a marked value as
returned by Spark, without its surrounding quotes.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    map_entries,
    regexp_replace,
    sort_array,
    to_json,
    transform,
    try_parse_json,
    when,
)

from shopgrade.functions.arrays import let, build_struct

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_UNLIMITED_STRING_OPTIONS = {"maxStringLen": str(2**31 - 1)}


def mark_json(text: Column) -> Column:
    """Add apostrophe markers to the strings, nulls and floats in valid JSON text."""
    return regexp_replace(
        text, rf'"({_STRING_CONTENT})"|(-?\d++[.eE][-+.\deE]*+|null)', '"$2\'$1"'
    )


def unmark_json(text: Column) -> Column:
    """Restore the original JSON from marked text."""
    return regexp_replace(text, f'(")\'({_STRING_CONTENT}")|"([^\']++)\'"', "$1$2$3")


def parse_variant(text: Column) -> Column:
    """Parse valid JSON as a VARIANT, falling back to the slower `from_json` for very long strings."""
    return let(
        text,
        lambda json_str: coalesce(
            try_parse_json(json_str),
            from_json(json_str, "variant", _UNLIMITED_STRING_OPTIONS),
        ),
    )


def parse_marked(text: Column) -> Column:
    """Unmark the text and parse it as a VARIANT."""
    return parse_variant(unmark_json(text))


def to_marked_text(child: Column) -> Column:
    """Convert a child back to marked JSON text by re-quoting string values."""
    quoted = btrim(to_json(array(child)), lit("[]"))
    return when(child.startswith("'") | child.endswith("'"), quoted).otherwise(child)


def members(text: Column, keys: Iterable[str]) -> Column:
    """Extract an object's children for `keys` as a struct. Missing keys are null; duplicates keep the last value."""
    keys = list(keys)
    parsed = from_json(
        text, ", ".join(f"`'{key}` string" for key in keys), _UNLIMITED_STRING_OPTIONS
    )
    return parsed.cast(f"struct<{', '.join(f'{key}: string' for key in keys)}>")


def array_elements(text: Column) -> Column:
    """Return the children of a marked JSON array."""
    return from_json(text, "array<string>", _UNLIMITED_STRING_OPTIONS)


def object_entries(text: Column) -> Column:
    """Return an object's entries sorted by key, keeping the last duplicate. Both `key` and `value` are children."""

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, index: ~entry["key"].eqNullSafe(
                get(sorted_entries, index + 1)["key"]
            ),
        )

    entries = map_entries(
        from_json(text, "map<string, string>", _UNLIMITED_STRING_OPTIONS)
    )
    indexed_entries = transform(
        entries,
        lambda entry, index: build_struct(
            key=entry["key"], place=index, value=entry["value"]
        ),
    )
    return let(sort_array(indexed_entries), keep_last_per_key)


def build_object_text(marked_values: Mapping[str, Column]) -> Column:
    """Build the marked text of a JSON object from marked values, omitting SQL nulls."""
    pairs = [concat(lit(f'"\'{key}":'), text) for key, text in marked_values.items()]
    return concat(lit("{"), concat_ws(",", *pairs), lit("}"))
