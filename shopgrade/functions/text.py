"""Column expressions for cleaning raw strings."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    create_map,
    lit,
    lower,
    regexp_extract,
    try_validate_utf8,
    when,
)

# Matches zero or more Unicode whitespace characters. Spark's built-in `trim` removes only ASCII spaces.
PADDING = r"\p{IsWhite_Space}*+"


def decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null for invalid input."""
    return try_validate_utf8(content.cast("string"))


def strip(text: Column) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return regexp_extract(text, rf"(?s)^{PADDING}(.*\P{{IsWhite_Space}})?", 1)


def null_to_empty(text: Column) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def is_empty(text: Column) -> Column:
    """Return whether the string is null or empty. Whitespace-only strings are not considered empty."""
    return null_to_empty(text) == ""


def has_content(text: Column) -> Column:
    """Return whether the string contains a non-whitespace character."""
    return null_to_empty(text).rlike(r"\P{IsWhite_Space}")


def first_non_empty(*texts: Column, default: str = "") -> Column:
    """Return the first string that is neither null nor empty, or `default` if there is none."""
    return coalesce(*[when(text != "", text) for text in texts], lit(default))


def is_in_ignore_case(text: Column, *values: str) -> Column:
    """Return whether the lowercased, untrimmed string is one of `values`. Null is treated as the empty string."""
    return lower(null_to_empty(text)).isin(*values)


def map_lookup(text: Column, mapping: Mapping[str, object]) -> Column:
    """Look up the string in a small literal map, returning null if the key is missing."""
    return create_map(*[lit(item) for pair in mapping.items() for item in pair])[text]
