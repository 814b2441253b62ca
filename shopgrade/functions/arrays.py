"""Grouping and aggregation over array columns within a single row.

Each snapshot arrives as one row, so aggregating it in place avoids a shuffle. Duplicate deliveries produce
identical results, which are deduplicated downstream with no extra handling.
"""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_size,
    coalesce,
    exists,
    get,
    isnull,
    lit,
    sort_array,
    struct,
    transform,
    try_add,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once no matter how often `body` references it.

    Spark does not eliminate common subexpressions inside lambdas or across conditional branches.
    """
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def has_null(items: Column) -> Column:
    """Return whether any element of an array is null."""
    return exists(items, isnull)


def total(values: Column, data_type: str) -> Column:
    """Sum an array of `data_type` in order. Return 0 for an empty array and null on 64-bit overflow."""
    return aggregate(values, lit(0).cast(data_type), try_add)


def sum_fields(items: Column, **data_types: str) -> Column:
    """Sum each named field of an array of structs as its given type, and return a struct of the sums."""
    return build_struct(
        **{
            name: total(items[name], data_type)
            for name, data_type in data_types.items()
        }
    )


def count_where(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Count the elements that satisfy a predicate."""
    return array_length(F.filter(items, predicate))


def array_length(items: Column) -> Column:
    """Return the number of elements as a bigint."""
    return array_size(items).cast("bigint")


def group_by(items: Column, *fields: str) -> Column:
    """Group an array of structs by `fields`, returning one array per distinct key, in O(n log n).

    Key comparison is null-safe, and each group preserves the original order of its elements.
    """
    # Keep the sort keys flat: for a nested struct, Spark would build an ordering on every comparison.
    keys = {f"key_{name}": name for name in fields}

    def add_sort_keys(item: Column, position: Column) -> Column:
        return build_struct(
            **{key: item[name] for key, name in keys.items()},
            position=position,
            item=item,
        )

    def split_into_groups(sorted_entries: Column) -> Column:
        def get_group_end(entry: Column, index: Column) -> Column:
            next_entry = get(sorted_entries, index + 1)
            key_changes = [~entry[key].eqNullSafe(next_entry[key]) for key in keys]
            return when(reduce(or_, key_changes, next_entry.isNull()), index + 1)

        def slice_group(end_offsets: Column, index: Column) -> Column:
            start = coalesce(get(end_offsets, index - 1), lit(0))
            return F.slice(sorted_entries, start + 1, get(end_offsets, index) - start)[
                "item"
            ]

        return let(
            array_compact(transform(sorted_entries, get_group_end)),
            lambda end_offsets: transform(
                end_offsets, lambda _, index: slice_group(end_offsets, index)
            ),
        )

    return let(sort_array(transform(items, add_sort_keys)), split_into_groups)


def build_struct(**fields: Column) -> Column:
    """Build a struct from named columns."""
    return struct(*[value.alias(name) for name, value in fields.items()])
