"""Repair snapshots that were rejected only for invalid numbers or unparseable dates.

Documents are traversed as raw JSON text, guided by each platform's layout, so there is no limit on body size.
"""

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    lit,
    substring,
    transform,
    when,
)

from shopgrade.functions import json_text
from shopgrade.functions.arrays import let, build_struct, total
from shopgrade.functions.dates import parse_compact_date, parse_date
from shopgrade.functions.numbers import parse_decimal
from shopgrade.functions.text import is_empty
from shopgrade.functions.variants import integer, text_at
from shopgrade.operators.relational import evaluate_once
from shopgrade.platforms import PLATFORMS
from shopgrade.platforms.layout import (
    Layout,
    ListOf,
    MapOf,
    ScalarKind,
    get_container_layouts,
)

REPAIRABLE_REASONS = ("bad_date", "bad_number")


def _repair_result(text: Column | None, repair_count: Column | int) -> Column:
    return build_struct(
        text=lit(text).cast("string"), repairs=lit(repair_count).cast("bigint")
    )


def _has_typed_fields(layout: Layout) -> bool:
    """Check whether a layout contains any numeric or date field."""
    if isinstance(layout, ScalarKind):
        return layout not in (ScalarKind.ANY, ScalarKind.TEXT)
    children = (
        layout.values()
        if isinstance(layout, dict)
        else layout if isinstance(layout, tuple) else [layout.item]
    )
    return any(map(_has_typed_fields, children))


def _is_invalid_value(raw_value: Column, kind: ScalarKind) -> Column:
    def is_invalid(value: Column) -> Column:
        text = text_at(value)
        match kind:
            case ScalarKind.INTEGER:
                return integer(value).isNull()
            case ScalarKind.DECIMAL:
                return parse_decimal(text).isNull()
            case ScalarKind.DATE:
                return ~is_empty(text) & parse_date(text).isNull()
        return parse_compact_date(substring(text, 1, 8)).isNull()

    return let(json_text.parse_marked(json_text.to_marked_text(raw_value)), is_invalid)


def _repair_object(text: Column, layout: dict[str, Layout]) -> Column:
    typed_keys = [
        key
        for key, field_layout in layout.items()
        if _has_typed_fields(field_layout) and field_layout is not ScalarKind.DAY
    ]

    def repair_members(members: Column) -> Column:
        def build_object(repaired: Column) -> Column:
            texts = {
                key: json_text.to_marked_text(members[key])
                for key in layout
                if key not in typed_keys
            }
            texts |= {
                key: repaired[index]["text"] for index, key in enumerate(typed_keys)
            }
            return _repair_result(
                json_text.build_object_text(texts), total(repaired["repairs"], "bigint")
            )

        result = let(
            array(*[_repair_value(members[key], layout[key]) for key in typed_keys]),
            build_object,
        )
        for key in (
            key
            for key, field_layout in layout.items()
            if field_layout is ScalarKind.DAY
        ):
            result = when(
                _is_invalid_value(members[key], ScalarKind.DAY), _repair_result(None, 1)
            ).otherwise(result)
        return result

    return let(json_text.members(text, layout), repair_members)


def _repair_list(text: Column, layout: ListOf | MapOf) -> Column:
    def repair_entry(entry: Column) -> Column:
        def prepend_key(repaired: Column) -> Column:
            return _repair_result(
                concat(
                    json_text.to_marked_text(entry["key"]), lit(":"), repaired["text"]
                ),
                repaired["repairs"],
            )

        return let(_repair_value(entry["value"], layout.item), prepend_key)

    def build_container(repaired: Column) -> Column:
        joined = concat(
            lit(open_bracket), array_join(repaired["text"], ","), lit(close_bracket)
        )
        return _repair_result(joined, total(repaired["repairs"], "bigint"))

    open_bracket, close_bracket = "[]" if isinstance(layout, ListOf) else "{}"
    if isinstance(layout, MapOf):
        return let(
            transform(json_text.object_entries(text), repair_entry), build_container
        )
    return let(
        transform(
            json_text.array_elements(text),
            lambda item: _repair_value(item, layout.item),
        ),
        build_container,
    )


def _repair_value(raw_value: Column, layout: Layout) -> Column:
    """Repair a value, returning its marked `text` (null if missing or removed) and the number of `repairs`."""
    result = _repair_result(json_text.to_marked_text(raw_value), 0)
    if isinstance(layout, ScalarKind):
        return when(
            _is_invalid_value(raw_value, layout), _repair_result(lit("null"), 1)
        ).otherwise(result)
    for bracket, container_layout in get_container_layouts(layout).items():
        repair_fn = (
            _repair_object if isinstance(container_layout, dict) else _repair_list
        )
        result = when(
            raw_value.startswith(bracket), repair_fn(raw_value, container_layout)
        ).otherwise(result)
    return result


@cache
def _repair_body() -> Column:
    text = json_text.mark_json(col("body"))
    return coalesce(
        *[
            when(
                col("platform") == platform.code, _repair_object(text, platform.layout)
            )
            for platform in PLATFORMS
        ]
    )


def repair_bodies(snapshots: DataFrame) -> DataFrame:
    """Repair each snapshot's `body`, a JSON object, according to its `platform`, and add the number of `repairs`.

    Daily web records without a valid date are dropped. All remaining invalid numbers and unparseable dates become null,
    including in unused aliases and lists, since a repair may cause them to be read. Keys that no job reads are omitted.
    """
    outcome = col("_outcome")
    repaired = evaluate_once(snapshots, _outcome=_repair_body()).drop("body")
    output_columns = {
        "body": json_text.unmark_json(outcome["text"]),
        "repairs": outcome["repairs"],
    }
    return evaluate_once(repaired, **output_columns).drop("_outcome")
