"""Profiling of snapshot fields and value types, to detect new aliases and schema drift."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    count,
    expr,
    from_json,
    inline,
    isnotnull,
    isnull,
    lit,
    map_entries,
    parse_json,
    regexp_replace,
    substring,
    to_json,
    transform,
    try_parse_json,
    variant_get,
    when,
)

from shopgrade.functions.arrays import build_struct
from shopgrade.functions.json_text import object_entries
from shopgrade.functions.text import map_lookup
from shopgrade.functions.variants import (
    is_array,
    is_document,
    is_object,
    parse_document,
)
from shopgrade.operators.relational import evaluate_once, union_all
from shopgrade.sources.snapshots import (
    VERSION_KEY,
    filter_by_keys,
    select_snapshots,
    spread_for_parsing,
    with_bodies,
)
from shopgrade.storage.scratch import materialize

# Paths of map-like objects, whose keys are data (such as dates) rather than field names.
_MAP_PATHS = ("$.ventas_diarias",)

# Nesting levels expanded per pass. This exceeds every platform's usual depth; deeper documents need extra passes.
_LEVELS_PER_PASS = 8

_SCALAR_TYPE_BY_FIRST_CHAR = {
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}
_SNAPSHOT_KEY = (*VERSION_KEY, "platform")

# Placeholder type for a document that exceeds the VARIANT size limit.
_OVERSIZED = "oversized"
_CONTAINER_TYPE_BY_FIRST_CHAR = {"{": "object", "[": "array"}

# Match the next string that is not an object key, capturing the preceding text in group 1.
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_STRING_VALUE_PATTERN = (
    rf'\G((?:[^"]++|{_STRING_PATTERN}\s*+:)*+){_STRING_PATTERN}'
)


def _json_type(value: Column) -> Column:
    first_char = substring(to_json(value), 1, 1)
    scalar_type = coalesce(
        map_lookup(first_char, _SCALAR_TYPE_BY_FIRST_CHAR), lit("number")
    )
    return (
        when(is_object(value), "object")
        .when(is_array(value), "array")
        .otherwise(scalar_type)
    )


def _member_path_segment(key: Column) -> Column:
    return concat(lit("."), when(col("path").isin(*_MAP_PATHS), "*").otherwise(key))


def _expand_children(values: DataFrame) -> DataFrame:
    """Flatten one nesting level: replace each `value` with its `json_type` and add a row for each of its children."""
    path = col("path")
    value = col("value")
    json_type = col("json_type")

    def build_child(segment: Column, item: Column) -> Column:
        return build_struct(
            path=concat(path, segment), json_type=lit(None).cast("string"), value=item
        )

    def build_member(entry: Column) -> Column:
        return build_child(_member_path_segment(entry["key"]), entry["value"])

    members = transform(
        map_entries(variant_get(value, "$", "map<string, variant>")), build_member
    )
    elements = transform(
        variant_get(value, "$", "array<variant>"),
        lambda item: build_child(lit("[]"), item),
    )
    children = coalesce(
        when(json_type == "object", members).when(json_type == "array", elements),
        array(),
    )
    parent = build_struct(
        path=path, json_type=json_type, value=lit(None).cast("variant")
    )
    typed = values.withColumn("json_type", coalesce(json_type, _json_type(value)))
    return typed.select(*_SNAPSHOT_KEY, "n", inline(concat(array(parent), children)))


def _mask_string_values(body: Column) -> Column:
    """Replace each string value's content with two escaped quotes, so it is still a JSON string after unquoting."""
    return regexp_replace(
        btrim(body, lit(" \t\r\n")), _NEXT_STRING_VALUE_PATTERN, r'$1"\\"\\""'
    )


def _split_containers(containers: DataFrame) -> DataFrame:
    """Explode the masked `text` of each object or array into one row per child. Duplicate keys keep the last value."""
    text = col("text")

    def build_child(segment: Column, item: Column) -> Column:
        return build_struct(
            path=concat("path", segment), text=coalesce(item, lit("null"))
        )

    members = transform(
        object_entries(text),
        lambda entry: build_child(_member_path_segment(entry["key"]), entry["value"]),
    )
    elements = transform(
        from_json(text, "array<string>"), lambda item: build_child(lit("[]"), item)
    )
    return containers.select(
        *_SNAPSHOT_KEY, inline(when(text.startswith("{"), members).otherwise(elements))
    )


def _count(values: DataFrame) -> list[DataFrame]:
    """Count the given values and their descendants by snapshot, path and type, returning one DataFrame per pass."""
    values = values.withColumn("n", lit(1))
    pass_counts = []
    while not pass_counts or not values.isEmpty():
        for _ in range(_LEVELS_PER_PASS):
            values = _expand_children(values)
        grouped = values.groupBy(
            *_SNAPSHOT_KEY, "path", "json_type", to_json("value").alias("rest")
        )
        pass_counts.append(materialize(grouped.agg(F.sum("n").alias("n"))))
        values = (
            pass_counts[-1]
            .filter(isnull("json_type"))
            .withColumn("value", parse_json("rest"))
        )
    return pass_counts


def _count_oversized_values(snapshots: DataFrame) -> list[DataFrame]:
    """Apply `_count` to snapshots over the VARIANT size limit, splitting them until every fragment fits."""
    body = col("body")
    is_unparsed = isnull("value")
    container_type = map_lookup(substring("text", 1, 1), _CONTAINER_TYPE_BY_FIRST_CHAR)
    bodies = evaluate_once(
        snapshots, oversized=isnull(parse_document(body)) & is_document(body)
    )
    containers = bodies.filter("oversized").select(
        *_SNAPSHOT_KEY, lit("$").alias("path"), _mask_string_values(body).alias("text")
    )
    pass_counts = []
    while not pass_counts or not containers.isEmpty():
        fragments = evaluate_once(
            _split_containers(containers), value=try_parse_json("text")
        )
        pass_counts += _count(
            fragments.withColumn("json_type", when(is_unparsed, container_type))
        )
        containers = fragments.filter(is_unparsed & isnotnull(container_type)).drop(
            "value"
        )
    return pass_counts


def profile_fields(objects: DataFrame) -> DataFrame:
    """Count values, and the snapshots containing them, by platform, path and JSON type.

    Every snapshot that is a JSON object is counted once, even if it exceeds the VARIANT size limit or is rejected for
    another reason. Bodies are parsed in the task that reads them, and only per-snapshot counts are shuffled.
    """
    snapshots = with_bodies(select_snapshots(objects))
    body = col("body")
    is_unparsed = isnull("value")
    parsed = evaluate_once(spread_for_parsing(snapshots), value=parse_document(body))
    values = parsed.filter(~is_unparsed | is_document(body))
    pass_counts = _count(
        values.withColumns(
            {"path": lit("$"), "json_type": when(is_unparsed, _OVERSIZED)}
        )
    )
    oversized = pass_counts[0].filter(col("json_type") == _OVERSIZED)
    if not oversized.isEmpty():
        pass_counts += _count_oversized_values(filter_by_keys(snapshots, oversized))

    fields = union_all(pass_counts).filter(
        isnotnull("json_type") & (col("path") != "$")
    )
    delivery_counts = snapshots.groupBy(*VERSION_KEY).agg(
        count("*").alias("deliveries")
    )
    snapshot_counts = fields.groupBy(*_SNAPSHOT_KEY, "path", "json_type").agg(
        F.sum("n").alias("n")
    )
    return (
        snapshot_counts.join(delivery_counts, list(VERSION_KEY))
        .groupBy("platform", "path", "json_type")
        .agg(
            F.sum(expr("n div deliveries")).alias("n_values"),
            count("*").alias("n_snapshots"),
        )
    )
