"""Tests that large documents are streamed and no step copies a full body or its contents. All data is synthetic."""

import json
import tracemalloc
from itertools import chain, repeat

import pytest

from shopgrade.functions import json_reader
from shopgrade.functions.json_reader import JsonReader
from shopgrade.operators.digest import digest
from shopgrade.operators.splitting import split_documents
from shopgrade.platforms import sales
from shopgrade.session import SPLIT_BYTES_KEY
from tests.helpers import make_df, make_raw_df, make_snapshot, collect_sorted_tuples

ORDER = {"created_at": "2024-01-10", "total": 1, "currency": 'ñ😀"\\]'}


def compute_monthly_sales(spark, bodies):
    rows = [
        make_snapshot("tiendanube", body, generation=index)
        for index, body in enumerate(bodies)
    ]
    digests_df = digest(make_raw_df(spark, "snapshot_objects", rows), [sales.MONTHLY])
    return collect_sorted_tuples(
        digests_df, "generation", "reason", f"{sales.MONTHLY.name}.gross_revenue"
    )


def test_large_body_and_merged_content_are_not_copied_between_operators(
    spark, setting, plans
):
    setting(SPLIT_BYTES_KEY, 2**19)
    setting("spark.sql.debug.maxToStringFields", 1000)
    body = json.dumps(
        {"ventas": [ORDER | {"total": total} for total in range(20_000)]},
        ensure_ascii=False,
    )
    assert compute_monthly_sales(spark, [body]) == [(0, None, [sum(range(20_000))])]
    [split_plan] = [plan for plan in plans if "MapInArrow" in plan]
    assert not any(
        function in split_plan
        for function in ("from_json", "regexp_replace", "parseJson")
    )
    [merge_plan] = [plan for plan in plans if "collect_list" in plan]
    assert "tn_content" not in merge_plan.partition("ObjectHashAggregate")[0]


def test_parser_limits_apply_with_and_without_splitting(spark, setting):
    notes = [
        *("[" * depth + "]" * depth for depth in (998, 999)),
        *("1" * digits for digits in (1000, 1001)),
    ]
    notes += [
        *(f'{{"{"k" * length}": 1}}' for length in (50_000, 50_001)),
        f'"{"x" * 60_000}\n"',
        "[1,]",
    ]
    bodies = [f'{{"note": {note}, "ventas": [{json.dumps(ORDER)}]}}' for note in notes]
    bodies.append(
        f'{{"ventas": {{{" " * 3000}}}, "ventas_diarias": {{"a": {json.dumps([ORDER] * 2000)}}}}}'
    )
    unsplit_results = compute_monthly_sales(spark, bodies)
    assert [reason for _, reason, _ in unsplit_results] == [
        *[None, "bad_json"] * 3,
        "bad_json",
        "bad_json",
        None,
    ]
    setting(SPLIT_BYTES_KEY, 0)
    assert compute_monthly_sales(spark, bodies) == unsplit_results


@pytest.mark.parametrize(("largest", "in_turn"), [(100, False), (2**40, True)])
def test_split_coalesces_partitions_only_when_heap_is_too_small(
    spark, plans, largest, in_turn
):
    bodies_df = make_df(
        spark,
        "id int, platform string, body string",
        [(doc_id, "tn", "{}") for doc_id in range(4)] * 2,
    )
    chunks_df = split_documents(
        bodies_df.repartition(8), [sales.PLATFORM], 4000, largest
    )
    assert collect_sorted_tuples(chunks_df, "id", "is_document") == [
        (doc_id, True) for doc_id in range(4)
    ]
    assert any("Coalesce" in plan for plan in plans if "MapInArrow" in plan) == in_turn


def test_reader_skips_long_string_with_bounded_memory():
    reader = JsonReader(chain([b'{"note": "'], repeat(b"x" * 2**18, 200), [b'"}']))
    tracemalloc.start()
    reader.skip()
    _, peak_bytes = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert reader.peek() == "" and peak_bytes < reader.position / 10


@pytest.mark.parametrize("size", [1, 3, 7, 50])
def test_reader_handles_arbitrary_chunk_boundaries(monkeypatch, size):
    monkeypatch.setattr(json_reader, "_LOOKAHEAD", 16)
    payload = json.dumps(
        [ORDER, -12.5e-30, "\x01ñ" * 40, None, [[], {}]] * 3,
        ensure_ascii=False,
        indent=9,
    ).encode()
    reader = JsonReader(
        payload[offset : offset + size] for offset in range(0, len(payload), size)
    )
    assert reader.value() == payload and reader.peek() == ""
