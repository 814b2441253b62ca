"""Document size must not affect the rejection reason or extracted rows. All documents, valid or not, are synthetic."""

import json

import pytest
from pyspark.sql.functions import col, concat, lit, repeat, size, transform

from shopgrade.functions import json_text
from shopgrade.gold import GOLD_TABLES, SOCIAL_METRICS
from shopgrade.operators.digest import digest
from shopgrade.operators.splitting import split_documents
from shopgrade.platforms import ads, bureau, catalog, sales, web
from shopgrade.session import SPLIT_BYTES_KEY
from shopgrade.storage.scratch import materialize
from tests import examples
from tests.helpers import (
    make_df,
    make_raw_df,
    collect_rows,
    make_snapshot,
    collect_sorted_tuples,
)

EXTRACTS = [table.extract for table in GOLD_TABLES]
EXTRACTS += [
    sales.ORDERS,
    ads.DAYS,
    web.DAYS,
    bureau.ENTRIES,
    bureau.DEBT_SUMMARY,
    catalog.PRODUCTS,
    catalog.SHARES,
]


def order(total):
    return json.dumps([{"created_at": "2024-01-10", "total": total}])


EDGE_CASE_DOCUMENTS = [
    *(
        ("tiendanube", f'{{"ventas": {value}, "ventas_diarias": {{"a": {order(1)}}}}}')
        for value in ('"oops"', "false")
    ),
    *(
        ("tiendanube", f'{{"ventas": {value}}}')
        for value in ('"[]"', '"0"', '"null"', "0.000", "-0e5", "[ ]", "{ }", '""')
    ),
    (
        "tiendanube",
        f'{{"ventas_diarias": {{"b": {order(2)}, "a": {order(7)}, "a": {order(1)}, "c": 0}}}}',
    ),
    (
        "tiendanube",
        f'\n{{"ventas": {order(1)}, "vent\\u0061s": {order(2)}, "ventas_diarias": "{"x" * 3000}"}}\n',
    ),
    ("tiendanube", f'{{"ventas": {order(1)}, "ventas": null}}'),
    ("tiendanube", json.dumps({"ventas": order(1)})),
    (
        "meta-ads",
        r'{"metrics": [{"campaign_id": 1.50, "campaign_name": "[\"\\ null 1.5\u0000😀]", "months": [{}]}]}',
    ),
    (
        "meta-ads",
        """{"metrics": [{"campaign_id": {"'": ["'", null]}, "campaign_name": "'a'", "months": [{}]}]}""",
    ),
    (
        "meta-ads",
        '{"metrics": [{"months": [{"days": [{"clicks": 9007199254740993.9}, {"spend": 1e-2}]}]}]}',
    ),
    (
        "ga",
        '{"series": {"daily": [{"date": 20240110.0, "sessions": 1, "transactions": null, "purchaseRevenue": 1}]}}',
    ),
    ("ig", '{"engagementRate": 1e400}'),
    *(
        ("ig", body)
        for body in (
            '{"a": NaN}',
            "{'a': 1}",
            '{"a": 01}',
            '{"a": "\\x"}',
            "{} {}",
            "[{}]",
            " ",
            "{}",
        )
    ),
    *(
        ("merchant", {"metrics": {"products": x}, "items": [examples.SAMPLE_PRODUCT]})
        for x in ("[]", "x" * 3000, {"a": 1})
    ),
]


def get_digests_by_generation(snapshots_df):
    """Return digests keyed by generation, excluding the body size and load timestamp."""
    metrics_without_timestamp = transform(
        SOCIAL_METRICS.name, lambda row: row.dropFields("updated_at")
    )
    digests_df = digest(snapshots_df, EXTRACTS, keep_rejected_bodies=True).withColumn(
        SOCIAL_METRICS.name, metrics_without_timestamp
    )
    return {row["generation"]: row for row in collect_rows(digests_df.drop("n_bytes"))}


def test_mark_json_round_trip_is_lossless(spark):
    texts_df = make_df(
        spark,
        "text string",
        [
            (body,)
            for folder, body in EDGE_CASE_DOCUMENTS
            if folder in ("tiendanube", "meta-ads")
        ],
    )
    assert texts_df.filter(
        json_text.unmark_json(json_text.mark_json(col("text"))) != col("text")
    ).isEmpty()


def test_split_and_unsplit_documents_produce_same_digests(spark, setting):
    rows = [
        *(make_snapshot(*case) for case in EDGE_CASE_DOCUMENTS),
        *examples.make_client_snapshots("c1"),
        *examples.make_corrupted_snapshots(60, seed=11),
    ]
    snapshots_df = make_raw_df(
        spark,
        "snapshot_objects",
        [row | {"generation": index} for index, row in enumerate(rows)] * 2,
    )
    unsplit_digests = get_digests_by_generation(snapshots_df)
    assert [unsplit_digests[generation]["reason"] for generation in (0, 1)] == [
        "bad_shape",
        None,
    ]
    assert [row["total"] for row in unsplit_digests[10]["orders"]] == [1, 2]
    setting(SPLIT_BYTES_KEY, 0)
    assert get_digests_by_generation(snapshots_df) == unsplit_digests


def test_long_list_is_split_into_evenly_sized_chunks(spark):
    orders_by_day = {f"day{i:04}": json.loads(order(i)) for i in range(1000)}
    snapshots_df = make_df(
        spark,
        "platform string, body string",
        [("tn", json.dumps({"ventas_diarias": orders_by_day}))],
    )
    sizes_df = split_documents(snapshots_df, [sales.PLATFORM], 4000).select(
        size(col("cut_lists")["$.ventas_diarias"])
    )
    counts = [count for (count,) in collect_sorted_tuples(sizes_df.toDF("size"))]
    assert sum(counts) == 1000 and 40 < max(counts) < 80


@pytest.mark.parametrize(
    ("folder", "start", "padding", "end"),
    [
        ("ig", '{"followers": 7, "note": "', "x" * 140, '"}'),
        (
            "meta-ads",
            '{"metrics": [{"months": [{"days": [{"spend": 7, "note": "',
            "x" * 140,
            '"}]}]}]}',
        ),
        ("ig", '{"followers": 7, "timestamp": "', "x" * 21, '"}'),
    ],
    ids=["beside the fields", "deep inside one element", "in a field that is read"],
)
def test_padding_beyond_spark_parser_limits_does_not_affect_digest(
    spark, folder, start, padding, end
):
    snapshots_df = make_raw_df(
        spark,
        "snapshot_objects",
        [make_snapshot(folder, end, generation=repeats) for repeats in (1, 10**6)],
    )
    padded_body = concat(
        lit(start), repeat(lit(padding), col("generation").cast("int")), "body"
    )
    [table] = [
        table for table in GOLD_TABLES if folder in table.extract.platform.folders
    ]
    digests_df = digest(
        materialize(snapshots_df).withColumn("body", padded_body), [table.extract]
    )
    assert (
        collect_sorted_tuples(digests_df, "reason", f"{table.name}.{table.control}")
        == [(None, [7])] * 2
    )
