"""Compare flat-table runs with their reference SQL on small synthetic tables of nulls, ties, duplicates and malformed values."""

import math
import random
from datetime import timedelta

import pytest

from shopgrade.functions.commerce import AD_MEASURES
from shopgrade.plans import all_runs, sql
from tests.helpers import (
    assert_same_rows,
    query_duckdb,
    get_physical_plan,
    parse_utc,
    write_tables,
)

BATCH_RUNS = {
    name: run
    for name, run in all_runs().items()
    if sql.exists(name) and not name.startswith("stream_")
}

CLIENTS = ["hot", "hot", "hot", "hot", "Hot", "", "a", "ñ"]
FETCH_TIMES = [
    parse_utc("2025-04-05") + timedelta(hours=hours)
    for hours in (0, 1, 24, 48, 24 * 30)
]
AMOUNTS = [
    "5e6",
    "2500000.5",
    "64",
    "64",
    "64.5",
    "65",
    " 7\xa0",
    "0",
    "-64",
    "",
    None,
    "n/a",
    "NaN",
    " ",
]
COUNTS = ["0", "0", "3", " 12 ", "-3", "12.5", "", None]
DATES = [
    "2025-01-31T23:30:00-03:00",
    "2025-1-2",
    " 20250201\t",
    "Sun, 02 Mar 2025 23:30:00 -0300",
    "2025-04-01 junk",
    "2023-05-31",
    "2025-02-30",
    "2025-02",
    "",
    None,
]
TIMES = [
    "2025-04-05T00:00:00Z",
    "2025-03-06 00:00:00",
    "2025-03-05T21:10:00-03:00",
    "20250401",
    "1743811200",
    "",
    None,
]
PERIODS = [f"{2023 + month // 12}{month % 12 + 1:02}" for month in range(28)] + [
    "202413",
    "2024-01",
    "",
    None,
]
TEXTS = ["x"] * 8 + ["\xa0", "", None]


@pytest.fixture(scope="module")
def odd_dir(spark, tmp_path_factory):
    rng = random.Random(2)

    def generate_rows(num_rows, num_duplicates=30, **columns):
        """Generate rows by sampling each column from a list or computing it from the row index, then append duplicates."""
        rows = [
            {
                name: spec(n) if callable(spec) else rng.choice(spec)
                for name, spec in columns.items()
            }
            for n in range(num_rows)
        ]
        return rows + rng.sample(rows, num_duplicates)

    def make_timestamp(row_index):
        return parse_utc("2025-01-01") + timedelta(minutes=row_index)

    return write_tables(
        tmp_path_factory.mktemp("odd"),
        store_orders=generate_rows(
            3000,
            order_id=range(2000),
            client_key=CLIENTS,
            received_at=make_timestamp,
            created_at=DATES,
            payment_status=["paid", "PAID", "paid ", "refunded", None],
            currency=["ARS", "ARS", "ARS", "NA", "", None],
            **dict.fromkeys(
                ("total", "subtotal", "discount", "discount_gateway"), AMOUNTS
            ),
        ),
        ad_days=generate_rows(
            400,
            record_id=int,
            client_key=CLIENTS,
            received_at=FETCH_TIMES,
            campaign_id=["1", "10", "2", "3", "4", "", None],
            campaign_name=["old", "new", "", None],
            report_date=DATES,
            **{
                name: AMOUNTS if data_type == "double" else COUNTS
                for name, data_type in AD_MEASURES.items()
            },
        ),
        ga_daily=generate_rows(
            80,
            client_key=[*CLIENTS, None],
            ga_date=[
                "20250101",
                "20250131",
                "20250201",
                "20230531",
                "20230601",
                "20990101",
                "20250230",
                "2025",
                None,
            ],
            sessions=[0, 1000, None],
            transactions=[0, 5, 6, None],
            purchase_revenue=[0.0, 6e6, math.nan, math.inf, None],
        ),
        debt_records=generate_rows(
            400,
            client_key=CLIENTS,
            fetched_at=FETCH_TIMES,
            periodo=PERIODS,
            entidad=["Crédito", "CRÉDITO ", "b", "", None],
            situacion=[None, -1, 0, 1, 1, 2, 3, 3, 4, 5, 9],
        ),
        catalog_products=generate_rows(
            500,
            client_key=CLIENTS,
            fetched_at=FETCH_TIMES,
            pos=int,
            offer_id=["p1", " p1\t", "P1", "p2", " ", "", None],
            product_id=["p2", "p3", "", None],
            source=["feed", "feed", "FEED", " feed", None],
            **dict.fromkeys(("title", "link", "image_link"), TEXTS),
            availability=["IN STOCK\xa0", "preorder", "out of stock", None],
            price=[{"value": "0", "currency": "ARS"}] * 5
            + [{"value": "", "currency": "ARS"}, {"value": "1"}, None],
            issues=[
                None,
                [],
                [None],
                [{"severity": "error "}],
                [{}, {"severity": "ERROR"}],
            ],
            destination_statuses=[
                None,
                [None, {"approved": True}],
                [{"approved": False}],
                [{"status": "Inactive"}],
            ],
        ),
        video_records=generate_rows(
            300,
            client_key=CLIENTS,
            fetched_at=FETCH_TIMES,
            pos=int,
            **dict.fromkeys(("id", "video_id"), ["v1", "V1", " v1", "v2", "", None]),
            **dict.fromkeys(("create_time", "publish_time"), TIMES),
            **dict.fromkeys(
                ("view_count", "views", "like_count", "comment_count", "share_count"),
                [0, 5, 90, None],
            ),
        ),
        snapshot_objects=generate_rows(
            60,
            client_key=CLIENTS,
            folder=["ig", "instagram", "tiendanube", "tn", "GA"],
            file_name=[
                "snapshot-latest.json",
                "snapshot-latest.json",
                "snapshot-latest.json.tmp",
            ],
            generation=int,
            updated_at=make_timestamp,
        ),
        snapshot_cursor=[
            ("hot", "ig", "999", make_timestamp(0)),
            ("gone", "tn", "1", make_timestamp(0)),
        ],
    )


@pytest.mark.parametrize("name", BATCH_RUNS)
def test_run_matches_sql_without_python_udfs_or_cross_joins(spark, odd_dir, name):
    result = BATCH_RUNS[name](spark, odd_dir)
    plan = get_physical_plan(result)
    assert not [
        node
        for node in ("Python", "CartesianProduct", "NestedLoop", "SinglePartition")
        if node in plan
    ]
    assert_same_rows(result, query_duckdb(odd_dir, sql.build_sql_statement(name)))


def test_manifest_prunes_body_column(spark, odd_dir):
    assert "body" not in get_physical_plan(
        BATCH_RUNS["changed_snapshots"](spark, odd_dir)
    )


def test_lookback_filter_is_pushed_down_to_daily_web_scan(spark, odd_dir):
    assert "GreaterThanOrEqual(ga_date,20230601)" in get_physical_plan(
        BATCH_RUNS["web_daily_rollup"](spark, odd_dir)
    )
