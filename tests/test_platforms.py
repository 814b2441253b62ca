"""Tests for parsing, validating and aggregating each platform's snapshots."""

import json
import math
from datetime import date

import pytest
from pyspark.sql.functions import concat, length, lit, repeat

from shopgrade import gold
from shopgrade.gold import GOLD_TABLES, DerivedGold
from shopgrade.operators.digest import (
    digest,
    digest_latest,
    explode_latest_extract,
    validation_results,
)
from shopgrade.operators.profile import profile_fields
from shopgrade.platforms import get_platform, sales
from shopgrade.session import SPLIT_BYTES_KEY
from shopgrade.sources.tables import read_object_table
from shopgrade.storage.scratch import materialize
from tests import examples
from tests.bruteforce.portfolio import BruteForce
from tests.examples import SAMPLE_PRODUCT, make_order_snapshot
from tests.helpers import (
    assert_same_rows,
    make_raw_df,
    make_snapshot,
    parse_utc,
    collect_sorted_tuples,
    write_parquet_file,
    write_tables,
)

JANUARY, FEBRUARY, MARCH = (date(2024, month, 1) for month in (1, 2, 3))


def loaded(spark, table, *snapshots):
    return DerivedGold(
        digest(make_raw_df(spark, "snapshot_objects", snapshots), [table.extract])
    ).read(table)


def make_debt_history(*entries):
    periods = [
        {"periodo": period, "entidades": [{"situacion": rating}]}
        for period, rating in entries
    ]
    return {"historicas": {"periodos": periods}}


def test_ads_are_summed_by_campaign_and_month(spark):
    df = loaded(spark, gold.ADS_MONTHLY, make_snapshot("meta-ads", examples.ADS))
    assert collect_sorted_tuples(
        df, "month", "spend", "impressions", "clicks", "ctr", "roas"
    ) == [
        (JANUARY, 6_250_000, 2000, 40, 0.02, 2.0),
        (MARCH, 0, 0, 0, 0, 0),
    ]


def test_duplicate_campaign_months_are_summed_and_keep_last_campaign_name(spark):
    months = [{"month": "2024-01-15", "days": [{"clicks": 5}]}]
    document = {
        "metrics": [
            {"campaign_name": "first", "months": months},
            {"months": months},
            {"campaign_id": "idle"},
        ]
    }
    df = loaded(spark, gold.ADS_MONTHLY, make_snapshot("meta-ads", document))
    assert collect_sorted_tuples(df, "month", "campaign_name", "clicks", "ctr") == [
        (date(2024, 1, 15), None, 10, math.inf)
    ]


def test_web_rates_are_recomputed_from_monthly_sums(spark):
    df = loaded(spark, gold.WEB_MONTHLY, make_snapshot("ga", examples.WEB)).drop(
        "client_key", "platform"
    )
    assert collect_sorted_tuples(df) == [
        (JANUARY, 2000, 11, 110_000, 10_000, 0.0055),
        (FEBRUARY, 1000, 10, 2e7, 2e6, 0.01),
    ]


@pytest.mark.parametrize(
    ("table", "figures"),
    [
        (gold.SALES_MONTHLY, (2, 12_500_000, 10_000_150, 150, 1, 6_250_000)),
        (gold.PAID_SALES_MONTHLY, (1, 10_000_000, 10_000_150, 150, 1, 10_000_000)),
    ],
)
def test_sales_are_grouped_by_month_without_timezone_conversion(spark, table, figures):
    df = loaded(spark, table, make_snapshot("tiendanube", examples.ORDERS))
    assert collect_sorted_tuples(df) == [("c1", "tn", JANUARY, "ARS", *figures)]


def test_deduplicates_to_latest_valid_generation_per_key(spark):
    old_body = {
        "ventas": [
            {"created_at": "2024-01-05", "total": 1},
            {"created_at": "2024-02-05", "total": 2},
        ]
    }
    new_snapshot = make_snapshot(
        "tiendanube", make_order_snapshot("2024-02-20", 30), generation=2
    )
    invalid_snapshot = make_snapshot(
        "tiendanube", make_order_snapshot("2024-02-21", "abc"), generation=3
    )
    df = loaded(
        spark,
        gold.SALES_MONTHLY,
        new_snapshot,
        invalid_snapshot,
        make_snapshot("tiendanube", old_body),
        new_snapshot,
    )
    assert collect_sorted_tuples(df, "month", "currency", "gross_revenue") == [
        (JANUARY, "NA", 1),
        (FEBRUARY, "NA", 30),
    ]


def test_profile_fetch_time_defaults_to_upload_time_and_preferred_folder_breaks_ties(
    spark,
):
    df = loaded(
        spark,
        gold.SOCIAL_METRICS,
        make_snapshot("instagram", examples.PROFILE | {"followers": 1}),
        make_snapshot("ig", examples.PROFILE),
        make_snapshot(
            "instagram", {"fetched_at": "unknown"}, generation=2, uploaded="2024-03-09"
        ),
    )
    assert collect_sorted_tuples(df, "fetched_at", "followers") == [
        (parse_utc("2024-03-01"), 999),
        (parse_utc("2024-03-09"), 0),
    ]


def test_debt_metrics_use_twelve_month_window_ending_at_latest_period(spark):
    df = loaded(
        spark,
        gold.DEBT_METRICS,
        make_snapshot("bcra", examples.DEBTS),
        make_snapshot("bcra", make_debt_history(("202401", 0)), client="debt-free"),
        make_snapshot("bcra", make_debt_history(), client="unlisted"),
    )
    metrics = collect_sorted_tuples(df.drop("platform", "fetched_at"))
    assert metrics == [("c1", FEBRUARY, 4, 3, 2), ("debt-free", JANUARY, 1, 0, 0)]


def test_feed_health_uses_first_occurrence_of_each_feed_product(spark):
    df = loaded(
        spark, gold.CATALOG_METRICS, make_snapshot("merchant", examples.CATALOG)
    )
    assert collect_sorted_tuples(df) == [
        ("c1", "merchant", date(2024, 2, 29), None, 3, 2 / 3, 0.75, 0.5, 0.6875)
    ]


def test_top_level_products_are_used_only_when_nested_products_are_null_or_scalar(
    spark,
):
    layouts = {
        "array": {"metrics": {"products": [SAMPLE_PRODUCT]}},
        "items": {"metrics": {"products": {"products": [], "items": [SAMPLE_PRODUCT]}}},
        "missing": {"products": [SAMPLE_PRODUCT]},
        "null": {"metrics": {"products": None}, "items": [SAMPLE_PRODUCT]},
        "scalar": {"metrics": {"products": 1}, "products": [SAMPLE_PRODUCT]},
    }
    df = loaded(
        spark,
        gold.CATALOG_METRICS,
        *[make_snapshot("merchant", body, name) for name, body in layouts.items()],
    )
    assert dict(collect_sorted_tuples(df, "client_key", "n_products")) == dict.fromkeys(
        layouts, 1
    ) | {"missing": 0}


def test_videos_use_first_truthy_alias_and_keep_last_duplicate(spark):
    videos = [
        {"id": "a", "views": 1},
        {"id": "a", "view_count": 0, "views": 2},
        {"id": 7, "view_count": "0", "views": 3},
    ]
    df = loaded(spark, gold.VIDEO_METRICS, make_snapshot("tiktok", {"videos": videos}))
    assert collect_sorted_tuples(df, "video_id", "view_count") == [("7", 0), ("a", 2)]


def test_video_rollup_window_bounds_are_inclusive(spark):
    no_views_snapshot = make_snapshot(
        "tiktok",
        {"user_stats": {"followers": 5}, "videos": [{"create_time": 1709251200}]},
        "silent",
    )
    df = loaded(
        spark,
        gold.VIDEO_ROLLUP,
        make_snapshot("tiktok", examples.VIDEOS),
        no_views_snapshot,
    )
    columns = "videos_last_30d views_30d er_30d consistency_score followers views_per_follower is_observable_30d"
    assert collect_sorted_tuples(df, *columns.split()) == [
        (0, 0, 0, 0, 5, 0, False),
        (3, 1000, 0.075, pytest.approx(2 / 3), 20, 50, True),
    ]


def test_sum_overflow_returns_null_without_failing_load(spark):
    overflow_body = {
        "metrics": [{"months": [{"days": [{"clicks": 2**63 - 1, "spend": 1}] * 2}]}]
    }
    assert collect_sorted_tuples(
        loaded(spark, gold.ADS_MONTHLY, make_snapshot("meta-ads", overflow_body)),
        "clicks",
        "spend",
    ) == [(None, 2)]


def test_validation_reports_rejection_reasons(spark):
    web_day = {
        "date": "20240101",
        "sessions": "junk",
        "transactions": None,
        "purchaseRevenue": 1,
    }
    # The corrupted documents are synthetic test data.
    cases = [
        ("tiendanube", '{"ventas": [', "bad_json"),
        ("tiendanube", None, "bad_json"),
        ("tiendanube", {"ventas": {"a": 1}}, "bad_shape"),
        ("tiendanube", {"ventas_diarias": {"a": [1]}}, "bad_shape"),
        (
            "tiendanube",
            make_order_snapshot("2024-01-01", 1) | {"ventas_diarias": "unused"},
            None,
        ),
        ("tiendanube", make_order_snapshot("yesterday", "abc"), "bad_date"),
        ("tiendanube", make_order_snapshot("2024-01-01", "abc"), "bad_number"),
        ("tiendanube", make_order_snapshot("", "abc"), None),
        ("meta-ads", {"metrics": None}, "bad_shape"),
        ("meta-ads", {"metrics": [{"months": [{"days": None}]}]}, "bad_shape"),
        ("meta-ads", {"metrics": [{"months": [{"month": "2024-01"}]}]}, "bad_date"),
        (
            "meta-ads",
            {"metrics": [{"months": [{"days": [{"clicks": "1.5"}]}]}]},
            "bad_number",
        ),
        ("meta-ads", {}, None),
        ("ga", {"series": None}, "bad_shape"),
        ("ga", {"series": {"daily": None}}, None),
        (
            "ga",
            {"series": {"daily": [{"date": "20240101", "sessions": 1}]}},
            "bad_shape",
        ),
        ("ga", {"series": {"daily": [web_day | {"date": "2024-01-01"}]}}, "bad_date"),
        ("ga", {"series": {"daily": [web_day]}}, None),
        ("ig", {"followers": "12 mil"}, "bad_number"),
        ("bcra", make_debt_history((None, 1)), "bad_shape"),
        ("bcra", make_debt_history(("202401", 1), ("202413", 1)), "bad_date"),
        ("bcra", make_debt_history(("202401", 1), ("202302", "x")), "bad_number"),
        ("bcra", make_debt_history(("202401", 1), ("202301", "x")), None),
        (
            "bcra",
            {
                "historicas": {
                    "periodos": [
                        {"periodo": 202401},
                        {"periodo": 202302, "entidades": 1},
                    ]
                }
            },
            "bad_shape",
        ),
        (
            "bcra",
            {
                "historicas": {
                    "periodos": [
                        {"periodo": 202401},
                        {"periodo": 202301, "entidades": 1},
                    ]
                }
            },
            None,
        ),
        ("merchant", {"metrics": None}, "bad_shape"),
        ("merchant", {"metrics": {"products": [{"price": "5"}]}}, "bad_shape"),
        ("merchant", {"endDate": "31/01/2024"}, "bad_date"),
        ("tiktok", {"user_info": ["u1"]}, "bad_shape"),
        ("tiktok", {"videos": [{"views": "--"}]}, "bad_number"),
        (
            "tiktok",
            {"videos": [{"view_count": 1, "views": "--"}], "user_info": None},
            None,
        ),
    ]
    rows = [
        make_snapshot(folder, body, generation=index)
        for index, (folder, body, _) in enumerate(cases)
    ]
    reasons = collect_sorted_tuples(
        digest(make_raw_df(spark, "snapshot_objects", rows)), "generation", "reason"
    )
    assert [(*cases[index][:2], reason) for index, reason in reasons] == cases


def test_field_profile_counts_each_valid_document_once_at_any_depth(spark, plans):
    nested_snapshot = make_snapshot(
        "tiendanube",
        {
            "ventas_diarias": {"a": [[[1, "1"]]], "b": None},
            "x.y": True,
            "x": {"y": False},
        },
    )
    profile = profile_fields(
        make_raw_df(
            spark,
            "snapshot_objects",
            [
                nested_snapshot,
                nested_snapshot,
                make_snapshot("ga", "{"),
                make_snapshot("ig", {}),
            ],
        )
    )
    assert [(plan.count("parseJson"), plan.count("Python")) for plan in plans] == [
        (1, 0)
    ]
    assert collect_sorted_tuples(
        profile, "path", "json_type", "n_values", "n_snapshots"
    ) == [
        ("$.ventas_diarias", "object", 1, 1),
        ("$.ventas_diarias.*", "array", 1, 1),
        ("$.ventas_diarias.*", "null", 1, 1),
        ("$.ventas_diarias.*[]", "array", 1, 1),
        ("$.ventas_diarias.*[][]", "array", 1, 1),
        ("$.ventas_diarias.*[][][]", "number", 1, 1),
        ("$.ventas_diarias.*[][][]", "string", 1, 1),
        ("$.x", "object", 1, 1),
        ("$.x.y", "boolean", 2, 1),
    ]


def test_field_profile_traverses_deep_nesting_in_multiple_passes(spark):
    nested_snapshot = make_snapshot("ga", '{"a": ' + "[" * 20 + "1, 1" + "]" * 20 + "}")
    profile = profile_fields(
        make_raw_df(spark, "snapshot_objects", [nested_snapshot, nested_snapshot])
    )
    expected_arrays = [("$.a" + "[]" * depth, "array", 1) for depth in range(20)]
    assert collect_sorted_tuples(profile, "path", "json_type", "n_values") == [
        *expected_arrays,
        ("$.a" + "[]" * 20, "number", 2),
    ]


def test_field_profile_handles_document_exceeding_variant_size_limit(spark):
    order_json = json.dumps({"total": 2, "note": "n" * 2**20})
    body_prefix = r' {"a": {"b": 1}, "a": "{\"c\": 1}", "d\"" : "1", "e": null, "f": 1.5, "ventas": [true, null, "[]"'
    snapshots = [
        make_snapshot("tiendanube", "]}"),
        make_snapshot("tiendanube", "]", generation=2),
    ]
    body = concat(
        lit(body_prefix),
        repeat(lit(f",{order_json}"), length("client_key") * 65),
        "body",
    )
    objects = (
        materialize(make_raw_df(spark, "snapshot_objects", snapshots))
        .coalesce(1)
        .withColumn("body", body)
    )
    assert collect_sorted_tuples(
        profile_fields(objects), "path", "json_type", "n_values", "n_snapshots"
    ) == [
        ("$.a", "string", 1, 1),
        ('$.d"', "string", 1, 1),
        ("$.e", "null", 1, 1),
        ("$.f", "number", 1, 1),
        ("$.ventas", "array", 1, 1),
        ("$.ventas[]", "boolean", 1, 1),
        ("$.ventas[]", "null", 1, 1),
        ("$.ventas[]", "object", 130, 1),
        ("$.ventas[]", "string", 1, 1),
        ("$.ventas[].note", "string", 130, 1),
        ("$.ventas[].total", "number", 130, 1),
    ]


def test_older_versions_are_parsed_only_when_latest_is_rejected(
    spark, tmp_path, rows_read
):
    def make_version(client, generation):
        total = "junk" if client == "failing" and generation > 2 else generation
        return make_snapshot(
            "tiendanube", make_order_snapshot("2024-01-10", total), client, generation
        )

    def count_bodies_read(objects):
        return rows_read(
            lambda: digests.append(digest_latest(objects, [sales.ORDERS])),
            tmp_path,
            "body",
        )

    for generation in range(1, 6):
        write_parquet_file(
            tmp_path,
            generation,
            [make_version(client, generation) for client in ("sound", "failing")],
        )
    all_objects = read_object_table(spark, str(tmp_path))
    digests = []
    assert (
        count_bodies_read(all_objects),
        count_bodies_read(all_objects.filter("client_key = 'sound'")),
    ) == (10, 2)
    assert collect_sorted_tuples(
        explode_latest_extract(digests[0], sales.ORDERS), "client_key", "total"
    ) == [("failing", 2), ("sound", 5)]
    assert collect_sorted_tuples(
        digests[0].filter("client_key = 'sound'"), "generation"
    ) == [(5,)]


def test_inactive_client_is_found_without_parsing_old_versions_of_other_clients(
    spark, tmp_path
):
    def make_uploads(generation, *clients):
        return [
            make_snapshot(
                "tiendanube",
                make_order_snapshot("2024-01-10", generation),
                client,
                generation,
            )
            for client in clients
        ]

    active_clients = [f"c{index}" for index in range(20)]
    for generation in (1, 2, 3):
        write_parquet_file(
            tmp_path,
            generation,
            make_uploads(generation, *active_clients, *["dormant"] * (generation < 3)),
        )
    digests = digest_latest(read_object_table(spark, str(tmp_path)), [sales.ORDERS])
    assert collect_sorted_tuples(
        digests.filter("generation < 3").select("client_key").distinct()
    ) == [("dormant",)]
    latest_totals = collect_sorted_tuples(
        explode_latest_extract(digests, sales.ORDERS), "client_key", "total"
    )
    assert dict(latest_totals) == dict.fromkeys(active_clients, 3) | {"dormant": 2}


def test_exceeding_variant_size_limit_is_not_reported_as_bad_json(spark):
    order_json = json.dumps(
        {"created_at": "2024-01-10", "total": 2, "note": "n" * 2**20}
    )
    snapshots = [
        make_snapshot("tiendanube", "]}"),
        make_snapshot("tiendanube", "]", generation=2),
        make_snapshot("ga", "]}"),
    ]
    body = concat(
        lit('{"ventas": [{}'),
        repeat(lit(f",{order_json}"), length("client_key") * 65),
        "body",
    )
    objects = (
        materialize(make_raw_df(spark, "snapshot_objects", snapshots))
        .coalesce(1)
        .withColumn("body", body)
    )
    digests = digest(objects, [sales.MONTHLY, gold.WEB_MONTHLY.extract])
    assert collect_sorted_tuples(
        digests, "folder", "reason", "tn_sales_monthly.gross_revenue"
    ) == [
        ("ga", None, None),
        ("tiendanube", None, [260]),
        ("tiendanube", "bad_json", None),
    ]


def test_digest_parses_each_body_once_without_shuffle(spark, plans):
    objects = make_raw_df(
        spark, "snapshot_objects", examples.make_client_snapshots("c1")
    )
    digest(objects, [table.extract for table in GOLD_TABLES])
    [plan] = plans
    assert (plan.count("parseJson"), plan.count("Exchange"), plan.count("Python")) == (
        1,
        0,
        0,
    )


@pytest.mark.parametrize("split_bytes", [2**24, 0], ids=["whole", "cut at every level"])
def test_loading_randomly_corrupted_snapshots_matches_brute_force(
    spark, tmp_path, setting, split_bytes
):
    setting(SPLIT_BYTES_KEY, split_bytes)
    rows = examples.make_corrupted_snapshots(400)
    expected = BruteForce(write_tables(tmp_path, snapshot_objects=rows))
    digests = digest(
        make_raw_df(spark, "snapshot_objects", rows),
        [table.extract for table in GOLD_TABLES],
    )
    assert_same_rows(validation_results(digests), expected.snapshots)
    for table in GOLD_TABLES:
        assert_same_rows(
            DerivedGold(digests).read(table).drop("updated_at"),
            expected.gold.rows(table.name),
        )


def test_platform_lookup_ignores_case_and_surrounding_whitespace():
    assert get_platform(" Meta-Ads ").code == "meta-ads"
    with pytest.raises(ValueError, match="Unknown platform"):
        get_platform("instagram")
