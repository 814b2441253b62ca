"""Tests for the monthly panel and scoring, using hand-calculated expected values for a sample merchant."""

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col

from shopgrade.config import Benchmark, Scorecard, ScoringOptions
from shopgrade.gold import GOLD_TABLES, DerivedGold
from shopgrade.operators.digest import digest
from shopgrade.operators.history import score_history
from shopgrade.operators.overlays import (
    OVERLAY_EXTRACTS,
    catalog_overlay,
    score_bureau_standing,
)
from shopgrade.operators.panel import monthly_panel
from shopgrade.operators.scoring import (
    scale_score,
    score_clients,
    score_selected_clients,
    score_requests,
)
from shopgrade.operators.signals import Signals
from shopgrade.operators.terms import ScoringParams
from shopgrade.storage.scratch import materialize
from tests.examples import (
    COMMERCIAL_FOLDERS,
    OPTIONS,
    SAMPLE_PRODUCT,
    PROFILE,
    make_client_snapshots,
    make_order_snapshot,
)
from tests.helpers import make_df, make_raw_df, make_snapshot, collect_sorted_tuples

CRITICAL_DEBT = {
    "historicas": {"periodos": [{"periodo": "202402", "entidades": [{"situacion": 5}]}]}
}
STALE_WEB = {
    "series": {
        "daily": [
            {"date": "20100101", "sessions": 0, "transactions": 4, "purchaseRevenue": 0}
        ]
    }
}


@pytest.fixture(scope="module")
def digests(spark):
    rows = [
        *make_client_snapshots("plain", *COMMERCIAL_FOLDERS),
        *make_client_snapshots("profile", *COMMERCIAL_FOLDERS, "ig"),
        *make_client_snapshots("videos", *COMMERCIAL_FOLDERS, "tiktok"),
        *make_client_snapshots("complete"),
        *make_client_snapshots(
            "critical", *COMMERCIAL_FOLDERS, "ig", "tiktok", "merchant"
        ),
        make_snapshot("bcra", CRITICAL_DEBT, "critical"),
        *make_client_snapshots("percent", *COMMERCIAL_FOLDERS, "ig"),
        make_snapshot(
            "ig",
            PROFILE | {"engagementRate": 1.5, "timestamp": "2024-03-02"},
            "percent",
            generation=2,
        ),
        make_snapshot(
            "merchant", {"metrics": {"products": [SAMPLE_PRODUCT]}}, "unsold"
        ),
        make_snapshot("ga", STALE_WEB, "dormant"),
        make_snapshot("tiendanube", make_order_snapshot("2010-01-01", 9), "dormant"),
    ]
    extracts = [*(table.extract for table in GOLD_TABLES), *OVERLAY_EXTRACTS]
    return materialize(digest(make_raw_df(spark, "snapshot_objects", rows), extracts))


@pytest.fixture(scope="module")
def signals(digests):
    return Signals.from_gold(DerivedGold(digests), web_daily=None)


def test_store_sales_override_web_revenue_and_lookback_applies_only_to_sales(signals):
    panel = monthly_panel(
        signals, ScoringParams.fixed(replace(OPTIONS, ga_fallback_aov=100))
    )
    assert collect_sorted_tuples(
        panel.filter(col("client_key").isin("plain", "dormant")).drop(
            "client_key", "cost_google"
        )
    ) == [
        (date(2010, 1, 1), 400, 4, 0, 0),
        (date(2024, 1, 1), 12_500_000, 2, 0.0055, 6_250_000),
        (date(2024, 2, 1), 20_000_000, 10, 0.01, 0),
        (date(2024, 3, 1), 0, 0, 0, 0),
    ]


def test_daily_web_table_overrides_monthly_table_even_for_missing_clients(
    spark, digests
):
    signals = Signals.commercial(
        DerivedGold(digests), make_raw_df(spark, "ga_daily", [])
    )
    panel = monthly_panel(signals, ScoringParams.fixed(OPTIONS)).filter(
        col("client_key").isin("plain", "dormant")
    )
    assert collect_sorted_tuples(panel, "month", "user_conv_rate") == [
        (date(2024, 1, 1), 0),
        (date(2024, 3, 1), 0),
    ]


def test_rejected_clients_do_not_block_scoring_of_other_clients(signals, digests):
    results = score_clients(signals.with_overlays(digests), OPTIONS, roster=digests)
    assert collect_sorted_tuples(results, "client_key", "status", "score") == [
        ("complete", "scored", 456),
        ("critical", "scored", 350),
        ("dormant", "scored", 150),
        ("percent", "invalid_social", None),
        ("plain", "scored", 383),
        ("profile", "scored", 435),
        ("unsold", "no_panel", None),
        ("videos", "scored", 462),
    ]


def test_client_score_is_independent_of_other_clients(spark, signals):
    clients = make_df(
        spark, "client_key string", [("complete",), ("complete",), ("stranger",)]
    )
    scores = collect_sorted_tuples(
        score_selected_clients(signals, OPTIONS, clients), "client_key", "score"
    )
    assert scores == [("complete", 448), ("stranger", None)]


def test_each_request_is_scored_with_its_own_parameters(spark, signals, digests):
    both_overlays = {"with_catalog": True, "with_bureau": True}
    cases = [
        ("plain", {"aggregate_last_n": 2}, 400),
        ("plain", {"aggregate_last_n": 0}, "bad_request"),
        ("plain", {"months_back": 1}, 292),
        ("plain", {"months_back": 2**31 - 1}, 383),
        ("plain", {"rrss_policy": "neutral"}, 458),
        ("plain", {"seguidores": 999, "engagement_rate_redes": 0.05}, 435),
        ("plain", {"seguidores": 999}, 383),
        ("plain", {"seguidores": -1, "engagement_rate_redes": 0.05}, "invalid_social"),
        ("percent", {"seguidores": 999, "engagement_rate_redes": 0.05}, 435),
        ("videos", {"rrss_policy": "neutral"}, 460),
        ("videos", {"rrss_policy": "other"}, 423),
        ("videos", {"rrss_blend_policy": "ig_only"}, 383),
        ("complete", {"rrss_blend_policy": "other"}, 448),
        ("complete", {"rrss_blend_policy": "best"}, 462),
        ("complete", {"with_catalog": True}, 476),
        ("complete", both_overlays, 456),
        (
            "complete",
            both_overlays | {"catalog_weight": 0.6, "bureau_weight": 0.6},
            480,
        ),
        ("complete", {"catalog_weight": 1.0}, 448),
        ("critical", {"with_bureau": True, "bureau_weight": 0.0}, 350),
        ("stranger", {}, "no_panel"),
    ]
    requests = [
        {"request_id": index, "client_key": client} | overrides
        for index, (client, overrides, _) in enumerate(cases)
    ]
    scores_df = score_requests(
        signals.with_overlays(digests),
        make_raw_df(spark, "run_requests", requests),
        OPTIONS,
    )
    results = collect_sorted_tuples(scores_df, "request_id", "status", "score")
    assert [
        (*cases[index][:2], score or status) for index, status, score in results
    ] == cases


@pytest.mark.parametrize(
    ("changes", "score"),
    [
        ({"aggregation_method": "latest"}, 150),
        ({"scorecard": Scorecard(revenue=Benchmark(0, 1))}, 442),
    ],
)
def test_options_change_the_score(signals, changes, score):
    scores = dict(
        collect_sorted_tuples(
            score_clients(signals, replace(OPTIONS, **changes)), "client_key", "score"
        )
    )
    assert scores["plain"] == score


@pytest.mark.parametrize(
    "wrong",
    [
        {"aggregate_last_n": 0},
        {"rrss_policy": "Neutral"},
        {"rrss_blend_policy": "mean"},
    ],
)
def test_invalid_options_raise_value_error(wrong):
    with pytest.raises(ValueError, match=next(iter(wrong))):
        ScoringOptions(date(2024, 1, 1), **wrong)


def test_catalog_overlay_counts_all_products_in_nested_layout(digests):
    assert collect_sorted_tuples(
        catalog_overlay(digests).filter(col("client_key") != "critical")
    ) == [
        ("complete", 5, 0.8, 0.7, 0.6, pytest.approx(0.77), ""),
        ("unsold", 0, None, None, None, None, "mc_missing"),
    ]


def test_delinquent_months_penalty_is_capped_at_half(spark):
    debt_metrics = [(None, None), (3, 12), (4, 2), (4, 3), (9, 1)]
    scores_df = score_bureau_standing(
        make_df(
            spark, "worst_situation_12m bigint, months_bad_12m bigint", debt_metrics
        ),
        Scorecard(),
    )
    assert [row[2:] for row in collect_sorted_tuples(scores_df)] == [
        (None, "bcra_missing"),
        (0.275, ""),
        (0.21, ""),
        (0.19, "bcra_high_risk"),
        (0, "bcra_critical"),
    ]


def test_scale_score_rounds_half_to_even(spark):
    cases = [(0.0, 1), (0.0625, 62), (0.0625 + 1e-14, 62), (0.1875, 188), (1.2, 1000)]
    df = make_df(spark, "value double", [case[:1] for case in cases])
    assert (
        collect_sorted_tuples(df.withColumn("score", scale_score(col("value"))))
        == cases
    )


def test_score_history_is_point_in_time_correct(spark):
    uploads = [
        make_snapshot(
            "tiendanube",
            make_order_snapshot("2024-01-10", 20_000_000),
            uploaded="2024-01-31T23:59:59",
        ),
        make_snapshot(
            "tiendanube",
            make_order_snapshot("2024-01-10", 0),
            generation=2,
            uploaded="2024-02-01",
        ),
    ]
    digests = digest(
        make_raw_df(spark, "snapshot_objects", uploads),
        [table.extract for table in GOLD_TABLES],
    )
    web_daily = make_raw_df(
        spark,
        "ga_daily",
        [("c1", "20240120", 100, 0, 0.0), ("c1", "20240121", 100, 100, 0.0)],
    )
    as_of_dates = [
        date(2024, 1, 19),
        date(2024, 1, 20),
        date(2024, 1, 31),
        date(2024, 2, 1),
    ]
    history = score_history(materialize(digests), web_daily, as_of_dates, OPTIONS)
    assert collect_sorted_tuples(history, "as_of", "score") == [
        (as_of_dates[1], 150),
        (as_of_dates[2], 650),
        (as_of_dates[3], 300),
    ]
