"""Tests that compare sketches with exact values, and models with holdout data or their exact optimum."""

import math
import random
from datetime import date, timedelta
from functools import cache
from itertools import product
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql.functions import col, when

from shopgrade.config import FACTORS
from shopgrade.models.delinquency import build_delinquency_examples
from shopgrade.models.forecast import forecast_revenue
from shopgrade.models.scorecard import calibrate_scores, refit_weights
from shopgrade.plans import learning, records, risk, sql
from shopgrade.plans.portfolio import Portfolio
from tests.bruteforce.values import day, groups, months_between
from tests.helpers import (
    assert_same_rows,
    query_duckdb,
    make_df,
    make_raw_df,
    collect_rows,
    parse_utc,
    collect_sorted_tuples,
    write_tables,
)


def assert_quantile(estimate, values, rank, rank_error):
    assert fmean(value < estimate * (1 - 1e-9) for value in values) <= rank + rank_error
    assert (
        fmean(value <= estimate * (1 + 1e-9) for value in values) >= rank - rank_error
    )


def test_order_value_quantiles(spark, data_dir):
    orders = [
        row
        for row in query_duckdb(data_dir, sql.build_sql_statement("current_orders"))
        if (row["total"] or 0) > 0
    ]
    grouped_orders = groups(orders, "client_key", "currency")
    for row in collect_rows(records.order_value_quantiles(spark, data_dir)):
        totals = [
            order["total"]
            for order in grouped_orders.pop((row["client_key"], row["currency"]))
        ]
        assert row["n_orders"] == len(totals)
        for percentile in (10, 50, 90, 99):
            assert_quantile(row[f"p{percentile}"], totals, percentile / 100, 0.005)
    assert not grouped_orders


def test_benchmark_quantiles(spark, data_dir, brute_force):
    pairs = product(
        brute_force.monthly_factor_scores(),
        ("purchase_revenue", "user_conv_rate", "roas", "cac"),
    )
    metrics = [
        {"key": (name, row["month"].replace(day=1)), "value": row[name]}
        for row, name in pairs
    ]
    grouped_metrics = groups([entry for entry in metrics if entry["value"] > 0], "key")
    for row in collect_rows(risk.benchmark_quantiles(spark, data_dir)):
        values = [
            entry["value"]
            for entry in grouped_metrics.pop((row["metric"], row["month"]))
        ]
        assert row["n_values"] == len(values)
        for percentile in (25, 50, 75):
            assert_quantile(row[f"p{percentile}"], values, percentile / 100, 0.01)
    assert not grouped_metrics


def test_active_merchants(spark, data_dir):
    order_versions = [
        row | {"day": day(row["created_at"])}
        for row in query_duckdb(data_dir, "FROM store_orders")
    ]
    by_day = groups([row for row in order_versions if row["day"]], "day")
    estimates = collect_rows(records.active_merchants_approx(spark, data_dir))
    assert sorted(row["order_date"] for row in estimates) == sorted(by_day)
    for row in estimates:
        window = [
            version
            for days_ago in range(30)
            for version in by_day[row["order_date"] - timedelta(days_ago)]
        ]
        assert row["merchants_30d"] == pytest.approx(
            len(groups(window, "client_key")), rel=0.05, abs=2
        )
        assert row["orders_30d"] == pytest.approx(
            len(groups(window, "order_id")), rel=0.05, abs=2
        )


def test_segments_have_low_inertia_and_converge(spark, data_dir, brute_force):
    segments_df = learning.merchant_segments(spark, data_dir)
    assert_same_rows(
        segments_df.drop("segment"),
        [row for row in brute_force.score_portfolio() if row["score"]],
    )
    matrix = np.array(collect_sorted_tuples(segments_df, *FACTORS, "segment"))
    points, labels = matrix[:, :-1], matrix[:, -1]
    assert set(labels) <= set(range(6))
    sq_distances = {
        label: ((points - points[labels == label].mean(0)) ** 2).sum(1)
        for label in set(labels)
    }
    assigned_sq_distances = np.array(
        [sq_distances[label][index] for index, label in enumerate(labels)]
    )
    assert assigned_sq_distances.sum() <= ((points - points.mean(0)) ** 2).sum() / 2
    assert (
        np.mean(assigned_sq_distances <= np.min(list(sq_distances.values()), axis=0))
        >= 0.95
    )


def test_refitted_weights_match_exact_optimum(spark, data_dir, brute_force):
    examples = brute_force.outcomes()
    features = np.array([[*(row[name] for name in FACTORS), 1] for row in examples])
    labels, ridge, weights = (
        np.array([row["bad"] for row in examples]),
        np.diag([0.01] * 5 + [0]),
        np.zeros(6),
    )
    for _ in range(25):
        probs = 1 / (1 + np.exp(-features @ weights))
        hessian = features.T * (probs * (1 - probs)) @ features / len(labels) + ridge
        weights -= np.linalg.solve(
            hessian, features.T @ (probs - labels) / len(labels) + ridge @ weights
        )
    expected = [
        (term, pytest.approx(weight, abs=1e-3), len(labels), labels.sum())
        for term, weight in sorted(zip((*FACTORS, "intercept"), weights, strict=True))
    ]
    assert collect_sorted_tuples(learning.scorecard_refit(spark, data_dir)) == expected


def test_weights_are_null_for_single_class_labels(spark):
    factor_schema = ", ".join(f"{name} double" for name in FACTORS)
    weights_df = refit_weights(
        make_df(
            spark, f"{factor_schema}, bad boolean", [(0.1, 0.2, 0.3, 0.4, 0.5, True)]
        )
    )
    assert (
        collect_sorted_tuples(weights_df, "coefficient", "n_clients", "n_bad")
        == [(None, 1, 1)] * 6
    )


def test_calibration_matches_decreasing_isotonic_regression(
    spark, data_dir, brute_force
):
    by_score = sorted(groups(brute_force.outcomes(), "score").items())

    @cache
    def bad_rate(first, last):
        return fmean(
            row["bad"] for _, rows in by_score[first : last + 1] for row in rows
        )

    def build_expected_row(index, score, rows):
        p_bad = min(
            max(bad_rate(first, last) for last in range(index, len(by_score)))
            for first in range(index + 1)
        )
        return {
            "score": score,
            "n_clients": len(rows),
            "n_bad": sum(row["bad"] for row in rows),
            "p_bad": p_bad,
        }

    expected = [
        build_expected_row(index, *entry) for index, entry in enumerate(by_score)
    ]
    assert_same_rows(learning.score_calibration(spark, data_dir), expected)


def test_calibration_weights_scores_by_client_count(spark):
    outcomes = [
        (100, True),
        (200, False),
        (300, True),
        (300, True),
        (300, True),
        (400, False),
    ]
    calibrated_df = calibrate_scores(
        make_df(spark, "score bigint, bad boolean", outcomes)
    )
    assert collect_sorted_tuples(calibrated_df, "score", "p_bad") == [
        (100, 1),
        (200, 0.75),
        (300, 0.75),
        (400, 0),
    ]


def test_delinquency_model_meets_auc_and_brier_thresholds_on_holdout(spark, data_dir):
    expected = []
    for months in groups(
        query_duckdb(data_dir, sql.build_sql_statement("monthly_grades")), "client_key"
    ).values():
        for row in months:
            future_grades = [
                other["grade"]
                for other in months
                if 1 <= months_between(row["month"], other["month"]) <= 3
            ]
            if (
                future_grades
                and row["grade"] < 3
                and date(2024, 12, 1) <= row["month"] <= date(2025, 3, 1)
            ):
                expected.append(row | {"label": max(future_grades) >= 3})
    predictions_df = learning.delinquency_model(spark, data_dir)
    assert_same_rows(predictions_df.drop("probability"), expected)
    by_label = groups(collect_rows(predictions_df), "label")
    margins = [
        bad["probability"] - good["probability"]
        for bad, good in product(by_label[True], by_label[False])
    ]
    assert fmean((margin > 0) + (margin == 0) / 2 for margin in margins) >= 0.7
    base_rate = len(by_label[True]) / len(expected)
    squared_errors = [
        (row["probability"] - label) ** 2
        for label, rows in by_label.items()
        for row in rows
    ]
    assert fmean(squared_errors) <= 0.92 * base_rate * (1 - base_rate)


def test_delinquency_features_do_not_leak_future_data(spark, data_dir):
    debts_df, orders_df = (
        Portfolio(spark, data_dir).table(name)
        for name in ("debt_records", "store_orders")
    )
    altered_grade = when(col("periodo") > "202412", 6).otherwise(col("situacion"))
    altered_tables = debts_df.withColumn("situacion", altered_grade), orders_df.filter(
        col("received_at") < parse_utc("2025-01-01")
    )
    baseline_df, altered_df = (
        build_delinquency_examples(*tables)
        .filter(col("month") <= date(2024, 12, 1))
        .drop("label")
        for tables in ((debts_df, orders_df), altered_tables)
    )
    assert_same_rows(altered_df, collect_rows(baseline_df))


def test_forecast_outperforms_naive_baseline(spark, data_dir):
    months = [
        row
        for row in query_duckdb(data_dir, sql.build_sql_statement("web_daily_rollup"))
        if (row["revenue"] or 0) > 0
    ]
    expected = []
    for client, rows in groups(months, "client_key").items():
        revenue_by_lag = {
            months_between(row["month"], date(2025, 6, 1)): row["revenue"]
            for row in rows
        }
        if (
            len(
                history := [
                    revenue_by_lag[lag] for lag in range(1, 7) if lag in revenue_by_lag
                ]
            )
            >= 3
        ):
            expected.append(
                {
                    "client_key": client,
                    "last_revenue": history[0],
                    "actual": revenue_by_lag.get(0),
                }
            )
    forecasts_df = learning.revenue_forecast(spark, data_dir)
    assert_same_rows(forecasts_df.drop("forecast"), expected)
    rows = [row for row in collect_rows(forecasts_df) if row["actual"]]

    def mean_abs_log_error(column):
        return fmean(abs(math.log(row[column] / row["actual"])) for row in rows)

    assert mean_abs_log_error("forecast") <= 0.97 * mean_abs_log_error("last_revenue")


def test_forecast_learns_growth_without_target_leakage(spark):
    days = [date(2024, 1, 1) + timedelta(offset) for offset in range(366)]
    ga_rows = [
        ("c1", f"{dt:%Y%m%d}", 1, 1, 1e9 if dt.month == 12 else 1.1**dt.month)
        for dt in days
    ]
    [(forecast,)] = collect_sorted_tuples(
        forecast_revenue(make_raw_df(spark, "ga_daily", ga_rows), date(2024, 12, 1)),
        "forecast",
    )
    assert forecast == pytest.approx(31 * 1.1**12, rel=0.01)


def test_inflation_detection_flags_only_injected_anomalies(spark, tmp_path):
    rng = random.Random(11)
    anomalous_clients = [
        "cloned_orders",
        "conversion_rate",
        "session_burst",
        "silent_views",
        "unpaid_revenue",
    ]
    anomalous_clients += ["outsized_order", "responses_without_likes"]
    orders = []
    ga_rows = [(None, None, None, None, None)]
    videos = []
    for client, index in product(
        [*anomalous_clients, *(f"honest-{n}" for n in range(80))], range(200)
    ):
        total = 500 if client == "cloned_orders" else round(rng.uniform(100, 900), 2)
        total *= 100 if (client, index) == ("outsized_order", 1) else 1
        status = (
            "paid"
            if rng.random() > (0.9 if client == "unpaid_revenue" else 0.15)
            else "pending"
        )
        orders.append(
            {
                "order_id": len(orders),
                "client_key": client,
                "total": str(total),
                "payment_status": status,
            }
        )
        sessions = rng.randint(800, 1200) * (
            50 if (client, index) == ("session_burst", 9) else 1
        )
        transactions = rng.randint(3, 9) * (10 if client == "conversion_rate" else 1)
        ga_rows.append(
            (
                client,
                f"{date(2024, 1, 1) + timedelta(index):%Y%m%d}",
                sessions,
                transactions,
                None,
            )
        )
        views = rng.randint(500, 1500) * (100 if client == "silent_views" else 1)
        engagement = {
            "like_count": rng.randint(30, 70),
            "comment_count": rng.randint(0, 9),
        }
        engagement["share_count"] = 400 if client == "responses_without_likes" else None
        videos.append(
            {"client_key": client, "id": str(index), "view_count": views} | engagement
        )
    for client, month in [*product(["twelve orders"], range(1, 13)), ("one order", 1)]:
        inflated_order = {
            "total": str(20_000_000 + month),
            "created_at": f"2024-{month:02}-01",
            "payment_status": "pending",
        }
        orders.append({"order_id": len(orders), "client_key": client} | inflated_order)
    orders += [
        {"order_id": -1, "client_key": "newcomer", "total": "300"},
        {"order_id": -2, "client_key": "blank"},
    ]
    input_dir = write_tables(
        tmp_path, store_orders=orders, ga_daily=ga_rows, video_records=videos
    )
    by_client = {
        row["client_key"]: row
        for row in collect_rows(learning.inflated_signal_detection(spark, input_dir))
    }
    assert {client for client, row in by_client.items() if row["inflated"]} == {
        *anomalous_clients,
        "twelve orders",
        "one order",
    }
    assert [
        by_client[name]["strongest_signal"] for name in anomalous_clients
    ] == anomalous_clients
    assert (
        by_client["newcomer"]["n_orders"],
        by_client["blank"]["n_orders"],
        by_client["blank"]["suspicion"],
    ) == (1, 0, 0)


def test_inflation_detection_covers_all_merchants_with_low_flag_rate(spark, data_dir):
    tables = ("store_orders", "ga_daily", "video_records")
    all_clients_sql = " UNION ".join(
        f"SELECT client_key FROM {name}" for name in tables
    )
    flags = dict(
        collect_sorted_tuples(
            learning.inflated_signal_detection(spark, data_dir),
            "client_key",
            "inflated",
        )
    )
    assert set(flags) == {
        row["client_key"] for row in query_duckdb(data_dir, all_clients_sql)
    } - {None}
    assert fmean(flags.values()) < 0.2


def test_models_do_not_overflow_on_large_counts(spark, tmp_path):
    ga_rows = [
        ("c1", f"20250{month}01", 2**62, 2**62, 1.0) for month in range(1, 7)
    ] * 2
    counts = dict.fromkeys(
        ("view_count", "like_count", "comment_count", "share_count"), 2**62
    )
    videos = [{"client_key": "c1", "id": video_id} | counts for video_id in "ab"]
    input_dir = write_tables(tmp_path, ga_daily=ga_rows, video_records=videos)
    assert len(collect_rows(learning.revenue_forecast(spark, input_dir))) == 1
    assert collect_sorted_tuples(
        learning.inflated_signal_detection(spark, input_dir), "client_key", "inflated"
    ) == [("c1", False)]
