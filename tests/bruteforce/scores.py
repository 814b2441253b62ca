"""Brute-force reference implementation of scoring for a single client."""

import math
from dataclasses import dataclass
from datetime import date
from statistics import fmean

import numpy as np

from tests.bruteforce.gold import AVAILABILITY_WEIGHTS, debt_rows
from tests.bruteforce.values import (
    column_sum,
    groups,
    months_between,
    safe_divide,
    clamp_to_unit_interval,
)

AS_OF = date(2025, 6, 30)
WEIGHTS = {
    "revenue": 0.35,
    "roas": 0.2,
    "conversion": 0.15,
    "cac": 0.15,
    "social": 0.15,
}


@dataclass(frozen=True)
class ScoringArguments:
    as_of: date = AS_OF
    months_back: int = 24
    aggregate_last_n: int = 12
    ga_fallback_aov: float = 0.0
    seguidores: int | None = None
    engagement_rate_redes: float | None = None
    rrss_policy: str = "renormalize"
    rrss_blend_policy: str = "split"
    with_catalog: bool = False
    with_bureau: bool = False
    catalog_weight: float = 0.08
    bureau_weight: float = 0.07


def build_panel(gold, client, daily_traffic, arguments):
    """Build the client's monthly panel rows.

    If `daily_traffic` is None, traffic comes from the gold table and is not limited to the lookback window.
    """

    def filter_recent(rows):
        return [
            row
            for row in rows
            if months_between(row["month"], arguments.as_of) <= arguments.months_back
        ]

    sales = groups(filter_recent(gold.of("tn_sales_monthly", client)), "month")
    web = groups(
        (
            gold.of("ga_monthly", client)
            if daily_traffic is None
            else filter_recent(daily_traffic)
        ),
        "month",
    )
    ads = groups(gold.of("ads_monthly", client), "month")
    rows = []
    for month in sorted({*sales, *web, *ads} - {None}):
        purchases = column_sum(web[month], "transactions")
        conversion = safe_divide(purchases, column_sum(web[month], "sessions"))
        revenue = (
            column_sum(web[month], "purchaseRevenue")
            or purchases * arguments.ga_fallback_aov
        )
        if month in sales:
            revenue = column_sum(sales[month], "gross_revenue")
            purchases = column_sum(sales[month], "orders")
        metrics = {
            "purchase_revenue": revenue,
            "purchases": purchases,
            "user_conv_rate": conversion,
        }
        costs = {"cost_meta": column_sum(ads[month], "spend"), "cost_google": 0}
        rows.append({"client_key": client, "month": month} | metrics | costs)
    return rows


def factors(row):
    cost = row["cost_meta"]
    cac = safe_divide(cost, max(row["purchases"], 0))
    roas = safe_divide(row["purchase_revenue"], max(cost, 0))
    return row | {
        "cost": cost,
        "cac": cac,
        "roas": roas,
        "revenue_score": float(
            np.interp(row["purchase_revenue"], [5_000_000, 20_000_000], [0, 1])
        ),
        "roas_score": float(np.interp(roas, [1.5, 2.5], [0, 1])),
        "conversion_score": float(
            np.interp(row["user_conv_rate"], [0.005, 0.006], [0, 1])
        ),
        "cac_score": float(np.interp(cac, [5000, 12500], [1, 0])),
    }


def rate_profile(row):
    is_valid = row["engagement_rate"] <= 1 and row["followers"] >= 0
    ig_score = (
        clamp_to_unit_interval(row["engagement_rate"] * math.log1p(row["followers"]))
        if is_valid
        else None
    )
    return row | {"valid": is_valid, "ig_score": ig_score}


def rate_videos(row):
    engagement = clamp_to_unit_interval(row["er_30d"] / 0.15)
    shares = clamp_to_unit_interval(row["share_rate_30d"] / 0.02)
    quality = 0.6 * shares + 0.4 * clamp_to_unit_interval(
        row["comment_rate_30d"] / 0.03
    )
    reach = (
        0.65
        * clamp_to_unit_interval(math.log(1 + max(row["views_per_follower"], 0), 51))
        + 0.35 * shares
    )
    tt_score = np.dot(
        [quality, engagement, reach, row["consistency_score"]], [0.4, 0.25, 0.2, 0.05]
    )
    metrics = {
        "engagement": engagement,
        "quality": quality,
        "reach": reach,
        "observable": row["is_observable_30d"],
    }
    return row | metrics | {"tt_score": tt_score if metrics["observable"] else None}


def rate_catalog(document):
    products = document.records if document.header.get("nested") else []
    if not products:
        metrics = dict.fromkeys(
            ("ok_share", "inventory_score", "in_stock_share", "catalog_score")
        )
        return metrics | {"n_products": 0, "flags": "mc_missing"}
    stock = [AVAILABILITY_WEIGHTS[row["availability"]] for row in products]
    is_complete = [
        row["described"] and (row["has_price"] or row["source"].strip() != "feed")
        for row in products
    ]
    ok_share = fmean(map(all, zip(stock, is_complete, strict=True)))
    in_stock_share = stock.count(1.0) / len(stock)
    return {
        "n_products": len(products),
        "ok_share": ok_share,
        "inventory_score": fmean(stock),
        "in_stock_share": in_stock_share,
        "catalog_score": 0.7 * ok_share + 0.3 * fmean(stock),
        "flags": ",".join(
            ["mc_low_status"] * (ok_share < 0.7)
            + ["mc_low_stock"] * (in_stock_share < 0.6)
        ),
    }


def score_debts(worst_situation, bad_months):
    if worst_situation is None:
        return {"bureau_score": None, "flag": "bcra_missing"}
    flag = (
        "bcra_critical"
        if worst_situation >= 5
        else "bcra_high_risk" * (worst_situation == 4 and bad_months >= 3)
    )
    base_score = [1, 0.85, 0.55, 0.25, 0][min(worst_situation, 5) - 1]
    return {"bureau_score": base_score * max(0.5, 1 - 0.08 * bad_months), "flag": flag}


def rate_bureau(document):
    row = next(
        debt_rows(document),
        {"worst_situation_12m": None, "months_bad_12m": None, "entity_count_12m": 0},
    )
    periods = sorted(
        {f"{entry['month']:%Y%m}" for entry in document.records if entry["in_window"]}
    )
    return (
        row
        | score_debts(row["worst_situation_12m"], row["months_bad_12m"])
        | {"periods": ",".join(periods)}
    )


def _blend_social_scores(ig_score, tt_score, arguments):
    if ig_score is None:
        ig_score = {"renormalize": None, "neutral": 0.5}.get(arguments.rrss_policy, 0)
    selected = {"ig_only": [ig_score], "tt_only": [tt_score]}.get(
        arguments.rrss_blend_policy, [ig_score, tt_score]
    )
    scores = [value for value in selected if value is not None] or [
        0.5 * (arguments.rrss_policy == "neutral")
    ]
    return max(scores) if arguments.rrss_blend_policy == "best" else fmean(scores)


def score(months, arguments, profile=None, videos=None, catalog=None, bureau=None):
    """Score a client from its panel rows and optional social, catalog and bureau ratings.

    Return the status and, if the client could be scored, the score and its breakdown.
    """
    if None not in (arguments.seguidores, arguments.engagement_rate_redes):
        profile = rate_profile(
            {
                "followers": arguments.seguidores,
                "engagement_rate": arguments.engagement_rate_redes,
            }
        )
    error_conditions = {
        "bad_request": arguments.aggregate_last_n < 1,
        "no_panel": not months,
        "invalid_social": profile and not profile["valid"],
    }
    for status in filter(error_conditions.get, error_conditions):
        return {"status": status} | dict.fromkeys(
            ("months_used", "social", "base", "score")
        )

    factor_rows = [factors(row) for row in months[-arguments.aggregate_last_n :]]
    catalog = (arguments.with_catalog and catalog) or {}
    bureau = (arguments.with_bureau and bureau) or {}
    result = {
        name: fmean(row[f"{name}_score"] for row in factor_rows)
        for name in WEIGHTS
        if name != "social"
    } | {
        "status": "scored",
        "months_used": len(factor_rows),
        "ig_score": profile and profile["ig_score"],
        "tt_score": videos and videos["tt_score"],
        "catalog_score": catalog.get("catalog_score"),
        "catalog_flags": catalog.get("flags", ""),
        "bureau_score": bureau.get("bureau_score"),
        "bureau_flag": bureau.get("flag", ""),
    }
    result["social"] = _blend_social_scores(
        result["ig_score"], result["tt_score"], arguments
    )
    result["base"] = sum(weight * result[name] for name, weight in WEIGHTS.items())
    weights = {
        "catalog_score": arguments.catalog_weight,
        "bureau_score": arguments.bureau_weight,
    }
    weights["base"] = max(0, 1 - sum(weights.values()))
    active_weights = {
        name: weight for name, weight in weights.items() if result[name] is not None
    }
    active_weights = active_weights if sum(active_weights.values()) > 0 else {"base": 1}
    result["blended"] = fmean(
        [result[name] for name in active_weights], list(active_weights.values())
    )
    score_cap = {"bcra_critical": 0.35, "bcra_high_risk": 0.55}.get(
        result["bureau_flag"], 1
    )
    result["capped"] = min(result["blended"], score_cap)
    return result | {"score": max(1, round(round(1000 * float(result["capped"]), 6)))}
