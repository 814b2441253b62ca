"""Reference implementation of the gold rows built from each accepted snapshot and the tables they load into."""

import math
from collections import defaultdict
from datetime import timedelta
from itertools import pairwise
from statistics import fmean, pstdev

from tests.bruteforce.documents import AD_DECIMAL_FIELDS, AD_INTEGER_FIELDS
from tests.bruteforce.values import column_sum, groups, safe_divide

AVAILABILITY_WEIGHTS = defaultdict(
    float, {"in stock": 1.0, "preorder": 0.5, "backorder": 0.5}
)


def _divide_or_inf(numerator, denominator):
    return (
        numerator / denominator
        if denominator
        else numerator and math.copysign(math.inf, numerator)
    )


def _group_by_month(records, date_column, *extra_keys):
    return groups(
        [row | {"month": row[date_column].replace(day=1)} for row in records],
        "month",
        *extra_keys,
    ).values()


def _build_sales_rows(document, _):
    for orders in _group_by_month(document.records, "order_date", "currency"):
        sums = {
            name: column_sum(orders, name) for name in ("subtotal", "discount", "paid")
        }
        revenue = column_sum(orders, "total")
        count = len(orders)
        yield orders[0] | sums | {
            "orders": count,
            "gross_revenue": revenue,
            "avg_order_value": revenue / count,
        }


def _build_web_rows(document, _):
    for days in _group_by_month(document.records, "report_date"):
        sessions, transactions, revenue = (
            column_sum(days, name)
            for name in ("sessions", "transactions", "purchase_revenue")
        )
        yield days[0] | {
            "sessions": sessions,
            "transactions": transactions,
            "purchaseRevenue": revenue,
            "averagePurchaseRevenue": safe_divide(revenue, transactions),
            "purchaseConversionRate": safe_divide(transactions, sessions),
        }


def _build_ads_rows(document, _):
    for days in groups(document.records, "month", "campaign_id").values():
        row = days[-1] | {
            name: column_sum(days, name)
            for name in AD_INTEGER_FIELDS + AD_DECIMAL_FIELDS
        }
        roas = _divide_or_inf(row["website_purchase_conversion_value"], row["spend"])
        yield row | {
            "ctr": _divide_or_inf(row["clicks"], row["impressions"]),
            "roas": roas,
        }


def _build_social_rows(document, uploaded):
    [profile] = document.records
    yield profile | {
        "fetched_at": document.header["fetched_at"]
        or profile["metric_timestamp"]
        or uploaded
    }


def debt_rows(document, _=None):
    if document.header["as_of_month"]:
        debts = [
            row
            for row in document.records
            if row["in_window"] and (row["grade"] or 0) >= 1
        ]
        yield document.header | {
            "worst_situation_12m": max((row["grade"] for row in debts), default=1),
            "months_bad_12m": len({row["month"] for row in debts if row["grade"] >= 3}),
            "entity_count_12m": len(groups(debts, "lender")),
        }


def _build_catalog_rows(document, uploaded):
    feed = [
        row
        for row in document.records
        if row["source"] == "feed" and row["product_key"]
    ]
    products = [listings[0] for listings in groups(feed, "product_key").values()]
    valid_products = [
        row
        for row in products
        if row["described"] and row["has_price"] and row["approved"]
    ]
    stock_weights = [
        AVAILABILITY_WEIGHTS[row["availability"]]
        for row in valid_products
        if AVAILABILITY_WEIGHTS[row["availability"]]
    ]
    ok_share = safe_divide(len(stock_weights), len(products))
    inventory_score = safe_divide(sum(stock_weights), len(stock_weights))
    yield document.header | {
        "as_of_date": document.header["end_date"]
        or (document.header["fetched_at"] or uploaded).date(),
        "n_products": len(products),
        "product_status_ok_share": ok_share,
        "inventory_score": inventory_score,
        "in_stock_share": safe_divide(stock_weights.count(1.0), len(stock_weights)),
        "merchant_basic": 0.75 * ok_share + 0.25 * inventory_score,
    }


def _build_video_rows(document, uploaded):
    for video_records in groups(document.records, "video_id").values():
        yield video_records[-1] | document.header | {
            "fetched_at": document.header["fetched_at"] or uploaded
        }


def _build_video_rollup_rows(document, uploaded):
    fetched_at = document.header["fetched_at"] or uploaded
    dated_videos = [row for row in document.records if row["publish_ts"]]
    recent_videos = [
        row
        for row in dated_videos
        if timedelta(0) <= fetched_at - row["publish_ts"] <= timedelta(30)
    ]
    sums = {
        f"{name}s_30d": column_sum(recent_videos, f"{name}_count")
        for name in ("view", "like", "comment", "share")
    }
    views, likes, comments, shares = sums.values()
    gap_days = [
        (later - earlier) / timedelta(1)
        for earlier, later in pairwise(sorted(r["publish_ts"] for r in recent_videos))
    ]
    consistency = (
        1 - pstdev(gap_days) / fmean(gap_days)
        if len(gap_days) >= 2 and any(gap_days)
        else 0
    )
    yield (
        document.header
        | sums
        | dict.fromkeys(("videos_last_30d", "posts_last_28d"), len(recent_videos))
        | {
            "as_of_date": fetched_at.date(),
            "fetched_at": fetched_at,
            "er_30d": safe_divide(likes + comments + shares, max(views, 0)),
            "comment_rate_30d": safe_divide(comments, max(views, 0)),
            "share_rate_30d": safe_divide(shares, max(views, 0)),
            "consistency_score": max(consistency, 0),
            "views_per_follower": safe_divide(
                views, max(document.header["followers"], 0)
            ),
            "is_observable_30d": len(recent_videos) >= 3 and views >= 1000,
        }
    )


# Gold table name -> (platform, key columns within a client, row builder).
TABLES = {
    "ads_monthly": ("meta-ads", ("month", "campaign_id"), _build_ads_rows),
    "ga_monthly": ("ga", ("month",), _build_web_rows),
    "tn_sales_monthly": ("tn", ("month", "currency"), _build_sales_rows),
    "social_metrics": ("ig", ("fetched_at",), _build_social_rows),
    "bcra_metrics": ("bcra", ("as_of_month",), debt_rows),
    "merchant_metrics": ("merchant", ("as_of_date",), _build_catalog_rows),
    "tiktok_video_metrics": ("tiktok", ("video_id", "fetched_at"), _build_video_rows),
    "tiktok_merchant_metrics": ("tiktok", ("as_of_date",), _build_video_rollup_rows),
}


def iter_gold_rows(snapshot):
    """Yield (table, key, row) for each gold row built from a snapshot. Rejected snapshots yield nothing."""
    for table, (platform, key_columns, build_rows) in TABLES.items():
        if snapshot["accepted"] and snapshot["platform"] == platform:
            for row in build_rows(snapshot["document"], snapshot["updated_at"]):
                source_fields = {
                    "client_key": snapshot["client_key"],
                    "platform": platform,
                }
                yield table, tuple(
                    row[name] for name in key_columns
                ), row | source_fields


def sort_by_load_order(snapshots):
    return sorted(
        snapshots,
        key=lambda snapshot: (snapshot["generation"], snapshot["folder"] == "ig"),
    )


class Gold:
    """In-memory gold tables built by upserting each snapshot's rows in the given order."""

    def __init__(self, snapshots):
        self._rows = defaultdict(lambda: defaultdict(dict))
        for snapshot in snapshots:
            for table, key, row in snapshot["rows"]:
                self._rows[table][snapshot["client_key"]][key] = row

    def of(self, table, client):
        return list(self._rows[table].get(client, {}).values())

    def rows(self, table):
        return [row for client in self._rows[table] for row in self.of(table, client)]

    def latest(self, table, client):
        return max(
            self.of(table, client), key=lambda row: row["fetched_at"], default=None
        )
