"""In-memory reference portfolio. Each public method returns the expected rows for the pipeline of the same name."""

import math
from collections import Counter
from dataclasses import replace
from datetime import UTC, date, datetime, time, timedelta
from functools import cached_property
from itertools import groupby, pairwise, product
from statistics import fmean
from types import SimpleNamespace

import pyarrow.parquet as pq

from shopgrade.gold import GOLD_TABLES
from tests.bruteforce import scores
from tests.bruteforce.documents import Document, parse_object
from tests.bruteforce.gold import TABLES, Gold, sort_by_load_order, iter_gold_rows
from tests.bruteforce.repairs import repair_body
from tests.bruteforce.scores import AS_OF, WEIGHTS, ScoringArguments
from tests.bruteforce.values import column_sum, parse_compact_date, groups

PLATFORMS = ("tn", "ga", "meta-ads", "ig", "bcra", "merchant", "tiktok")
FOLDER_TO_PLATFORM = {"tiendanube": "tn", "instagram": "ig"} | {
    code: code for code in PLATFORMS[1:]
}
MONTH_ENDS = [
    date(2024 + month // 12, month % 12 + 1, 1) - timedelta(1) for month in range(7, 19)
]
YEAR_END = date(2024, 12, 31)
DEFAULT_ARGS = ScoringArguments()
OVERLAY_ARGS = ScoringArguments(with_catalog=True, with_bureau=True)
FALLBACK_ARGS = ScoringArguments(ga_fallback_aov=50_000)
WEB_MEASURES = ("sessions", "transactions", "purchase_revenue")
CONTROL_COLUMNS = {
    "ads_monthly": "spend",
    "ga_monthly": "purchaseRevenue",
    "tn_sales_monthly": "gross_revenue",
    "social_metrics": "followers",
    "bcra_metrics": "worst_situation_12m",
    "merchant_metrics": "merchant_basic",
    "tiktok_video_metrics": "view_count",
    "tiktok_merchant_metrics": "views_30d",
}


def _get_latest_row(rows, column="generation"):
    return max(rows, key=lambda row: row[column], default=None)


def _get_score_band(row):
    return math.ceil(row["score"] / 100)


def _round_to_six_decimals(value):
    return (round(value * 10**9) + 500) // 1000 / 10**6


def _scored(rows):
    return [row for row in rows if row["status"] == "scored"]


def _validate_snapshot(snapshot):
    document = Document(snapshot["platform"], snapshot["body"])
    snapshot = snapshot | {
        "document": document,
        "reason": document.reason,
        "accepted": document.reason is None,
    }
    return snapshot | {"rows": list(iter_gold_rows(snapshot))}


def _get_latest_snapshot_per_key(snapshots):
    """Map each (client, table, key) to the last snapshot in load order that writes it."""
    return {
        (row["client_key"], table, key): row
        for row in sort_by_load_order(snapshots)
        for table, key, _ in row["rows"]
    }


class _ReferenceBase:
    """Shared helpers for reading raw tables, validating snapshots and scoring individual clients."""

    def __init__(self, folder):
        self.folder = folder

    def _table(self, name):
        rows = pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        return [
            {
                k: None if isinstance(v, float) and not math.isfinite(v) else v
                for k, v in r.items()
            }
            for r in rows
        ]

    @cached_property
    def snapshots(self):
        objects = [
            row
            for row in self._table("snapshot_objects")
            if row["file_name"] == "snapshot-latest.json"
        ]
        deduplicated = [
            duplicates[0]
            for duplicates in groups(
                objects, "client_key", "folder", "generation"
            ).values()
        ]
        snapshots = [
            row | {"platform": FOLDER_TO_PLATFORM[row["folder"]]}
            for row in deduplicated
            if row["folder"] in FOLDER_TO_PLATFORM
        ]
        return sort_by_load_order(map(_validate_snapshot, snapshots))

    @cached_property
    def sources(self):
        return dict(groups(self.snapshots, "client_key", "platform"))

    @cached_property
    def clients(self):
        return set(groups(self.snapshots, "client_key"))

    @cached_property
    def gold(self):
        return Gold(self.snapshots)

    @cached_property
    def web_days(self):
        daily_rows = []
        for row in self._table("ga_daily"):
            if row["client_key"] is not None and (
                day := parse_compact_date(row["ga_date"])
            ):
                measures = {
                    name: row[name] or 0 for name in ("sessions", "transactions")
                }
                dates = {"day": day, "month": day.replace(day=1)}
                daily_rows.append(
                    row
                    | measures
                    | dates
                    | {"purchaseRevenue": row["purchase_revenue"] or 0}
                )
        return dict(groups(daily_rows, "client_key"))

    def _newest_accepted(self, client, platform):
        return _get_latest_row(
            row for row in self.sources.get((client, platform), []) if row["accepted"]
        )

    def _extras(self, client, gold):
        def rate_if_present(rate_fn, row):
            return row and rate_fn(row) | {"client_key": client}

        catalog, bureau = (
            self._newest_accepted(client, platform) for platform in ("merchant", "bcra")
        )
        return {
            "profile": rate_if_present(
                scores.rate_profile, gold.latest("social_metrics", client)
            ),
            "videos": rate_if_present(
                scores.rate_videos, gold.latest("tiktok_merchant_metrics", client)
            ),
            "catalog": rate_if_present(
                scores.rate_catalog, catalog and catalog["document"]
            ),
            "bureau": rate_if_present(
                scores.rate_bureau, bureau and bureau["document"]
            ),
        }

    def _panel(
        self, client, arguments=DEFAULT_ARGS, gold=None, end_date=date.max, daily=True
    ):
        web_rows = (
            [row for row in self.web_days.get(client, []) if row["day"] <= end_date]
            if daily
            else None
        )
        return scores.build_panel(gold or self.gold, client, web_rows, arguments)

    def _score(
        self, client, arguments=DEFAULT_ARGS, gold=None, end_date=date.max, daily=True
    ):
        panel = self._panel(client, arguments, gold, end_date, daily)
        return scores.score(
            panel, arguments, **self._extras(client, gold or self.gold)
        ) | {"client_key": client}


class _LoadingMixin(_ReferenceBase):
    def validate_snapshots(self):
        return self.snapshots

    def transform_snapshots(self):
        for versions in self.sources.values():
            keys = [
                (table, key)
                for version in versions
                for table, key, _ in version["rows"]
            ]
            counts = {
                "snapshots": len(versions),
                "rejected": len(versions) - column_sum(versions, "accepted"),
            }
            yield versions[0] | counts | {
                "rows_written": len(keys),
                "rows_stored": len(set(keys)),
            }

    def load_ads_monthly(self):
        return self.gold.rows("ads_monthly")

    def load_web_monthly(self):
        return self.gold.rows("ga_monthly")

    def load_sales_monthly(self):
        return self.gold.rows("tn_sales_monthly")

    def load_paid_sales_monthly(self):
        def filter_paid_orders(snapshot):
            paid_document = SimpleNamespace(
                records=[
                    order for order in snapshot["document"].records if order["paid"]
                ]
            )
            return snapshot | {
                "rows": iter_gold_rows(snapshot | {"document": paid_document})
            }

        return Gold(
            filter_paid_orders(row) for row in self.snapshots if row["platform"] == "tn"
        ).rows("tn_sales_monthly")

    def load_social_metrics(self):
        return self.gold.rows("social_metrics")

    def load_debt_metrics(self):
        return self.gold.rows("bcra_metrics")

    def load_catalog_metrics(self):
        return self.gold.rows("merchant_metrics")

    def load_video_metrics(self):
        return self.gold.rows("tiktok_video_metrics")

    def load_video_rollup(self):
        return self.gold.rows("tiktok_merchant_metrics")

    def publish_gold_tables(self):
        for table, column in CONTROL_COLUMNS.items():
            date_column = min(
                set(TABLES[table][1])
                & {"month", "as_of_month", "as_of_date", "fetched_at"}
            )
            dated_rows = [
                r
                | {
                    "day": (
                        r[date_column].date()
                        if date_column == "fetched_at"
                        else r[date_column]
                    )
                }
                for r in self.gold.rows(table)
            ]
            for partition_date, rows in groups(dated_rows, "day").items():
                counts = {
                    "n_rows": len(rows),
                    "n_clients": len(groups(rows, "client_key")),
                }
                yield counts | {
                    "gold_table": table,
                    "partition_date": partition_date,
                    "total": column_sum(rows, column),
                }

    def replay_quarantine(self):
        replayed = []
        for row in self.snapshots:
            if not row["accepted"]:
                is_repairable = row["reason"] in ("bad_date", "bad_number")
                body, n_repairs = (
                    repair_body(row["platform"], row["body"])
                    if is_repairable
                    else (row["body"], 0)
                )
                revalidated = _validate_snapshot(
                    row | {"body": body, "repairs": n_repairs}
                )
                replayed.append(
                    revalidated
                    | {
                        "reason": row["reason"],
                        "status": revalidated["reason"] or "loaded",
                    }
                )
        retained_counts = Counter(
            map(id, _get_latest_snapshot_per_key(self.snapshots + replayed).values())
        )
        return [
            row
            | {"rows_written": len(row["rows"]), "rows_kept": retained_counts[id(row)]}
            for row in replayed
        ]

    def fill_web_daily(self):
        def aggregate_day(rows, source):
            non_null_values = {
                name: [row[name] for row in rows if row[name] is not None]
                for name in WEB_MEASURES
            }
            sums = {
                name: sum(values) if values else None
                for name, values in non_null_values.items()
            }
            return {"generation": None} | rows[0] | sums | {"source": source}

        snapshot_days = {}
        for snapshot in (
            row for row in self.snapshots if row["platform"] == "ga" and row["accepted"]
        ):
            snapshot_groups = groups(
                [snapshot | row for row in snapshot["document"].records],
                "client_key",
                "report_date",
            )
            snapshot_days |= {
                key: aggregate_day(rows, "snapshot")
                for key, rows in snapshot_groups.items()
            }
        table_rows = [
            row | {"report_date": parse_compact_date(row["ga_date"])}
            for row in self._table("ga_daily")
        ]
        table_groups = groups(table_rows, "client_key", "report_date")
        return (
            snapshot_days
            | {
                key: aggregate_day(rows, "table")
                for key, rows in table_groups.items()
                if None not in key
            }
        ).values()

    def order_history(self):
        accepted = [
            row for row in self.snapshots if row["platform"] == "tn" and row["accepted"]
        ]
        orders = [
            row | order
            for row in accepted
            for order in row["document"].records
            if order["order_id"]
        ]
        for (client, _), order_rows in groups(orders, "client_key", "order_id").items():
            deduplicated = [
                duplicates[-1]
                for duplicates in groups(order_rows, "generation").values()
            ]
            versions = groupby(
                deduplicated,
                lambda row: (
                    row["order_date"],
                    row["currency"],
                    row["total"],
                    row["paid"],
                ),
            )
            latest_generation = self._newest_accepted(client, "tn")["generation"]
            for version_rows, next_version_rows in pairwise(
                [*(list(rows) for _, rows in versions), None]
            ):
                yield version_rows[0] | {
                    "from_generation": version_rows[0]["generation"],
                    "to_generation": next_version_rows
                    and next_version_rows[0]["generation"],
                    "n_snapshots": len(version_rows),
                    "still_listed": version_rows[-1]["generation"] == latest_generation,
                }

    def _flatten(self, platform):
        latest_snapshots = filter(
            None, (self._newest_accepted(client, platform) for client in self.clients)
        )
        return [
            snapshot | row
            for snapshot in latest_snapshots
            for row in snapshot["document"].records
        ]

    def flatten_orders(self):
        return self._flatten("tn")

    def flatten_ad_days(self):
        return self._flatten("meta-ads")

    def flatten_web_days(self):
        return self._flatten("ga")

    def flatten_debts(self):
        return self._flatten("bcra")

    def flatten_products(self):
        return self._flatten("merchant")

    def snapshot_manifest(self):
        for versions in self.sources.values():
            yield _get_latest_row(
                [row for row in versions if row["folder"] != "instagram"] or versions
            )

    def source_coverage(self):
        for client, platform in product(self.clients, PLATFORMS):
            versions = self.sources.get((client, platform), [])
            accepted = [row for row in versions if row["accepted"]]
            last_good_generation = (
                _get_latest_row(accepted)["generation"] if accepted else None
            )
            age_days = (
                (
                    AS_OF - _get_latest_row(accepted, "updated_at")["updated_at"].date()
                ).days
                if accepted
                else None
            )
            failures = sum(
                not row["accepted"]
                and (
                    last_good_generation is None
                    or row["generation"] > last_good_generation
                )
                for row in versions
            )
            state = (
                "missing"
                if not versions
                else "failing" if failures else "stale" if age_days > 30 else "fresh"
            )
            metrics = {
                "last_good_generation": last_good_generation,
                "age_days": age_days,
                "failures_since": failures,
                "state": state,
            }
            yield metrics | {"client_key": client, "platform": platform}

    def snapshot_field_profile(self):
        json_types = {
            dict: "object",
            list: "array",
            str: "string",
            int: "number",
            float: "number",
            bool: "boolean",
        }

        def walk_fields(path, value):
            children = (
                [("[]", child) for child in value] if isinstance(value, list) else []
            )
            if isinstance(value, dict):
                children = [
                    (".*" if path == "$.ventas_diarias" else f".{key}", child)
                    for key, child in value.items()
                ]
            for segment, child in children:
                yield path + segment, json_types.get(type(child), "null")
                yield from walk_fields(path + segment, child)

        n_values, n_snapshots = Counter(), Counter()
        for snapshot in self.snapshots:
            fields = [
                (snapshot["platform"], *entry)
                for entry in walk_fields("$", parse_object(snapshot["body"]))
            ]
            n_values.update(fields)
            n_snapshots.update(set(fields))
        columns = ("platform", "path", "json_type", "n_values", "n_snapshots")
        return [
            dict(zip(columns, (*key, n, n_snapshots[key]), strict=True))
            for key, n in n_values.items()
        ]

    def sales_restatements(self):
        sales = [row for row in self.snapshots if row["platform"] == "tn"]
        rows = [
            row | {"generation": snapshot["generation"]}
            for snapshot in sales
            for _, _, row in snapshot["rows"]
        ]
        for versions in groups(rows, "client_key", "month", "currency").values():
            for old, new in pairwise(versions):
                if (
                    old["orders"] != new["orders"]
                    or abs(old["gross_revenue"] - new["gross_revenue"]) > 0.005
                ):
                    previous = {f"previous_{name}": old[name] for name in old}
                    yield new | previous | {"shrunk": new["orders"] < old["orders"]}

    def follower_growth(self):
        follower_rows = [
            row
            for row in self.load_social_metrics() + self.load_video_rollup()
            if row["followers"] > 0
        ]
        for history in groups(follower_rows, "client_key", "platform").values():
            for row in history:
                cutoff = row["fetched_at"] - timedelta(30)
                baseline = _get_latest_row(
                    (other for other in history if other["fetched_at"] <= cutoff),
                    "fetched_at",
                )
                yield row | {
                    "baseline_at": baseline and baseline["fetched_at"],
                    "baseline_followers": baseline and baseline["followers"],
                    "followers_net_30d": baseline
                    and row["followers"] - baseline["followers"],
                    "growth_rate": baseline
                    and row["followers"] / baseline["followers"] - 1,
                }

    def social_as_of_request(self):
        for request in self._table("run_requests"):
            profiles = self.gold.of("social_metrics", request["client_key"])
            profile = _get_latest_row(
                (
                    row
                    for row in profiles
                    if row["fetched_at"] <= request["requested_at"]
                ),
                "fetched_at",
            )
            has_override = None not in (
                request["seguidores"],
                request["engagement_rate_redes"],
            )
            stored = {
                name: profile and profile[name]
                for name in ("fetched_at", "followers", "engagement_rate")
            }
            follower_gap = (
                request["seguidores"] - profile["followers"]
                if has_override and profile
                else None
            )
            origin = "override" if has_override else "stored" if profile else "none"
            yield request | stored | {"origin": origin, "follower_gap": follower_gap}

    def linked_merchants(self):
        accounts = [
            row | {"account": (row["username"] or "").strip().lower()}
            for row in self.load_social_metrics()
        ]
        accounts += [
            row | {"account": row["open_id"]} for row in self.load_video_rollup()
        ]
        component_by_client = {client: {client} for client in self.clients}
        for account_rows in groups(
            [row for row in accounts if row["account"]], "platform", "account"
        ).values():
            merged = set().union(
                *(component_by_client[row["client_key"]] for row in account_rows)
            )
            component_by_client.update(dict.fromkeys(merged, merged))
        for client, component in component_by_client.items():
            yield {
                "client_key": client,
                "group_key": min(component),
                "group_size": len(component),
            }


class _ScoringMixin(_ReferenceBase):
    @cached_property
    def _population(self):
        return self.clients | {
            client for client in self.web_days if self._panel(client)
        }

    def _rated(self, rating_name):
        return filter(
            None,
            (self._extras(client, self.gold)[rating_name] for client in self.clients),
        )

    def social_score(self):
        return self._rated("profile")

    def video_score(self):
        return self._rated("videos")

    def catalog_overlay(self):
        return self._rated("catalog")

    def bureau_score(self):
        return self._rated("bureau")

    def monthly_panel(self):
        return [row for client in self._population for row in self._panel(client)]

    def monthly_panel_fallback(self):
        return [
            row
            for client in self.clients
            for row in self._panel(client, FALLBACK_ARGS, daily=False)
        ]

    def monthly_factor_scores(self):
        return map(scores.factors, self.monthly_panel())

    def monthly_benchmark_score(self):
        profiles = {row["client_key"]: row for row in self.social_score()}
        for row, policy in product(
            self.monthly_factor_scores(), ("renormalize", "neutral")
        ):
            profile = profiles.get(row["client_key"])
            if not profile or profile["valid"]:
                score = sum(
                    weight * row.get(f"{name}_score", 0)
                    for name, weight in WEIGHTS.items()
                )
                fallback_score = score + 0.075 if policy == "neutral" else score / 0.85
                score = (
                    score + 0.15 * profile["ig_score"] if profile else fallback_score
                )
                metrics = {"score_benchmark": score, "score_benchmark_100": 100 * score}
                yield row | metrics | {
                    "rrss_policy": policy,
                    "has_profile": bool(profile),
                }

    def client_benchmark_score(self):
        monthly = groups(self.monthly_benchmark_score(), "client_key", "rrss_policy")
        for client in self._population - {
            row["client_key"] for row in self.social_score() if not row["valid"]
        }:
            recent_months = monthly[client, "renormalize"][-12:]
            values = [row["score_benchmark_100"] for row in recent_months] or [0]
            metrics = {
                "months_used": len(recent_months),
                "mean_last_n": fmean(values),
                "latest": values[-1],
            }
            yield metrics | {
                "client_key": client,
                "latest_month": recent_months[-1]["month"] if recent_months else None,
            }

    def score_portfolio(self):
        return [self._score(client) for client in self._population]

    def score_latest_month(self):
        return [
            self._score(client, ScoringArguments(aggregate_last_n=1))
            for client in self._population
        ]

    def score_with_overlays(self):
        return _scored(self._score(client, OVERLAY_ARGS) for client in self._population)

    def score_without_daily_web(self):
        return [
            self._score(client, FALLBACK_ARGS, daily=False) for client in self.clients
        ]

    def score_requests(self):
        for request in self._table("run_requests"):
            overrides = {
                name: request[name]
                for name in vars(DEFAULT_ARGS)
                if request.get(name) is not None
            }
            yield request | self._score(
                request["client_key"], ScoringArguments(**overrides)
            )

    def rescore_with_overrides(self):
        clients_with_profile = {
            row["client_key"] for row in self.social_score() if row["valid"]
        }
        for original in self.score_portfolio():
            overridden = original["client_key"] not in clients_with_profile
            override_args = ScoringArguments(
                seguidores=5000, engagement_rate_redes=0.03
            )
            result = (
                self._score(original["client_key"], override_args)
                if overridden
                else original
            )
            stored = {
                "previous_score": original["score"],
                "score": result["score"] or original["score"],
            }
            yield result | stored | {
                "overridden": overridden,
                "ig_score": result["score"] and result["ig_score"],
            }

    def scores_on(self, as_of):
        gold = Gold(row for row in self.snapshots if row["updated_at"].date() <= as_of)
        results = (
            self._score(client, ScoringArguments(as_of), gold, as_of)
            for client in {*self.clients, *self.web_days}
        )
        return [row | {"as_of": as_of} for row in _scored(results)]

    def replace_scores(self):
        rescored = _scored(
            self._score(client)
            for client in groups(self._table("run_requests"), "client_key")
        )
        return {
            row["client_key"]: row
            for row in self.scores_on(date(2025, 3, 31)) + rescored
        }.values()

    def append_score_log(self):
        for as_of in MONTH_ENDS[-3:]:
            for row in self.scores_on(as_of):
                run_at = datetime.combine(as_of, time(), UTC)
                yield {
                    "run_at": run_at,
                    "customer_id": row["client_key"],
                    "score": row["score"] / 1000,
                }


class _RiskMixin(_ScoringMixin):
    @cached_property
    def _history(self):
        return {as_of: self.scores_on(as_of) for as_of in MONTH_ENDS}

    def score_history(self):
        return [row for rows in self._history.values() for row in rows]

    def social_blend_policies(self):
        policies = product(
            ("renormalize", "neutral"), ("split", "best", "ig_only", "tt_only")
        )
        for row, (missing_policy, blend_policy) in product(
            _scored(self.score_portfolio()), policies
        ):
            policy_args = {
                "rrss_policy": missing_policy,
                "rrss_blend_policy": blend_policy,
            }
            yield policy_args | self._score(
                row["client_key"], ScoringArguments(**policy_args)
            )

    def score_ranking(self):
        rows = self.score_with_overlays()
        for row in rows:
            n_higher = sum(other["score"] > row["score"] for other in rows)
            ranks = {
                "score_rank": n_higher + 1,
                "decile": 1 + 10 * n_higher // len(rows),
            }
            yield row | ranks | {"percentile": 1 - n_higher / len(rows)}

    def score_reason_codes(self):
        for row in _scored(self.score_portfolio()):
            points_lost = {
                name: _round_to_six_decimals(1000 * weight * (1 - row[name]))
                for name, weight in WEIGHTS.items()
            }
            for rank, name in enumerate(
                sorted(
                    filter(points_lost.get, points_lost),
                    key=lambda name: -points_lost[name],
                )[:3],
                start=1,
            ):
                yield row | {
                    "reason_rank": rank,
                    "factor": name,
                    "factor_value": row[name],
                    "points_lost": points_lost[name],
                }

    @staticmethod
    def _shocked(panel, revenue_factor, cost_factor=1):
        return [
            row
            | {
                "purchase_revenue": row["purchase_revenue"] * revenue_factor,
                "cost_meta": row["cost_meta"] * cost_factor,
            }
            for row in panel
        ]

    def score_stress_test(self):
        scenarios = {
            "revenue_drop": (0.7, 1, 0),
            "cost_rise": (1, 1.5, 0),
            "downgrade": (1, 1, 1),
            "combined": (0.7, 1.5, 1),
        }
        for row, (name, (revenue_factor, cost_factor, downgrade_steps)) in product(
            self.score_with_overlays(), scenarios.items()
        ):
            ratings = self._extras(row["client_key"], self.gold)
            if (bureau := ratings["bureau"]) and bureau["worst_situation_12m"]:
                ratings["bureau"] = scores.score_debts(
                    bureau["worst_situation_12m"] + downgrade_steps,
                    bureau["months_bad_12m"],
                )
            panel = self._shocked(
                self._panel(row["client_key"]), revenue_factor, cost_factor
            )
            stressed_score = scores.score(panel, OVERLAY_ARGS, **ratings)["score"]
            yield row | {
                "scenario": name,
                "stressed_score": stressed_score,
                "change": stressed_score - row["score"],
            }

    def revenue_needed(self):
        def iter_sufficient_increases(panel, ratings, percents):
            for percent in percents:
                score = scores.score(
                    self._shocked(panel, 1 + percent / 100), DEFAULT_ARGS, **ratings
                )["score"]
                if score >= 600:
                    yield {"rise_percent": percent, "new_score": score}

        for row in _scored(self.score_portfolio()):
            score_inputs = self._panel(row["client_key"])[-12:], self._extras(
                row["client_key"], self.gold
            )
            candidates = (
                range(1001)
                if any(iter_sufficient_increases(*score_inputs, [1000]))
                else []
            )
            yield row | next(
                iter_sufficient_increases(*score_inputs, candidates),
                {"rise_percent": None, "new_score": None},
            )

    def score_change_attribution(self):
        for rows in groups(self.score_history(), "client_key").values():
            for old, new in pairwise(rows):
                points = {
                    f"{name}_points": 1000 * weight * (new[name] - old[name])
                    for name, weight in WEIGHTS.items()
                }
                yield new | points | {
                    "previous_as_of": old["as_of"],
                    "change": new["score"] - old["score"],
                }

    def score_band_migration(self):
        for previous_as_of, as_of in pairwise(MONTH_ENDS):
            old_bands, new_bands = (
                Counter(
                    {
                        row["client_key"]: _get_score_band(row)
                        for row in self._history[d]
                    }
                )
                for d in (previous_as_of, as_of)
            )
            transitions = [
                (old_bands[client], new_bands[client])
                for client in {*old_bands, *new_bands}
            ]
            for (from_band, to_band), count in Counter(transitions).items():
                share = count / sum(
                    transition[0] == from_band for transition in transitions
                )
                yield {
                    "as_of": as_of,
                    "from_band": from_band,
                    "to_band": to_band,
                    "n_clients": count,
                    "share": share,
                }

    def score_stability(self):
        def get_band_distribution(rows):
            return [
                ([*map(_get_score_band, rows)].count(band) + 0.5) / (len(rows) + 5)
                for band in range(1, 11)
            ]

        for as_of, rows in self._history.items():
            if rows:
                pairs = zip(
                    get_band_distribution(rows),
                    get_band_distribution(self._history[YEAR_END]),
                    strict=True,
                )
                psi = sum((p - q) * math.log(p / q) for p, q in pairs)
                yield {
                    "as_of": as_of,
                    "n_clients": len(rows),
                    "mean_score": fmean(r["score"] for r in rows),
                    "psi": psi,
                }

    def _loans(self, periods):
        return [row for row in self._table("debt_records") if row["periodo"] in periods]

    def outcomes(self):
        loans = groups(
            self._loans({f"{day:%Y%m}" for day in MONTH_ENDS[6:]}), "client_key"
        )
        worst_grades = {
            client: max(row["situacion"] or 0 for row in rows)
            for client, rows in loans.items()
        }
        return [
            r | {"bad": worst_grades[r["client_key"]] >= 3}
            for r in self.scores_on(YEAR_END)
            if r["client_key"] in worst_grades
        ]

    def score_backtest(self):
        rows = [row | {"band": _get_score_band(row)} for row in self.outcomes()]
        bad, good = (groups(rows, "bad")[outcome] for outcome in (True, False))
        concordance = [
            (g["score"] > b["score"]) + (g["score"] == b["score"]) / 2
            for g, b in product(good, bad)
        ]
        for band, band_rows in groups(rows, "band").items():
            yield {
                "band": band,
                "n_clients": len(band_rows),
                "n_bad": column_sum(band_rows, "bad"),
                "bad_rate": column_sum(band_rows, "bad") / len(band_rows),
                "cum_bad_share": (
                    fmean(row["band"] <= band for row in bad) if bad else None
                ),
                "cum_good_share": (
                    fmean(row["band"] <= band for row in good) if good else None
                ),
                "auc": fmean(concordance) if concordance else None,
            }

    def approval_cutoffs(self):
        rows = self.outcomes()
        for cutoff in groups(rows, "score"):
            approved_outcomes = [row["bad"] for row in rows if row["score"] >= cutoff]
            bad_declined_flags = [row["score"] < cutoff for row in rows if row["bad"]]
            yield {
                "cut_off": cutoff,
                "n_approved": len(approved_outcomes),
                "approval_rate": len(approved_outcomes) / len(rows),
                "bad_rate": fmean(approved_outcomes),
                "bad_refused_share": (
                    fmean(bad_declined_flags) if bad_declined_flags else None
                ),
            }

    def lender_exposure(self):
        graded_loans = [
            row
            for row in self._loans({f"{day:%Y%m}" for day in MONTH_ENDS})
            if (row["situacion"] or 0) > 0
        ]
        loans = [
            row | {"lender": (row["entidad"] or "").strip().upper()}
            for row in graded_loans
        ]
        delinquent = {row["client_key"] for row in loans if row["situacion"] >= 3}
        portfolio = _scored(self.score_portfolio())
        for lender, rows in groups(loans, "lender").items():
            clients, bad_clients = {r["client_key"] for r in rows}, {
                r["client_key"] for r in rows if r["situacion"] > 2
            }
            client_scores = [
                row["score"] for row in portfolio if row["client_key"] in clients
            ]
            counts = {
                "n_clients": len(clients),
                "n_bad": len(bad_clients),
                "n_bad_elsewhere": len(clients & delinquent - bad_clients),
            }
            yield counts | {
                "lender": lender,
                "n_scored": len(client_scores),
                "mean_score": fmean(client_scores) if client_scores else None,
            }


class _RefreshMixin(_LoadingMixin, _ScoringMixin):
    @cached_property
    def _cursor(self):
        return {
            (row["client_key"], row["platform"]): row["last_generation"]
            for row in self._table("snapshot_cursor")
        }

    @cached_property
    def _manifest(self):
        return groups(self.snapshot_manifest(), "client_key")

    def _refresh(self, client, platforms=PLATFORMS, arguments=DEFAULT_ARGS):
        already_processed, changed = [], []
        selected = [
            current
            for current in self._manifest[client]
            if current["platform"] in platforms
        ]
        for current in self._manifest[client]:
            source_key = client, current["platform"]
            cursor = self._cursor.get(source_key, "")
            versions = [
                row
                for row in self.sources[source_key]
                if row["folder"] == current["folder"]
            ]
            already_processed += [
                row
                for row in versions
                if cursor.isdigit() and row["generation"] <= int(cursor)
            ]
            changed += [current] * (
                current in selected and cursor != str(current["generation"])
            )
        loaded = [row for row in changed if row["accepted"]]
        result = (
            self._score(client, arguments, Gold(already_processed + loaded))
            if loaded
            else {"status": "skipped", "score": 0}
        )
        return result | {
            "client_key": client,
            "selected": len(selected),
            "unchanged": len(selected) - len(changed),
            "loaded": len(loaded),
            "failed": len(changed) - len(loaded),
            "versions": loaded,
            "rejected": [row for row in changed if not row["accepted"]],
            "gold": Gold(already_processed + loaded),
        }

    def incremental_refresh(self):
        return [self._refresh(client) for client in self.clients]

    def refresh_requested_platforms(self):
        for client, requests in groups(
            self._table("run_requests"), "client_key"
        ).items():
            request = max(
                requests, key=lambda row: (row["requested_at"], row["request_id"])
            )
            platforms = {
                platform and platform.strip() for platform in request["platforms"] or []
            } - {""}
            lookback_args = {
                name: request[name]
                for name in ("months_back", "aggregate_last_n")
                if request[name] is not None
            }
            yield request | self._refresh(
                client, platforms or PLATFORMS, replace(DEFAULT_ARGS, **lookback_args)
            )

    def refresh_drift_audit(self):
        for client in self.clients:
            refreshed, diffs = self._refresh(client)["gold"], []
            for table in GOLD_TABLES:
                refreshed_by_key = groups(refreshed.of(table.name, client), *table.key)
                compare_columns = set(table.column_names) - {"updated_at"}
                for key, [row] in groups(
                    self.gold.of(table.name, client), *table.key
                ).items():
                    differs = any(
                        other[name] != row[name]
                        for other in refreshed_by_key[key]
                        for name in compare_columns
                    )
                    diffs.append(
                        {
                            "table": table.name,
                            "missing": not refreshed_by_key[key],
                            "different": differs,
                        }
                    )
            yield {
                "client_key": client,
                "rows_rebuilt": len(diffs),
                "rows_missing": column_sum(diffs, "missing"),
                "rows_different": column_sum(diffs, "different"),
                "drifted_tables": ",".join(
                    sorted(
                        {r["table"] for r in diffs if r["missing"] or r["different"]}
                    )
                ),
                "refreshed_score": self._score(client, gold=refreshed)["score"],
                "rebuilt_score": self._score(client)["score"],
            }

    def linked_group_exposure(self):
        worst_grades = {
            row["client_key"]: row["worst_situation_12m"] for row in self.bureau_score()
        }
        for members in groups(self.linked_merchants(), "group_key").values():
            clients = list(groups(members, "client_key"))
            grades = [
                worst_grades[client]
                for client in clients
                if worst_grades.get(client) is not None
            ]
            yield members[0] | {
                "revenue": sum(
                    column_sum(self._panel(client), "purchase_revenue")
                    for client in clients
                ),
                "n_graded": len(grades),
                "n_bad": sum(grade >= 3 for grade in grades),
                "worst_grade": max(grades, default=None),
            }

    def refresh_restart(self):
        runs = {row["client_key"]: row for row in self.incremental_refresh()}
        cursors = [row | {"advanced": False} for row in self._table("snapshot_cursor")]
        for version in (
            version for run in runs.values() for version in run["versions"]
        ):
            cursor_update = {
                "last_generation": str(version["generation"]),
                "last_updated": None,
                "advanced": True,
            }
            cursors.append(version | cursor_update)
        for (client, _), states in groups(cursors, "client_key", "platform").items():
            yield states[-1] | {"score": runs.get(client, {}).get("score") or None}

    def warehouse_overview(self):
        cursors = groups(self.refresh_restart(), "client_key")
        for client in self.clients | set(cursors):
            run = self._refresh(client)
            cursor_positions = sorted(
                (row["platform"], row["last_generation"]) for row in cursors[client]
            )
            sales = run["gold"].of("tn_sales_monthly", client)
            yield {
                "client_key": client,
                "gold_rows": sum(
                    len(run["gold"].of(table, client)) for table in TABLES
                ),
                "quarantined": len(groups(run["rejected"], "folder", "generation")),
                "revenue": column_sum(sales, "gross_revenue") if sales else None,
                "cursors": ",".join(map(":".join, cursor_positions)),
                "score": run["score"] or None,
            }

    def retract_snapshots(self):
        def is_retracted(row):
            return date(2025, 6, 16) <= row["updated_at"].date() <= date(2025, 6, 27)

        for client, snapshots in groups(self.snapshots, "client_key").items():
            if n_retracted := sum(
                is_retracted(row) and row["accepted"] for row in snapshots
            ):
                remaining = [row for row in snapshots if not is_retracted(row)]
                retracted_keys = {
                    key
                    for key, row in _get_latest_snapshot_per_key(snapshots).items()
                    if is_retracted(row)
                }
                remaining_keys = set(_get_latest_snapshot_per_key(remaining))
                yield self._score(client, gold=Gold(remaining)) | {
                    "withdrawn": n_retracted,
                    "rows_restored": len(retracted_keys & remaining_keys),
                    "rows_removed": len(retracted_keys - remaining_keys),
                    "rows_stored": len(remaining_keys),
                    "previous_score": self._score(client)["score"],
                }


class _StreamingMixin(_LoadingMixin, _ScoringMixin):
    def stream_snapshot_loads(self):
        for (table, column), client in product(CONTROL_COLUMNS.items(), self.clients):
            if rows := self.gold.of(table, client):
                yield rows[0] | {
                    "gold_table": table,
                    "n_rows": len(rows),
                    "total": column_sum(rows, column),
                }

    def stream_rescore(self):
        accepted_counts = Counter(
            row["client_key"] for row in self.snapshots if row["accepted"]
        )
        return [
            self._score(client) | {"snapshots": count}
            for client, count in accepted_counts.items()
        ]

    def stream_ingest_health(self):
        uploads = [
            row | {"upload_date": row["updated_at"].date()} for row in self.snapshots
        ]
        for rows in groups(uploads, "upload_date", "platform").values():
            n_rejected = len(rows) - column_sum(rows, "accepted")
            counts = {
                "snapshots": len(rows),
                "rejected": n_rejected,
                "reject_rate": n_rejected / len(rows),
            }
            yield rows[0] | counts | {
                "n_bytes": sum(len((row["body"] or "").encode()) for row in rows)
            }


class BruteForce(_RiskMixin, _RefreshMixin, _StreamingMixin):
    """Reference implementation of every deterministic pipeline that reads snapshot bodies."""
