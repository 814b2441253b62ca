"""Parse one snapshot into a header and flat records, collecting all validation errors."""

import json

from tests.bruteforce import values
from tests.bruteforce.values import parse_utc_timestamp, is_empty, months_between, text

AD_INTEGER_FIELDS = (
    "impressions",
    "clicks",
    "inline_link_clicks",
    "unique_inline_link_clicks",
    "website_purchases",
)
AD_DECIMAL_FIELDS = ("spend", "website_purchase_conversion_value")
PROFILE_COUNT_FIELDS = "followers reach impressions likes views profile_views accounts_engaged total_interactions media_count"
VIDEO_COUNT_ALIASES = {
    "duration_sec": ("duration", "duration_sec"),
    "view_count": ("view_count", "views"),
    "like_count": ("like_count", "likes"),
    "comment_count": ("comment_count", "comments"),
    "share_count": ("share_count", "shares"),
}


def alias(parent, *keys):
    return next(filter(None, map(parent.get, keys)), None)


def parse_object(body):
    """Parse `body` as a JSON object, returning None if it is invalid JSON or not an object."""

    def reject_constant(constant):
        raise ValueError(constant)

    try:
        document = json.loads(body or "", parse_constant=reject_constant)
    except ValueError:
        return None
    return document if isinstance(document, dict) else None


class Document:
    """A parsed snapshot with its `header`, flat `records` and rejection `reason`, if any."""

    def __init__(self, platform, body):
        self.faults = set()
        self.header = {}
        self.records = []
        if (root := parse_object(body)) is None:
            self.faults.add("bad_json")
        else:
            self.header["fetched_at"] = parse_utc_timestamp(root.get("fetched_at"))
            self.records = list(getattr(self, f"_{platform.replace('-', '_')}")(root))
        reason_priority = ("bad_json", "bad_shape", "bad_date", "bad_number")
        self.reason = min(self.faults, key=reason_priority.index, default=None)

    def fault_if(self, condition, reason):
        if condition:
            self.faults.add(reason)

    def container(self, json_type, parent, *keys, null_ok=True):
        value = alias(parent, *keys) or json_type()
        self.fault_if(
            not isinstance(value, json_type)
            or (not null_ok and parent.get(keys[0], 0) is None),
            "bad_shape",
        )
        return value if isinstance(value, json_type) else json_type()

    def objects(self, parent, *keys, null_ok=True):
        items = self.container(list, parent, *keys, null_ok=null_ok)
        self.fault_if(any(not isinstance(item, dict) for item in items), "bad_shape")
        return [item for item in items if isinstance(item, dict)]

    def number(self, read, value):
        self.fault_if(read(value) is None, "bad_number")
        return read(value) or 0

    def day(self, value):
        self.fault_if(not is_empty(value) and values.day(value) is None, "bad_date")
        return values.day(value)

    def _tn(self, root):
        order_lists = (
            {"ventas": root["ventas"]}
            if root.get("ventas")
            else self.container(dict, root, "ventas_diarias")
        )
        for order in (
            order
            for key in sorted(order_lists)
            for order in self.objects(order_lists, key)
        ):
            if not is_empty(order.get("created_at")):
                amount_fields = ("total", "subtotal", "discount", "discount_gateway")
                amounts = {
                    name: self.number(values.decimal, order.get(name))
                    for name in amount_fields
                }
                amounts["discount"] += amounts.pop("discount_gateway")
                yield amounts | {
                    "order_id": (
                        text(order.get("id"))
                        if type(order.get("id")) in (int, str)
                        else ""
                    ),
                    "order_date": self.day(order["created_at"]),
                    "currency": text(order.get("currency")) or "NA",
                    "paid": text(order.get("payment_status")).lower() == "paid",
                }

    def _ga(self, root):
        days = self.objects(
            self.container(dict, root, "series", null_ok=False), "daily"
        )
        self.fault_if(
            days
            and not {"sessions", "transactions", "purchaseRevenue"}
            <= set().union(*days),
            "bad_shape",
        )
        for pos, entry in enumerate(days):
            report_date = values.parse_compact_date(text(entry.get("date"))[:8])
            self.fault_if(report_date is None, "bad_date")
            counts = {
                name: values.integer(entry.get(name)) or 0
                for name in ("sessions", "transactions")
            }
            revenue = values.decimal(entry.get("purchaseRevenue")) or 0
            yield counts | {
                "pos": pos,
                "report_date": report_date,
                "purchase_revenue": revenue,
            }

    def _meta_ads(self, root):
        parsers = dict.fromkeys(AD_INTEGER_FIELDS, values.integer) | dict.fromkeys(
            AD_DECIMAL_FIELDS, values.decimal
        )
        for campaign_pos, campaign in enumerate(
            self.objects(root, "metrics", null_ok=False)
        ):
            label_fields = ("campaign_id", "campaign_name")
            labels = {
                name: None if campaign.get(name) is None else str(campaign[name])
                for name in label_fields
            }
            for month_pos, entry in enumerate(
                self.objects(campaign, "months", null_ok=False)
            ):
                base_row = {
                    "campaign_pos": campaign_pos,
                    "month_pos": month_pos,
                    "month": self.day(entry.get("month")),
                }
                for day_pos, metrics in list(
                    enumerate(self.objects(entry, "days", null_ok=False))
                ) or [(None, {})]:
                    measures = {
                        name: self.number(parser, metrics.get(name))
                        for name, parser in parsers.items()
                    }
                    yield labels | base_row | measures | {"day_pos": day_pos}

    def _ig(self, root):
        yield {
            name: self.number(values.integer, root.get(name))
            for name in PROFILE_COUNT_FIELDS.split()
        } | {
            "metric_timestamp": parse_utc_timestamp(root.get("timestamp")),
            "username": None if root.get("username") is None else str(root["username"]),
            "engagement_rate": self.number(values.decimal, root.get("engagementRate")),
        }

    def _bcra(self, root):
        periods = self.objects(self.container(dict, root, "historicas"), "periodos")
        labels = [text(alias(entry, "periodo")) for entry in periods]
        as_of_month = self.header["as_of_month"] = values.period(
            max(labels, default="")
        )
        self.fault_if(labels and not any(labels), "bad_shape")
        self.fault_if(labels and as_of_month is None, "bad_date")
        for period_pos, month in enumerate(map(values.period, labels)):
            if month and as_of_month:
                row = {
                    "period_pos": period_pos,
                    "month": month,
                    "in_window": months_between(month, as_of_month) < 12,
                }
                if row["in_window"]:
                    self.objects(periods[period_pos], "entidades")
                entities = periods[period_pos].get("entidades")
                entities = enumerate(entities) if isinstance(entities, list) else ()
                lenders = [
                    (lender_pos, entry)
                    for lender_pos, entry in entities
                    if isinstance(entry, dict)
                ]
                if not lenders:
                    yield row | dict.fromkeys(("lender_pos", "lender", "grade"))
                for lender_pos, entry in lenders:
                    grade = values.integer(entry.get("situacion"))
                    self.fault_if(grade is None and row["in_window"], "bad_number")
                    yield row | {
                        "lender_pos": lender_pos,
                        "lender": text(entry.get("entidad")),
                        "grade": grade or 0,
                    }

    def _merchant(self, root):
        self.header["end_date"] = self.day(root.get("endDate"))
        match self.container(dict, root, "metrics", null_ok=False):
            case {"products": dict() as wrapper}:
                self.header["nested"] = bool(wrapper.get("products"))
                products = self.objects(wrapper, "products", "items")
            case {"products": list()} as metrics:
                products = self.objects(metrics, "products")
            case {"products": _}:
                products = self.objects(root, "products", "items")
            case _:
                products = []
        for pos, product in enumerate(products):
            text_fields = {name: text(value) for name, value in product.items()}
            issues = self.objects(product, "issues")
            disapproval_flags = [
                text(issue.get("severity")).lower() == "error" for issue in issues
            ] + [
                entry.get("approved") is False
                or text(entry.get("status")).lower() in ("disapproved", "inactive")
                for entry in self.objects(
                    product, "destinationStatuses", "destinations"
                )
            ]
            yield {
                "pos": pos,
                "product_key": text(alias(product, "offerId", "id")).strip(),
                "source": text_fields.get("source", "").lower(),
                "title": text_fields.get("title", "").strip(),
                "availability": text_fields.get("availability", "").strip().lower(),
                "has_price": all(
                    map(
                        self.container(dict, product, "price").get,
                        ("value", "currency"),
                    )
                ),
                "n_issues": len(issues),
                "described": all(
                    text_fields.get(name, "").strip()
                    for name in ("title", "link", "imageLink")
                ),
                "approved": not any(disapproval_flags),
            }

    def _tiktok(self, root):
        followers = alias(
            self.container(dict, root, "user_stats"), "follower_count", "followers"
        )
        self.header["followers"] = self.number(values.integer, followers)
        self.header["open_id"] = text(
            alias(self.container(dict, root, "user_info"), "open_id", "openId")
        )
        for video in self.objects(root, "videos"):
            yield {
                name: self.number(values.integer, alias(video, *keys))
                for name, keys in VIDEO_COUNT_ALIASES.items()
            } | {
                "video_id": text(alias(video, "id", "video_id")),
                "publish_ts": parse_utc_timestamp(
                    alias(video, "create_time", "publish_time", "publish_ts")
                ),
            }
