"""Reference implementation of document repair, validating the fields at each JSON path."""

import json

from tests.bruteforce import values
from tests.bruteforce.documents import (
    AD_DECIMAL_FIELDS,
    AD_INTEGER_FIELDS,
    PROFILE_COUNT_FIELDS,
    VIDEO_COUNT_ALIASES,
)


def _is_valid_date(value):
    return values.is_empty(value) or values.day(value)


_ORDER_PATHS = ("ventas/[]", "ventas_diarias/{}/[]")

# Platform -> [(object paths, keys to check, validator)]. A value is invalid if its validator returns None.
_FIELD_VALIDATORS = {
    "tn": [
        (_ORDER_PATHS, ["created_at"], _is_valid_date),
        (
            _ORDER_PATHS,
            ["total", "subtotal", "discount", "discount_gateway"],
            values.decimal,
        ),
    ],
    "ga": [
        (["series/daily/[]"], ["sessions", "transactions"], values.integer),
        (["series/daily/[]"], ["purchaseRevenue"], values.decimal),
    ],
    "meta-ads": [
        (["metrics/[]/months/[]"], ["month"], _is_valid_date),
        (["metrics/[]/months/[]/days/[]"], AD_INTEGER_FIELDS, values.integer),
        (["metrics/[]/months/[]/days/[]"], AD_DECIMAL_FIELDS, values.decimal),
    ],
    "ig": [
        ([""], PROFILE_COUNT_FIELDS.split(), values.integer),
        ([""], ["engagementRate"], values.decimal),
    ],
    "bcra": [(["historicas/periodos/[]/entidades/[]"], ["situacion"], values.integer)],
    "merchant": [([""], ["endDate"], _is_valid_date)],
    "tiktok": [
        (["user_stats"], ["follower_count", "followers"], values.integer),
        (["videos/[]"], sum(VIDEO_COUNT_ALIASES.values(), ()), values.integer),
    ],
}


def _objects_at(root, path):
    nodes = [root]
    for segment in filter(None, path.split("/")):
        parents = [
            value
            for value in nodes
            if isinstance(value, list if segment == "[]" else dict)
        ]
        child_groups = (
            (
                parent
                if segment == "[]"
                else parent.values() if segment == "{}" else [parent.get(segment)]
            )
            for parent in parents
        )
        nodes = [child for children in child_groups for child in children]
    return [value for value in nodes if isinstance(value, dict)]


def repair_body(platform, body):
    """Drop GA daily records with invalid dates, null out invalid fields and return (repaired body, repair count)."""
    root, n_repairs = json.loads(body), 0
    for day in _objects_at(root, "series/daily/[]") if platform == "ga" else ():
        if not values.parse_compact_date(values.text(day.get("date"))[:8]):
            root["series"]["daily"].remove(day)
            n_repairs += 1
    for paths, keys, validator in _FIELD_VALIDATORS[platform]:
        for obj in (obj for path in paths for obj in _objects_at(root, path)):
            invalid_keys = [key for key in keys if validator(obj.get(key)) is None]
            obj.update(dict.fromkeys(invalid_keys))
            n_repairs += len(invalid_keys)
    return json.dumps(root), n_repairs
