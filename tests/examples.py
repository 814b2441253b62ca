"""Synthetic snapshots of one merchant on each platform, small enough to verify by hand."""

import copy
import random
from datetime import date

from shopgrade.config import ScoringOptions
from tests.helpers import make_snapshot

OPTIONS = ScoringOptions(date(2024, 3, 15))

_JANUARY_AD_DAYS = [
    {
        "spend": "4000000",
        "impressions": "1000",
        "clicks": 30,
        "website_purchase_conversion_value": 5_000_000,
    },
    {
        "spend": 2_250_000,
        "impressions": 1000,
        "clicks": 10,
        "website_purchase_conversion_value": 7_500_000,
    },
]
ADS = {
    "metrics": [
        {
            "campaign_id": "A",
            "campaign_name": "Summer",
            "months": [
                {"month": "2024-01-01", "days": _JANUARY_AD_DAYS},
                {"month": "2024-03-01", "days": []},
            ],
        }
    ]
}

WEB = {
    "series": {
        "daily": [
            {
                "date": "20240110",
                "sessions": 1000,
                "transactions": 5,
                "purchaseRevenue": 110_000,
            },
            {
                "date": 20240111,
                "sessions": "1000",
                "transactions": 6,
                "purchaseRevenue": "bad",
            },
            {
                "date": "20240205",
                "sessions": 1000,
                "transactions": 10,
                "purchaseRevenue": 20_000_000,
            },
        ]
    }
}

ORDERS = {
    "ventas": [],
    "ventas_diarias": {
        "a": None,
        "b": [
            {
                "created_at": "2024-01-05T10:00:00+0000",
                "total": "10000000",
                "subtotal": 10_000_150,
                "discount": 100,
                "discount_gateway": 50,
                "currency": "ARS",
                "payment_status": "PAID",
            },
            {
                "created_at": "2024-01-31T23:30:00-03:00",
                "total": 2_500_000,
                "currency": "ARS",
            },
            {"created_at": None, "total": 1},
        ],
    },
}

PROFILE = {
    "timestamp": "2024-03-01T00:00:00Z",
    "username": "shop",
    "followers": 999,
    "engagementRate": 0.05,
}

VIDEOS = {
    "fetched_at": "2024-03-01T00:00:00Z",
    "user_info": {"openId": "u1"},
    "user_stats": {"followers": 20},
    "videos": [
        {
            "id": "v1",
            "create_time": "2024-01-31T00:00:00Z",
            "view_count": 500,
            "like_count": 50,
        },
        {
            "video_id": "v2",
            "publish_time": "2024-02-10T00:00:00Z",
            "view_count": 0,
            "views": 300,
            "comments": 15,
        },
        {
            "id": "v3",
            "create_time": "2024-03-01T00:00:00Z",
            "view_count": 200,
            "share_count": 10,
        },
        {"id": "v4", "create_time": "2024-01-30T23:59:59Z", "view_count": 9999},
    ],
}

DEBTS = {
    "fetched_at": "2024-03-01T00:00:00Z",
    "historicas": {
        "periodos": [
            {
                "periodo": "202402",
                "entidades": [
                    {"entidad": "A", "situacion": 4},
                    {"entidad": "B", "situacion": 1},
                ],
            },
            {
                "periodo": "202401",
                "entidades": [
                    {"entidad": "A", "situacion": "3"},
                    {"entidad": "C", "situacion": 0},
                ],
            },
            {"periodo": 202303, "entidades": [{"entidad": "A", "situacion": 3}]},
            {"periodo": "202302", "entidades": [{"entidad": "D", "situacion": 5}]},
        ]
    },
}

SAMPLE_PRODUCT = {
    "offerId": "p1",
    "source": "feed",
    "title": "t",
    "link": "l",
    "imageLink": "i",
    "price": {"value": 5, "currency": "ARS"},
    "availability": "in stock",
}
_PRODUCTS = [
    SAMPLE_PRODUCT
    | {"price": {"value": "0", "currency": "ARS"}, "availability": "In Stock"},
    SAMPLE_PRODUCT | {"availability": "out of stock"},
    SAMPLE_PRODUCT
    | {"offerId": "", "id": "p2", "source": "FEED", "availability": "preorder"},
    SAMPLE_PRODUCT
    | {
        "offerId": "p3",
        "issues": [{"severity": "ERROR"}],
        "destinations": [{"approved": True}],
    },
    SAMPLE_PRODUCT | {"offerId": "p4", "source": "crawl", "price": None},
]
CATALOG = {"endDate": "2024-02-29", "metrics": {"products": {"products": _PRODUCTS}}}

DOCUMENTS = {
    "meta-ads": ADS,
    "ga": WEB,
    "tiendanube": ORDERS,
    "ig": PROFILE,
    "tiktok": VIDEOS,
    "bcra": DEBTS,
    "merchant": CATALOG,
}
COMMERCIAL_FOLDERS = ("meta-ads", "ga", "tiendanube")


def make_client_snapshots(client, *folders):
    """Build example snapshots for `client` in the given folders (all folders by default)."""
    return [
        make_snapshot(folder, DOCUMENTS[folder], client)
        for folder in folders or DOCUMENTS
    ]


def make_order_snapshot(created_at, total):
    """Build a snapshot document containing a single order."""
    return {"ventas": [{"created_at": created_at, "total": total}]}


def mutate_document(document, rng):
    """Return a copy of the document with one random value, at any depth, removed or replaced by an edge case."""

    def iter_locations(value):
        for key in (
            value
            if isinstance(value, dict)
            else range(len(value)) if isinstance(value, list) else ()
        ):
            yield value, key
            yield from iter_locations(value[key])

    document = copy.deepcopy(document)
    parent, key = rng.choice(list(iter_locations(document)))
    replacements = [
        None,
        "",
        " ",
        0,
        "0",
        -3,
        7,
        12.5,
        "12.5",
        " 8 ",
        "n/a",
        "20240229",
        "2024-02-30",
        "202405",
    ]
    if isinstance(parent[key], dict | list):
        replacements += [[], {}, [None], [[]], [{}], {"a": 1}, True, False]
    parent[key] = rng.choice(replacements)
    if rng.random() < 0.1:
        del parent[key]
    return document


def make_corrupted_snapshots(num_copies, seed=7):
    """Build randomly corrupted copies of each example snapshot, assigning each copy to a different client."""
    rng = random.Random(seed)
    return [
        make_snapshot(
            folder,
            mutate_document(mutate_document(document, rng) or document, rng),
            f"c{i}",
        )
        for folder, document in DOCUMENTS.items()
        for i in range(num_copies)
    ]
