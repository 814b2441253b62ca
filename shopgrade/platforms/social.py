"""Social profile platform: one flat document of audience and engagement metrics per fetch."""

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, current_timestamp

from shopgrade.functions.arrays import let, build_struct
from shopgrade.functions.numbers import parse_decimal
from shopgrade.functions.variants import integer, text_at, timestamp_at, value_at
from shopgrade.platforms.base import (
    Extract,
    Platform,
    has_invalid_numbers,
    get_rejection_reason,
    upload_time,
)
from shopgrade.platforms.layout import ScalarKind

# Integer profile fields, which have the same names in the source document and the gold table.
_COUNT_FIELDS = (
    "followers",
    "reach",
    "impressions",
    "likes",
    "views",
    "profile_views",
    "accounts_engaged",
    "total_interactions",
    "media_count",
)
_LAYOUT = {
    **dict.fromkeys(("fetched_at", "timestamp", "username"), ScalarKind.TEXT),
    "engagementRate": ScalarKind.DECIMAL,
    **dict.fromkeys(_COUNT_FIELDS, ScalarKind.INTEGER),
}


def _parse_snapshot(document: Column) -> Column:
    return build_struct(
        fetched_at=timestamp_at(document, "$.fetched_at"),
        metric_timestamp=timestamp_at(document, "$.timestamp"),
        username=text_at(document, "$.username"),
        engagement_rate=let(text_at(document, "$.engagementRate"), parse_decimal),
        **{name: integer(value_at(document, f"$.{name}")) for name in _COUNT_FIELDS},
    )


def _validate_snapshot(profile: Column) -> Column:
    return get_rejection_reason(
        bad_number=has_invalid_numbers(profile, ("engagement_rate", *_COUNT_FIELDS))
    )


def _extract_metrics(profile: Column) -> Column:
    fetched_at = coalesce(
        profile["fetched_at"], profile["metric_timestamp"], upload_time()
    )
    return array(
        profile.withField("fetched_at", fetched_at).withField(
            "updated_at", current_timestamp()
        )
    )


PLATFORM = Platform(
    "ig", ("ig", "instagram"), _LAYOUT, _parse_snapshot, _validate_snapshot
)
METRICS = Extract("social_metrics", PLATFORM, _extract_metrics)
