"""Short-video platform: account details and cumulative per-video counts, with support for field aliases."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    element_at,
    exists,
    get,
    sort_array,
    sqrt,
    transform,
    try_divide,
    when,
)

from shopgrade.functions.arrays import (
    group_by,
    has_null,
    array_length,
    let,
    build_struct,
    total,
    sum_fields,
)
from shopgrade.functions.commerce import is_recent_video
from shopgrade.functions.dates import days_between, utc_day
from shopgrade.functions.numbers import ratio_if_positive
from shopgrade.functions.text import null_to_empty
from shopgrade.functions.variants import (
    transform_objects,
    first_truthy,
    integer,
    is_malformed_object,
    objects,
    text_at,
    timestamp_at,
    value_at,
)
from shopgrade.platforms.base import (
    Extract,
    Platform,
    has_invalid_numbers,
    get_rejection_reason,
    upload_time,
)
from shopgrade.platforms.layout import ListOf, ScalarKind, to_ddl_fields

# Minimum 30-day activity required to evaluate an account.
_MIN_OBSERVABLE_VIDEOS = 3
_MIN_OBSERVABLE_VIEWS = 1000

# Consistency scores below this threshold are floating-point noise and are treated as 0.
_MIN_CONSISTENCY = 1e-9

# Source keys for each gold column, in priority order.
_FIELD_ALIASES = {
    "video_id": ("id", "video_id"),
    "publish_ts": ("create_time", "publish_time", "publish_ts"),
    "duration_sec": ("duration", "duration_sec"),
    "view_count": ("view_count", "views"),
    "like_count": ("like_count", "likes"),
    "comment_count": ("comment_count", "comments"),
    "share_count": ("share_count", "shares"),
}
_CUMULATIVE_COUNT_FIELDS = ("view_count", "like_count", "comment_count", "share_count")
_COUNT_FIELDS = ("duration_sec", *_CUMULATIVE_COUNT_FIELDS)

_VIDEO_LAYOUT = {
    key: ScalarKind.INTEGER if name in _COUNT_FIELDS else ScalarKind.ANY
    for name, keys in _FIELD_ALIASES.items()
    for key in keys
}
_LAYOUT = {
    "fetched_at": ScalarKind.TEXT,
    "user_info": {"open_id": ScalarKind.ANY, "openId": ScalarKind.ANY},
    "user_stats": {
        "follower_count": ScalarKind.INTEGER,
        "followers": ScalarKind.INTEGER,
    },
    "videos": ListOf(_VIDEO_LAYOUT),
}


def _parse_video(video: Column) -> Column:
    resolved_fields = {
        name: first_truthy(*[video[key] for key in keys])
        for name, keys in _FIELD_ALIASES.items()
    }
    return build_struct(
        video_id=null_to_empty(text_at(resolved_fields["video_id"])),
        publish_ts=timestamp_at(resolved_fields["publish_ts"]),
        **{name: let(resolved_fields[name], integer) for name in _COUNT_FIELDS},
    )


def _parse_snapshot(document: Column) -> Column:
    def first_truthy_at(*paths: str) -> Column:
        return first_truthy(*[value_at(document, path) for path in paths])

    return build_struct(
        misshapen=is_malformed_object(document, "$.user_info")
        | is_malformed_object(document, "$.user_stats"),
        fetched_at=coalesce(timestamp_at(document, "$.fetched_at"), upload_time()),
        open_id=null_to_empty(
            text_at(first_truthy_at("$.user_info.open_id", "$.user_info.openId"))
        ),
        followers=let(
            first_truthy_at("$.user_stats.follower_count", "$.user_stats.followers"),
            integer,
        ),
        videos=transform_objects(
            objects(document, "$.videos", fields=to_ddl_fields(_VIDEO_LAYOUT)),
            _parse_video,
        ),
    )


def _validate_snapshot(content: Column) -> Column:
    videos = content["videos"]
    return get_rejection_reason(
        bad_shape=content["misshapen"] | has_null(videos),
        bad_number=content["followers"].isNull()
        | exists(videos, lambda video: has_invalid_numbers(video, _COUNT_FIELDS)),
    )


def _extract_metrics(content: Column) -> Column:
    """Return one row per video, deduplicating by video ID and keeping the last occurrence."""

    def build_row(records: Column) -> Column:
        last_record = element_at(records, -1)
        fields = {name: last_record[name] for name in _FIELD_ALIASES}
        return build_struct(
            fetched_at=content["fetched_at"], open_id=content["open_id"], **fields
        )

    return transform(group_by(content["videos"], "video_id"), build_row)


def _compute_posting_gaps(times: Column) -> Column:
    return array_compact(
        transform(times, lambda time, index: days_between(get(times, index - 1), time))
    )


def _compute_posting_consistency(gaps: Column) -> Column:
    """Return 1 minus the coefficient of variation of the gaps between posts, floored at 0. Even spacing scores 1."""

    def coefficient_of_variation(mean: Column) -> Column:
        squared_deviations = transform(gaps, lambda gap: (gap - mean) ** 2)
        return try_divide(
            sqrt(total(squared_deviations, "double") / array_length(gaps)), mean
        )

    raw_score = when(
        array_length(gaps) >= 2,
        1 - let(total(gaps, "double") / array_length(gaps), coefficient_of_variation),
    )
    return let(
        raw_score, lambda score: when(score >= _MIN_CONSISTENCY, score).otherwise(0.0)
    )


def _aggregate_activity(videos: Column) -> Column:
    return build_struct(
        videos=array_length(videos),
        sums=sum_fields(videos, **dict.fromkeys(_CUMULATIVE_COUNT_FIELDS, "bigint")),
        consistency=let(
            let(sort_array(videos["publish_ts"]), _compute_posting_gaps),
            _compute_posting_consistency,
        ),
    )


def _extract_rollup(content: Column) -> Column:
    """Return one row of reach, engagement and posting consistency metrics for the 30 days up to the fetch time."""
    fetched_at = content["fetched_at"]

    def build_summary(activity: Column) -> Column:
        views, likes, comments, shares = (
            activity["sums"][name] for name in _CUMULATIVE_COUNT_FIELDS
        )
        return build_struct(
            as_of_date=utc_day(fetched_at),
            fetched_at=fetched_at,
            open_id=content["open_id"],
            videos_last_30d=activity["videos"],
            views_30d=views,
            likes_30d=likes,
            comments_30d=comments,
            shares_30d=shares,
            er_30d=ratio_if_positive(likes.cast("double") + comments + shares, views),
            comment_rate_30d=ratio_if_positive(comments, views),
            share_rate_30d=ratio_if_positive(shares, views),
            posts_last_28d=activity["videos"],
            consistency_score=activity["consistency"],
            followers=content["followers"],
            views_per_follower=ratio_if_positive(views, content["followers"]),
            is_observable_30d=(activity["videos"] >= _MIN_OBSERVABLE_VIDEOS)
            & (views >= _MIN_OBSERVABLE_VIEWS),
        )

    recent_videos = F.filter(
        content["videos"],
        lambda video: is_recent_video(video["publish_ts"], fetched_at),
    )
    return array(let(let(recent_videos, _aggregate_activity), build_summary))


PLATFORM = Platform("tiktok", ("tiktok",), _LAYOUT, _parse_snapshot, _validate_snapshot)
METRICS = Extract("tiktok_video_metrics", PLATFORM, _extract_metrics)
ROLLUP = Extract("tiktok_merchant_metrics", PLATFORM, _extract_rollup)
