"""Transformations on the video records table, which holds each listed video's cumulative counts at each fetch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    lag,
    lit,
    nullif,
    row_number,
    try_subtract,
    unix_micros,
)

from shopgrade.functions.commerce import is_recent_video
from shopgrade.functions.dates import days_between, parse_timestamp
from shopgrade.functions.numbers import null_to_zero
from shopgrade.functions.text import first_non_empty
from shopgrade.operators.relational import latest_by, quantile_bucket
from shopgrade.storage.scratch import materialize

_FETCH_KEY = ["client_key", "fetched_at"]


def parse_videos(records: DataFrame) -> DataFrame:
    """Resolve column aliases and parse the publish time, which is null if empty or malformed."""
    return records.select(
        *_FETCH_KEY,
        "pos",
        first_non_empty(col("id"), col("video_id")).alias("video_key"),
        parse_timestamp(first_non_empty(col("create_time"), col("publish_time"))).alias(
            "publish_ts"
        ),
        coalesce(nullif("view_count", lit(0)), "views", lit(0)).alias("views"),
        null_to_zero(col("like_count")).alias("likes"),
        null_to_zero(col("comment_count")).alias("comments"),
        null_to_zero(col("share_count")).alias("shares"),
    )


def normalize_videos(records: DataFrame) -> DataFrame:
    """Parse and deduplicate records to one row per video and fetch, keeping the last occurrence."""
    return latest_by(parse_videos(records), [*_FETCH_KEY, "video_key"], "pos").drop(
        "pos"
    )


def posting_gaps(records: DataFrame) -> DataFrame:
    """Number the posts in each fetch's trailing 30 days and compute the days since the previous post.

    Posts are sorted within quantile buckets of publish time. One summary row per fetch and bucket gives the count and
    latest timestamp of earlier posts, so no task sorts an entire fetch, even if its posts came in a single burst.
    """
    publish_ts = col("publish_ts")
    recent_posts = materialize(
        normalize_videos(records).filter(is_recent_video(publish_ts, col("fetched_at")))
    )
    posts = recent_posts.withColumn(
        "span", quantile_bucket(recent_posts, unix_micros(publish_ts))
    )

    preceding_window = (
        Window.partitionBy(_FETCH_KEY)
        .orderBy("span")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        posts.groupBy(*_FETCH_KEY, "span")
        .agg(count("*").alias("posts"), F.max(publish_ts).alias("last_post"))
        .select(
            *_FETCH_KEY,
            "span",
            null_to_zero(F.sum("posts").over(preceding_window)).alias("posts_before"),
            F.max("last_post").over(preceding_window).alias("post_before"),
        )
    )
    bucket_window = Window.partitionBy(*_FETCH_KEY, "span").orderBy(
        publish_ts, "video_key"
    )
    previous_ts = coalesce(lag(publish_ts).over(bucket_window), "post_before")
    return posts.join(bucket_offsets, [*_FETCH_KEY, "span"]).select(
        *_FETCH_KEY,
        "video_key",
        publish_ts,
        (col("posts_before") + row_number().over(bucket_window)).alias("post_number"),
        days_between(previous_ts, publish_ts).alias("gap_days"),
    )


def view_growth(records: DataFrame) -> DataFrame:
    """Compute view and like deltas between fetches for each video with an ID, flagging decreases in views."""
    video_window = Window.partitionBy("client_key", "video_key").orderBy("fetched_at")
    videos_with_id = normalize_videos(records).filter(col("video_key") != "")
    deltas = videos_with_id.select(
        "client_key",
        "video_key",
        "fetched_at",
        lag("fetched_at").over(video_window).alias("previous_at"),
        *[
            try_subtract(name, lag(name).over(video_window)).alias(f"{name}_gained")
            for name in ("views", "likes")
        ],
    )
    return deltas.filter(isnotnull("previous_at")).withColumns(
        {
            "views_per_day": col("views_gained")
            / days_between(col("previous_at"), col("fetched_at")),
            "fell": col("views_gained") < 0,
        }
    )
