"""Analytics over the history of social account metrics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, try_subtract, when

from shopgrade.functions.dates import subtract_days
from shopgrade.operators.relational import as_of_join


def follower_growth(social_metrics: DataFrame, video_rollup: DataFrame) -> DataFrame:
    """Compare each positive follower count with the latest one on that platform that is at least thirty days older."""
    keys = ["client_key", "platform"]
    columns = [*keys, "fetched_at", "followers"]
    counts = (
        social_metrics.select(columns)
        .unionByName(video_rollup.select(columns))
        .filter(col("followers") > 0)
    )
    baselines = counts.withColumnsRenamed(
        {"fetched_at": "baseline_at", "followers": "baseline_followers"}
    )
    joined = as_of_join(
        counts, baselines, keys, subtract_days(col("fetched_at"), 30), "baseline_at"
    )
    net_change = col("followers") - col("baseline_followers")
    return joined.withColumns(
        {
            "followers_net_30d": net_change,
            "growth_rate": net_change / col("baseline_followers"),
        }
    )


def join_profiles_as_of_requests(
    requests: DataFrame, social_metrics: DataFrame
) -> DataFrame:
    """Join each scoring request to the latest profile as of the request time, and label the source of its social values.

    `follower_gap` is the manually overridden follower count minus the stored one.
    """
    profiles = social_metrics.select(
        "client_key", "fetched_at", "followers", "engagement_rate"
    )
    has_override = isnotnull("seguidores") & isnotnull("engagement_rate_redes")
    return as_of_join(
        requests, profiles, ["client_key"], col("requested_at"), "fetched_at"
    ).select(
        "request_id",
        *profiles.columns,
        when(has_override, "override")
        .when(isnotnull("fetched_at"), "stored")
        .otherwise("none")
        .alias("origin"),
        when(has_override, try_subtract("seguidores", "followers")).alias(
            "follower_gap"
        ),
    )
