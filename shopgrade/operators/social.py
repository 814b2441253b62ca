"""Score a merchant's presence on the two social networks."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, greatest, least, log1p, when

from shopgrade.functions.numbers import clip, null_to_zero
from shopgrade.operators.relational import latest_by
from shopgrade.operators.terms import ScoringParams

# Values at which each 30-day video metric reaches its maximum score.
_ENGAGEMENT_RATE_CAP = 0.15
_COMMENT_RATE_CAP = 0.03
_SHARE_RATE_CAP = 0.02
_VIEWS_PER_FOLLOWER_CAP = 50

# Video score weights. The remaining 0.10 is reserved for follower growth, which is not scored yet.
_VIDEO_WEIGHTS = {
    "quality": 0.40,
    "engagement": 0.25,
    "reach": 0.20,
    "consistency": 0.05,
}
_QUALITY_WEIGHTS = {"shares": 0.6, "comments": 0.4}
_REACH_WEIGHTS = {"views": 0.65, "shares": 0.35}

# A high views score with low quality and engagement scores suggests purchased traffic, so the video score is capped.
_SUSPECT_VIEWS_THRESHOLD = 0.8
_SUSPECT_RESPONSE_THRESHOLD = 0.2
_SUSPECT_SCORE_CAP = 0.35


def is_valid_profile(followers: Column, engagement_rate: Column) -> Column:
    """Return whether a profile's metrics are valid. An engagement rate above 1 means it was given as a percentage."""
    return (engagement_rate <= 1) & (followers >= 0)


def profile_score(followers: Column, engagement_rate: Column) -> Column:
    """Score a profile as `engagement_rate * log1p(followers)`, clipped to [0, 1]; null if the profile is invalid."""
    return when(
        is_valid_profile(followers, engagement_rate),
        clip(engagement_rate * log1p(followers)),
    )


def social_scores(
    social_metrics: DataFrame, keys: Sequence[str] = ("client_key",)
) -> DataFrame:
    """Validate and score each client's latest profile. If it is invalid, there is no fallback to an older one."""
    followers = null_to_zero(col("followers"))
    engagement_rate = null_to_zero(col("engagement_rate"))
    return latest_by(social_metrics, keys, "fetched_at").select(
        *keys,
        "fetched_at",
        followers.alias("followers"),
        engagement_rate.alias("engagement_rate"),
        is_valid_profile(followers, engagement_rate).alias("valid"),
        profile_score(followers, engagement_rate).alias("ig_score"),
    )


def _weighted_sum(weights: dict[str, float]) -> Column:
    return sum(weight * col(name) for name, weight in weights.items())


def video_scores(
    video_rollup: DataFrame, keys: Sequence[str] = ("client_key",)
) -> DataFrame:
    """Score each client's latest 30-day video rollup. `tt_score` is null if there was too little activity."""

    def normalize(value: Column, cap: float) -> Column:
        return clip(null_to_zero(value) / cap)

    metrics = latest_by(video_rollup, keys, "fetched_at").select(
        *keys,
        "fetched_at",
        col("is_observable_30d").alias("observable"),
        normalize(col("er_30d"), _ENGAGEMENT_RATE_CAP).alias("engagement"),
        normalize(col("comment_rate_30d"), _COMMENT_RATE_CAP).alias("comments"),
        normalize(col("share_rate_30d"), _SHARE_RATE_CAP).alias("shares"),
        normalize(
            log1p("views_per_follower"), math.log1p(_VIEWS_PER_FOLLOWER_CAP)
        ).alias("views"),
        normalize(col("consistency_score"), 1).alias("consistency"),
    )
    is_suspect = (col("views") > _SUSPECT_VIEWS_THRESHOLD) & (
        greatest("quality", "engagement") < _SUSPECT_RESPONSE_THRESHOLD
    )
    score = when(
        col("observable"),
        least(_weighted_sum(_VIDEO_WEIGHTS), when(is_suspect, _SUSPECT_SCORE_CAP)),
    )
    components = metrics.withColumns(
        {
            "quality": _weighted_sum(_QUALITY_WEIGHTS),
            "reach": _weighted_sum(_REACH_WEIGHTS),
        }
    )
    return components.select(
        *keys,
        "fetched_at",
        "observable",
        "engagement",
        "quality",
        "reach",
        score.alias("tt_score"),
    )


def blend_social(ig_score: Column, tt_score: Column, params: ScoringParams) -> Column:
    """Combine the two networks' scores, either of which may be null, into the social factor.

    A missing profile score stays null under `renormalize`, and defaults to the neutral score under `neutral` and to 0
    under any other policy. An unknown blend policy is treated as `split`, the mean of the non-null scores.
    """
    fallback = when(
        params.rrss_policy == "neutral", params.scorecard.neutral_social
    ).otherwise(0.0)
    imputed_ig = coalesce(ig_score, when(params.rrss_policy != "renormalize", fallback))
    blended = (
        when(params.rrss_blend_policy == "best", greatest(imputed_ig, tt_score))
        .when(params.rrss_blend_policy == "ig_only", imputed_ig)
        .when(params.rrss_blend_policy == "tt_only", tt_score)
        .otherwise(coalesce((imputed_ig + tt_score) / 2, imputed_ig, tt_score))
    )
    return coalesce(blended, fallback)
