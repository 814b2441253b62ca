"""Compute a credit score between 1 and 1000, and its breakdown, from merchant signals."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, rint, when

from shopgrade.config import FACTORS, MAX_SCORE, MIN_SCORE, Scorecard, ScoringOptions
from shopgrade.functions.numbers import clip
from shopgrade.functions.text import null_to_empty
from shopgrade.operators.overlays import (
    apply_risk_cap,
    blend_overlays,
    score_bureau_standing,
)
from shopgrade.operators.panel import (
    factor_means,
    monthly_panel,
    collect_monthly_sources,
    recent_months,
    with_factor_means,
)
from shopgrade.operators.relational import empty_frame, salted_join
from shopgrade.operators.signals import Signals
from shopgrade.operators.social import (
    blend_social,
    is_valid_profile,
    profile_score,
    social_scores,
    video_scores,
)
from shopgrade.operators.terms import ScoringParams

BREAKDOWN_COLUMNS = (
    "ig_score",
    "tt_score",
    "social",
    "base",
    "catalog_score",
    "bureau_score",
    "catalog_flags",
    "bureau_flag",
    "blended",
    "capped",
    "score",
)

_FEATURE_SCHEMA = (
    "followers bigint, engagement_rate double, tt_score double, catalog_score double, catalog_flags string, "
    "in_register boolean, worst_situation_12m bigint, months_bad_12m bigint"
)


def is_scored() -> Column:
    """Return whether a result row was scored rather than rejected."""
    return col("status") == "scored"


def weighted_factor_sum(
    factors: Iterable[tuple[str, Column]], scorecard: Scorecard
) -> Column:
    """Return the weighted sum of `(name, value)` factor pairs, using the scorecard's weights."""
    return sum(scorecard.weights[name] * value for name, value in factors)


def scale_score(value: Column) -> Column:
    """Scale a value in [0, 1] to an integer score, rounding half to even.

    The weights make exact halves common, so floating-point error from the summation order is rounded off first.
    """
    return clip(rint(F.round(MAX_SCORE * value, 6)), MIN_SCORE, MAX_SCORE).cast(
        "bigint"
    )


def _feature_tables(signals: Signals) -> list[DataFrame]:
    keys = signals.subject
    tables = []
    if signals.social_metrics is not None:
        tables.append(
            social_scores(signals.social_metrics, keys).select(
                *keys, "followers", "engagement_rate"
            )
        )
    if signals.video_rollup is not None:
        tables.append(
            video_scores(signals.video_rollup, keys).select(*keys, "tt_score")
        )
    if signals.catalog is not None:
        tables.append(
            signals.catalog.select(
                *keys, "catalog_score", col("flags").alias("catalog_flags")
            )
        )
    if signals.bureau is not None:
        in_register = lit(True).alias("in_register")
        tables.append(
            signals.bureau.select(
                *keys, in_register, "worst_situation_12m", "months_bad_12m"
            )
        )
    return tables


def with_features(df: DataFrame, signals: Signals) -> DataFrame:
    """Left-join the latest social, video, catalogue and bureau features on `signals.subject`; missing ones are null.

    `df` should have only a few rows per join key.
    """
    joined = reduce(
        lambda left, right: left.join(right, list(signals.subject), "left"),
        _feature_tables(signals),
        df,
    )
    return joined.unionByName(
        empty_frame(df.sparkSession, _FEATURE_SCHEMA), allowMissingColumns=True
    )


def apply_scorecard(df: DataFrame, params: ScoringParams) -> DataFrame:
    """Score rows with the columns from `factor_means` and `with_features`, adding `status` and `BREAKDOWN_COLUMNS`.

    The status is the first match among `bad_request`, `no_panel`, `invalid_social` and `scored`. A rejected row has a
    null score and does not affect other rows. The weights are never rescaled for missing social data.
    """
    scorecard = params.scorecard
    has_override = (
        params.seguidores.isNotNull() & params.engagement_rate_redes.isNotNull()
    )
    followers = when(has_override, params.seguidores).otherwise(col("followers"))
    engagement_rate = when(has_override, params.engagement_rate_redes).otherwise(
        col("engagement_rate")
    )
    status = (
        when(params.aggregate_last_n < 1, "bad_request")
        .when(isnull("months_used"), "no_panel")
        .when(~is_valid_profile(followers, engagement_rate), "invalid_social")
        .otherwise("scored")
    )
    component_scores = score_bureau_standing(df, scorecard).withColumns(
        {
            "status": status,
            "ig_score": profile_score(followers, engagement_rate),
            "catalog_score": when(params.with_catalog, col("catalog_score")),
            "catalog_flags": null_to_empty(
                when(params.with_catalog, col("catalog_flags"))
            ),
            "bureau_score": when(params.with_bureau, col("bureau_score")),
            "bureau_flag": null_to_empty(
                when(params.with_bureau & col("in_register"), col("flag"))
            ),
        }
    )
    return (
        component_scores.withColumn(
            "social", blend_social(col("ig_score"), col("tt_score"), params)
        )
        .withColumn(
            "base",
            clip(
                weighted_factor_sum(((name, col(name)) for name in FACTORS), scorecard)
            ),
        )
        .withColumn(
            "blended",
            blend_overlays(
                col("base"), col("catalog_score"), col("bureau_score"), params
            ),
        )
        .withColumn(
            "capped", apply_risk_cap(col("blended"), col("bureau_flag"), scorecard)
        )
        .withColumns(
            {
                name: when(is_scored(), col(name))
                for name in ("months_used", "social", "base", "blended", "capped")
            }
        )
        .withColumn("score", scale_score(col("capped")))
        .drop("flag", "in_register")
    )


def scoring_inputs(signals: Signals, params: ScoringParams) -> DataFrame:
    """Build the input to `apply_scorecard`, with one row per `signals.subject` key that has panel data."""
    keys = list(signals.subject)
    months = recent_months(monthly_panel(signals, params), keys, params)
    return with_features(factor_means(months, keys, params.scorecard), signals)


def score_clients(
    signals: Signals, options: ScoringOptions, roster: DataFrame | None = None
) -> DataFrame:
    """Score every client with panel data. Clients in `roster` that have none are reported as `no_panel`."""
    params = ScoringParams.fixed(options)
    inputs = scoring_inputs(signals, params)
    if roster is not None:
        inputs = inputs.join(
            roster.select("client_key").distinct(), "client_key", "full"
        )
    return apply_scorecard(inputs, params)


def score_selected_clients(
    signals: Signals, options: ScoringOptions, clients: DataFrame
) -> DataFrame:
    """Score exactly the clients in `clients`. A client's score does not depend on which others are selected."""
    params = ScoringParams.fixed(options)
    inputs = scoring_inputs(signals, params)
    return apply_scorecard(
        clients.select("client_key").distinct().join(inputs, "client_key", "left"),
        params,
    )


def score_requests(
    signals: Signals, requests: DataFrame, options: ScoringOptions
) -> DataFrame:
    """Score a table of requests, each with a `request_id`, a `client_key` and any of `REQUEST_ARGUMENTS`.

    Each client's monthly data and features are collected into one row, regardless of its request count, and joined to
    the requests once. The join is salted to handle skew, since one client may account for most requests.
    """
    params = ScoringParams.requested(options, requests.columns)
    clients = with_features(collect_monthly_sources(signals), signals)
    joined = salted_join(
        requests, clients, ["client_key"], spread_by="request_id", how="left"
    )
    return apply_scorecard(
        with_factor_means(joined, params, signals.web_has_lookback), params
    )
