"""Pipelines that compute the credit score and its intermediate results."""

from dataclasses import replace
from datetime import UTC, datetime, time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from shopgrade.config import MISSING_SOCIAL_POLICIES, MONTHLY_FACTORS, ScoringOptions
from shopgrade.gold import (
    ADS_MONTHLY,
    SALES_MONTHLY,
    SOCIAL_METRICS,
    VIDEO_ROLLUP,
    WEB_MONTHLY,
    DerivedGold,
)
from shopgrade.jobs.score import log_rejections, log_scores, score, store_scores
from shopgrade.operators import benchmarks, overlays, panel, scoring, social, web
from shopgrade.operators.digest import digest, digest_latest
from shopgrade.operators.history import score_history
from shopgrade.operators.signals import Signals, scoring_tables
from shopgrade.operators.terms import ScoringParams
from shopgrade.plans.portfolio import AS_OF, OPTIONS, Portfolio, get_month_end
from shopgrade.platforms import bureau, catalog
from shopgrade.storage.schemas import SCORE_LOG, SCORES
from shopgrade.storage.scratch import materialize
from shopgrade.storage.table import KeyedTable, LogTable

_SUMMARY_COLUMNS = ("client_key", "status", "months_used", "social", "base", "score")

# Without a daily web table, missing web purchase revenue is imputed from the benchmark average order value.
_FALLBACK_OPTIONS = ScoringOptions(AS_OF, ga_fallback_aov=50_000)

# Manual social metric overrides for merchants without a valid profile.
_ASSUMED_FOLLOWERS = 5000
_ASSUMED_ENGAGEMENT = 0.03


def web_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily web traffic by month, with conversion rate and average order value."""
    return web.web_daily_rollup(
        Portfolio(spark, data_dir).table("ga_daily"), OPTIONS.lookback_start
    )


def monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly sales, daily web traffic and ad cost, falling back to web revenue where sales are missing."""
    return panel.monthly_panel(
        Portfolio(spark, data_dir).commercial_signals(), ScoringParams.fixed(OPTIONS)
    )


def monthly_panel_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the monthly panel from snapshots only, imputing missing web revenue from the fallback order value."""
    gold = Portfolio(spark, data_dir).derived_gold(
        SALES_MONTHLY, ADS_MONTHLY, WEB_MONTHLY
    )
    return panel.monthly_panel(
        Signals.commercial(gold, None, OPTIONS.lookback_start),
        ScoringParams.fixed(_FALLBACK_OPTIONS),
    )


def monthly_factor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly unit economics and score revenue, return on ad spend, conversion and acquisition cost."""
    scores_df = panel.with_factor_scores(
        monthly_panel(spark, data_dir), OPTIONS.scorecard
    )
    return scores_df.select(
        "client_key",
        "month",
        "cost",
        "cac",
        "roas",
        *[f"{name}_score" for name in MONTHLY_FACTORS],
    )


def social_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each merchant's latest social profile and score its audience and engagement from 0 to 1."""
    gold = DerivedGold(
        digest(Portfolio(spark, data_dir).objects, [SOCIAL_METRICS.extract])
    )
    return social.social_scores(gold.read(SOCIAL_METRICS))


def video_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each merchant's latest 30-day video rollup from 0 to 1, where there is enough activity."""
    gold = DerivedGold(
        digest(Portfolio(spark, data_dir).objects, [VIDEO_ROLLUP.extract])
    )
    return social.video_scores(gold.read(VIDEO_ROLLUP))


def catalog_overlay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each merchant's full product catalog from 0 to 1, with warning flags."""
    return overlays.catalog_overlay(
        digest_latest(Portfolio(spark, data_dir).objects, [catalog.SHARES])
    )


def bureau_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each merchant's last 12 months of credit bureau data from 0 to 1, with the flags that trigger risk caps."""
    standing_df = overlays.bureau_standing(
        digest_latest(Portfolio(spark, data_dir).objects, [bureau.DEBT_SUMMARY])
    )
    return overlays.score_bureau_standing(standing_df, OPTIONS.scorecard)


def monthly_benchmark_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the five-factor benchmark score per merchant and month under both missing social profile policies."""
    signals = Portfolio(spark, data_dir).commercial_signals(with_profiles=True)
    return benchmarks.monthly_benchmark_scores(
        signals, OPTIONS, MISSING_SOCIAL_POLICIES
    )


def client_benchmark_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each merchant's monthly benchmark scores into a recent mean and the latest month's score."""
    portfolio = Portfolio(spark, data_dir)
    signals = portfolio.commercial_signals(with_profiles=True)
    return benchmarks.client_benchmark_scores(signals, OPTIONS, portfolio.clients)


def _score_stored_gold(
    portfolio: Portfolio, overlays_from: DataFrame | None = None
) -> DataFrame:
    gold, _ = portfolio.load_gold(scoring_tables(has_web_daily=True), monthly=True)
    return score(
        portfolio.spark,
        gold.path,
        f"{portfolio.workspace}/scores",
        OPTIONS,
        portfolio.path("ga_daily"),
        overlays_from=overlays_from,
        roster=portfolio.clients,
    )


def score_portfolio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the gold tables, then compute and store a credit score from 1 to 1000 for every merchant."""
    return _score_stored_gold(Portfolio(spark, data_dir)).select(*_SUMMARY_COLUMNS)


def score_with_overlays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every merchant with both overlays and the risk caps, and return the breakdown of each score."""
    portfolio = Portfolio(spark, data_dir)
    results_df = _score_stored_gold(portfolio, overlays_from=portfolio.objects)
    log_rejections(results_df, f"{portfolio.workspace}/rejections", AS_OF)
    return results_df.filter(scoring.is_scored()).select(
        "client_key", *scoring.BREAKDOWN_COLUMNS
    )


def score_without_daily_web(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every merchant without the daily web table, falling back to the monthly gold table."""
    portfolio = Portfolio(spark, data_dir)
    gold, _ = portfolio.load_gold(scoring_tables(has_web_daily=False), monthly=True)
    results_df = score(
        spark,
        gold.path,
        f"{portfolio.workspace}/scores",
        _FALLBACK_OPTIONS,
        roster=portfolio.clients,
    )
    return results_df.select(*_SUMMARY_COLUMNS)


def score_latest_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every merchant on its latest month only, which reveals trend changes well before the 12-month mean."""
    portfolio = Portfolio(spark, data_dir)
    options = ScoringOptions(AS_OF, aggregation_method="latest")
    return scoring.score_clients(
        portfolio.signals(), options, portfolio.clients
    ).select(*_SUMMARY_COLUMNS)


def score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process a batch of scoring requests, each with its own lookback, overrides, policies and overlay weights."""
    portfolio = Portfolio(spark, data_dir)
    signals = portfolio.signals(overlays=True, since=None)
    results_df = scoring.score_requests(
        signals, portfolio.table("run_requests"), OPTIONS
    )
    return results_df.select("request_id", "client_key", "status", "score")


def score_from_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score merchants directly from the order, ad, web and debt tables, for portfolios without snapshots."""
    portfolio = Portfolio(spark, data_dir)
    tables = [
        portfolio.table(name)
        for name in ("store_orders", "ad_days", "ga_daily", "debt_records")
    ]
    results_df = scoring.score_clients(
        Signals.from_records(*tables, OPTIONS.lookback_start), OPTIONS
    )
    return store_scores(results_df, f"{portfolio.workspace}/scores").select(
        "client_key", "base", "bureau_score", "score"
    )


def replace_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store last quarter's scores, rescore only the requested merchants, and return the score table."""
    portfolio = Portfolio(spark, data_dir)
    score_path = f"{portfolio.workspace}/scores"
    gold, digests = portfolio.load_gold(
        scoring_tables(has_web_daily=True), monthly=True
    )
    store_scores(
        score_history(
            digests, portfolio.table("ga_daily"), [get_month_end(3)], OPTIONS
        ),
        score_path,
    )
    score(
        spark,
        gold.path,
        score_path,
        OPTIONS,
        portfolio.path("ga_daily"),
        clients=portfolio.table("run_requests"),
    )
    return KeyedTable(spark, score_path, SCORES).read()


def rescore_with_overrides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all merchants, then rescore those without a valid social profile using manual overrides.

    The first run sets only the follower override, which has no effect on its own. The result includes each merchant's
    stored score after each run.
    """
    portfolio = Portfolio(spark, data_dir)
    gold, _ = portfolio.load_gold(scoring_tables(has_web_daily=True), monthly=True)
    score_path = f"{portfolio.workspace}/scores"
    web_daily_path = portfolio.path("ga_daily")
    options = replace(OPTIONS, seguidores=_ASSUMED_FOLLOWERS)
    initial_df = score(
        spark, gold.path, score_path, options, web_daily_path, roster=portfolio.clients
    )
    previous_scores_df = (
        KeyedTable(spark, score_path, SCORES)
        .read()
        .withColumnRenamed("score", "previous_score")
    )

    valid_profiles_df = social.social_scores(gold.read(SOCIAL_METRICS)).filter("valid")
    override_clients_df = materialize(
        initial_df.select("client_key").join(
            valid_profiles_df, "client_key", "left_anti"
        )
    )
    options = replace(options, engagement_rate_redes=_ASSUMED_ENGAGEMENT)
    rescored_df = score(
        spark,
        gold.path,
        score_path,
        options,
        web_daily_path,
        clients=override_clients_df,
    )

    def summarize(results_df: DataFrame, overridden: bool) -> DataFrame:
        ig_score = when(scoring.is_scored(), col("ig_score")).alias("ig_score")
        return results_df.select(
            "client_key", lit(overridden).alias("overridden"), "status", ig_score
        )

    latest_df = summarize(
        initial_df.join(override_clients_df, "client_key", "left_anti"), False
    ).union(summarize(rescored_df, True))
    current_scores_df = KeyedTable(spark, score_path, SCORES).read()
    return latest_df.join(previous_scores_df, "client_key", "left").join(
        current_scores_df, "client_key", "left"
    )


def append_score_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the scores for the last three month ends to an audit log in date order, and return the log."""
    portfolio = Portfolio(spark, data_dir)
    log_path = f"{portfolio.workspace}/score_log"
    month_ends = [get_month_end(months_ago) for months_ago in (2, 1, 0)]
    history_df = materialize(
        portfolio.history(month_ends).select("as_of", "client_key", "status", "score")
    )
    for as_of in month_ends:
        log_scores(
            history_df.filter(col("as_of") == as_of),
            log_path,
            datetime.combine(as_of, time.min, UTC),
        )
    return LogTable(spark, log_path, SCORE_LOG).read()
