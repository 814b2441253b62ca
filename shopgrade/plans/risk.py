"""Pipelines that explain, stress-test and monitor the portfolio's scores."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.operators import benchmarks, debts, history, monitoring, whatif
from shopgrade.operators.scoring import is_scored, score_clients
from shopgrade.plans.portfolio import OPTIONS, Portfolio, get_month_end, month_start
from shopgrade.storage.scratch import materialize

_MONTH_ENDS = tuple(get_month_end(months_ago) for months_ago in reversed(range(12)))


def social_blend_policies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every merchant under each policy for handling missing social data and blending the two networks."""
    return whatif.scores_by_social_policy(Portfolio(spark, data_dir).signals(), OPTIONS)


def score_reason_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return reason codes for the three factors that reduce each merchant's score the most."""
    return whatif.reason_codes(
        score_clients(Portfolio(spark, data_dir).signals(), OPTIONS), OPTIONS.scorecard
    )


def score_stress_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the portfolio under stress scenarios: lower revenue, higher ad costs and worse debt grades."""
    return whatif.stress_test(
        Portfolio(spark, data_dir).signals(overlays=True), OPTIONS
    )


def revenue_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the minimum revenue increase each merchant needs to reach the score cutoff of 600."""
    return whatif.required_revenue_increase(
        Portfolio(spark, data_dir).signals(), OPTIONS
    )


def score_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank scored merchants by final score, with percentile and decile, for setting approval cutoffs."""
    scores_df = score_clients(
        Portfolio(spark, data_dir).signals(overlays=True), OPTIONS
    ).filter(is_scored())
    return monitoring.rank_scores(materialize(scores_df.select("client_key", "score")))


def benchmark_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly quartiles of the four scored metrics, to check the calibration of the fixed benchmarks."""
    return benchmarks.benchmark_quantiles(
        Portfolio(spark, data_dir).commercial_signals(), OPTIONS
    )


def lender_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each lender's borrowers over the last 12 months: merchant count, delinquent count and scores."""
    portfolio = Portfolio(spark, data_dir)
    scores_df = score_clients(portfolio.signals(), OPTIONS)
    return debts.lender_exposure(
        portfolio.table("debt_records"), scores_df, month_start(11), month_start(0)
    )


def score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill each merchant's score for the last 12 month ends, using only the data available at the time."""
    return (
        Portfolio(spark, data_dir)
        .history(_MONTH_ENDS)
        .select("as_of", "client_key", "months_used", "base", "score")
    )


def score_change_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each merchant's month-over-month score change to the five scoring factors, in points."""
    return history.score_changes(
        Portfolio(spark, data_dir).history(_MONTH_ENDS), OPTIONS.scorecard
    )


def score_band_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count merchant transitions between score bands across consecutive month ends, including entries and exits."""
    return monitoring.band_migration(
        score_history(spark, data_dir), _MONTH_ENDS[0], _MONTH_ENDS[-1]
    )


def score_stability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure score distribution drift against a baseline from six months ago."""
    return monitoring.score_stability(
        score_history(spark, data_dir), baseline=get_month_end(6)
    )


def score_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest how well the scores from six months ago ranked merchants by subsequent delinquency."""
    return monitoring.backtest(Portfolio(spark, data_dir).outcomes())


def approval_cutoffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the merchants each cutoff would have approved six months ago, and how many later became delinquent."""
    return monitoring.approval_cutoffs(Portfolio(spark, data_dir).outcomes())
