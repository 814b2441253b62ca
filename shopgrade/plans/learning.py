"""Pipelines that train models on the portfolio."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.models.delinquency import build_delinquency_examples, predict_delinquency
from shopgrade.models.forecast import forecast_revenue
from shopgrade.models.inflation import detect_inflation
from shopgrade.models.scorecard import calibrate_scores, refit_weights
from shopgrade.models.segments import segment_merchants
from shopgrade.operators.scoring import score_clients
from shopgrade.plans.portfolio import OPTIONS, Portfolio, month_start


def merchant_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster merchants into six segments by their five score factors."""
    return segment_merchants(
        score_clients(Portfolio(spark, data_dir).signals(), OPTIONS)
    )


def scorecard_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the five factor weights to observed delinquency, for comparison with the manually set scorecard weights."""
    return refit_weights(Portfolio(spark, data_dir).outcomes())


def score_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a monotonically non-increasing calibration table from score to probability of delinquency."""
    return calibrate_scores(Portfolio(spark, data_dir).outcomes())


def delinquency_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model of delinquency within three months for merchants in good standing; predict four held-out months."""
    portfolio = Portfolio(spark, data_dir)
    examples = build_delinquency_examples(
        portfolio.table("debt_records"), portfolio.table("store_orders")
    )
    return predict_delinquency(
        examples, month_start(9), first_month=month_start(6), last_month=month_start(3)
    )


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each merchant's web revenue for the latest month from earlier months, alongside the actual value."""
    return forecast_revenue(
        Portfolio(spark, data_dir).table("ga_daily"),
        month_start(0),
        OPTIONS.lookback_start,
    )


def inflated_signal_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect merchants whose orders, traffic or video reach appear inflated to manipulate the score."""
    portfolio = Portfolio(spark, data_dir)
    return detect_inflation(
        *[
            portfolio.table(name)
            for name in ("store_orders", "ga_daily", "video_records")
        ]
    )
