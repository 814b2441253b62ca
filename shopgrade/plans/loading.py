"""Pipelines that validate snapshots and load them into persisted gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopgrade import gold
from shopgrade.functions.dates import utc_day
from shopgrade.gold import GoldTable, StoredGold
from shopgrade.jobs import replay, web
from shopgrade.jobs.orders import store_order_history
from shopgrade.jobs.publish import control_totals, publish
from shopgrade.jobs.transform import (
    build_load_digests,
    load_snapshots,
    quarantine_rejected,
    transform,
)
from shopgrade.operators.digest import validation_results
from shopgrade.plans.portfolio import AS_OF, Portfolio


def transform_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshots into the eight gold tables and report the rows written per client and platform."""
    portfolio = Portfolio(spark, data_dir)
    return transform(portfolio.objects, f"{portfolio.workspace}/gold")


def validate_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each snapshot against its platform's schema and quarantine those that cannot be loaded."""
    portfolio = Portfolio(spark, data_dir)
    digests = build_load_digests(portfolio.objects, tables=())
    quarantine_rejected(digests, StoredGold(spark, f"{portfolio.workspace}/gold"))
    return validation_results(digests)


def _load(spark: SparkSession, data_dir: str, table: GoldTable) -> DataFrame:
    stored_gold, _ = Portfolio(spark, data_dir).load_gold([table])
    return stored_gold.read(table)


def load_ads_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly totals, click-through rate and return on ad spend per campaign."""
    return _load(spark, data_dir, gold.ADS_MONTHLY)


def load_web_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly web sessions, transactions, revenue and conversion rate per merchant."""
    return _load(spark, data_dir, gold.WEB_MONTHLY)


def load_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly sales per merchant and currency."""
    return _load(spark, data_dir, gold.SALES_MONTHLY)


def load_paid_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load monthly sales per merchant from paid orders only, for lenders that exclude unpaid revenue."""
    return _load(spark, data_dir, gold.PAID_SALES_MONTHLY)


def load_social_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each merchant's follower and engagement history, with one row per fetch."""
    return _load(spark, data_dir, gold.SOCIAL_METRICS)


def load_debt_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load each merchant's 12-month worst debt grade, delinquent month count and lender count."""
    return _load(spark, data_dir, gold.DEBT_METRICS)


def load_catalog_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load daily product feed health metrics per merchant."""
    return _load(spark, data_dir, gold.CATALOG_METRICS)


def load_video_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load video metrics, with one row per video and fetch."""
    return _load(spark, data_dir, gold.VIDEO_METRICS)


def load_video_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load 30-day video reach, engagement and posting consistency per merchant."""
    return _load(spark, data_dir, gold.VIDEO_ROLLUP)


def order_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping order snapshots into a single order state history table."""
    portfolio = Portfolio(spark, data_dir)
    return store_order_history(
        portfolio.objects, f"{portfolio.workspace}/order_history"
    )


def publish_gold_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and publish uploads before `AS_OF`, then the rest, and return control totals for the published tables."""
    portfolio = Portfolio(spark, data_dir)
    stored_gold = StoredGold(spark, f"{portfolio.workspace}/gold").create(monthly=True)
    publish_path = f"{portfolio.workspace}/published"
    is_before_as_of = utc_day(col("updated_at")) < AS_OF
    for batch_filter in (is_before_as_of, ~is_before_as_of):
        load_snapshots(portfolio.objects.filter(batch_filter), stored_gold)
        publish(spark, stored_gold.path, publish_path)
    return control_totals(spark, publish_path)


def replay_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all snapshots, then repair and replay those quarantined for malformed numbers or unparseable dates."""
    stored_gold, _ = Portfolio(spark, data_dir).load_gold(
        gold.GOLD_TABLES, monthly=True
    )
    return replay.replay_quarantine(spark, stored_gold.path)


def fill_web_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the daily web table, backfilled with days found only in web snapshots, which scoring otherwise ignores."""
    portfolio = Portfolio(spark, data_dir)
    daily_df = web.fill_web_daily(
        portfolio.objects,
        portfolio.table("ga_daily"),
        f"{portfolio.workspace}/web_daily",
    )
    measures = ("sessions", "transactions", "purchase_revenue")
    return daily_df.select(
        "client_key", "report_date", "source", "generation", *measures
    )
