"""Pipelines that query the snapshot store directly, without loading it into stored gold tables."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.gold import SOCIAL_METRICS, VIDEO_ROLLUP
from shopgrade.operators import (
    audience,
    history,
    linkage,
    manifest,
    overlays,
    panel,
    profile,
)
from shopgrade.operators.digest import digest_latest, explode_latest_extract
from shopgrade.operators.terms import ScoringParams
from shopgrade.plans.portfolio import AS_OF, OPTIONS, Portfolio
from shopgrade.platforms import ads, bureau, catalog, sales, web
from shopgrade.platforms.base import Extract


def snapshot_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each merchant's platforms in the snapshot store, with the source folder and current version."""
    return manifest.snapshot_manifest(Portfolio(spark, data_dir).objects)


def changed_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the snapshots that a refresh must load by comparing current versions with the cursor."""
    cursor_df = Portfolio(spark, data_dir).table("snapshot_cursor")
    return manifest.changed_snapshots(snapshot_manifest(spark, data_dir), cursor_df)


def source_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report data availability, freshness and upload failures per merchant and platform."""
    return manifest.source_coverage(Portfolio(spark, data_dir).digests(), AS_OF)


def snapshot_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the fields and value types in each platform's snapshots, to detect new aliases and schema drift."""
    return profile.profile_fields(Portfolio(spark, data_dir).objects)


def _extract_from_latest_snapshots(
    spark: SparkSession, data_dir: str, extract: Extract
) -> DataFrame:
    digests = digest_latest(Portfolio(spark, data_dir).objects, [extract])
    return explode_latest_extract(digests, extract).drop("folder", "platform")


def flatten_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each merchant's latest accepted order snapshot into typed order rows."""
    return _extract_from_latest_snapshots(spark, data_dir, sales.ORDERS)


def flatten_ad_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each merchant's latest accepted ad snapshot into typed daily campaign rows."""
    return _extract_from_latest_snapshots(spark, data_dir, ads.DAYS).drop("generation")


def flatten_web_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each merchant's latest accepted web analytics snapshot into typed daily rows."""
    daily_df = _extract_from_latest_snapshots(spark, data_dir, web.DAYS)
    return daily_df.select(
        "client_key",
        "pos",
        "report_date",
        "sessions",
        "transactions",
        "purchase_revenue",
    )


def flatten_debts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each merchant's latest accepted bureau snapshot into lender entries, flagging its last 12 months."""
    return _extract_from_latest_snapshots(spark, data_dir, bureau.ENTRIES).drop(
        "generation"
    )


def flatten_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each merchant's latest accepted catalog snapshot, in any supported layout, into product rows."""
    return _extract_from_latest_snapshots(spark, data_dir, catalog.PRODUCTS).drop(
        "generation"
    )


def sales_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track how later snapshots restate monthly sales, to audit corrections and truncated months."""
    return history.sales_restatements(Portfolio(spark, data_dir).digests(sales.MONTHLY))


def follower_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 30-day net follower growth on both social networks from the fetch history."""
    gold = Portfolio(spark, data_dir).derived_gold(SOCIAL_METRICS, VIDEO_ROLLUP)
    return audience.follower_growth(gold.read(SOCIAL_METRICS), gold.read(VIDEO_ROLLUP))


def social_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each scoring request to the social profile as of the request time, to audit manual overrides."""
    portfolio = Portfolio(spark, data_dir)
    profiles_df = portfolio.derived_gold(SOCIAL_METRICS).read(SOCIAL_METRICS)
    return audience.join_profiles_as_of_requests(
        portfolio.table("run_requests"), profiles_df
    )


def linked_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group merchants that are linked by shared social accounts, directly or transitively."""
    portfolio = Portfolio(spark, data_dir)
    gold = portfolio.derived_gold(SOCIAL_METRICS, VIDEO_ROLLUP)
    return linkage.linked_merchants(
        portfolio.clients, gold.read(SOCIAL_METRICS), gold.read(VIDEO_ROLLUP)
    )


def linked_group_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total revenue and worst debt grade per group of linked merchants, which tend to default together."""
    portfolio = Portfolio(spark, data_dir)
    panel_df = panel.monthly_panel(
        portfolio.commercial_signals(), ScoringParams.fixed(OPTIONS)
    )
    standing_df = overlays.bureau_standing(
        digest_latest(portfolio.objects, [bureau.DEBT_SUMMARY])
    )
    return linkage.group_exposure(
        linked_merchants(spark, data_dir), panel_df, standing_df
    )
