"""Pipelines over the order, daily ad, debt, product and video record tables."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.jobs.orders import clean_order_dates
from shopgrade.operators import ads, catalog, debts, order_values, orders, videos
from shopgrade.plans.portfolio import OPTIONS, Portfolio
from shopgrade.storage.scratch import materialize


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize mixed-format order dates to days and months, and quarantine rows with unparseable dates."""
    portfolio = Portfolio(spark, data_dir)
    return clean_order_dates(
        portfolio.table("store_orders"), f"{portfolio.workspace}/order_quarantine"
    )


def paid_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales from orders whose latest state is paid."""
    return orders.sales_monthly(
        Portfolio(spark, data_dir).table("store_orders"), only_paid=True
    ).drop("paid")


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile monthly store revenue against web analytics revenue."""
    portfolio = Portfolio(spark, data_dir)
    return orders.reconcile_revenue(
        portfolio.table("store_orders"),
        portfolio.table("ga_daily"),
        OPTIONS.lookback_start,
    )


def rolling_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trailing 30-day revenue with the previous 30 days, as an early warning between scoring runs."""
    return orders.rolling_revenue(Portfolio(spark, data_dir).table("store_orders"))


def active_merchants_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct merchant and order counts per day over a trailing 30-day window."""
    return orders.active_merchants(Portfolio(spark, data_dir).table("store_orders"))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each merchant's revenue is concentrated in a few large or unpaid orders."""
    return order_values.revenue_concentration(
        Portfolio(spark, data_dir).table("store_orders")
    )


def order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per merchant and currency, to validate the benchmark order value."""
    return order_values.order_value_quantiles(
        Portfolio(spark, data_dir).table("store_orders")
    )


def coerce_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast ad measures from strings to numbers, listing those that a strict load would reject."""
    return ads.coerce_measures(Portfolio(spark, data_dir).table("ad_days"))


def campaign_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily ad records by campaign and month, with CTR, ROAS, acquisition cost and average order value."""
    return ads.campaign_ratios(Portfolio(spark, data_dir).table("ad_days"))


def top_campaigns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each merchant's top three campaigns by spend, with their return on ad spend and budget share."""
    return ads.top_campaigns(Portfolio(spark, data_dir).table("ad_days"))


def debt_metrics_rolling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling 12-month credit bureau metrics per merchant and reported month."""
    return debts.rolling_debt_metrics(Portfolio(spark, data_dir).table("debt_records"))


def grade_roll_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month roll rates between merchants' worst debt grades."""
    return debts.roll_rates(
        debts.monthly_grades(Portfolio(spark, data_dir).table("debt_records"))
    )


def grade_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each merchant's probability of reaching a critical debt grade from the portfolio's roll rates."""
    return debts.predict_critical_grade_risk(
        materialize(
            debts.monthly_grades(Portfolio(spark, data_dir).table("debt_records"))
        )
    )


def delinquency_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of consecutive delinquent months per merchant and lender, and whether each was cured."""
    return debts.delinquency_spells(Portfolio(spark, data_dir).table("debt_records"))


def product_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every feed product for completeness, availability and approval."""
    return catalog.check_products(Portfolio(spark, data_dir).table("catalog_products"))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the feed products that were added, removed, broken or repaired between consecutive fetches."""
    return catalog.catalog_changes(Portfolio(spark, data_dir).table("catalog_products"))


def stockout_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each feed product's out-of-stock periods and when it was restocked."""
    return catalog.stockout_spells(Portfolio(spark, data_dir).table("catalog_products"))


def normalize_video_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize field aliases and mixed timestamp formats into one typed row per video and fetch."""
    return videos.normalize_videos(Portfolio(spark, data_dir).table("video_records"))


def posting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the gaps between posts in each fetch's trailing 30-day window, which determine posting consistency."""
    return videos.posting_gaps(Portfolio(spark, data_dir).table("video_records"))


def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each video's cumulative counts to deltas between fetches, flagging decreases."""
    return videos.view_growth(Portfolio(spark, data_dir).table("video_records"))
