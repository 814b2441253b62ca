"""Pipelines that backfill a streaming job from the raw tables in several batches, stopping the job after each."""

from pyspark.sql import DataFrame, SparkSession

from shopgrade.plans.portfolio import OPTIONS, Portfolio
from shopgrade.streaming.base import StreamJob
from shopgrade.streaming.records import (
    DailyEconomics,
    DebtAlerts,
    LatestVideos,
    MonthlySales,
)
from shopgrade.streaming.replay import replay
from shopgrade.streaming.snapshots import (
    GoldLoads,
    IngestHealth,
    Rescoring,
    UploadSessions,
)


def _backfill(
    spark: SparkSession, data_dir: str, job: type[StreamJob], *tables: str
) -> DataFrame:
    portfolio = Portfolio(spark, data_dir)
    return replay(
        job(spark, portfolio.workspace),
        {name: portfolio.table(name) for name in tables},
    )


def stream_snapshot_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update all eight gold tables as snapshots arrive, and return their control totals."""
    portfolio = Portfolio(spark, data_dir)
    job = GoldLoads(spark, portfolio.workspace)
    job.gold.create(monthly=True)
    return replay(job, {"snapshot_objects": portfolio.table("snapshot_objects")})


def stream_rescore(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore merchants continuously, whenever one of their snapshots is accepted."""
    portfolio = Portfolio(spark, data_dir)
    job = Rescoring(spark, portfolio.workspace, OPTIONS, portfolio.path("ga_daily"))
    return replay(job, {"snapshot_objects": portfolio.table("snapshot_objects")})


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each platform's daily upload volume and rejection rate as snapshots arrive."""
    return _backfill(spark, data_dir, IngestHealth, "snapshot_objects")


def stream_upload_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each merchant's uploads so that it can be rescored once per session."""
    return _backfill(spark, data_dir, UploadSessions, "snapshot_objects")


def stream_sales_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain monthly sales from a stream of order states, retracting values superseded by later states."""
    return _backfill(spark, data_dir, MonthlySales, "store_orders")


def stream_latest_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest metrics per video from a stream of fetches that may arrive out of order."""
    return _backfill(spark, data_dir, LatestVideos, "video_records")


def stream_daily_economics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the ad spend and web sales streams to compute daily acquisition cost and return on ad spend."""
    return _backfill(spark, data_dir, DailyEconomics, "ad_days", "ga_daily")


def stream_debt_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit a deduplicated alert whenever the credit bureau reports a bad or critical month for a merchant."""
    return _backfill(spark, data_dir, DebtAlerts, "debt_records")
