"""Pipelines that incrementally refresh stored tables from an existing cursor and retract uploads."""

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shopgrade.functions.dates import utc_day
from shopgrade.gold import GOLD_TABLES
from shopgrade.jobs.audit import audit_drift
from shopgrade.jobs.refresh import IncrementalRefresh
from shopgrade.jobs.retract import retract
from shopgrade.jobs.score import score
from shopgrade.jobs.warehouse import get_merchant_summary, register_warehouse
from shopgrade.operators.manifest import SOURCE_KEY
from shopgrade.plans.portfolio import OPTIONS, Portfolio
from shopgrade.sources.snapshots import select_snapshots
from shopgrade.storage.schemas import SCORES
from shopgrade.storage.scratch import materialize
from shopgrade.storage.table import KeyedTable

# Inclusive date range of the uploads to retract.
_RETRACTION_DATE_RANGE = date(2025, 6, 16), date(2025, 6, 27)


def _bootstrap_refresh(
    portfolio: Portfolio, digests: DataFrame | None = None
) -> IncrementalRefresh:
    """Create a refresh job whose gold tables contain exactly the snapshots recorded in the portfolio's cursor."""
    paths = [f"{portfolio.workspace}/{name}" for name in ("gold", "cursor", "scores")]
    refresh = IncrementalRefresh(
        portfolio.objects, *paths, OPTIONS, portfolio.path("ga_daily")
    )
    refresh.gold.create(monthly=True)
    refresh.adopt(portfolio.table("snapshot_cursor"), digests)
    return refresh


def incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the snapshots that changed since the cursor, rescore the affected merchants and advance the cursor."""
    return _bootstrap_refresh(Portfolio(spark, data_dir)).run()


def refresh_requested_platforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh only the requested merchants and platforms, using each request's lookback window."""
    portfolio = Portfolio(spark, data_dir)
    report_df = _bootstrap_refresh(portfolio).run(portfolio.table("run_requests"))
    selected_count = col("unchanged") + col("loaded") + col("failed")
    return report_df.select(
        "client_key", "request_id", selected_count.alias("selected"), "loaded", "score"
    )


def refresh_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate crash recovery: stop a refresh after its gold writes, restart it, rerun it and return the cursor."""
    portfolio = Portfolio(spark, data_dir)
    refresh = _bootstrap_refresh(portfolio)
    initial_cursor_df = refresh.cursor.read().select(
        *SOURCE_KEY, col("last_generation").alias("generation_before")
    )
    refresh.load_changes()
    refresh.run()
    refresh.run()

    cursor_df = refresh.cursor.read()
    has_advanced = ~col("last_generation").eqNullSafe(col("generation_before"))
    return (
        cursor_df.join(initial_cursor_df, SOURCE_KEY, "left")
        .join(
            KeyedTable(spark, refresh.score_path, SCORES).read(), "client_key", "left"
        )
        .select(*cursor_df.columns, has_advanced.alias("advanced"), "score")
    )


def refresh_drift_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare refreshed gold tables with a full rebuild to report drift caused by skipped snapshot versions."""
    portfolio = Portfolio(spark, data_dir)
    rebuilt_gold, digests = Portfolio(spark, data_dir).load_gold(
        GOLD_TABLES, monthly=True
    )
    refresh = _bootstrap_refresh(portfolio, digests)
    refresh.load_changes()
    report_path = f"{portfolio.workspace}/drift"
    return audit_drift(
        refresh.gold,
        rebuilt_gold,
        portfolio.clients,
        report_path,
        OPTIONS,
        portfolio.path("ga_daily"),
    )


def warehouse_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the refresh job's 11 tables in the catalog, run the job twice and query them for a merchant summary."""
    refresh = _bootstrap_refresh(Portfolio(spark, data_dir))
    database = f"shopgrade_{uuid.uuid4().hex}"
    register_warehouse(
        spark, database, refresh.gold_path, refresh.cursor_path, refresh.score_path
    )
    refresh.run()
    refresh.run()
    summary_df = materialize(get_merchant_summary(spark, database))
    # The tables are in scratch storage, so their catalog entries must not outlive the run.
    spark.sql(f"DROP DATABASE {database} CASCADE")
    return summary_df


def retract_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and score all snapshots, then retract 12 days of uploads, restore the rows they overwrote and rescore."""
    portfolio = Portfolio(spark, data_dir)
    gold, _ = portfolio.load_gold(GOLD_TABLES, monthly=True)
    job_args = (
        gold.path,
        f"{portfolio.workspace}/scores",
        OPTIONS,
        portfolio.path("ga_daily"),
    )
    score(spark, *job_args, roster=portfolio.clients)
    faulty_df = select_snapshots(portfolio.objects).filter(
        utc_day(col("updated_at")).between(*_RETRACTION_DATE_RANGE)
    )
    return retract(faulty_df, portfolio.objects, *job_args)
