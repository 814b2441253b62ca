"""Score a portfolio from the gold tables and persist the scores."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from shopgrade.config import MAX_SCORE, ScoringOptions
from shopgrade.gold import StoredGold
from shopgrade.operators.digest import digest_latest
from shopgrade.operators.overlays import OVERLAY_EXTRACTS
from shopgrade.operators.relational import latest_by
from shopgrade.operators.scoring import (
    is_scored,
    score_clients,
    score_selected_clients,
    score_requests,
)
from shopgrade.operators.signals import Signals
from shopgrade.sources.tables import read_web_daily
from shopgrade.storage.schemas import REJECTIONS, SCORE_LOG, SCORES
from shopgrade.storage.scratch import materialize
from shopgrade.storage.table import KeyedTable, LogTable


def store_scores(results: DataFrame, score_path: str) -> DataFrame:
    """Upsert the scores of scored clients and return all results. Rejected clients keep their existing scores."""
    results = materialize(results)
    KeyedTable(results.sparkSession, score_path, SCORES).upsert(
        results.filter(is_scored())
    )
    return results


def log_scores(results: DataFrame, log_path: str, run_at: datetime) -> None:
    """Append a run's scores, normalized to [0, 1], to the audit log. Logging the same run again is a no-op."""
    entries = results.filter(is_scored()).select(
        lit(run_at).alias("run_at"),
        col("client_key").alias("customer_id"),
        (col("score") / MAX_SCORE).alias("score"),
    )
    LogTable(results.sparkSession, log_path, SCORE_LOG).append(entries)


def log_rejections(results: DataFrame, log_path: str, as_of: date) -> None:
    """Append clients that could not be scored, with their status, to the rejection log for follow-up."""
    rejected = results.filter(~is_scored()).withColumn("as_of", lit(as_of))
    LogTable(results.sparkSession, log_path, REJECTIONS).append(rejected)


def read_signals(
    gold: StoredGold,
    web_daily_path: str | None,
    since: date | None = None,
    overlays_from: DataFrame | None = None,
) -> Signals:
    """Read the scoring signals. Without a daily web table, traffic falls back to the monthly gold table."""
    web_daily = read_web_daily(gold.spark, web_daily_path)
    signals = Signals.from_gold(
        gold, None if web_daily is None else gold.narrowed(web_daily), since
    )
    if overlays_from is None:
        return signals
    return signals.with_overlays(
        digest_latest(gold.narrowed(overlays_from), OVERLAY_EXTRACTS)
    )


def score(
    spark: SparkSession,
    gold_path: str,
    score_path: str,
    options: ScoringOptions,
    web_daily_path: str | None = None,
    *,
    overlays_from: DataFrame | None = None,
    clients: DataFrame | None = None,
    roster: DataFrame | None = None,
) -> DataFrame:
    """Score the merchants in the gold tables and persist the scores.

    Args:
        spark: The active Spark session.
        gold_path: Root directory of the gold tables.
        score_path: Path to the score table, which is created if it does not exist.
        options: The scoring date and parameters, including manually supplied followers and engagement.
        web_daily_path: Path to the daily web table. Without one, traffic falls back to the monthly gold table.
        overlays_from: Snapshot store to read the catalogue and debt bureau overlays from.
        clients: If given, score only these clients.
        roster: When scoring all clients, the clients to include in the results even if they have no data.

    Returns:
        One row per client with its `status` and, if the status is `scored`, the score and its breakdown.
    """
    gold = StoredGold(spark, gold_path, clients)
    signals = read_signals(gold, web_daily_path, options.lookback_start, overlays_from)
    if clients is not None:
        return store_scores(
            score_selected_clients(signals, options, clients), score_path
        )
    return store_scores(score_clients(signals, options, roster), score_path)


def answer_requests(
    requests: DataFrame,
    gold_path: str,
    score_path: str,
    options: ScoringOptions,
    web_daily_path: str | None = None,
    *,
    overlays_from: DataFrame | None = None,
) -> DataFrame:
    """Like `score`, but score each request with its own parameters, using `options` as the defaults.

    The score persisted for each client comes from its latest successfully scored request.
    """
    gold = StoredGold(requests.sparkSession, gold_path, clients=requests)
    results = materialize(
        score_requests(
            read_signals(gold, web_daily_path, None, overlays_from), requests, options
        )
    )
    store_scores(
        latest_by(
            results.filter(is_scored()), ["client_key"], "requested_at", "request_id"
        ),
        score_path,
    )
    return results
