"""Retract faulty uploads, leaving the gold tables and scores as if the uploads had never happened."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from shopgrade.concurrency import run_concurrently
from shopgrade.config import ScoringOptions
from shopgrade.gold import GOLD_TABLES, GoldTable, StoredGold, version_precedence
from shopgrade.jobs.score import score
from shopgrade.operators.digest import digest, explode_extract, validation_results
from shopgrade.operators.manifest import SOURCE_KEY
from shopgrade.operators.relational import latest_by, union_all
from shopgrade.operators.scoring import is_scored
from shopgrade.sources.snapshots import VERSION_KEY, filter_by_keys, select_snapshots
from shopgrade.storage.schemas import SCORES
from shopgrade.storage.scratch import materialize
from shopgrade.storage.table import KeyedTable

_COUNT_COLUMNS = ("rows_restored", "rows_removed", "rows_stored")


def _restore_or_delete_rows(
    gold: StoredGold, table: GoldTable, lost: DataFrame, remaining: DataFrame
) -> DataFrame:
    """Restore each key in `lost` from its latest remaining snapshot, or delete it, and return the row count deltas."""
    target_table = gold.table(table)
    key = struct(*target_table.spec.key)
    retracted_keys = lost.select(key.alias("lost"))
    candidates = explode_extract(remaining, table.extract).join(
        retracted_keys, key == col("lost"), "left_semi"
    )
    restored = materialize(
        latest_by(candidates, target_table.spec.key, *version_precedence())
    )
    target_table.replace(lost, restored)
    # Count every retracted key as removed, then offset the restored keys with -1.
    return union_all(
        [
            lost.select("client_key", lit(1).alias("rows_removed")),
            restored.select(
                "client_key",
                lit(-1).alias("rows_removed"),
                lit(1).alias("rows_restored"),
            ),
        ]
    )


def _retract_rows(
    gold: StoredGold, versions: DataFrame, objects: DataFrame
) -> DataFrame:
    """Retract the versions' rows from all gold tables and return row counts for each client in `gold.clients`."""

    def find_retracted_rows(table: GoldTable) -> DataFrame:
        return materialize(
            gold.read(table, with_versions=True).join(
                versions, list(VERSION_KEY), "left_semi"
            )
        )

    tables = gold.as_created(GOLD_TABLES)
    retracted_dfs = run_concurrently(
        gold.spark, [partial(find_retracted_rows, table) for table in tables]
    )
    sources = union_all(df.select(SOURCE_KEY) for df in retracted_dfs).distinct()
    candidates = (
        select_snapshots(objects)
        .drop("body", "content")
        .join(sources, SOURCE_KEY, "left_semi")
    )
    active_versions = materialize(gold.without_withdrawn(candidates))
    remaining = digest(
        filter_by_keys(objects, active_versions),
        [table.extract for table in tables],
        versions=active_versions,
    )
    steps = [
        partial(_restore_or_delete_rows, gold, table, df, remaining)
        for table, df in zip(tables, retracted_dfs, strict=True)
    ]
    deltas = run_concurrently(gold.spark, steps)

    stored_dfs = [
        gold.read(table).select("client_key", lit(1).alias("rows_stored"))
        for table in tables
    ]
    return (
        union_all([*deltas, *stored_dfs])
        .groupBy("client_key")
        .agg(*[F.sum(name).alias(name) for name in _COUNT_COLUMNS])
    )


def retract(
    versions: DataFrame,
    objects: DataFrame,
    gold_path: str,
    score_path: str,
    options: ScoringOptions,
    web_daily_path: str | None = None,
) -> DataFrame:
    """Retract versions from the gold tables, restore the rows they overwrote, and rescore the affected merchants.

    The versions are first recorded as tombstones alongside the gold tables, so no later load or retraction can
    reintroduce them. Other snapshots are parsed only for clients and platforms with retracted rows. The snapshot store
    is not modified, and the job is safe to rerun, including after a failure.

    Args:
        versions: The `client_key`, `folder` and `generation` of each version to retract.
        objects: The snapshot store, including the version history used to restore rows.
        gold_path: Root directory of the gold tables.
        score_path: Path to the score table. A merchant's score is deleted if it can no longer be computed.
        options: The scoring date and parameters.
        web_daily_path: Optional path to the daily web table.

    Returns:
        One row per client with an accepted snapshot in `versions`: the number of such snapshots (`withdrawn`),
        `rows_restored`, `rows_removed`, `rows_stored`, the scoring `status`, `previous_score` and `score`.
    """
    spark = objects.sparkSession
    versions = materialize(versions.select(*VERSION_KEY).distinct())
    accepted = validation_results(
        digest(filter_by_keys(objects, versions), versions=versions)
    ).filter("accepted")
    clients = materialize(
        accepted.groupBy("client_key").agg(count("*").alias("withdrawn"))
    )
    gold = StoredGold(spark, gold_path, clients)
    score_table = KeyedTable(spark, score_path, SCORES)
    gold.withdrawn().append(versions)
    counts = _retract_rows(gold, versions, objects)

    previous_scores = score_table.read(near=clients).withColumnRenamed(
        "score", "previous_score"
    )
    results = score(
        spark, gold_path, score_path, options, web_daily_path, clients=clients
    )
    score_table.delete(
        previous_scores.join(results.filter(~is_scored()), "client_key", "left_semi")
    )
    report = clients.join(counts, "client_key", "left").fillna(0, _COUNT_COLUMNS)
    for df in (
        results.select("client_key", "status"),
        previous_scores,
        score_table.read(near=clients),
    ):
        report = report.join(df, "client_key", "left")
    return report
