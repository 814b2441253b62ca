"""Repair quarantined snapshots and replay them into the gold tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when

from shopgrade.functions.numbers import null_to_zero
from shopgrade.gold import GOLD_TABLES, StoredGold, count_digest_rows
from shopgrade.jobs.transform import upsert_digests
from shopgrade.operators.digest import digest_bodies, is_accepted
from shopgrade.operators.relational import union_all
from shopgrade.operators.repair import REPAIRABLE_REASONS, repair_bodies
from shopgrade.platforms import PLATFORMS
from shopgrade.sources.snapshots import VERSION_KEY
from shopgrade.storage.schemas import SNAPSHOT_QUARANTINE
from shopgrade.storage.table import KeyedTable


def replay_quarantine(
    spark: SparkSession, gold_path: str, quarantine_path: str | None = None
) -> DataFrame:
    """Repair snapshots quarantined for invalid numbers or unparseable dates, and load those that then pass validation.

    Snapshots keep their original generation, so the gold tables end up as if the repaired bodies had been uploaded and
    newer rows are never overwritten. They are removed from the quarantine only after loading, so a failed run is safe
    to retry. All other snapshots remain quarantined with their original bodies.

    Args:
        spark: The Spark session.
        gold_path: Directory of the gold tables.
        quarantine_path: Path to the quarantine table. Defaults to the one under `gold_path`.

    Returns:
        One row per quarantined snapshot with its original `reason`, the number of `repairs`, its `status` (`loaded` or
        the current rejection reason), the number of gold rows it produces (`rows_written`) and how many of those are
        current (`rows_kept`).
    """
    gold = StoredGold(spark, gold_path)
    quarantine_key = SNAPSHOT_QUARANTINE.key
    quarantine = (
        KeyedTable(spark, quarantine_path, SNAPSHOT_QUARANTINE)
        if quarantine_path
        else gold.quarantine()
    )
    if not quarantine.exists():
        raise FileNotFoundError(
            f"There is no quarantine in {quarantine_path or gold_path}"
        )
    quarantined_df = quarantine.read()
    tables = gold.as_created(GOLD_TABLES)
    is_repairable = col("reason").isin(*REPAIRABLE_REASONS)
    repaired_df = repair_bodies(quarantined_df.filter(is_repairable)).withColumnRenamed(
        "reason", "first_reason"
    )
    extracts = [table.extract for table in tables]
    digests = digest_bodies(
        repaired_df,
        extracts,
        PLATFORMS,
        carried=[*quarantine_key, "first_reason", "repairs"],
    )
    accepted_df = digests.filter(is_accepted())
    upsert_digests(accepted_df, gold, tables)
    quarantine.delete(accepted_df)

    # Use a struct as the join key for null-safe equality, since backfilled files have a null folder.
    version_key = struct(*VERSION_KEY, "platform").alias("version")
    current_rows = union_all(
        gold.table(table)
        .read(near=accepted_df.select("client_key"))
        .select(version_key)
        for table in tables
    )
    replayed_df = (
        digests.withColumn("version", version_key)
        .join(current_rows.groupBy("version").count(), "version", "left")
        .select(
            *VERSION_KEY,
            col("first_reason").alias("reason"),
            "repairs",
            coalesce("reason", lit("loaded")).alias("status"),
            count_digest_rows(tables).alias("rows_written"),
            null_to_zero(when(is_accepted(), col("count"))).alias("rows_kept"),
        )
    )
    unrepairable_df = quarantined_df.filter(~is_repairable).select(
        *VERSION_KEY, "reason", col("reason").alias("status")
    )
    return union_all([replayed_df, unrepairable_df]).fillna(
        0, ["repairs", "rows_written", "rows_kept"]
    )
