"""Load snapshots into the gold tables."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from shopgrade.concurrency import run_concurrently
from shopgrade.gold import (
    GOLD_TABLES,
    PAID_SALES_MONTHLY,
    GoldTable,
    StoredGold,
    count_digest_rows,
    get_platform_tables,
    version_precedence,
)
from shopgrade.operators.digest import digest, explode_extract, is_accepted
from shopgrade.operators.manifest import SOURCE_KEY
from shopgrade.operators.relational import union_all
from shopgrade.platforms import get_platform
from shopgrade.sources.snapshots import VERSION_KEY, snapshot_path


def build_load_digests(
    objects: DataFrame,
    tables: Sequence[GoldTable] = GOLD_TABLES,
    versions: DataFrame | None = None,
) -> DataFrame:
    """Parse each source snapshot of `tables` once, keeping its extracted rows or, if rejected, its raw body.

    If `versions` is given, only the digests of those versions are returned.
    """
    return digest(
        objects,
        [table.extract for table in tables],
        keep_rejected_bodies=True,
        versions=versions,
    )


def quarantine_rejected(digests: DataFrame, gold: StoredGold) -> None:
    """Append each rejected snapshot to the quarantine table once, with its full body and rejection reason."""
    path = col("path") if "path" in digests.columns else snapshot_path()
    gold.quarantine().append(
        digests.filter(~is_accepted()).withColumns(
            {"path": path, "body": col("rejected_body")}
        )
    )


def upsert_digests(
    digests: DataFrame,
    gold: StoredGold,
    tables: Sequence[GoldTable] = GOLD_TABLES,
    keep_newer: bool = True,
) -> None:
    """Upsert rows from accepted snapshots into `tables`, and quarantine rejected snapshots if their bodies were kept.

    With `keep_newer`, an existing row is overwritten only by a higher generation, so loads can arrive out of order.
    Otherwise, the given snapshots (one per client and platform) overwrite existing rows unconditionally.
    """
    precedence = version_precedence() if keep_newer else ()
    digests = gold.without_withdrawn(digests)

    def upsert(table: GoldTable) -> None:
        gold.table(table).upsert(explode_extract(digests, table.extract), precedence)

    steps = [partial(upsert, table) for table in tables]
    if "rejected_body" in digests.columns:
        steps.append(partial(quarantine_rejected, digests, gold))
    run_concurrently(gold.spark, steps)


def load_snapshots(
    objects: DataFrame, gold: StoredGold, tables: Sequence[GoldTable] = GOLD_TABLES
) -> DataFrame:
    """Load snapshots into `tables` as if in generation order, and return their digests."""
    tables = gold.as_created(tables)
    digests = build_load_digests(objects, tables)
    upsert_digests(digests, gold, tables)
    return digests


def _build_load_report(
    digests: DataFrame, gold: StoredGold, tables: Sequence[GoldTable]
) -> DataFrame:
    snapshots = digests.select(
        *VERSION_KEY, "platform", "reason", count_digest_rows(tables).alias("yielded")
    ).distinct()
    stored_dfs = [
        gold.read(table).select(*SOURCE_KEY, lit(True).alias("stored"))
        for table in tables
    ]
    totals = (
        union_all([snapshots, *stored_dfs])
        .groupBy(SOURCE_KEY)
        .agg(
            count("generation").alias("snapshots"),
            count("reason").alias("rejected"),
            F.sum("yielded").alias("rows_written"),
            count("stored").alias("rows_stored"),
        )
    )
    return totals.filter(col("snapshots") > 0)


def transform(
    objects: DataFrame,
    gold_path: str,
    platform: str | None = None,
    only_paid: bool = False,
) -> DataFrame:
    """Route snapshots to their platforms' gold tables, creating any missing tables.

    Args:
        objects: Object versions from the snapshot store. Non-snapshot objects are ignored.
        gold_path: Root directory of the gold tables and the quarantine table.
        platform: Load only this platform, ignoring case and surrounding spaces. An unknown platform raises an error.
        only_paid: Create the monthly sales table without unpaid orders. The setting persists for all later loads,
            refreshes and streams. Raises an error if the table already exists and includes unpaid orders.

    Returns:
        One row per client and platform with a snapshot, with counts of total `snapshots`, `rejected` snapshots,
        extracted rows (`rows_written`) and rows now in the tables (`rows_stored`).
    """
    gold = StoredGold(objects.sparkSession, gold_path)
    tables = (
        GOLD_TABLES
        if platform is None
        else get_platform_tables([get_platform(platform).code])
    )
    if only_paid:
        gold.create(gold.as_created([PAID_SALES_MONTHLY]))
    gold.create()
    return _build_load_report(load_snapshots(objects, gold, tables), gold, tables)
