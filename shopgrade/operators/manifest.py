"""Snapshot manifest, change detection and per-source health checks."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_remove,
    array_size,
    coalesce,
    col,
    count_if,
    datediff,
    explode,
    isnotnull,
    isnull,
    lit,
    transform,
    when,
)

from shopgrade.functions.dates import utc_day
from shopgrade.functions.text import strip
from shopgrade.operators.digest import is_accepted
from shopgrade.operators.relational import latest_by, salted_join, union_all
from shopgrade.platforms import PLATFORM_CODES
from shopgrade.sources.snapshots import (
    VERSION_KEY,
    is_preferred_folder,
    select_snapshots,
)

SOURCE_KEY = ["client_key", "platform"]


def snapshot_manifest(objects: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the current snapshot version per client and platform, without reading snapshot bodies.

    If a platform has two folders, the preferred one is used even if the other is newer. `extra_columns` are retained.
    """
    versions = select_snapshots(objects).select(
        *SOURCE_KEY, "folder", "generation", "updated_at", *extra_columns
    )
    return latest_by(versions, SOURCE_KEY, is_preferred_folder(), "generation")


def compare_with_cursor(manifest: DataFrame, cursor: DataFrame) -> DataFrame:
    """Add the cursor's `last_generation` and a `change` column: `new`, `modified`, or null if unchanged.

    Any generation mismatch counts as a change, so a snapshot restored to an older version is reloaded.
    """
    last_generation = col("last_generation")
    change = when(last_generation.isNull(), "new").when(
        last_generation != col("generation").cast("string"), "modified"
    )
    return manifest.join(
        cursor.select(*SOURCE_KEY, last_generation), SOURCE_KEY, "left"
    ).withColumn("change", change)


def changed_snapshots(manifest: DataFrame, cursor: DataFrame) -> DataFrame:
    """Return the new or modified manifest rows that a refresh must load."""
    changed = compare_with_cursor(manifest, cursor).filter(isnotnull("change"))
    return changed.select(
        *SOURCE_KEY, "folder", "generation", "last_generation", "change"
    )


def is_platform_requested(platforms: Column, platform: Column) -> Column:
    """Check whether `platform` is among the requested codes. A null, empty or all-blank list matches every platform."""
    codes = array_remove(transform(platforms, strip), "")
    all_requested = coalesce(array_size(codes), lit(0)) == 0
    return all_requested | coalesce(array_contains(codes, platform), lit(False))


def source_coverage(
    digests: DataFrame, as_of: date, stale_after_days: int = 30
) -> DataFrame:
    """Classify each client's data for each of the seven platforms as missing, failing, stale or fresh."""
    last_accepted = (
        digests.filter(is_accepted())
        .groupBy(SOURCE_KEY)
        .agg(
            F.max("generation").alias("last_good_generation"),
            F.max("updated_at").alias("last_good_at"),
        )
    )
    rejected = (
        digests.filter(~is_accepted()).select(*VERSION_KEY, "platform").distinct()
    )
    failures = salted_join(
        rejected, last_accepted, SOURCE_KEY, spread_by="generation", how="left"
    ).select(
        *SOURCE_KEY,
        coalesce(col("generation") > col("last_good_generation"), lit(True)).alias(
            "failed_since"
        )
    )
    all_sources = (
        digests.select("client_key")
        .distinct()
        .withColumn("platform", explode(lit([*PLATFORM_CODES])))
    )
    summary = (
        union_all([all_sources, last_accepted, failures])
        .groupBy(SOURCE_KEY)
        .agg(
            F.max("last_good_generation").alias("last_good_generation"),
            datediff(lit(as_of), utc_day(F.max("last_good_at")))
            .cast("bigint")
            .alias("age_days"),
            count_if("failed_since").alias("failures_since"),
        )
    )
    state = (
        when(col("failures_since") > 0, "failing")
        .when(isnull("last_good_generation"), "missing")
        .when(col("age_days") > stale_after_days, "stale")
        .otherwise("fresh")
    )
    return summary.withColumn("state", state)
