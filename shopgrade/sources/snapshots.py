"""Select snapshots from an object store and load the bodies of the requested versions.

A store is a DataFrame of object versions with the columns `client_key`, `folder`, `file_name`, `generation`,
`updated_at` and `body`. It may contain duplicate deliveries of a version. If the store also has a file ID column, jobs
use the other columns to identify the files they need, and read bodies only from those. A store backed by a directory
tree has the `path` of each version's file instead of `body`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, lit, spark_partition_id

from shopgrade.functions.text import map_lookup, decode_utf8
from shopgrade.operators.relational import prefilter
from shopgrade.platforms import PLATFORMS
from shopgrade.platforms.base import Platform
from shopgrade.session import PARSING_TASKS_KEY
from shopgrade.sources.listing import (
    FILE_ID,
    collect_file_ids,
    is_from_files,
    with_content,
)

SNAPSHOT_FILE_NAME = "snapshot-latest.json"
VERSION_KEY = ("client_key", "folder", "generation")

_PARSING_TASKS_PER_CORE = 3

# A task parses this many typical bodies in a few seconds, so a shuffle would not speed it up.
_SMALL_BODY_COUNT_THRESHOLD = 4_000


def select_snapshots(
    objects_df: DataFrame, platforms: Sequence[Platform] = PLATFORMS
) -> DataFrame:
    """Filter object versions to the snapshots of `platforms`, and add a `platform` column."""
    code_by_folder = {
        folder: platform.code for platform in platforms for folder in platform.folders
    }
    snapshots_df = objects_df.filter(
        (col("file_name") == SNAPSHOT_FILE_NAME) & col("folder").isin(*code_by_folder)
    )
    return snapshots_df.withColumn(
        "platform", map_lookup(col("folder"), code_by_folder)
    ).drop("file_name")


def with_bodies(versions: DataFrame) -> DataFrame:
    """Load each version's `body` from its file. Return the input unchanged if it already has that column.

    Files deleted or overwritten since they were listed are skipped. A file that isn't valid UTF-8 gets a null `body`
    and keeps its raw bytes in `content`.
    """
    if "body" in versions.columns:
        return versions
    files_df = with_content(versions, skip_deleted=True).filter(
        col("modified") == col("generation")
    )
    return files_df.withColumn("body", decode_utf8(col("content"))).drop(
        "path", "modified"
    )


def filter_by_keys(
    objects_df: DataFrame, keys_df: DataFrame, keys: Sequence[str] = VERSION_KEY
) -> DataFrame:
    """Filter to the versions whose `keys` appear in `keys_df`, without parsing or shuffling any bodies.

    Only files that contain those versions are opened. If `keys_df` has no file IDs, they are looked up by key. The
    filter is approximate: a few other versions from the same files may pass as false positives.
    """
    if "body" not in objects_df.columns:
        return with_bodies(objects_df.join(keys_df, list(keys), "left_semi"))
    if FILE_ID in objects_df.columns:
        file_ids_df = (
            keys_df
            if FILE_ID in keys_df.columns
            else objects_df.join(keys_df, list(keys), "left_semi")
        )
        objects_df = objects_df.filter(is_from_files(collect_file_ids(file_ids_df)))
    return prefilter(objects_df, keys_df, keys)


def spread_for_parsing(versions: DataFrame) -> DataFrame:
    """Repartition by version key into the number of partitions configured under `PARSING_TASKS_KEY`, if set."""
    num_partitions = versions.sparkSession.conf.get(PARSING_TASKS_KEY, None)
    return (
        versions.repartition(int(num_partitions), *VERSION_KEY)
        if num_partitions
        else versions
    )


def balanced_for_parsing(versions: DataFrame) -> DataFrame:
    """Rebalance if a large partition has over half the average rows per core, unless `PARSING_TASKS_KEY` is set.

    Stores are appended to in upload order, so the versions a run needs tend to be concentrated in a few files.
    Shuffling a body is far cheaper than parsing it, and counting rows doesn't read any bodies.
    """
    spark = versions.sparkSession
    if spark.conf.get(PARSING_TASKS_KEY, None):
        return spread_for_parsing(versions)
    partition_counts_df = (
        versions.select(spark_partition_id().alias("task")).groupBy("task").count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).first()
    num_cores = spark.sparkContext.defaultParallelism
    if not total_rows or max_partition_rows <= max(
        _SMALL_BODY_COUNT_THRESHOLD, total_rows / num_cores / 2
    ):
        return versions
    return versions.repartition(_PARSING_TASKS_PER_CORE * num_cores)


def is_preferred_folder() -> Column:
    """Return a predicate matching snapshots in their platform's preferred folder rather than an alias."""
    return col("folder").isin(*[platform.folders[0] for platform in PLATFORMS])


def snapshot_path() -> Column:
    """Return a snapshot's path relative to the store root."""
    return concat_ws("/", "client_key", "folder", lit(SNAPSHOT_FILE_NAME))
