"""Backfill the gold tables from a list of archived snapshot files at arbitrary paths."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    lower,
    timestamp_micros,
    unix_micros,
    when,
)

from shopgrade.functions.numbers import null_to_zero
from shopgrade.functions.text import strip, decode_utf8
from shopgrade.gold import GOLD_TABLES, StoredGold, count_digest_rows
from shopgrade.jobs.transform import upsert_digests
from shopgrade.operators.digest import digest_bodies
from shopgrade.operators.manifest import SOURCE_KEY
from shopgrade.operators.relational import empty_frame, salted_join, union_all
from shopgrade.platforms import PLATFORM_CODES, PLATFORMS
from shopgrade.platforms.base import Extract
from shopgrade.sources.listing import FILES_PER_PART, open_files
from shopgrade.sources.mounted import get_min_file_tasks, read_files_on_executors
from shopgrade.storage.scratch import materialize

# Longer file lists are read in batches to limit how much data is collected and broadcast.
_ENTRIES_PER_PART = FILES_PER_PART


def _files_to_versions(files: DataFrame) -> DataFrame:
    """Decode each file, defaulting a missing `updated_at` or `generation` from its modification time."""
    updated_at = coalesce("updated_at", timestamp_micros("modified"))
    return files.withColumns(
        {
            "updated_at": updated_at,
            "generation": coalesce("generation", unix_micros(updated_at)),
            "unread": when(isnull("modified"), "not_found").when(
                isnull("content"), "hidden_name"
            ),
            "body": decode_utf8(col("content")),
        }
    )


def _digest_entries(
    entries: DataFrame, extracts: Sequence[Extract], passthrough_columns: Sequence[str]
) -> DataFrame:
    """Digest the listed files. Those read directly by a task are parsed in that task, avoiding a copy and a shuffle."""

    def reopen_large_files(large_files: DataFrame) -> DataFrame:
        large_entries = entries.join(large_files.select("path"), "path", "left_semi")
        return _files_to_versions(
            read_files_on_executors(
                large_entries.repartition(get_min_file_tasks(entries.sparkSession))
            )
        )

    streamed_files, copied_files = open_files(entries, _ENTRIES_PER_PART)
    return union_all(
        digest_bodies(
            _files_to_versions(files),
            extracts,
            PLATFORMS,
            keep_rejected_bodies=True,
            carried=passthrough_columns,
            reopen=reopen,
        )
        for files, reopen in [
            (streamed_files, reopen_large_files),
            (copied_files, None),
        ]
        if files is not None
    )


def backfill(files: DataFrame, gold_path: str) -> DataFrame:
    """Load the listed files into the gold tables as `transform` would, and quarantine those that can't be loaded.

    Args:
        files: Each file's `path`, `client_key` and case-insensitive `platform` code. `generation` and `updated_at`
            are optional and default to the file's modification time. No metadata is inferred from the path, and a
            path without a scheme is resolved against the session's default file system.
        gold_path: Directory of the gold tables, which are created if they do not exist.

    Returns:
        One row per distinct entry with its `status`, the number of rows it produced (`rows_written`) and the number
        now stored for its client and platform (`rows_stored`). The status is the first match among `not_found`,
        `hidden_name` (Spark skips files whose names start with a dot or an underscore), `bad_json`,
        `unknown_platform`, any other snapshot rejection reason, and `loaded`.
    """
    gold = StoredGold(files.sparkSession, gold_path).create()
    tables = gold.as_created(GOLD_TABLES)
    entry_columns = list(dict.fromkeys([*files.columns, "generation", "updated_at"]))
    rejection_reason = (
        when(isnotnull("unread"), col("unread"))
        .when(col("platform").isin(*PLATFORM_CODES), col("reason"))
        .otherwise(coalesce("reason", lit("unknown_platform")))
    )
    extracts = [table.extract for table in tables]
    optional_columns_df = empty_frame(
        files.sparkSession, "folder string, generation bigint, updated_at timestamp"
    )
    normalized_platform = lower(strip(col("platform")))
    entries = materialize(
        union_all([files, optional_columns_df])
        .withColumn("platform", normalized_platform)
        .distinct()
    )
    digests = _digest_entries(entries, extracts, [*entry_columns, "unread"]).withColumn(
        "reason", rejection_reason
    )
    upsert_digests(digests, gold, tables)

    report = digests.select(
        *entry_columns,
        coalesce("reason", lit("loaded")).alias("status"),
        count_digest_rows(tables).alias("rows_written"),
    )
    stored_counts = (
        union_all(gold.read(table).select(SOURCE_KEY) for table in tables)
        .groupBy(SOURCE_KEY)
        .count()
    )
    report_with_counts = salted_join(
        report, stored_counts, SOURCE_KEY, spread_by="path", how="left"
    )
    return report_with_counts.select(
        *report.columns, null_to_zero(col("count")).alias("rows_stored")
    )
