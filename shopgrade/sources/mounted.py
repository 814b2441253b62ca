"""List and read files on a mounted file system from the executors, so that no file names pass through the driver.

Executors can access these files without the session's storage config. The output matches Spark's file source,
including its hidden file rules and timestamp precision.
"""

import os
import re
import stat
from collections.abc import Iterator
from contextlib import suppress
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from shopgrade.storage.location import Location
from shopgrade.storage.tasks import ship_library

_SCHEME = "file:"
_FILE_URI_PREFIX_PATTERN = re.compile(f"^{_SCHEME}(?://)?(?=/(?!/))")
_HIDDEN_NAME_PATTERN = re.compile(r"\..*|_[^=]*", re.DOTALL)

_NAMES_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2**22
_TASKS_PER_CORE = 2


def is_mounted(uri: str) -> bool:
    """Return whether a fully qualified URI is on a mounted file system."""
    return bool(_FILE_URI_PREFIX_PATTERN.match(uri))


def is_mounted_path(spark: SparkSession) -> Column:
    """Return a predicate matching rows whose `path` is an absolute path on a mounted file system."""
    is_default_fs = is_mounted(Location(spark, "/").qualified())
    return (
        col("path")
        .rlike(_FILE_URI_PREFIX_PATTERN.pattern + ("|^/(?!/)" if is_default_fs else ""))
        .eqNullSafe(True)
    )


def get_min_file_tasks(spark: SparkSession) -> int:
    """Return the minimum number of tasks to distribute files across."""
    return _TASKS_PER_CORE * spark.sparkContext.defaultParallelism


def _ignore_missing_path() -> suppress:
    return suppress(FileNotFoundError, NotADirectoryError)


def _get_mtime_micros(path_or_fd: str | int) -> int | None:
    """Return the mtime in microseconds, truncated to milliseconds, or None if inaccessible or not a regular file."""
    try:
        status = os.stat(path_or_fd)
    except (OSError, ValueError):
        return None
    return status.st_mtime_ns // 10**6 * 1000 if stat.S_ISREG(status.st_mode) else None


def _iter_subfolders(parent: str) -> Iterator[str]:
    with _ignore_missing_path(), os.scandir(parent) as entries:
        yield from (
            entry.path.encode(errors="replace").decode()
            for entry in entries
            if entry.is_dir()
        )


def _batches(
    rows: Iterator[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    while chunk := list(islice(rows, _NAMES_PER_BATCH)):
        yield pa.record_batch(list(map(list, zip(*chunk, strict=True))), column_names)


def exceeds_folder_count(root: str, threshold: int) -> bool:
    """Return whether `root` has more than `threshold` subfolders. Listing stops as soon as it is exceeded."""
    return any(
        islice(
            _iter_subfolders(_FILE_URI_PREFIX_PATTERN.sub("", root)), threshold, None
        )
    )


def list_files_on_executors(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Return the `path` and `modified` time of each file matching `<root>/*/*/<name>`. A single task lists the root."""

    def list_top_folders(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _batches(
            zip(_iter_subfolders(_FILE_URI_PREFIX_PATTERN.sub("", root))), ["folder"]
        )

    def list_matching_files(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        folders = (
            folder
            for batch in batches
            for parent in batch["folder"].to_pylist()
            for folder in _iter_subfolders(parent)
        )
        paths = (
            f"{folder}/{name}"
            for folder in folders
            if not _HIDDEN_NAME_PATTERN.fullmatch(os.path.basename(folder))
        )
        rows = (
            (_SCHEME + path, mtime)
            for path in paths
            if (mtime := _get_mtime_micros(path)) is not None
        )
        return _batches(rows, ["path", "modified"])

    ship_library(spark)
    folders_df = (
        spark.range(1, numPartitions=1)
        .mapInArrow(list_top_folders, "folder string")
        .repartition(get_min_file_tasks(spark))
    )
    return folders_df.mapInArrow(list_matching_files, "path string, modified bigint")


def _read_file(uri: str) -> tuple[int | None, bytes | None]:
    """Return a file's mtime and content. The mtime is read last, so a concurrent write isn't taken for the old version."""
    path = os.path.normpath(_FILE_URI_PREFIX_PATTERN.sub("", uri))
    if (mtime := _get_mtime_micros(path)) is not None:
        with _ignore_missing_path():
            if _HIDDEN_NAME_PATTERN.fullmatch(os.path.basename(path)):
                return mtime, None if os.path.getsize(path) else b""
            with open(path, "rb", buffering=0) as file:
                content = file.readall()
                return _get_mtime_micros(file.fileno()), content
    return None, None


def _read_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        mtimes, contents, buffered_bytes = [], [], 0
        for rows_read, path in enumerate(batch["path"].to_pylist(), 1):
            mtime, content = _read_file(path)
            mtimes.append(mtime)
            contents.append(content)
            buffered_bytes += len(content or b"")
            if buffered_bytes >= _BYTES_PER_BATCH or rows_read == len(batch):
                output_batch = batch[rows_read - len(mtimes) : rows_read].append_column(
                    "modified", pa.array(mtimes, pa.int64())
                )
                yield output_batch.append_column(
                    "content", pa.array(contents, pa.binary())
                )
                mtimes, contents, buffered_bytes = [], [], 0


def read_files_on_executors(entries_df: DataFrame) -> DataFrame:
    """Add the `modified` time and `content` of the file at each entry's `path`, or nulls if there is no such file."""
    ship_library(entries_df.sparkSession)
    added_fields = StructType.fromDDL("modified bigint, content binary")
    return entries_df.mapInArrow(
        _read_batches, StructType([*entries_df.schema, *added_fields])
    )
