"""Read whole files as rows with Spark's binaryFile source, and prune the files that a DataFrame scans.

Spark keeps a scan's entire file index in driver memory. Large file sets are therefore listed and read in bounded
chunks, each of which is written to scratch storage and then released. The driver still fetches each file's status.
On a mounted file system this is avoided by doing all the work on the executors, unless there are only a few files.
"""

import gc
import math
import re
from collections import defaultdict
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from urllib.parse import unquote

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    expr,
    isnull,
    lit,
    regexp_count,
    replace,
    try_url_decode,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from shopgrade.concurrency import run_concurrently
from shopgrade.sources import mounted
from shopgrade.storage.location import NO_SIDECAR_FILE_OPTIONS, FileStatus, Location
from shopgrade.storage.scratch import materialize, scratch_folder, temporary_results

# Name of the column that identifies each row's source file.
FILE_ID = "file_id"

FILES_PER_PART = 20_000
_FOLDERS_PER_PART = 2_500
_MAX_CONCURRENT_PARTS = 3

# Up to this many files or folders, starting Python workers on the executors isn't worth the overhead.
_SMALL_LISTING_THRESHOLD = 100

_LOOKUP_THREADS = 8
_PATHS_PER_LOOKUP = 2_500

# Capture a path's prefix (scheme, authority, root) and remainder, provided no segment has special path or glob syntax.
_PLAIN_NAME_PATTERN = r"(?!\.\.?(?:/|\Z))[^/\\*?\[\]{},:\0]+"
_PLAIN_PATH_PATTERN = re.compile(
    rf"((?:\w+:(?://[\w.:@-]*)?)?/|)({_PLAIN_NAME_PATTERN}(?:/{_PLAIN_NAME_PATTERN})*)"
)

_SMALL_FILE_SETTINGS = {
    # The default open cost of 4 MiB per file would pack only a few files into each task.
    "spark.sql.files.openCostInBytes": str(2**12),
    # Fetching block locations costs more than reading the file. On a mounted local disk it also spawns a process.
    "spark.sql.sources.ignoreDataLocality": "true",
    # Disable the file status cache, which would retain the listings of completed chunks.
    "spark.sql.hive.filesourcePartitionFileCacheSize": "0",
    # Send lookup results straight to the executors instead of embedding them in the query plan.
    "spark.sql.execution.arrow.localRelationThreshold": "0",
}

# Files can be arbitrarily large, so check the row group size after every row.
_SMALL_ROW_GROUP_OPTIONS = {
    "parquet.block.size": 2**23,
    "parquet.page.size.row.check.min": 1,
}


def file_id() -> Column:
    """Return a hash of each row's source file path. Spark applies filters on it before opening any file."""
    return xxhash64("_metadata.file_path").alias(FILE_ID)


def collect_file_ids(rows: DataFrame) -> list[int | None]:
    """Collect the distinct file IDs. The list is smaller than the file index Spark already holds for the scan."""
    return rows.select(FILE_ID).distinct().toArrow()[0].to_pylist()


def get_input_files(rows: DataFrame) -> list[str]:
    """Return the decoded URIs of all of a DataFrame's input files, fetched from the JVM in one call."""
    array_seq = getattr(rows.sparkSession._jvm, "scala.collection.immutable.ArraySeq")
    return [
        unquote(uri)
        for uri in array_seq.unsafeWrapArray(rows._jdf.inputFiles())
        .mkString(" ")
        .split(" ")
        if uri
    ]


def is_from_files(ids: Collection[int | None]) -> Column:
    """Return a predicate matching rows from the given file IDs. None matches rows with no source file."""
    id_literals = ", ".join(f"{id_}L" for id_ in ids if id_ is not None)
    predicate = expr(f"{FILE_ID} IN ({id_literals})") if id_literals else lit(False)
    return predicate | isnull(FILE_ID) if None in ids else predicate


def _strip_scheme_and_authority(address: str) -> str:
    return re.sub("^[^/]*(?://[^/]*)?", "", address)


def decode_uri(text: Column) -> Column:
    """Decode percent-encoded text, preserving plus signs. Return null if the encoding is invalid."""
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def _escape_glob(path: str) -> str:
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


def scan_files(
    spark: SparkSession, paths: Sequence[str], **options: str | bool
) -> DataFrame:
    """Recursively scan the non-empty files at the given paths, which are treated as literals rather than globs."""
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, **options
    )
    # Pass the paths as one string, because PySpark would make one JVM call per list element.
    string_utils = getattr(spark._jvm, "org.apache.commons.lang3.StringUtils")
    return DataFrame(
        reader._jreader.load(
            string_utils.split("\0".join(map(_escape_glob, paths)), "\0")
        ),
        spark,
    )


def _scan_existing_files(
    spark: SparkSession, addresses: Sequence[str], **options: str
) -> DataFrame:
    """Like `scan_files`, but tolerate files and folders being deleted concurrently."""
    try:
        return scan_files(spark, addresses, ignoreMissingFiles=True, **options)
    except AnalysisException:
        base_location = Location(spark, ".")
        remaining = [
            address for address in addresses if base_location.other(address).exists()
        ]
        if len(remaining) == len(addresses):
            raise
        return _scan_existing_files(spark, remaining, **options)


def look_up_files(spark: SparkSession, paths: Sequence[str]) -> pa.Table:
    """Return the qualified `address`, `length` and `modified` time (microseconds) of each `path` that is a file."""
    base_location = Location(spark, ".")

    def look_up_single(path: str) -> list[tuple[str, FileStatus | None]]:
        return [(path, base_location.other(path).file_status())]

    def look_up_batch(
        prefix: str, names: Sequence[str]
    ) -> list[tuple[str, FileStatus | None]]:
        # Glob alternatives that contain a slash are looked up directly, without listing any folder.
        base = base_location.other(prefix or ".").qualified().removesuffix("/")
        pattern = f"{_escape_glob(base)}/{{./{',./'.join(names)}}}"
        statuses = {
            status.address: status
            for status in base_location.other(pattern).matching_files()
        }
        pairs = [
            (prefix + name, statuses.pop(f"{base}/{name}", None)) for name in names
        ]
        # Unmatched statuses mean the store returns different URIs than requested, so fall back to single lookups.
        return (
            [pair for name in names for pair in look_up_single(prefix + name)]
            if statuses
            else pairs
        )

    lookups, names_by_prefix = [], defaultdict(list)
    for path in paths:
        if match := _PLAIN_PATH_PATTERN.fullmatch(path):
            names_by_prefix[match[1]].append(match[2])
        else:
            lookups.append(partial(look_up_single, path))
    for prefix, names in names_by_prefix.items():
        lookups += [
            partial(look_up_batch, prefix, chunk)
            for chunk in _split_into_chunks(names, _PATHS_PER_LOOKUP)
        ]
    with ThreadPoolExecutor(_LOOKUP_THREADS) as pool:
        rows = [
            (path, *status)
            for pairs in pool.map(lambda fn: fn(), lookups)
            for path, status in pairs
            if status
        ]
    schema = pa.schema(
        {
            "path": pa.string(),
            "address": pa.string(),
            "length": pa.int64(),
            "modified": pa.int64(),
        }
    )
    return pa.table(
        [[row[i] for row in rows] for i in range(len(schema))], schema=schema
    )


def _split_into_chunks(items: Sequence[str], size: int) -> list[Sequence[str]]:
    return [items[start : start + size] for start in range(0, max(len(items), 1), size)]


def _create_small_file_session(spark: SparkSession) -> SparkSession:
    """Create a session tuned for many small files that inherits the given session's config, including storage access."""
    listing_conf = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism
    }
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in (spark.conf.getAll | _SMALL_FILE_SETTINGS | listing_conf).items():
        if inherited_conf.get(key) != value:
            session.conf.set(key, value)
    return session


def _materialize_parts(
    spark: SparkSession, parts: Sequence[Callable[[SparkSession], DataFrame]]
) -> DataFrame:
    """Write each part to scratch storage with bounded concurrency, and return a single scan over the output."""
    session = _create_small_file_session(spark)
    folder = scratch_folder(spark)

    def write_part(index: int) -> None:
        with temporary_results():
            parts[index](session).write.options(
                **NO_SIDECAR_FILE_OPTIONS | _SMALL_ROW_GROUP_OPTIONS
            ).parquet(f"{folder}/{index}")
        # Reference cycles among the scan's Python objects keep its file index alive until they are garbage collected.
        gc.collect()

    run_concurrently(
        spark,
        [partial(write_part, index) for index in range(len(parts))],
        _MAX_CONCURRENT_PARTS,
    )
    return spark.read.parquet(folder, recursiveFileLookup=True)


def list_files(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Return the qualified `path` and `modified` time of each file matching `<root>/*/*/<name>`, without opening any.

    When Spark's file source is used, the driver lists the top-level folders and the executors list everything below
    them. That source skips empty files, so those are looked up afterwards.
    """
    location = Location(spark, root)
    if mounted.is_mounted(location.qualified()) and mounted.exceeds_folder_count(
        location.qualified(), _SMALL_LISTING_THRESHOLD
    ):
        return materialize(
            mounted.list_files_on_executors(spark, location.qualified(), name)
        )
    depth = location.qualified().rstrip("/").count("/") + 3

    def list_part(folders: Sequence[str], session: SparkSession) -> DataFrame:
        scan_df = _scan_existing_files(session, folders, pathGlobFilter=name)
        non_empty_df = materialize(
            scan_df.select("path", unix_micros("modificationTime").alias("modified"))
        )
        seen = set(
            map(
                _strip_scheme_and_authority,
                non_empty_df.select("path").toArrow()[0].to_pylist(),
            )
        )
        skipped = [
            address
            for address in get_input_files(scan_df)
            if _strip_scheme_and_authority(address) not in seen
        ]
        empty_files_df = session.createDataFrame(
            look_up_files(session, skipped)
        ).filter("length = 0")
        files_df = non_empty_df.union(empty_files_df.select("address", "modified"))
        return files_df.filter(regexp_count("path", lit("/")) == depth).coalesce(1)

    return _materialize_parts(
        spark,
        [
            partial(list_part, chunk)
            for chunk in _split_into_chunks(location.folders(), _FOLDERS_PER_PART)
        ],
    )


def _read_part_content(entries: DataFrame, skip_deleted: bool) -> DataFrame:
    spark = entries.sparkSession
    paths = sorted(set(filter(None, entries.select("path").toArrow()[0].to_pylist())))
    status_df = spark.createDataFrame(look_up_files(spark, paths))
    is_scannable = (zeroifnull("length") > 0) & ~col("address").rlike(
        r"/(?:\.[^/]*|_[^/=]*)\z"
    )
    resolved_df = materialize(entries.join(broadcast(status_df), "path", "left"))
    result_df = resolved_df.filter(~is_scannable).withColumn(
        "content", when(col("length") == 0, lit(b""))
    )
    if addresses := sorted(
        set(resolved_df.filter(is_scannable).select("address").toArrow()[0].to_pylist())
    ):
        scan_df = (
            _scan_existing_files(spark, addresses)
            if skip_deleted
            else scan_files(spark, addresses)
        )
        content_df = scan_df.selectExpr(
            "path AS address", "unix_micros(modificationTime) AS modified", "content"
        )
        result_df = result_df.unionByName(
            content_df.join(broadcast(resolved_df.drop("modified")), "address")
        )
    return result_df.drop("address", "length")


def open_files(
    entries: DataFrame, files_per_part: int = FILES_PER_PART, skip_deleted: bool = False
) -> tuple[DataFrame | None, DataFrame | None]:
    """Return the rows of `with_content` as a lazy and a materialized DataFrame, one of which may be None.

    The lazy DataFrame is evenly partitioned, and its files are reread on the executors each time it is evaluated. The
    materialized DataFrame's files have already been copied to scratch storage.
    """

    def read_part(part_path: str, session: SparkSession) -> DataFrame:
        return _read_part_content(
            session.read.schema(entries.schema).parquet(_escape_glob(part_path)),
            skip_deleted,
        )

    def read_in_parts(df: DataFrame, count: int) -> DataFrame:
        partitioned_df = materialize(
            df.repartition(max(math.ceil(count / files_per_part), 1))
        )
        return _materialize_parts(
            spark,
            [
                partial(read_part, part_path)
                for part_path in get_input_files(partitioned_df)
            ],
        ).select("*", file_id())

    def read_on_executors(df: DataFrame, count: int) -> DataFrame:
        return mounted.read_files_on_executors(
            df.repartition(
                max(
                    math.ceil(count / files_per_part), mounted.get_min_file_tasks(spark)
                )
            )
        )

    spark = entries.sparkSession
    is_mounted = mounted.is_mounted_path(spark)
    total_count, mounted_count = entries.agg(F.count("*"), count_if(is_mounted)).first()
    if mounted_count <= _SMALL_LISTING_THRESHOLD:
        return None, read_in_parts(entries, total_count)
    materialized_df = (
        None
        if mounted_count == total_count
        else read_in_parts(entries.filter(~is_mounted), total_count - mounted_count)
    )
    return read_on_executors(entries.filter(is_mounted), mounted_count), materialized_df


def with_content(
    entries: DataFrame, files_per_part: int = FILES_PER_PART, skip_deleted: bool = False
) -> DataFrame:
    """Add the `modified` time and `content` of the file at each entry's `path`, or nulls if there is no such file.

    Only these files are opened, and they are read eagerly. Paths without a scheme resolve against the default file
    system. Spark skips hidden files (names starting with a dot or an underscore), so they have a modification time but
    no content. A file deleted during the read may cause an error; with `skip_deleted`, its entry may be dropped instead.
    """
    lazy_df, materialized_df = open_files(entries, files_per_part, skip_deleted)
    if lazy_df is None:
        return materialized_df
    files_df = materialize(lazy_df, **_SMALL_ROW_GROUP_OPTIONS).select("*", file_id())
    return (
        files_df if materialized_df is None else files_df.unionByName(materialized_df)
    )
