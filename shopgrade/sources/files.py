"""A snapshot store laid out as a directory tree, `<root>/<client_key>/<folder>/snapshot-latest.json`.

Path segments are percent-encoded where the file system requires it, e.g. for a slash, a colon or a leading dot. A
single `%` encodes the empty string.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    sha2,
    split,
    timestamp_micros,
    try_element_at,
    when,
)

from shopgrade.functions.variants import is_document
from shopgrade.sources.listing import list_files, decode_uri
from shopgrade.sources.snapshots import (
    SNAPSHOT_FILE_NAME,
    select_snapshots,
    with_bodies,
)
from shopgrade.storage.location import Location


def _decode_name(name: Column) -> Column:
    """Decode a percent-encoded path segment, returning it unchanged if the encoding is invalid."""
    return when(name == "%", "").otherwise(coalesce(decode_uri(name), name))


def read_object_tree(spark: SparkSession, root: str) -> DataFrame:
    """List the snapshot files currently under `root` as object versions, using modification time as the generation.

    `root` may be on any file system configured for the session; a path without a scheme uses the default one. Each
    row has the file's `path` instead of a body, so jobs read only the files they need, via `with_bodies`.
    """
    if not Location(spark, root).exists():
        raise FileNotFoundError(f"There is no folder {root}")
    files_df = list_files(spark, root, SNAPSHOT_FILE_NAME)
    path_parts = split("path", "/")
    return files_df.select(
        _decode_name(try_element_at(path_parts, lit(-3))).alias("client_key"),
        _decode_name(try_element_at(path_parts, lit(-2))).alias("folder"),
        lit(SNAPSHOT_FILE_NAME).alias("file_name"),
        col("modified").alias("generation"),
        timestamp_micros("modified").alias("updated_at"),
        "path",
    )


def content_metadata_columns(content: Column) -> list[Column]:
    """Return the `n_bytes` and `content_sha256` columns for a file's content."""
    return [
        octet_length(content).cast("bigint").alias("n_bytes"),
        sha2(content, 256).alias("content_sha256"),
    ]


def inspect_snapshot_files(spark: SparkSession, root: str) -> DataFrame:
    """List the snapshot files under `root` with their size, SHA-256 and whether each is a single JSON object."""
    files_df = with_bodies(select_snapshots(read_object_tree(spark, root)))
    is_object = is_document(col("body")).alias("is_object")
    return files_df.select(
        "client_key",
        "folder",
        "platform",
        *content_metadata_columns(col("content")),
        is_object,
    )
