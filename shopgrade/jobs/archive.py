"""Archive every snapshot version seen in a directory tree where each upload overwrites the previous one."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, substring_index, when

from shopgrade.sources.files import content_metadata_columns, read_object_tree
from shopgrade.sources.snapshots import select_snapshots, snapshot_path, with_bodies
from shopgrade.storage.schemas import SNAPSHOT_ARCHIVE
from shopgrade.storage.table import LogTable


def archive_snapshot_files(
    spark: SparkSession, root: str, archive_path: str, run_number: int | None = None
) -> None:
    """Append snapshot files whose path and modification time are not yet archived, including malformed and empty ones.

    No other files are opened. The archive is a table of object versions that any job can use as its source. Files
    that are not valid UTF-8 have a null `body`, with their raw bytes in `undecodable`.

    Args:
        spark: The Spark session. Only its storage settings are used to access files.
        root: Root of the directory tree.
        archive_path: Path to the archive, which is created if it does not exist.
        run_number: Run number to tag new rows with. Defaults to the highest archived run number plus one.
    """
    archive = LogTable(spark, archive_path, SNAPSHOT_ARCHIVE)
    key_columns = list(SNAPSHOT_ARCHIVE.key)
    if run_number is None:
        run_number = (archive.read().agg(F.max("run_number")).first()[0] or 0) + 1
    snapshots = select_snapshots(read_object_tree(spark, root))
    new_snapshots = with_bodies(
        snapshots.join(archive.read(near=snapshots), key_columns, "left_anti")
    )
    archive_columns = {
        "path": snapshot_path(),
        "file_name": substring_index(snapshot_path(), "/", -1),
        "run_number": lit(run_number),
        "undecodable": when(isnull("body"), col("content")),
    }
    archive.append(new_snapshots.withColumns(archive_columns))


def get_archive_inventory(spark: SparkSession, archive_path: str) -> DataFrame:
    """Return each archived version with its run number and the size and SHA-256 of its stored body."""
    content = coalesce("undecodable", col("body").cast("binary"))
    versions = LogTable(spark, archive_path, SNAPSHOT_ARCHIVE).read()
    return versions.select(
        "client_key",
        "folder",
        "updated_at",
        "platform",
        "run_number",
        *content_metadata_columns(content)
    )
