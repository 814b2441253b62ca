"""Store intermediate results in the cluster's shared checkpoint folder, so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shopgrade.session import is_local
from shopgrade.storage.location import NO_SIDECAR_FILE_OPTIONS, Location

_scoped_scratch_folders: ContextVar[list["_ScratchFolder"] | None] = ContextVar(
    "made_in_scope", default=None
)


def _get_scratch_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return tempfile.gettempdir()


class _ScratchFolder(Location):
    """A temporary folder with a random name. These are the only paths that the library ever deletes."""

    def __init__(self, spark: SparkSession) -> None:
        super().__init__(
            spark, f"{_get_scratch_root(spark)}/shopgrade-{uuid.uuid4().hex}"
        )
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.cancelDeleteOnExit(self._path)
        self._fs.delete(self._path, True)


def scratch_folder(spark: SparkSession) -> str:
    """Create a folder that is deleted when the application or the enclosing `temporary_results` block exits."""
    folder = _ScratchFolder(spark)
    if (scoped_folders := _scoped_scratch_folders.get()) is not None:
        scoped_folders.append(folder)
    return str(folder)


@contextmanager
def temporary_results() -> Iterator[None]:
    """Delete scratch folders created in the block on exit, so that long-running streams don't accumulate them."""
    scoped_folders: list[_ScratchFolder] = []
    token = _scoped_scratch_folders.set(scoped_folders)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for folder in scoped_folders:
            folder.remove()


def materialize(df: DataFrame, **options: str | int) -> DataFrame:
    """Write a DataFrame to scratch storage as Parquet and return a scan of the result.

    Unlike caching, this survives executor loss, allows column pruning for each reader, and gives the optimizer accurate
    size statistics for choosing a join strategy. `options` are passed to the Parquet writer.
    """
    spark = df.sparkSession
    folder = scratch_folder(spark)
    df.write.mode("append").options(**NO_SIDECAR_FILE_OPTIONS | options).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)
