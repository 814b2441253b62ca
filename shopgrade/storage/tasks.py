"""Direct file I/O from Python tasks, and distribution of this library to executors.

An *address* is an absolute path, with or without a scheme such as `hdfs://` or `s3a://`. It is not percent-encoded.
"""

import io
import re
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import Context
from functools import cache
from pathlib import Path

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession

from shopgrade.storage.location import Location
from shopgrade.storage.scratch import scratch_folder

_LIBRARY_ARCHIVE = "shopgrade-library.zip"
_WRITE_BUFFER_BYTES = 2**20


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors once per application, so it does not need to be installed on them."""
    package_dir = Path(__file__).parents[1]
    if not package_dir.is_dir() or any(
        path.endswith(_LIBRARY_ARCHIVE) for path in spark.sparkContext.listFiles
    ):
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                str(module.relative_to(package_dir.parent)), module.read_bytes()
            )
    # Use a new context so an enclosing `temporary_results` does not clean up the archive: later executors need it too.
    target = (
        Location(spark, Context().run(scratch_folder, spark))
        / f"{uuid.uuid4().hex}-{_LIBRARY_ARCHIVE}"
    )
    target.write_bytes(buffer.getvalue())
    spark.sparkContext.addPyFile(target.qualified())


@cache
def _connect_file_system(store: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub(r"^s3[an]:", "s3:", store))


def resolve_file_system(address: str) -> tuple[FileSystem, str]:
    """Return the file system for an address and the path within it."""
    remote_match = re.match(r"(?!file:)\w+://[^/]*", address)
    if not remote_match:
        return LocalFileSystem(), re.sub(r"^file:(//)?", "", address)
    fs, base_path = _connect_file_system(remote_match[0])
    return fs, base_path.rstrip("/") + address[remote_match.end() :]


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random access, from a task or from a program without Spark."""
    fs, path = resolve_file_system(address)
    return fs.open_input_file(path)


@contextmanager
def new_file(address: str) -> Iterator[pa.NativeFile]:
    """Write a file atomically from a task, so that task failures, retries and duplicate attempts are safe."""
    fs, path = resolve_file_system(address)
    parent_dir = path.rpartition("/")[0]
    fs.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.draft-{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    ) as stream:
        yield stream
    fs.move(temp_path, path)
