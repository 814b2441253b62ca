"""Path operations on the session's Hadoop file systems."""

import uuid
from typing import NamedTuple

from py4j.java_collections import JavaArray
from pyspark.sql import SparkSession

# Skip .crc and _SUCCESS files: Parquet checksums its own pages, and no reader here waits for a success marker. On local
# disk, where Hadoop spawns a process for every file it creates, this cuts write time by a third.
NO_SIDECAR_FILE_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": "true",
}


class FileStatus(NamedTuple):
    """A file's fully qualified URI, size in bytes and modification time in microseconds."""

    address: str
    length: int
    modified: int


class Location:
    """A file or folder on any file system configured in the session. Paths without a scheme use the default one."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._jvm = spark._jvm
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._point_at(path)

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return self.other(f"{self}/{name}")

    def _point_at(self, path: str) -> None:
        self._text = path.rstrip("/")
        self._path = self._parse(path)
        self._fs = self._path.getFileSystem(self._settings)

    def other(self, path: str) -> "Location":
        """Return a location for `path` that reuses this one's Hadoop configuration."""
        location = Location.__new__(Location)
        location._settings, location._jvm, location._parse = (
            self._settings,
            self._jvm,
            self._parse,
        )
        location._point_at(path)
        return location

    def _of_each(self, statuses: JavaArray, getter_name: str) -> list[str]:
        """Fetch one property of all statuses in bulk, as strings. A JVM call per file would cost more than the lookup."""
        method = getattr(
            self._jvm, "org.apache.hadoop.fs.FileStatus"
        )._java_lang_class.getMethod(getter_name, None)
        getter = getattr(
            self._jvm, "org.apache.commons.lang3.function.MethodInvokers"
        ).asFunction(method)
        getter = getattr(
            self._jvm, "scala.jdk.javaapi.FunctionConverters"
        ).asScalaFromFunction(getter)
        status_seq = getattr(
            self._jvm, "scala.collection.immutable.ArraySeq"
        ).unsafeWrapArray(statuses)
        return [
            value
            for value in status_seq.map(getter).mkString("\0").split("\0")
            if value
        ]

    def folders(self) -> list[str]:
        """Return the fully qualified URIs of the immediate subfolders, including hidden ones."""
        statuses = self._fs.listStatus(self._path)
        entries = zip(
            self._of_each(statuses, "getPath"),
            self._of_each(statuses, "isDirectory"),
            strict=True,
        )
        return sorted(address for address, is_folder in entries if is_folder == "true")

    def matching_files(self) -> list[FileStatus]:
        """Return the status of each file that matches this path as a glob pattern."""
        if not (statuses := self._fs.globStatus(self._path)):
            return []
        columns = [
            self._of_each(statuses, name)
            for name in ("isFile", "getPath", "getLen", "getModificationTime")
        ]
        return [
            FileStatus(address, int(length), int(modified) * 1000)
            for is_file, address, length, modified in zip(*columns, strict=True)
            if is_file == "true"
        ]

    def file_status(self) -> FileStatus | None:
        """Return the file's metadata without opening it, or None if the path is missing or is a folder."""
        if not self._fs.isFile(self._path):
            return None
        status = self._fs.getFileStatus(self._path)
        return FileStatus(
            status.getPath().toString(),
            status.getLen(),
            status.getModificationTime() * 1000,
        )

    def move_to(self, target: "Location") -> None:
        """Rename the file within its file system, failing if the target already exists."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"{self} could not be moved to {target}")

    def qualified(self) -> str:
        """Return the absolute path with its scheme, as Spark reports it for scanned files."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._fs.exists(self._path)

    def names(self, prefix: str) -> list[str]:
        """Return the entry names that start with `prefix`, or an empty list if this folder doesn't exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return sorted(name for name in names if name.startswith(prefix))

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.write_bytes(text.encode())

    def write_bytes(self, content: bytes) -> None:
        """Atomically create a small file by writing a temporary file and renaming it."""
        temp_file = self.other(
            f"{self.qualified().rpartition('/')[0]}/.draft-{uuid.uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)
