"""Read and write WARC files (ISO 28500) in Spark tasks.

Each record is a row with two binary columns. `header` holds every byte before the payload: the WARC header and, if the
record contains an HTTP message, the HTTP header. `payload` holds the rest of the record's content block.
"""

import gzip
import io
import re
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    get,
    lit,
    lpad,
    make_valid_utf8,
    regexp_extract_all,
    sha1,
    substring_index,
    translate,
)

from shopgrade.functions.arrays import let
from shopgrade.llm.runtime import CHUNK_BYTES, require_empty_folder, releasing_shuffles
from shopgrade.storage.tasks import new_file, open_file, ship_library

_END_OF_RECORD = b"\r\n\r\n"
_BLANK_LINES = (b"\r\n", b"\n")
_CONTENT_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d+)", re.IGNORECASE | re.MULTILINE
)
_HTTP_CONTENT_TYPE = re.compile(
    rb"^content-type:[ \t]*application/http", re.IGNORECASE | re.MULTILINE
)
_END_OF_HEADER = re.compile(rb"\n\r?\n")

# The base-32 alphabets of Spark's `conv` and of RFC 4648.
_SPARK_DIGITS = "0123456789ABCDEFGHIJKLMNOPQRSTUV"
_BASE32_DIGITS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def base32_sha1(payload: Column) -> Column:
    """Return the SHA-1 digest of a binary column in uppercase Base32, the format used in WARC headers."""

    def hex_to_base32(hex_digest: Column) -> Column:
        return concat(
            *[
                lpad(conv(hex_digest.substr(start, 10), 16, 32), 8, "0")
                for start in range(1, 40, 10)
            ]
        )

    return translate(let(sha1(payload), hex_to_base32), _SPARK_DIGITS, _BASE32_DIGITS)


def header_field(name: str) -> Column:
    """Extract a field from a record's WARC header, or null if it is missing. HTTP header fields are ignored."""
    warc_header = substring_index(
        make_valid_utf8(col("header").cast("string")), "\r\n\r\n", 1
    )
    return get(
        regexp_extract_all(warc_header, lit(rf"\n(?i:\Q{name}\E):[ \t]*([^\r\n]*)")), 0
    )


def parse_records(stream: io.BufferedIOBase) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and payload of each record in an uncompressed stream. Malformed records raise `ValueError`."""
    while line := stream.readline():
        if line in _BLANK_LINES:
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"Expected a WARC record, found {line[:40]!r}")
        header_lines = [line]
        while header_lines[-1] not in (*_BLANK_LINES, b""):
            header_lines.append(stream.readline())
        header = b"".join(header_lines)
        if not (length_match := _CONTENT_LENGTH.search(header)):
            raise ValueError(f"A WARC record has no Content-Length: {header[:200]!r}")
        block = stream.read(int(length_match[1]))
        if len(block) < int(length_match[1]):
            raise ValueError(f"A WARC record is cut short: {header[:200]!r}")
        payload_start = 0
        if _HTTP_CONTENT_TYPE.search(header):
            payload_start = (
                match.end() if (match := _END_OF_HEADER.search(block)) else len(block)
            )
        yield header + block[:payload_start], block[payload_start:]


def _read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema({"header": pa.binary(), "payload": pa.binary()})
    records, buffered_bytes = [], 0
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_file(path) as file:
            stream = (
                pa.CompressedInputStream(file, "gzip") if path.endswith(".gz") else file
            )
            for header, payload in parse_records(
                io.BufferedReader(stream, CHUNK_BYTES)
            ):
                records.append({"header": header, "payload": payload})
                buffered_bytes += len(header) + len(payload)
                if buffered_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(records, schema)
                    records, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(records, schema)


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read all `.warc` and `.warc.gz` files in a folder. Files are streamed, so they can be any size."""
    ship_library(spark)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    return (
        reader.load(folder)
        .select("path")
        .mapInArrow(_read_files, "header binary, payload binary")
    )


def write_warc(records: DataFrame, folder: str, compression_level: int = 3) -> None:
    """Write one `.warc.gz` file per partition, with one gzip member per record, to an empty or nonexistent folder.

    Null payloads are written as empty, and rows with a null header are skipped. Empty partitions produce no WARC file.
    """
    spark = records.sparkSession
    ship_library(spark)
    folder = require_empty_folder(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        filename = f"part-{TaskContext.get().partitionId():06d}.warc.gz"
        with new_file(f"{folder}/{filename}") as file:
            for batch in chain([first_batch], batches):
                for header, payload in zip(*batch.to_pydict().values(), strict=True):
                    file.write(
                        gzip.compress(
                            header + (payload or b"") + _END_OF_RECORD,
                            compression_level,
                            mtime=0,
                        )
                    )
        yield pa.record_batch({"name": [filename]})

    valid_records = records.select("header", "payload").filter(
        col("header").isNotNull()
    )
    with releasing_shuffles(spark):
        valid_records.mapInArrow(write_partition, "name string").write.text(
            f"{folder}/_files"
        )
