"""Helpers for running NumPy kernels in Spark tasks and materializing intermediate results."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shopgrade.storage.location import NO_SIDECAR_FILE_OPTIONS, Location
from shopgrade.storage.scratch import scratch_folder
from shopgrade.storage.tasks import ship_library

# Approximate text size per kernel call. Bounds memory use and keeps the kernel's arrays in the CPU cache.
CHUNK_BYTES = 2**20
_ROW_OVERHEAD_BYTES = 256

PARQUET_OPTIONS = {"compression": "zstd", **NO_SIDECAR_FILE_OPTIONS}

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace nulls with empty strings and ensure the text is valid UTF-8."""
    return make_valid_utf8(coalesce(text, lit("")))


def ddl_to_arrow_schema(ddl: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def _chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Yield slices of consecutive texts that start in the same `chunk_bytes` window. Texts are never split.

    Releases unused Arrow pool memory afterwards, because Python workers are reused across tasks.
    """
    sizes = pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    chunk_starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // chunk_bytes, prepend=-1)
    )
    yield from (
        slice(start, end)
        for start, end in pairwise([*chunk_starts.tolist(), len(texts)])
    )
    pa.default_memory_pool().release_unused()


def apply_text_kernel(
    kernel: Callable[[pa.Array], pa.Array],
    result_type: str,
    text: Column | str,
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `kernel` to chunks of a text column as an Arrow UDF. The kernel must return one value per text."""
    ship_library(SparkSession.active())

    def apply(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [kernel(texts[chunk]) for chunk in _chunks(texts, chunk_bytes)]
        )

    return arrow_udf(apply, result_type)(sanitize_text(text))


def map_chunks(
    rows: DataFrame,
    kernel: Callable[[pa.RecordBatch], dict],
    output_schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply `kernel` to rows chunked by `text` size. The kernel returns any number of rows as a dict of columns."""
    ship_library(rows.sparkSession)
    arrow_schema = ddl_to_arrow_schema(output_schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in _chunks(batch["text"], chunk_bytes):
                yield pa.RecordBatch.from_pydict(kernel(batch[chunk]), arrow_schema)

    return rows.withColumn("text", sanitize_text()).mapInArrow(apply, output_schema)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Enable shuffle cleanup within the block, so Spark deletes each write's shuffle files as soon as it completes."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def store(
    rows: DataFrame, folder: str | None = None, **options: int | bool
) -> DataFrame:
    """Materialize a DataFrame as Parquet in shared scratch space or an empty `folder`, and return a scan of it.

    The result is compressed and survives executor loss. Upstream shuffle files are deleted to free disk space.
    """
    spark = rows.sparkSession
    folder = folder or scratch_folder(spark)
    with releasing_shuffles(spark):
        rows.write.mode("append").options(**PARQUET_OPTIONS, **options).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def require_empty_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of an output folder. Raise `FileExistsError` if it is not empty."""
    location = Location(spark, folder)
    if location.names(""):
        raise FileExistsError(f"{folder} is not empty")
    return location.qualified()
