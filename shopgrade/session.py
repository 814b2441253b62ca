"""Spark session configuration, including the two shopgrade-specific config keys."""

from collections.abc import Iterator
from contextlib import contextmanager
from threading import RLock

from pyspark.sql import SparkSession

# Bodies larger than this many bytes are split into chunks of one eighth of this size and parsed in parallel. Splitting
# does not affect the result. The default is also the maximum, since Spark can reliably parse that much at once.
SPLIT_BYTES_KEY = "spark.shopgrade.parsing.splitBytes"

# If set, bodies are shuffled into this many partitions before parsing. Useful when a table has too few row groups to
# keep all cores busy. If unset, loads repartition only when the parsing work is skewed toward a few tasks.
PARSING_TASKS_KEY = "spark.shopgrade.parsing.tasks"

_MAX_SPLIT_BYTES = 2**24
_ROCKSDB_STATE_STORE = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ARROW_BATCH_LOCK = RLock()

# The jobs build large expressions and run many short queries. These settings stop Spark from recording the Python call
# site of every expression, and allow generated code to be reused across queries and micro-batches.
_STARTUP_SETTINGS = {
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.conf.get("spark.master").startswith("local")


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def split_bytes(spark: SparkSession) -> int:
    """Return the split threshold configured by `SPLIT_BYTES_KEY`, capped at `_MAX_SPLIT_BYTES`."""
    return min(
        int(spark.conf.get(SPLIT_BYTES_KEY, str(_MAX_SPLIT_BYTES))), _MAX_SPLIT_BYTES
    )


def get_max_tasks_per_executor(spark: SparkSession, size: int) -> int | None:
    """Return how many tasks needing `size` bytes fit in an executor's heap (at least 1), or None if one fits per core."""
    spark_context = spark.sparkContext._jsc.sc()
    if spark_context.isLocal():
        heap_bytes = spark._jvm.Runtime.getRuntime().maxMemory()
    else:
        heap_bytes = (
            spark_context.getConf().getSizeAsMb("spark.executor.memory", "1g") * 2**20
        )
    num_executors = max(len(spark_context.statusTracker().getExecutorInfos()) - 1, 1)
    executor_cores = int(
        spark.conf.get("spark.executor.cores", None)
        or spark_context.defaultParallelism() // num_executors
    )
    return None if size * executor_cores <= heap_bytes else max(heap_bytes // size, 1)


@contextmanager
def arrow_batches_within(spark: SparkSession, size: int) -> Iterator[None]:
    """Temporarily limit Arrow batches sent to Python to about `size` bytes. A lock serializes concurrent callers."""
    with _ARROW_BATCH_LOCK:
        previous = spark.conf.get(_ARROW_BATCH_BYTES_KEY, None)
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, str(size))
        try:
            yield
        finally:
            (
                spark.conf.unset(_ARROW_BATCH_BYTES_KEY)
                if previous is None
                else spark.conf.set(_ARROW_BATCH_BYTES_KEY, previous)
            )


def configure(spark: SparkSession) -> SparkSession:
    """Apply the recommended defaults without overriding settings already present in the session."""
    defaults = {
        # Duplicate keys are valid JSON; the last value is used.
        "spark.sql.variant.allowDuplicateKeys": "true",
        # The streams never drop late rows, so their state outgrows the executor heap.
        "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_STATE_STORE,
    }
    if is_local(spark):
        parallelism_keys = (
            "spark.sql.shuffle.partitions",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
        )
        defaults |= dict.fromkeys(
            parallelism_keys, str(spark.sparkContext.defaultParallelism)
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def session_builder() -> SparkSession.Builder:
    """Return a builder with the settings that must be applied before the session starts."""
    return SparkSession.builder.appName("shopgrade").config(map=_STARTUP_SETTINGS)
