"""Backfill a streaming job from stored tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from shopgrade.functions.numbers import null_to_zero
from shopgrade.sources.tables import read_stream
from shopgrade.streaming.base import StreamJob

# The arrival time column of each raw table.
_ARRIVAL_COLUMNS = {
    "snapshot_objects": "updated_at",
    "ga_daily": "ga_date",
    "store_orders": "received_at",
    "ad_days": "received_at",
    "debt_records": "fetched_at",
    "video_records": "fetched_at",
}

# Small row groups keep reads parallel: an arrival range lands in few files, and only one task can read a row group.
_ROW_GROUP_BYTES = 2**20


def _split_by_arrival_order(name: str, df: DataFrame, n: int) -> list[DataFrame]:
    """Split a table into `n` parts of roughly equal size, earliest arrivals first. Every row is in exactly one part."""
    arrival_time = null_to_zero(col(_ARRIVAL_COLUMNS[name]).try_cast("bigint"))
    bounds = df.select(arrival_time.alias("arrival")).approxQuantile(
        "arrival", [k / n for k in range(1, n)], 0.01
    )
    split_index = sum(((arrival_time > bound).cast("int") for bound in bounds), lit(0))
    return [df.filter(split_index == i) for i in range(n)]


def replay(
    job: StreamJob, tables: Mapping[str, DataFrame], batches: int = 3
) -> DataFrame:
    """Replay raw tables, keyed by name in the order of the job's inputs, through a job and return its result.

    Rows are written to `<job.path>/landing` in several batches. The job stops after each batch and resumes from its
    checkpoint for the next, as it would under a scheduler.
    """
    landing_paths = {name: f"{job.path}/landing/{name}" for name in tables}
    splits = {
        name: _split_by_arrival_order(name, df, batches) for name, df in tables.items()
    }
    for i in range(batches):
        for name, path in landing_paths.items():
            splits[name][i].write.mode("append").option(
                "parquet.block.size", _ROW_GROUP_BYTES
            ).parquet(path)
        job.start(
            *[
                read_stream(job.spark, name, path)
                for name, path in landing_paths.items()
            ]
        ).awaitTermination()
    return job.result()
