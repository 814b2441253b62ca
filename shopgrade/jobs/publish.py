"""Publish the gold tables as plain Parquet directories for consumers that can't use views or window functions.

Tables are laid out as `<place>/<table>/<date column>=<day>/`, with one current row per key. Partitions that differ from
the gold table are appended first. The replaced files are then moved to `<place>/_superseded` and retained. Between the
two steps, readers may see duplicate rows in those partitions. If a run fails at any point, the next run repairs it.
"""

from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    isnull,
    lit,
    xxhash64,
)

from shopgrade.concurrency import run_concurrently
from shopgrade.gold import GOLD_TABLES, GoldTable, StoredGold
from shopgrade.operators.relational import union_all
from shopgrade.storage.location import Location
from shopgrade.storage.table import RowCounts

# Marker file that records the gold path a table is published from.
_ORIGIN_MARKER = "_published_from"
_SUPERSEDED_DIR = "_superseded"


def _find_stale_partitions(
    current_df: DataFrame, published_df: DataFrame, table: GoldTable
) -> RowCounts:
    """Return the partition dates whose row count or checksum differs, mapped to their row count in `current_df`."""
    checksum = xxhash64(
        *[
            hash_input
            for name in table.column_names
            for hash_input in (isnull(name), col(name))
        ]
    )

    def select_signed_checksums(df: DataFrame, sign: int) -> DataFrame:
        day = table.partitioning.value(df).cast("string").alias("day")
        return df.select(
            day,
            lit(sign).alias("sign"),
            (checksum.cast("decimal(20, 0)") * sign).alias("checksum"),
        )

    is_stale = (F.sum("sign") != 0) | (F.sum("checksum") != 0)
    by_day = (
        select_signed_checksums(current_df, 1)
        .union(select_signed_checksums(published_df, -1))
        .groupBy("day")
    )
    return dict(
        by_day.agg(count_if(col("sign") > 0), is_stale.alias("stale"))
        .filter("stale")
        .drop("stale")
        .collect()
    )


def _publish_table(gold: StoredGold, table: GoldTable, place: str) -> None:
    current_df = gold.read(table)
    target = Location(gold.spark, place) / table.name
    origin = Location(gold.spark, gold.path).qualified()
    if not target.names(""):
        (target / _ORIGIN_MARKER).write_text(origin)
    if (
        not (target / _ORIGIN_MARKER).exists()
        or (target / _ORIGIN_MARKER).read_text() != origin
    ):
        raise FileExistsError(
            f"{target} holds something that was not published from {origin}"
        )

    published_df = read_published(gold.spark, place, table)
    stale_partitions = _find_stale_partitions(current_df, published_df, table)
    is_stale = table.partitioning.within(stale_partitions)
    superseded_files = (
        published_df.filter(is_stale).select("_metadata.file_path").distinct().collect()
    )
    if any(stale_partitions.values()):
        output_df = current_df.withColumn(
            table.partitioning.column, table.partitioning.value(current_df)
        )
        table.spec().write(
            output_df.filter(is_stale), stale_partitions, str(target), "append"
        )
    for file_path in (unquote(row["file_path"]) for row in superseded_files):
        superseded_path = "/".join([place, _SUPERSEDED_DIR, *file_path.split("/")[-3:]])
        target.other(file_path).move_to(target.other(superseded_path))


def read_published(spark: SparkSession, place: str, table: GoldTable) -> DataFrame:
    """Read a published table as plain Parquet, including its partition column."""
    schema = f"client_key string, platform string, {table.columns}"
    if table.partitioning.column not in table.column_names:
        schema += f", {table.partitioning.column} date"
    return spark.read.schema(schema).parquet(f"{place}/{table.name}")


def publish(spark: SparkSession, gold_path: str, place: str) -> None:
    """Sync all eight gold tables to plain Parquet copies under `place`, writing only the changed partitions.

    Raises FileExistsError if a table's target directory contains anything not published from `gold_path`.
    """
    run_concurrently(
        spark,
        [
            partial(_publish_table, StoredGold(spark, gold_path), table, place)
            for table in GOLD_TABLES
        ],
    )


def control_totals(spark: SparkSession, place: str) -> DataFrame:
    """Return `n_rows`, `n_clients` and the control `total` for each published `gold_table` and `partition_date`."""
    control_values = union_all(
        read_published(spark, place, table).select(
            lit(table.name).alias("gold_table"),
            col(table.partitioning.column).alias("partition_date"),
            "client_key",
            col(table.control).cast("double").alias("value"),
        )
        for table in GOLD_TABLES
    )
    return control_values.groupBy("gold_table", "partition_date").agg(
        count("*").alias("n_rows"),
        count_distinct("client_key").alias("n_clients"),
        F.sum("value").alias("total"),
    )
