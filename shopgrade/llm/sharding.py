"""Deterministically shuffle a corpus into shards with equal row counts, using only built-in Spark functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, xxhash64

from shopgrade.llm.ordering import with_start_offsets, permute, integer_divide
from shopgrade.llm.runtime import (
    PARQUET_OPTIONS,
    require_empty_folder,
    releasing_shuffles,
)
from shopgrade.storage.scratch import temporary_results


def compute_shard_and_slot(
    row_number: Column, row_count: int, num_shards: int, seed: int
) -> dict[str, Column]:
    """Map a global row number to its `shard` and `slot`. This is pure arithmetic, so no lookup is needed."""
    position = permute(row_number, row_count, seed)
    return {
        "shard": (position % num_shards).cast("int"),
        "slot": integer_divide(position, num_shards),
    }


def assign_shards(
    documents: DataFrame,
    num_shards: int,
    seed: int = 0,
    key_columns: Sequence[str] = ("doc_id", "text"),
) -> DataFrame:
    """Add a zero-based `shard` column and a zero-based, contiguous `slot` within each shard.

    Row numbering depends only on `key_columns`. A Feistel permutation keyed by `seed` maps each row number to a
    position, and positions are assigned to shards round-robin, so shard sizes differ by at most one row. The same rows
    and seed produce the same result regardless of input partitioning.

    Every row gets a unique (shard, slot) pair, including duplicates and rows with nulls. Empty input produces empty
    output. Existing `shard` and `slot` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("shards must be at least 1")
    numbered_df = with_start_offsets(
        documents.select(
            struct("*").alias("row"),
            xxhash64(*key_columns).alias("identity"),
            lit(1).alias("size"),
        )
    )
    shard_columns = compute_shard_and_slot(
        col("start"), documents.count(), num_shards, seed
    )
    passthrough_columns = [
        col("row")[name].alias(name) for name in documents.drop(*shard_columns).columns
    ]
    return numbered_df.select(
        *passthrough_columns,
        *[column.alias(name) for name, column in shard_columns.items()]
    )


def write_shards(
    documents: DataFrame, output_dir: str, num_shards: int, seed: int = 0
) -> DataFrame:
    """Write the output of `assign_shards` to `<output_dir>/shard=<n>` as Parquet and return a DataFrame that reads it.

    A shard's files hold consecutive slot ranges in file name order, so multiple tasks can write a large shard in
    parallel. The output directory must be empty or not exist.
    """
    spark = documents.sparkSession
    output_dir = require_empty_folder(spark, output_dir)
    with temporary_results(), releasing_shuffles(spark):
        sharded_df = assign_shards(documents, num_shards, seed)
        sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
            "shard", "slot"
        )
        sorted_df.write.mode("append").options(**PARQUET_OPTIONS).partitionBy(
            "shard"
        ).parquet(output_dir)
    return spark.read.schema(sharded_df.schema).parquet(output_dir)
