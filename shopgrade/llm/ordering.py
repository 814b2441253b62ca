"""Deterministic ordering without a global sort: prefix sums and keyed permutations, using only built-in functions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    broadcast,
    call_function,
    ceil,
    col,
    greatest,
    lit,
    pmod,
    row_number,
    shiftright,
    sqrt,
    struct,
    when,
    xxhash64,
)

from shopgrade.functions.arrays import let, build_struct
from shopgrade.llm.runtime import store
from shopgrade.session import get_shuffle_partitions

_FEISTEL_ROUNDS = 6
_RANGES_PER_PARTITION = 8
_CYCLE_WALK_STEPS = 4


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Divide 64-bit integers exactly, discarding the remainder."""
    return call_function("div", dividend.cast("bigint"), lit(divisor).cast("bigint"))


def exclusive_prefix_sum(value: Column | str, window: WindowSpec) -> Column:
    """Sum `value` over the preceding rows of an ordered window, excluding the current row."""
    value = col(value) if isinstance(value, str) else value
    return (
        F.sum(value).over(
            window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
        )
        - value
    )


def get_key_range_bits(spark: SparkSession) -> int:
    """Return log2 of the number of key ranges needed to fill the shuffle partitions evenly."""
    return (_RANGES_PER_PARTITION * get_shuffle_partitions(spark) - 1).bit_length()


def _feistel_encrypt(cell: Column, grid: Column) -> Column:
    height, width = grid["height"], grid["width"]

    def feistel_round(value: Column, round_idx: Column) -> Column:
        left = integer_divide(value, width)
        right = value % width
        return (
            height * right
            + (left + pmod(xxhash64(grid["key"], round_idx, right), height)) % height
        )

    return aggregate(lit(list(range(_FEISTEL_ROUNDS))), cell, feistel_round)


def _cycle_walk(cell: Column, grid: Column) -> Column:
    size = grid["size"]
    steps = array_repeat(lit(0), (grid["height"] * grid["width"] - size).cast("int"))
    final_cell = aggregate(
        steps,
        cell,
        lambda acc, _: when(acc < size, acc).otherwise(_feistel_encrypt(acc, grid)),
    )
    return when(cell < size, cell).otherwise(final_cell)


def permute(index: Column, size: Column | int, key: Column | int) -> Column:
    """Map `index` through the pseudorandom permutation of `range(size)` selected by `key`.

    A Feistel network permutes the cells of a nearly square grid just large enough for `size` (Black and Rogaway,
    "Ciphers with Arbitrary Finite Domains", 2002). An out-of-range result is re-encrypted until it is in range (cycle
    walking). No out-of-range cell is visited twice, so their count, which is below the grid height, bounds the steps.
    """
    size = lit(size).cast("bigint")
    key = lit(key).cast("bigint")
    height = greatest(ceil(sqrt(size)), lit(1))
    width = integer_divide(size + height - 1, height)
    params = build_struct(
        index=index.cast("bigint"), size=size, key=key, height=height, width=width
    )
    return let(
        params,
        lambda grid: let(
            _feistel_encrypt(grid["index"], grid), lambda cell: _cycle_walk(cell, grid)
        ),
    )


def with_start_offsets(df: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add a `start` offset to each row: the total `size` of the preceding rows in its `by` group.

    Rows are ordered by their 64-bit `identity` hash, so the result doesn't depend on input partitioning. Rows with the
    same hash are assigned round-robin to four passes over the hash range (`lap`), which keeps duplicates apart.

    The hash space is split into key ranges (`lane`). Each range is summed independently, so even the largest group is
    distributed across all tasks, and only the range totals are combined. The rows are shuffled once and materialized.
    """
    key_range = shiftright("identity", 64 - get_key_range_bits(df.sparkSession))
    duplicate_idx = (
        row_number().over(Window.partitionBy(*by, "lane", "identity").orderBy("size"))
        - 1
    )
    local_offsets = store(
        df.withColumn("lane", key_range)
        .repartition(*by, "lane")
        .withColumn("lap", duplicate_idx % _CYCLE_WALK_STEPS)
        .withColumn(
            "start",
            exclusive_prefix_sum(
                "size", Window.partitionBy(*by, "lane", "lap").orderBy("identity")
            ),
        )
    )
    join_key = struct(*by, "lap", "lane")
    base_offsets = (
        local_offsets.groupBy(*by, "lap", "lane")
        .agg(F.sum("size").alias("size"))
        .withColumn(
            "origin",
            exclusive_prefix_sum(
                "size", Window.partitionBy(*by).orderBy("lap", "lane")
            ),
        )
        .select(join_key.alias("stretch"), "origin")
    )
    # Without groups there is at most one base offset per key range and pass, so broadcasting is safe at any input size.
    joined = local_offsets.join(
        base_offsets if by else broadcast(base_offsets), join_key == col("stretch")
    )
    return joined.select(*df.columns, (col("origin") + col("start")).alias("start"))
