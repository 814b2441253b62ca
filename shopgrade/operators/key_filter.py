"""Filter rows by key at scan time, before any parsing or shuffling."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    bit_get,
    bit_or,
    broadcast,
    call_function,
    col,
    every,
    lit,
    pmod,
    shiftright,
    try_validate_utf8,
    when,
    xxhash64,
)

_MOST_LISTED_KEYS = 256

# A block is eight 64-bit words, and a key sets one bit in each. At 40 keys per block, the false positive rate is 0.3%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 40
_MIN_BLOCKS = 2**12
_MOST_BLOCKS = 2**22


@dataclass(frozen=True)
class KeyFilter:
    """A key membership test with no false negatives and few false positives. `condition` may use columns of `table`."""

    condition: Column
    table: DataFrame | None = None

    def passed(self, df: DataFrame) -> DataFrame:
        """Return the rows that may match a target key, including false positives."""
        return (
            df.filter(self.condition)
            if self.table is None
            else df.join(self.table, self.condition, "left_semi")
        )

    def failed(self, df: DataFrame) -> DataFrame:
        """Return the remaining rows, which are guaranteed not to match a target key."""
        if self.table is None:
            return df.filter(~self.condition.eqNullSafe(True))
        return df.join(self.table, self.condition, "left_anti")


def _pushdown_columns(keys_df: DataFrame) -> dict[str, Column]:
    """Return the columns usable for predicate pushdown. Invalid UTF-8 becomes null, as it can't be used as a literal."""
    readers = {"string": try_validate_utf8, "bigint": col, "int": col}
    return {
        name: readers[dtype](name) for name, dtype in keys_df.dtypes if dtype in readers
    }


def _build_in_list_filter(keys_df: DataFrame, key_hash: Column) -> KeyFilter:
    columns = _pushdown_columns(keys_df)
    hashed_keys = keys_df.select(
        key_hash.alias("_code"),
        *[column.alias(name) for name, column in columns.items()],
    )
    key_rows = hashed_keys.distinct().collect()
    values_by_column = {name: {row[name] for row in key_rows} for name in columns}
    pushdown_filters = [
        col(name).isin(values)
        for name, values in values_by_column.items()
        if None not in values
    ]
    return KeyFilter(
        reduce(
            and_, pushdown_filters, key_hash.isin([row["_code"] for row in key_rows])
        )
    )


def _build_bloom_filter(
    keys_df: DataFrame, key_hash: Column, num_blocks: int
) -> KeyFilter:
    """Build a split-block Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007)."""
    block_index = pmod(key_hash, lit(num_blocks))
    bit_hash = xxhash64(key_hash)
    offsets = {
        f"_word{k}": shiftright(bit_hash, 6 * k).bitwiseAND(63).cast("int")
        for k in range(_WORDS_PER_BLOCK)
    }
    one = lit(1).cast("bigint")
    words = [
        bit_or(call_function("shiftleft", one, offset)).alias(word)
        for word, offset in offsets.items()
    ]
    table = broadcast(keys_df.groupBy(block_index.alias("_block")).agg(*words))
    bits_set = [bit_get(word, offset) == 1 for word, offset in offsets.items()]
    return KeyFilter(reduce(and_, bits_set, block_index == col("_block")), table)


def key_filter(keys_df: DataFrame, keys: Sequence[str]) -> KeyFilter:
    """Build a filter for the `keys` of `keys_df`, choosing the strategy by cardinality. Key matching is null-safe.

    Up to a few hundred keys become an IN list, which lets a Parquet scan skip row groups. Up to 167 million are
    broadcast as a Bloom filter with 13 bits per key, at most 256 MiB of bits. Larger sets use a shuffle join. The key
    range is always pushed down to the scan. Filtered rows must have the same key types, and `keys_df` is read twice.
    """
    keys_df, key_hash = keys_df.select(*keys), xxhash64(*keys)
    ranges = {
        name: when(
            every(column.isNotNull()), array(F.min(column), F.max(column))
        ).alias(name)
        for name, column in _pushdown_columns(keys_df).items()
    }
    stats = keys_df.agg(
        approx_count_distinct(key_hash).alias("_count"), *ranges.values()
    ).first()
    if stats["_count"] <= _MOST_LISTED_KEYS:
        return _build_in_list_filter(keys_df, key_hash)

    num_blocks = max(stats["_count"] // _KEYS_PER_BLOCK, _MIN_BLOCKS)
    if num_blocks <= _MOST_BLOCKS:
        base_filter = _build_bloom_filter(keys_df, key_hash, num_blocks)
    else:
        base_filter = KeyFilter(
            key_hash == col("_code"),
            keys_df.select(key_hash.alias("_code")).distinct().hint("merge"),
        )
    range_filters = [col(name).between(*stats[name]) for name in ranges if stats[name]]
    return KeyFilter(
        reduce(and_, range_filters, base_filter.condition), base_filter.table
    )
