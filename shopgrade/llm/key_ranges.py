"""Key-value tables for billions of hashed keys, stored as arrays so NumPy can process them and Spark shuffles few rows.

The 64-bit hash space is range-partitioned into equal *shards*. A table has one row per `shard`, holding its sorted
`keys` and one array per value column. Rows are combined with a plain `groupBy` or `cogroup`.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence

from shopgrade.llm.runtime import ddl_to_arrow_schema, map_chunks, store
from shopgrade.llm.words import lookup_sorted, text_bytes
from shopgrade.storage.tasks import ship_library

ArrowRows = pa.Table | pa.RecordBatch

# Column types for large arrays: raw bytes in a field named after the NumPy dtype. Spark copies binary values in bulk,
# but converts an `array<...>` element by element on every transfer to or from Parquet or Python, doubling the cost.
LONGS, INTS, FLOATS, DOUBLES, FLAGS = (
    f"struct<{name}: binary>"
    for name in ("int64", "int32", "float32", "float64", "int8")
)

_BLOCK_BYTES = 2**23

# Each row is megabytes in size, so write one per row group to stop readers from loading thousands at once.
_SINGLE_ROW_GROUP_OPTIONS = {
    "parquet.block.row.count.limit": 1,
    "parquet.enable.dictionary": False,
}

# The data is mostly incompressible hashes, so a higher compression level would not help.
_FAST_COMPRESSION_OPTIONS = {"parquet.compression.codec.zstd.level": 1}


def _unpack_arrays(arrays: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened elements of a packed array column and the offsets of each array."""
    dtype = np.dtype(arrays.type[0].name)
    packed = pc.struct_field(arrays, [0])
    data, byte_offsets = text_bytes(
        packed.combine_chunks() if isinstance(packed, pa.ChunkedArray) else packed
    )
    return data.view(dtype), byte_offsets // dtype.itemsize


def _pack_arrays(arrays: pa.ListArray, struct_type: pa.StructType) -> pa.StructArray:
    elements = arrays.values.to_numpy(zero_copy_only=False).astype(
        struct_type[0].name, copy=False
    )
    byte_offsets = pc.multiply_checked(
        arrays.offsets, pa.scalar(elements.itemsize, pa.int32())
    )
    packed = pa.Array.from_buffers(
        pa.binary(),
        len(arrays),
        [None, byte_offsets.buffers()[1], pa.py_buffer(elements)],
    )
    return pa.StructArray.from_arrays([packed], fields=list(struct_type))


def flat(rows: ArrowRows, name: str) -> np.ndarray:
    """Flatten a packed array column into a single NumPy array."""
    return _unpack_arrays(rows[name])[0]


def make_single_row(**values: np.ndarray | pa.Array | int) -> dict:
    """Build a dict of columns for a single row."""
    return {
        name: (
            [value]
            if np.isscalar(value)
            else pa.ListArray.from_arrays([0, len(value)], value)
        )
        for name, value in values.items()
    }


def argsort_hashes(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices that sort the hashes, and the start offset of each distinct hash in sorted order.

    Presorting the high bits packed with each index is much faster than `argsort`, which then has little left to do.
    """
    index_bits = len(keys).bit_length()
    approx_order = np.sort(keys >> index_bits << index_bits | np.arange(len(keys))) & (
        2**index_bits - 1
    )
    nearly_sorted = keys[approx_order]
    refined_order = np.argsort(nearly_sorted, kind="stable")
    return approx_order[refined_order], np.flatnonzero(
        np.append(True, np.diff(nearly_sorted[refined_order]) != 0)
    )


def assign_shards(keys: np.ndarray, num_shards: int) -> np.ndarray:
    """Return each key's shard id, in the narrowest dtype for fast sorting. Shard ids are monotonic in the key."""
    return (((keys >> 33) + 2**30) * num_shards >> 31).astype(
        np.min_scalar_type(-num_shards)
    )


def split_by_shard(num_shards: int, keys: np.ndarray, **values: np.ndarray) -> dict:
    """Split keys and values into a dict of columns with one row per non-empty shard. Keys must be ordered by shard."""
    shard_ids = assign_shards(keys, num_shards)
    offsets = np.flatnonzero(np.diff(shard_ids, prepend=-1, append=num_shards))
    arrays = {
        name: pa.ListArray.from_arrays(offsets, array)
        for name, array in ({"keys": keys} | values).items()
    }
    return {"shard": shard_ids[offsets[:-1]]} | arrays


def _to_arrow_table(columns: dict, schema: pa.Schema) -> pa.Table:
    packed = {
        field.name: _pack_arrays(columns[field.name], field.type)
        for field in schema
        if pa.types.is_struct(field.type)
    }
    return pa.table(columns | packed).select(schema.names).cast(schema)


def map_blocks(
    texts: DataFrame, func: Callable[[ArrowRows], dict], schema_ddl: str
) -> DataFrame:
    """Apply `func` to each block of rows with a `text` column. It returns any number of rows as a dict of columns."""
    schema = ddl_to_arrow_schema(schema_ddl)

    def apply_and_cast(block: ArrowRows) -> dict:
        return dict(
            zip(
                schema.names,
                (
                    column.combine_chunks()
                    for column in _to_arrow_table(func(block), schema)
                ),
                strict=True,
            )
        )

    return map_chunks(texts, apply_and_cast, schema_ddl, _BLOCK_BYTES)


def map_rows(
    rows: DataFrame, func: Callable[[ArrowRows], dict], schema_ddl: str
) -> DataFrame:
    """Like `map_blocks`, but apply `func` to one row at a time."""
    ship_library(rows.sparkSession)
    schema = ddl_to_arrow_schema(schema_ddl)

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in range(len(batch)):
                yield from _to_arrow_table(
                    func(batch[index : index + 1]), schema
                ).to_batches()

    return rows.mapInArrow(process_batches, schema_ddl)


def map_groups(
    keys: list[str], dfs: list[DataFrame], func: Callable[..., dict], schema_ddl: str
) -> DataFrame:
    """Like `map_blocks`, but apply `func` per value of `keys`, grouping one DataFrame or cogrouping two."""
    ship_library(dfs[0].sparkSession)
    schema, (grouped, *others) = ddl_to_arrow_schema(schema_ddl), [
        df.groupBy(keys) for df in dfs
    ]
    if others:
        return grouped.cogroup(*others).applyInArrow(
            lambda left, right: _to_arrow_table(func(left, right), schema), schema_ddl
        )
    return grouped.applyInArrow(
        lambda rows: _to_arrow_table(func(rows), schema), schema_ddl
    )


def store_arrays(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Call `store` with Parquet options tuned for rows of large arrays."""
    return store(rows, folder, **_SINGLE_ROW_GROUP_OPTIONS, **_FAST_COMPRESSION_OPTIONS)


def build_lookup_requests(
    blocks: DataFrame, get_keys: Callable[[ArrowRows], np.ndarray], num_shards: int
) -> DataFrame:
    """Build one request row per `block` id and non-empty shard from the sorted keys returned by `get_keys`."""

    def build_block_requests(block: ArrowRows) -> dict:
        requests = split_by_shard(num_shards, get_keys(block))
        return requests | {
            "block": np.full(len(requests["shard"]), block["block"][0].as_py())
        }

    return map_rows(
        blocks, build_block_requests, f"block bigint, shard bigint, keys {LONGS}"
    )


def lookup_values(
    requests: DataFrame, table: DataFrame, num_replicas: int = 1
) -> DataFrame:
    """Look up the keys of each request in `table`, returning 0 for missing keys.

    A block's result rows, ordered by shard, align with its keys. Blocks are salted across `num_replicas` copies of the
    table, so that group size need not grow with the number of blocks.
    """
    value_types = {
        name: dtype for name, dtype in table.dtypes if name not in ("shard", "keys")
    }

    def lookup_shard(request_rows: ArrowRows, table_rows: ArrowRows) -> dict:
        keys, offsets = _unpack_arrays(request_rows["keys"])
        indices = lookup_sorted(flat(table_rows, "keys"), keys)
        results = {
            name: np.pad(flat(table_rows, name), (0, 1))[indices]
            for name in value_types
        }
        arrays = {
            name: pa.ListArray.from_arrays(offsets, values)
            for name, values in results.items()
        }
        return {"block": request_rows["block"], "shard": request_rows["shard"]} | arrays

    salted_dfs = [
        requests.withColumn("copy", pmod(F.hash("block"), lit(num_replicas))),
        table.withColumn("copy", explode(sequence(lit(0), lit(num_replicas - 1)))),
    ]
    schema_ddl = ", ".join(
        ["block bigint, shard bigint", *map(" ".join, value_types.items())]
    )
    return map_groups(["shard", "copy"], salted_dfs, lookup_shard, schema_ddl)
