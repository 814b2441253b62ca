"""Split large JSON documents from any platform into pieces that can be parsed in parallel.

A document is split into an *outline*, in which each list is replaced by a stub, and slices of those lists. A *piece* is
the outline plus one slice of one list. A platform reads a piece the same way as a whole document, since the stubs
preserve each list's truthiness. An oversized element is split recursively, and its nested lists stay in its piece.
Keys that are not in the platform's layout are skipped, regardless of their size.

Each of Spark's JSON functions makes several copies of its input. To limit memory use, a document is streamed through
the splitter in chunks, and those functions are applied only to pieces.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    inline,
    isnotnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType

from shopgrade.functions.arrays import has_null, let, build_struct
from shopgrade.functions.json_reader import JsonReader, encode_utf16
from shopgrade.functions.json_text import parse_variant
from shopgrade.functions.variants import CHUNKED_LISTS, STUB_KEY
from shopgrade.operators.relational import evaluate_once
from shopgrade.platforms.base import Platform
from shopgrade.platforms.layout import (
    Layout,
    ListOf,
    MapOf,
    ScalarKind,
    get_container_layouts,
)
from shopgrade.session import arrow_batches_within, get_max_tasks_per_executor
from shopgrade.storage.scratch import materialize
from shopgrade.storage.tasks import ship_library

_CHUNK_BYTES = 2**18
_BATCH_BYTES = 2**22
_FILE_BYTES = 2**23

# Before a body is chunked, Spark's scan and row buffers may use this multiple of its size in heap.
_HEAP_PER_BODY = 8

# Upper bound on the length of a falsy number or string: the longest is a zero with as many digits as the parser allows.
_MAX_FALSY_LENGTH = 2000

_PIECE_SCHEMA = (
    "_row bigint, piece int, outline binary, lists map<string, array<binary>>"
)
_LISTS_TYPE = pa.map_(pa.string(), pa.list_(pa.binary()))

# The list slices in one piece, keyed by list name. Each slice is a sequence of JSON arrays to be concatenated.
_Lists = dict[str, list[bytes]]


class _SplitResult(NamedTuple):
    """A value's JSON `text` in the outline, and the list slices extracted from it, grouped by piece."""

    text: bytes
    pieces: Sequence[_Lists] = ()


class _JsonSplitter(NamedTuple):
    """Splits JSON values starting at the reader's current position."""

    reader: JsonReader
    piece_bytes: int
    stub_key: str

    def document(self, layout: dict[str, Layout]) -> _SplitResult | None:
        try:
            result = self._object(layout, "$") if self.reader.peek() == "{" else None
        except ValueError:
            return None
        return None if self.reader.peek() else result

    def _value(self, layout: Layout, name: str) -> _SplitResult:
        if isinstance(layout, ScalarKind):
            return _SplitResult(self.reader.value())
        if (container := get_container_layouts(layout).get(self.reader.peek())) is None:
            return _SplitResult(self.reader.take(_MAX_FALSY_LENGTH) or self._truth())
        return (
            self._object(container, name)
            if isinstance(container, dict)
            else self._list(container, name)
        )

    def _truth(self) -> bytes:
        """Skip a long value of the wrong type and return a placeholder, since only its truthiness matters."""
        if self.reader.peek() == '"':
            self.reader.skip()
            return b"true"
        text = b"[]" if self.reader.peek() == "[" else b"{}"
        for _ in self.reader.children():
            self.reader.skip()
            text = b"true"
        return text

    def _object(self, layout: dict[str, Layout], name: str) -> _SplitResult:
        members = {}
        for key in self.reader.children():
            if key in layout:
                members[key] = self._value(layout[key], f"{name}.{key}")
            else:
                self.reader.skip()
        text = b",".join(
            b'"%s":%s' % (key.encode(), result.text) for key, result in members.items()
        )
        return _SplitResult(
            b"{%s}" % text,
            [piece for result in members.values() for piece in result.pieces],
        )

    def _list(self, layout: ListOf | MapOf, name: str) -> _SplitResult:
        items, offset = {}, self.reader.position
        for index, key in enumerate(self.reader.children()):
            raw_json = self.reader.take(self.piece_bytes, several=key is None)
            result = (
                _SplitResult(raw_json)
                if raw_json
                else self._value(layout.item, f"{name}/{index}")
            )
            items[index if key is None else encode_utf16(key)] = (
                b"[%s]" % result.text,
                result.pieces,
                self.reader.position - offset,
            )
            offset = self.reader.position

        pieces, remaining_bytes = [], 0
        for _, (text, nested_pieces, size) in sorted(items.items()):
            if size > remaining_bytes:
                pieces.append({name: []})
                remaining_bytes = self.piece_bytes
            remaining_bytes -= size
            pieces[-1][name].append(text)
            for nested_name, list_slice in chain.from_iterable(
                lists.items() for lists in nested_pieces
            ):
                pieces[-1].setdefault(nested_name, []).extend(list_slice)
        stub = json.dumps({self.stub_key: name}).encode() if items else b""
        return _SplitResult(
            b"[%s]" % stub if isinstance(layout, ListOf) else stub or b"{}", pieces
        )


def _split_rows(
    layouts: dict[str, Layout],
    piece_bytes: int,
    stub_key: str,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Stream each row's chunks, which arrive in order, through the splitter and yield one batch per piece."""
    chunks = (batch.slice(index, 1) for batch in batches for index in range(len(batch)))
    for _, row_chunks in groupby(chunks, lambda chunk: chunk["_row"][0].as_py()):
        first = next(row_chunks)
        reader = JsonReader(
            chunk["chunk"][0].as_py() for chunk in chain([first], row_chunks)
        )
        result = _JsonSplitter(reader, piece_bytes, stub_key).document(
            layouts.get(first["platform"][0].as_py(), {})
        )
        header = first.drop_columns("chunk")
        outline = pa.array([result and result.text], pa.binary())
        for piece_index, lists in enumerate(result and result.pieces or [{}]):
            piece = {"piece": pa.array([piece_index], pa.int32()), "outline": outline}
            piece["lists"] = pa.array([list(lists.items())], _LISTS_TYPE)
            yield pa.record_batch(
                [*header.columns, *piece.values()], [*header.column_names, *piece]
            )


def _chunks(snapshots: DataFrame, keys: Sequence[str]) -> DataFrame:
    content = coalesce(col("body").cast("binary"), lit(b""))
    rows = snapshots.select(
        *keys, monotonically_increasing_id().alias("_row"), content.alias("_content")
    )
    offsets = sequence(
        lit(1), greatest(octet_length("_content"), lit(1)), lit(_CHUNK_BYTES)
    )
    chunk = substring("_content", col("_start"), _CHUNK_BYTES)
    return rows.withColumn("_start", explode(offsets)).select(
        *keys, "_row", chunk.alias("chunk")
    )


def _parse_elements(list_slice: Column) -> Column:
    return flatten(
        transform(
            list_slice,
            lambda text: parse_variant(text.cast("string")).cast("array<variant>"),
        )
    )


def split_documents(
    snapshots: DataFrame,
    platforms: Sequence[Platform],
    piece_bytes: int,
    max_body_bytes: int = 0,
) -> DataFrame:
    """Split each `body` into pieces of about `piece_bytes`, distributed across all tasks, dropping duplicate rows.

    Each piece has its index in `piece`, the outline in `document` and its list slices in the `CHUNKED_LISTS` column. A
    body that fails `is_document` yields a single piece with a null outline. Splitting runs eagerly and is materialized
    to scratch storage. Parallelism is reduced if an executor's heap can't hold one body of `max_body_bytes` per core.
    """
    spark = snapshots.sparkSession
    keys = [name for name in snapshots.columns if name != "body"]
    split_fn = partial(
        _split_rows,
        {platform.code: platform.layout for platform in platforms},
        piece_bytes,
        STUB_KEY,
    )
    schema = StructType(
        [*snapshots.select(*keys).schema, *StructType.fromDDL(_PIECE_SCHEMA)]
    )
    records_per_file = _FILE_BYTES // max(piece_bytes, 1)
    chunks = _chunks(snapshots, keys)
    if max_tasks := get_max_tasks_per_executor(spark, _HEAP_PER_BODY * max_body_bytes):
        chunks = chunks.coalesce(max_tasks)
    ship_library(spark)
    with arrow_batches_within(spark, _BATCH_BYTES):
        pieces = chunks.mapInArrow(split_fn, schema).withColumn(
            "is_document", isnotnull("outline")
        )
        pieces = materialize(
            pieces, compression="zstd", maxRecordsPerFile=records_per_file
        )

    deduped_row_ids = materialize(
        pieces.groupBy(*keys).agg(F.min("_row").alias("_row")).select("_row")
    )
    pieces = pieces.join(broadcast(deduped_row_ids), "_row", "left_semi")
    parsed_lists = transform_values(
        "lists", lambda _, list_slice: _parse_elements(list_slice)
    )
    document = parse_variant(col("outline").cast("string"))
    return evaluate_once(
        pieces, document=document, **{CHUNKED_LISTS: parsed_lists}
    ).drop("_row", "outline", "lists")


def _merge_parts(parts: Column, data_type: DataType) -> Column:
    if isinstance(data_type, ArrayType):
        return flatten(parts)
    if isinstance(data_type, StructType):
        fields = {
            field.name: _merge_parts(parts[field.name], field.dataType)
            for field in data_type
        }
        return when(~has_null(parts), build_struct(**fields))
    return parts[0]


def merge_pieces(
    pieces: DataFrame,
    keys: Sequence[str],
    content_col: str,
    summarize: Callable[[Column], Column],
) -> DataFrame:
    """Merge `content_col` across each document's pieces, apply `summarize` and return the summary's fields.

    Arrays are concatenated in piece order. All other values come from the outline, so they are the same in every piece.
    The merged value is never stored in a column, because every downstream step would copy it.
    """
    sorted_parts = sort_array(collect_list(struct("piece", content_col)))[content_col]
    merged = let(
        sorted_parts,
        lambda parts: _merge_parts(parts, pieces.schema[content_col].dataType),
    )
    return (
        pieces.groupBy(*keys)
        .agg(array(let(merged, summarize)).alias("summary"))
        .select(*keys, inline("summary"))
    )
