"""Write and read pre-shuffled binary token shards, stored in training order.

The token ids of all documents are concatenated into one stream and split into fixed-length sequences. A keyed Feistel
permutation assigns each sequence a global slot, and each shard file holds one slot range at a fixed stride. A trainer
can therefore read shuffled data sequentially and resume from any slot with a single seek.

    <folder>/manifest.json              the `TokenShards` fields; written last, so it acts as the commit marker
    <folder>/shard-000000.bin           token ids, little-endian, no header
    <folder>/shard-000000.parquet       document index: slot, position, length, doc_id, sequence
"""

import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from itertools import chain
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    transform,
    when,
    xxhash64,
)

from shopgrade.functions.arrays import let, build_struct
from shopgrade.llm.ordering import with_start_offsets, permute, integer_divide
from shopgrade.llm.runtime import (
    ddl_to_arrow_schema,
    require_empty_folder,
    releasing_shuffles,
)
from shopgrade.llm.tokens import Vocabulary
from shopgrade.llm.words import text_bytes
from shopgrade.storage.location import Location
from shopgrade.storage.scratch import temporary_results
from shopgrade.storage.tasks import new_file, open_file, ship_library

_MANIFEST_FILE = "manifest.json"
_TOKENS_PER_READ = 2**20
_SEQUENCE_SCHEMA = (
    "slot bigint, shard int, sequence bigint, n_tokens int, doc_ids array<bigint>, doc_starts array<int>, "
    "token_ids array<int>"
)


@dataclass(frozen=True)
class TokenShards:
    """A directory of token shards. The `tokens` count excludes the `end_of_text` padding in the last sequence."""

    folder: str
    dtype: str
    end_of_text: int
    sequence_length: int
    sequences_per_shard: int
    seed: int
    tokens: int

    @classmethod
    def open(cls, folder: str) -> Self:
        """Load the manifest of a fully written directory, given as an absolute path or URI. Does not require Spark."""
        with open_file(f"{folder}/{_MANIFEST_FILE}") as manifest:
            return cls(**json.loads(manifest.read()) | {"folder": folder})

    @property
    def sequences(self) -> int:
        """The number of sequences, one per slot."""
        return -(-self.tokens // self.sequence_length)

    @property
    def shards(self) -> int:
        """The number of shards. Only the last may be partially filled."""
        return -(-self.sequences // self.sequences_per_shard)

    def address(self, shard: int, extension: str) -> str:
        """Return the path of a shard's token file (`bin`) or index file (`parquet`)."""
        return f"{self.folder}/shard-{shard:06d}.{extension}"

    def batches(
        self, first_slot: int = 0, end_slot: int | None = None
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Read a slot range in order without Spark, yielding each batch's first slot and its matrix of sequences."""
        stride = self.sequence_length * np.dtype(self.dtype).itemsize
        slot = first_slot
        end = self.sequences if end_slot is None else min(end_slot, self.sequences)
        while slot < end:
            shard, row = divmod(slot, self.sequences_per_shard)
            shard_end = min(end, (shard + 1) * self.sequences_per_shard)
            with open_file(self.address(shard, "bin")) as file:
                file.seek(row * stride)
                while slot < shard_end:
                    count = min(
                        _TOKENS_PER_READ // self.sequence_length + 1, shard_end - slot
                    )
                    yield slot, np.ndarray(
                        (count, self.sequence_length),
                        self.dtype,
                        file.read(count * stride),
                    )
                    slot += count

    def read(self, spark: SparkSession, first_slot: int = 0) -> DataFrame:
        """Read the shards without a shuffle, returning one row per slot starting at `first_slot`.

        The columns are `slot`, `shard`, `sequence` (index in the token stream), `n_tokens` (excluding padding),
        `doc_ids`, `doc_starts` (the position at which each document starts or continues) and `token_ids`.
        """
        ship_library(spark)
        schema = ddl_to_arrow_schema(_SEQUENCE_SCHEMA)

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(
                batch["id"].to_pylist() for batch in batches
            ):
                yield from (
                    pa.RecordBatch.from_pydict(rows, schema)
                    for rows in self._rows(shard, first_slot)
                )

        shards = range(first_slot // self.sequences_per_shard, self.shards)
        return spark.range(shards.start, shards.stop, 1, len(shards) or 1).mapInArrow(
            read_shards, _SEQUENCE_SCHEMA
        )

    def _rows(self, shard: int, first_slot: int) -> Iterator[dict]:
        with open_file(self.address(shard, "parquet")) as file:
            index = (
                pq.ParquetFile(file)
                .read(use_threads=False)
                .combine_chunks()
                .to_batches()[0]
            )
        shard_start = shard * self.sequences_per_shard
        for slot, ids in self.batches(
            max(first_slot, shard_start), shard_start + self.sequences_per_shard
        ):
            slots = np.arange(slot, slot + len(ids) + 1)
            bounds = np.searchsorted(index["slot"].to_numpy(), slots)
            ends = index["position"].to_numpy() + index["length"].to_numpy()
            yield {
                "slot": slots[:-1],
                "shard": np.full(len(ids), shard),
                "sequence": index["sequence"].take(bounds[:-1]),
                "n_tokens": ends[bounds[1:] - 1],
                "doc_ids": pa.ListArray.from_arrays(bounds, index["doc_id"]),
                "doc_starts": pa.ListArray.from_arrays(bounds, index["position"]),
                "token_ids": pa.ListArray.from_arrays(
                    (slots - slot) * self.sequence_length, ids.ravel().astype("i4")
                ),
            }


def _split_at_sequence_boundaries(
    stream_df: DataFrame, layout: TokenShards
) -> DataFrame:
    """Split each document's `ids` at sequence boundaries and assign each segment its slot and position."""
    length = layout.sequence_length
    bytes_per_id = np.dtype(layout.dtype).itemsize
    doc_start = col("start")
    doc_end = col("start") + col("size")
    padding = np.full(
        -layout.tokens % length, layout.end_of_text, layout.dtype
    ).tobytes()

    def build_segment(ids: Column, sequence: Column) -> Column:
        start = greatest(doc_start, sequence * length)
        end = least(doc_end, (sequence + 1) * length)
        segment_ids = ids.substr(
            ((start - doc_start) * bytes_per_id + 1).cast("int"),
            ((end - start) * bytes_per_id).cast("int"),
        )
        return build_struct(
            slot=permute(sequence, layout.sequences, layout.seed),
            position=(start % length).cast("int"),
            length=(end - start).cast("int"),
            doc_id=col("doc_id"),
            sequence=sequence,
            ids=when(end == layout.tokens, concat(segment_ids, lit(padding))).otherwise(
                segment_ids
            ),
        )

    sequences = F.sequence(
        integer_divide(doc_start, length), integer_divide(doc_end - 1, length)
    )
    return stream_df.select(
        inline(
            let(
                col("ids"),
                lambda ids: transform(sequences, lambda n: build_segment(ids, n)),
            )
        )
    )


def _write_shard_range(
    segments_df: DataFrame, layout: TokenShards, shards: range
) -> None:
    """Repartition segments by shard so that each task streams one shard's slot range to its file."""

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch, index_batches = next(batches), []
        shard = first_batch["slot"][0].as_py() // layout.sequences_per_shard
        with new_file(layout.address(shard, "bin")) as file:
            for batch in chain([first_batch], batches):
                file.write(text_bytes(batch["ids"])[0])
                index_batches.append(
                    batch.drop_columns("ids").take(np.arange(len(batch)))
                )
        with new_file(layout.address(shard, "parquet")) as file:
            pq.write_table(pa.Table.from_batches(index_batches), file)
        yield pa.record_batch({"shard": [shard]})

    shard = integer_divide(col("slot"), layout.sequences_per_shard)
    partitioned_df = segments_df.filter(
        shard.between(shards[0], shards[-1])
    ).repartitionById(len(shards), (shard - shards.start).cast("int"))
    written_df = partitioned_df.sortWithinPartitions("slot", "position").mapInArrow(
        write_shard, "shard bigint"
    )
    written_df.write.format("noop").mode("append").save()


def write_training_order(
    documents: DataFrame,
    output_dir: str,
    vocabulary: Vocabulary,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
    seed: int = 0,
    passes: int = 3,
) -> TokenShards:
    """Tokenize each text in full and write the shuffled sequences to `output_dir`, which must be empty or not exist.

    The same rows and seed produce byte-identical output regardless of input partitioning. Shards are written over
    `passes` passes, each of which reads the materialised token ids and shuffles only its own shards, so more passes
    need less scratch disk.

    A null or empty text becomes a single `end_of_text` token. Long texts span as many sequences as needed. Rows with a
    null id are written normally, and duplicate rows are written once per occurrence, at separate positions. Other
    columns are ignored, and empty input produces a manifest with no shards.
    """
    if min(sequence_length, sequences_per_shard, passes) < 1:
        raise ValueError(
            "sequence_length, sequences_per_shard and passes must be at least 1"
        )
    spark = documents.sparkSession
    output_dir = require_empty_folder(spark, output_dir)
    tokenized_df = documents.select(
        col("doc_id").cast("bigint"),
        xxhash64("doc_id", "text").alias("identity"),
        vocabulary.tokenize().alias("ids"),
    )
    with temporary_results(), releasing_shuffles(spark):
        stream_df = with_start_offsets(
            tokenized_df.withColumn(
                "size", integer_divide(octet_length("ids"), vocabulary.dtype.itemsize)
            )
        )
        num_tokens = stream_df.agg(F.sum("size")).first()[0] or 0
        layout = TokenShards(
            output_dir,
            vocabulary.dtype.str,
            vocabulary.end_of_text,
            sequence_length,
            sequences_per_shard,
            seed,
            num_tokens,
        )
        shards_per_pass = max(-(-layout.shards // passes), 1)
        for first_shard in range(0, layout.shards, shards_per_pass):
            _write_shard_range(
                _split_at_sequence_boundaries(stream_df, layout),
                layout,
                range(first_shard, min(first_shard + shards_per_pass, layout.shards)),
            )
    manifest = {
        name: value for name, value in asdict(layout).items() if name != "folder"
    }
    (Location(spark, output_dir) / _MANIFEST_FILE).write_text(
        json.dumps(manifest, indent=2)
    )
    return layout
