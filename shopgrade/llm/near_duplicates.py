"""Cluster near-duplicate documents using ProbMinHash LSH banding and exact verification.

1. Exact duplicates are removed, keeping the lowest id.
2. Texts whose signatures match in a band share a bucket, whose lowest id is its *pivot*. All buckets with the same
   pivot form a *candidate group*, so every candidate pair falls within a group, and a text is shuffled once per pivot
   rather than once per band or pair.
3. Each candidate group is split into blocks that fit in a task. Each block is verified together with the pivot and
   yields at most one edge per text, so even a very large group of near duplicates takes linear work.
4. In groups with multiple blocks, shingle counts prune texts with too much unique content to match any other, such as
   those that share only boilerplate. If multiple clusters remain, texts outside the largest one are compared with all
   the others, one pair of blocks at a time. No candidate pair that could match is skipped.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    sha2,
    struct,
    unhex,
    when,
    xxhash64,
)

from shopgrade.llm.probminhash import (
    TOLERANCE,
    hash_bands,
    merge_similar_classes,
    compute_shingles,
    compute_signatures,
)
from shopgrade.llm.runtime import map_chunks, store, apply_text_kernel, sanitize_text
from shopgrade.llm.words import run_indices
from shopgrade.operators.linkage import connected_components_from_edges
from shopgrade.operators.relational import prefilter, salted_join
from shopgrade.storage.scratch import scratch_folder, temporary_results


@dataclass(frozen=True)
class MatchingConfig:
    """Near-duplicate matching settings. A block's capacity is `block_texts` texts or `block_bytes` bytes.

    With the default bands, the LSH false negative rate for a pair at the threshold is about 1 in 200,000.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 40
    band_registers: int = 6
    block_texts: int = 1024
    block_bytes: int = 2**22

    def __post_init__(self) -> None:
        sizes = (
            self.shingle_words,
            self.bands,
            self.band_registers,
            self.block_texts,
            self.block_bytes,
        )
        if not 0 < self.threshold <= 1 or min(sizes) < 1:
            raise ValueError(f"Impossible matching: {self}")

    def load(self, text_col: str) -> Column:
        """Return the bytes of block capacity that a text uses, capped at one full block."""
        min_bytes = -(-self.block_bytes // self.block_texts)
        return least(
            greatest(octet_length(text_col), lit(min_bytes)), lit(self.block_bytes)
        )

    def blocks(self, total_load: Column) -> Column:
        """Return the number of blocks needed to hold `total_load` bytes."""
        return ceil(total_load / self.block_bytes)


def _lsh_buckets(config: MatchingConfig) -> Column:
    def kernel(texts: pa.Array) -> pa.Array:
        signatures = compute_signatures(
            compute_shingles(texts, config.shingle_words),
            config.bands * config.band_registers,
        )
        hashes = hash_bands(signatures, config.bands)
        return pa.ListArray.from_arrays(
            np.arange(len(texts) + 1) * config.bands, hashes.ravel()
        )

    return apply_text_kernel(kernel, "array<bigint>", "text")


def _find_candidate_groups(unique_docs: DataFrame) -> DataFrame:
    """Return each `doc_id` with its `load` and the `pivot` of every bucket that it shares with a lower id."""
    entries = unique_docs.select("doc_id", "load", explode("buckets").alias("bucket"))
    id_ranges = entries.groupBy("bucket").agg(
        F.min("doc_id").alias("pivot"), F.max("doc_id").alias("last")
    )
    shared_buckets = store(id_ranges.filter(col("pivot") < col("last")).drop("last"))
    members = salted_join(
        prefilter(entries, shared_buckets, ["bucket"]),
        shared_buckets,
        ["bucket"],
        spread_by="doc_id",
    )
    return (
        members.filter(col("doc_id") != col("pivot"))
        .select("pivot", "doc_id", "load")
        .distinct()
    )


def _assign_block(num_blocks: Column) -> Column:
    return pmod(xxhash64("doc_id", "pivot"), num_blocks)


def _build_initial_tiles(members: DataFrame, group_sizes: DataFrame) -> DataFrame:
    """Build one tile per block of a candidate group, each including the pivot. Every text starts as its own cluster."""
    sized_members = salted_join(members, group_sizes, ["pivot"], spread_by="doc_id")
    pivots = group_sizes.select(
        "pivot",
        col("pivot").alias("doc_id"),
        explode(sequence(lit(0), col("blocks") - 1)),
    )
    tiles = sized_members.select(
        "pivot", "doc_id", _assign_block(col("blocks")).alias("tile")
    ).union(pivots)
    return tiles.withColumn("class_id", col("doc_id"))


def _find_unmatchable_ids(texts: DataFrame, config: MatchingConfig) -> DataFrame:
    """Return ids that cannot match any other of `texts`, using shared shingle weight as a similarity upper bound."""

    def kernel(chunk: pa.RecordBatch) -> dict:
        hashes, weights, offsets = compute_shingles(chunk["text"], config.shingle_words)
        return {
            "doc_id": chunk["doc_id"].take(run_indices(offsets)),
            "shingle": hashes,
            "weight": weights,
        }

    unique_shingles = (
        map_chunks(texts, kernel, "doc_id bigint, shingle bigint, weight double")
        .groupBy("shingle")
        .agg(
            count("*").alias("holders"),
            F.max("doc_id").alias("doc_id"),
            F.max("weight").alias("weight"),
        )
        .filter(col("holders") == 1)
    )
    weights = texts.select("doc_id", lit(1.0).alias("weight")).union(
        unique_shingles.select("doc_id", -col("weight"))
    )
    shared_weights = weights.groupBy("doc_id").agg(F.sum("weight").alias("shared"))
    return shared_weights.filter(col("shared") < config.threshold - TOLERANCE).select(
        "doc_id"
    )


def _build_remaining_tiles(members: DataFrame, config: MatchingConfig) -> DataFrame:
    """Pair each block of members outside a candidate group's largest cluster (`core`) with every other block."""
    clusters = members.groupBy("pivot", "class_id").agg(F.sum("load").alias("load"))
    largest = F.max(struct("load", "class_id"))
    group_stats = clusters.groupBy("pivot").agg(
        count("*").alias("classes"),
        largest["class_id"].alias("core"),
        config.blocks(largest["load"]).alias("core_blocks"),
        config.blocks(F.sum("load") - largest["load"]).alias("stray_blocks"),
    )
    in_core = col("class_id") == col("core")
    non_core_blocks = col("stray_blocks")
    block = col("block")
    other_block = col("other")
    total_blocks = non_core_blocks + col("core_blocks")
    return (
        salted_join(
            members,
            group_stats.filter(col("classes") > 1),
            ["pivot"],
            spread_by="doc_id",
        )
        .withColumn(
            "block",
            when(
                in_core, non_core_blocks + _assign_block(col("core_blocks"))
            ).otherwise(_assign_block(non_core_blocks)),
        )
        .withColumn(
            "other",
            explode(
                sequence(
                    lit(0), when(in_core, non_core_blocks).otherwise(total_blocks) - 1
                )
            ),
        )
        .filter(block != other_block)
        .withColumn(
            "tile",
            least(block, other_block) * total_blocks + greatest(block, other_block),
        )
        .select("pivot", "doc_id", "tile", "class_id")
    )


def _verify_candidate_edges(
    tiles: DataFrame, texts: DataFrame, config: MatchingConfig
) -> DataFrame:
    """Return a (`node`, `parent`) edge for each cluster that merges into one with a lower id within a tile."""

    def verify_tile(tile: pa.Table) -> pa.Table:
        old_ids = tile["class_id"].to_numpy()
        new_ids = merge_similar_classes(
            compute_shingles(tile["text"].combine_chunks(), config.shingle_words),
            old_ids,
            config.threshold,
        )
        return pa.table(
            {"node": old_ids[old_ids != new_ids], "parent": new_ids[old_ids != new_ids]}
        )

    candidate_texts = prefilter(texts, tiles, ["doc_id"]).distinct()
    return (
        tiles.join(candidate_texts, "doc_id")
        .groupBy("pivot", "tile")
        .applyInArrow(verify_tile, "node bigint, parent bigint")
    )


def _with_class_id(df: DataFrame, components: DataFrame) -> DataFrame:
    joined = df.join(components, col("doc_id") == col("node"), "left")
    return joined.select(*df.columns, coalesce("parent", "doc_id").alias("class_id"))


def _find_duplicate_components(
    unique_docs: DataFrame, texts: DataFrame, config: MatchingConfig
) -> DataFrame:
    members = store(_find_candidate_groups(unique_docs))
    group_sizes = members.groupBy("pivot").agg(
        config.blocks(F.sum("load")).alias("blocks")
    )
    components = connected_components_from_edges(
        store(
            _verify_candidate_edges(
                store(_build_initial_tiles(members, group_sizes)), texts, config
            )
        )
    )
    large_groups = salted_join(
        members, group_sizes.filter(col("blocks") > 1), ["pivot"], spread_by="doc_id"
    )
    large_groups = store(_with_class_id(large_groups, components))
    if large_groups.isEmpty():
        return components
    unmatchable_ids = _find_unmatchable_ids(
        store(prefilter(texts, large_groups, ["doc_id"])), config
    )
    remaining_tiles = store(
        _build_remaining_tiles(
            store(large_groups.join(unmatchable_ids, "doc_id", "left_anti")), config
        )
    )
    return connected_components_from_edges(
        components.union(store(_verify_candidate_edges(remaining_tiles, texts, config)))
    )


def cluster_near_duplicates(
    documents: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Assign each `doc_id` a `class_id`: the lowest id in its connected component of near duplicates.

    Two texts are near duplicates if the probability Jaccard similarity of their weighted word shingles is at least the
    threshold. Case and whitespace are normalized, a text shorter than a shingle matches only identical texts, and all
    null and blank texts form one cluster. Rows with a null id are dropped and duplicate rows are collapsed; an id with
    several distinct texts gets one row per cluster they belong to. Other columns are ignored, and empty input gives
    empty output.
    """
    texts = documents.select(
        col("doc_id").cast("bigint"), sanitize_text().alias("text")
    ).dropna(subset="doc_id")
    folder = scratch_folder(documents.sparkSession)
    with temporary_results():
        hashed = store(
            texts.select(
                "doc_id",
                unhex(sha2("text", 256)).alias("digest"),
                config.load("text").alias("load"),
                _lsh_buckets(config).alias("buckets"),
            )
        )
        canonical_ids = hashed.groupBy("digest").agg(F.min("doc_id").alias("doc_id"))
        unique_docs = store(
            hashed.join(canonical_ids, ["digest", "doc_id"], "left_semi")
        )
        clusters = _with_class_id(
            canonical_ids, _find_duplicate_components(unique_docs, texts, config)
        ).drop("doc_id")
        assignments = salted_join(
            hashed.select("doc_id", "digest").distinct(),
            clusters,
            ["digest"],
            spread_by="doc_id",
        )
        return store(assignments.select("doc_id", "class_id").distinct(), folder)


def drop_near_duplicates(
    documents: DataFrame, config: MatchingConfig = MatchingConfig()
) -> DataFrame:
    """Keep the document with the lowest id in each cluster, with all its columns. Duplicate rows are kept once."""
    canonical_ids = cluster_near_duplicates(documents, config).filter(
        col("doc_id") == col("class_id")
    )
    return documents.join(
        canonical_ids, documents["doc_id"] == canonical_ids["doc_id"], "left_semi"
    ).dropDuplicates(["doc_id", "text"])
