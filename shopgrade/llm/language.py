"""Compression-based language identification: predict the language whose model encodes a text in the fewest bits.

Each language has a byte-level context tree for prediction by partial matching (PPM), with escape method C and exclusion
(Moffat, "Implementing the PPM Data Compression Scheme", 1990). A byte is encoded in the longest context in which it was
observed, after an escape from each longer context in the tree. The counts are static, so a byte's cost depends only on
the few preceding bytes, and each distinct n-gram in a chunk is scored only once.

An n-gram is packed into an integer: a leading 1, then its bytes, with the predicted byte last. Shifting it right by one
byte gives its context key.

A code length is a sum over contexts, so a model of any size can be applied in parts that each fit in a task: first the
trees of the most frequent contexts, then each slice of the rare ones. Each part takes one pass over the texts, without
shuffling them, and produces one short array per text.
"""

import math
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    explode,
    floor,
    get,
    lit,
    log2,
    shiftright,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shopgrade.llm.runtime import map_chunks, store, apply_text_kernel, sanitize_text
from shopgrade.llm.vectors import matrix_to_lists
from shopgrade.llm.words import lookup_sorted, text_bytes
from shopgrade.operators.relational import evaluate_once, salted_join, union_all
from shopgrade.storage.scratch import scratch_folder, temporary_results

UNDETERMINED = "und"

_CHUNK_BYTES = 2**22
_MAX_ORDER = 6
_ROOT_CONTEXT = 1

# A prime modulus makes the hash depend on every byte of a key, so keys are distributed evenly across slices.
_HASH_MODULUS = 1_000_003


def _truncate_context(ngram: np.ndarray | Column, depth: int) -> np.ndarray | Column:
    """Truncate an n-gram's context to its last `depth` bytes, keeping the predicted byte."""
    return ngram % 256 ** (depth + 1) + 256 ** (depth + 1)


def _extract_ngrams(texts: pa.Array, order: int) -> tuple[pa.Array, np.ndarray]:
    """Return each byte's n-gram and the text offsets. Texts are left-padded with 0xFF, which UTF-8 never uses."""
    data, offsets = text_bytes(texts)
    padded = np.concatenate([np.zeros(8, np.uint8), data])
    ngrams = np.ndarray(len(data), ">i8", padded, offset=1, strides=1).astype(np.int64)
    for position in range(order):
        indices = offsets[:-1] + position
        ngrams[indices[indices < offsets[1:]]] |= -(256 ** (position + 1))
    ngrams &= 256 ** (order + 1) - 1
    ngrams |= 256 ** (order + 1)
    return pa.array(ngrams), offsets


def _sum_ngram_costs(
    texts: pa.Array, order: int, cost_fn: Callable[[np.ndarray], Iterable[np.ndarray]]
) -> np.ndarray:
    """Sum the n-gram costs from `cost_fn` into a matrix with one row per text and one column per language."""
    ngrams, offsets = _extract_ngrams(texts, order)
    encoded = ngrams.dictionary_encode()
    indices = encoded.indices.to_numpy().astype(np.intp)
    non_empty = np.diff(offsets) > 0
    sums = [
        np.add.reduceat(bits[indices], offsets[:-1][non_empty])
        for bits in cost_fn(encoded.dictionary.to_numpy())
    ]
    lengths = np.zeros((len(texts), len(sums)))
    lengths[non_empty] = np.column_stack(sums)
    return lengths


def _assign_slice(key: np.ndarray | Column, num_slices: int) -> np.ndarray | Column:
    return (key % _HASH_MODULUS + _HASH_MODULUS) % _HASH_MODULUS % num_slices


@dataclass(frozen=True)
class _RareContextSlice:
    """One hash partition of the rare contexts, with index `number` out of `slices`.

    `tables` holds each language's sorted keys and their costs in bits, with a trailing 0 for missing keys.
    """

    order: int
    number: int
    slices: int
    tables: list[tuple[np.ndarray, np.ndarray]]

    def added_bits(self, texts: pa.Array) -> pa.Array:
        return matrix_to_lists(_sum_ngram_costs(texts, self.order, self._costs))

    def _costs(self, ngrams: np.ndarray) -> Iterable[np.ndarray]:
        suffixes = np.concatenate(
            [_truncate_context(ngrams, depth) for depth in range(1, self.order + 1)]
        )
        keys = np.concatenate([suffixes, -(suffixes >> 8)])
        in_slice = np.flatnonzero(_assign_slice(keys, self.slices) == self.number)
        unique_keys, inverse = np.unique(keys[in_slice], return_inverse=True)
        for lang_keys, bits in self.tables:
            yield np.bincount(
                in_slice % len(ngrams),
                bits[lookup_sorted(lang_keys, unique_keys)][inverse],
                len(ngrams),
            )


@dataclass(frozen=True)
class ContextTree:
    """One language's sorted n-grams and contexts, with costs in bits. Both cost arrays end in 0 for missing keys."""

    order: int
    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray, order: int) -> Self:
        """Build the tree from sorted n-grams of all depths. A context's escape count is its number of distinct bytes.

        An escape excludes the bytes observed in its context, which scales up the parent's remaining probabilities by a
        constant factor. That factor is folded into the escape cost, so exclusion adds no work at scoring time.
        """
        contexts, context_idx = np.unique(ngrams >> 8, return_inverse=True)
        escapes = np.bincount(context_idx)
        totals = np.bincount(context_idx, counts) + escapes
        probabilities = counts / totals[context_idx]
        parent_probs = np.full(len(ngrams), 1 / 256)
        for depth in range(1, order + 1):
            mask = ngrams // 256 ** (depth + 1) == 1
            parent_probs[mask] = probabilities[
                lookup_sorted(ngrams, _truncate_context(ngrams[mask], depth - 1))
            ]
        escape_bits = -np.log2(
            escapes / totals / (1 - np.bincount(context_idx, parent_probs))
        )
        return cls(
            order,
            ngrams,
            np.append(-np.log2(probabilities), 0),
            contexts,
            np.append(escape_bits, 0),
        )

    def bits(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the exact code length of the last byte of each n-gram."""
        bits = np.zeros(len(ngrams))
        pending = np.arange(len(ngrams))
        for depth in range(self.order, -1, -1):
            keys = _truncate_context(ngrams[pending], depth)
            indices = lookup_sorted(self.grams, keys)
            bits[pending] += self.gram_bits[indices]
            escaped = indices == len(self.grams)
            pending = pending[escaped]
            bits[pending] += self.escape_bits[
                lookup_sorted(self.contexts, keys[escaped] >> 8)
            ]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageIdentifier:
    """One context tree per language, sorted by name, plus optional `rare` contexts split into `slices` partitions."""

    order: int
    trees: dict[str, ContextTree]
    rare: DataFrame | None = None
    slices: int = 0

    def identify(self, documents: DataFrame) -> DataFrame:
        """Add `lang_pred`, `score` and `bits` to every row, overwriting existing columns with those names.

        `bits` is the full text's code length in the predicted language, and `score` is that language's posterior under
        a uniform prior. Ties go to the first language by name. A text that is null or has no letters gets `und`, with
        a score of 0 and null bits, as does every text if the model has no languages. Duplicate rows and all other
        columns are preserved, regardless of column name.
        """
        if self.rare is not None:
            return self._identify_in_parts(documents)
        result = apply_text_kernel(
            self._identify,
            "lang_pred string, score double, bits double",
            "text",
            _CHUNK_BYTES,
        )
        return documents.withColumns(
            {name: result[name] for name in ("lang_pred", "score", "bits")}
        )

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return code lengths in bits, with one row per text and one column per language, using only `trees`."""
        return _sum_ngram_costs(
            texts,
            self.order,
            lambda ngrams: (tree.bits(ngrams) for tree in self.trees.values()),
        )

    def _identify(self, texts: pa.Array) -> pa.Array:
        lengths = self.code_lengths(texts) if self.trees else np.zeros((len(texts), 1))
        identifiable = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        ) & bool(self.trees)
        min_length = lengths.min(axis=1)
        columns = {
            "lang_pred": pa.array([UNDETERMINED, *self.trees]).take(
                identifiable * (lengths.argmin(axis=1) + 1)
            ),
            "score": identifiable / np.exp2(min_length[:, None] - lengths).sum(axis=1),
            "bits": pa.array(min_length, mask=~identifiable),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    def _identify_in_parts(self, documents: DataFrame) -> DataFrame:
        common_model = LanguageIdentifier(self.order, self.trees)

        def score_with_trees(texts: pa.Array) -> pa.Array:
            return pc.if_else(
                pc.match_substring_regex(texts, r"\pL"),
                matrix_to_lists(common_model.code_lengths(texts)),
                None,
            )

        aliases = [f"carried_{i}" for i in range(len(documents.columns))]
        common_bits = apply_text_kernel(
            score_with_trees, "array<double>", "text", _CHUNK_BYTES
        )
        keyed = documents.select(
            "*", common_bits, xxhash64(sanitize_text()), xxhash64("doc_id")
        )
        keyed = keyed.toDF(*aliases, "common", "content", "salt")
        joined = salted_join(
            keyed, self._rare_bits(documents), ["content"], spread_by="salt"
        )
        scored = evaluate_once(
            joined, lengths=zip_with("common", "rare", lambda left, right: left + right)
        )

        languages = lit(list(self.trees))
        lengths = col("lengths")
        min_length = array_min("lengths")
        normalizer = aggregate(
            lengths, lit(0.0), lambda acc, bits: acc + F.pow(2, min_length - bits)
        )
        prediction = coalesce(
            get(languages, array_position(lengths, min_length).cast("int") - 1),
            lit(UNDETERMINED),
        )
        columns = dict(zip(documents.columns, map(col, aliases), strict=True))
        columns |= {
            "lang_pred": prediction,
            "score": zeroifnull(1 / normalizer),
            "bits": min_length,
        }
        return scored.select(*[value.alias(name) for name, value in columns.items()])

    def _rare_bits(self, documents: DataFrame) -> DataFrame:
        """Return the bits that `rare` contexts add to each distinct text per language, keyed by its `content` hash."""
        content_hash = xxhash64(sanitize_text()).alias("content")

        def score_slice(slice_id: int) -> DataFrame:
            entries = (
                self.rare.filter(_assign_slice(col("key"), self.slices) == slice_id)
                .toArrow()
                .sort_by("key")
            )
            entries_by_lang = (
                entries.filter(pc.equal(entries["lang"], language))
                for language in self.trees
            )
            tables = [
                (table["key"].to_numpy(), np.append(table["bits"].to_numpy(), 0))
                for table in entries_by_lang
            ]
            rare_slice = _RareContextSlice(self.order, slice_id, self.slices, tables)
            added_bits = apply_text_kernel(
                rare_slice.added_bits, "array<double>", "text", _CHUNK_BYTES
            )
            return store(
                documents.select(
                    content_hash, added_bits.alias("added")
                ).dropDuplicates(["content"])
            )

        totals = array(*[F.sum(col("added")[i]) for i in range(len(self.trees))]).alias(
            "rare"
        )
        folder = scratch_folder(documents.sparkSession)
        with temporary_results():
            return store(
                union_all(map(score_slice, range(self.slices)))
                .groupBy("content")
                .agg(totals),
                folder,
            )


def _count_ngrams(documents: DataFrame, order: int) -> DataFrame:
    """Count n-grams of all depths per language. Each chunk is pre-aggregated in its task before the shuffle."""

    def count_chunk(chunk: pa.RecordBatch) -> dict:
        languages = chunk["lang"].unique()
        counts_by_lang = [
            _extract_ngrams(
                chunk["text"].filter(pc.equal(chunk["lang"], language)), order
            )[0].value_counts()
            for language in languages
        ]
        ngrams, counts = pa.concat_arrays(counts_by_lang).flatten()
        lang_indices = np.repeat(
            np.arange(len(languages)), list(map(len, counts_by_lang))
        )
        return {"lang": languages.take(lang_indices), "gram": ngrams, "count": counts}

    labelled = documents.select(col("lang").cast("string"), "text").filter(
        col("lang").isNotNull()
    )
    partial_counts = map_chunks(
        labelled, count_chunk, "lang string, gram bigint, count bigint", _CHUNK_BYTES
    )
    suffixes = array(
        *[_truncate_context(col("gram"), depth) for depth in range(order + 1)]
    )
    total = F.sum("count").alias("count")
    max_order_counts = partial_counts.groupBy("lang", "gram").agg(total)
    return (
        max_order_counts.withColumn("gram", explode(suffixes))
        .groupBy("lang", "gram")
        .agg(total)
    )


def _split_contexts(
    counts: DataFrame, max_grams: int
) -> tuple[DataFrame, DataFrame | None]:
    """Split the counts into common contexts, up to `max_grams` n-grams, and rare contexts (None if there are none).

    Contexts are ranked by frequency within their language and are never split. No context is more frequent than its
    parent, so the common contexts form a tree. They always include every language's root.
    """
    context = shiftright("gram", 8)
    lang_sizes = (
        counts.filter(context == _ROOT_CONTEXT)
        .groupBy("lang")
        .agg(F.sum("count").alias("size"))
    )
    if 256 * lang_sizes.count() > max_grams:
        raise ValueError(
            f"max_grams={max_grams} leaves no room for the root contexts of all languages"
        )
    context_count = F.sum("count").over(Window.partitionBy("lang", context))
    rarity = when(context == _ROOT_CONTEXT, -1).otherwise(
        floor(4 * log2(col("size") / context_count))
    )
    binned = counts.join(broadcast(lang_sizes), "lang").withColumn("rarity", rarity)
    histogram = sorted(binned.groupBy("rarity").count().collect())
    num_common_bins = np.searchsorted(
        np.cumsum([bin_size for _, bin_size in histogram]), max_grams, side="right"
    )
    max_rarity = max((level for level, _ in histogram[:num_common_bins]), default=-1)
    is_common = col("rarity") <= max_rarity
    common, rare = (
        binned.filter(condition).select(*counts.columns)
        for condition in (is_common, ~is_common)
    )
    return common, rare if num_common_bins < len(histogram) else None


def _compute_rare_context_costs(
    rare: DataFrame, counts: DataFrame, order: int
) -> DataFrame:
    """Compute, per `lang`, the `bits` that each rare context adds to a byte's cost in the parent context.

    Every byte incurs the escape cost, whose `key` is the negated context. A byte observed in the context also has an
    entry keyed by its n-gram, which cancels the escape and parent costs and adds its cost in the context itself.
    """
    ngram = col("gram")
    context = shiftright("gram", 8)
    context_window = Window.partitionBy("lang", context)
    escapes = count("*").over(context_window)
    total = F.sum("count").over(context_window) + escapes
    probability = col("count") / total
    parents = counts.select(
        "lang", ngram.alias("parent"), probability.alias("in_parent")
    )
    parent = coalesce(
        *[
            when(ngram >= 256 ** (depth + 2), _truncate_context(ngram, depth))
            for depth in reversed(range(order))
        ]
    )
    escape_bits = -log2(escapes / total / (1 - F.sum("in_parent").over(context_window)))
    costs = rare.withColumn("parent", parent).join(parents, ["lang", "parent"])
    costs = costs.withColumns(
        {"escape": escape_bits, "change": log2(col("in_parent") / probability)}
    )
    ngram_costs = costs.select(
        "lang", ngram.alias("key"), (col("change") - col("escape")).alias("bits")
    )
    return ngram_costs.unionByName(
        costs.groupBy("lang", (-context).alias("key")).agg(
            F.max("escape").alias("bits")
        )
    )


def fit_language_identifier(
    documents: DataFrame, order: int = 4, max_grams: int = 2_000_000
) -> LanguageIdentifier:
    """Fit a model with contexts of up to `order` bytes on the full text of every row with a non-null `lang`.

    The trees hold at most `max_grams` counts. Rarer contexts are materialized and applied in slices of about that size,
    which does not affect the results. Duplicate rows are counted each time they occur, and a language with only empty
    texts is omitted from the model.
    """
    if not 0 <= order <= _MAX_ORDER:
        raise ValueError(f"order must lie between 0 and {_MAX_ORDER}")
    folder = scratch_folder(documents.sparkSession)
    with temporary_results():
        counts = store(_count_ngrams(documents, order))
        common, rare = _split_contexts(counts, max_grams)
        common_counts = common.toArrow().sort_by("gram")
        if rare is not None:
            rare = store(_compute_rare_context_costs(rare, counts, order), folder)
    trees = {}
    for language in sorted(common_counts["lang"].unique().to_pylist()):
        lang_counts = common_counts.filter(pc.equal(common_counts["lang"], language))
        trees[language] = ContextTree.from_counts(
            lang_counts["gram"].to_numpy(), lang_counts["count"].to_numpy(), order
        )
    return LanguageIdentifier(
        order, trees, rare, 0 if rare is None else math.ceil(rare.count() / max_grams)
    )
