"""Detect benchmark items in a corpus, including copies with substituted numbers, units and names.

Items and documents are normalized to templates and joined on the hashes of their sliding windows. The windows that a
document shares with an item at the same offset form an alignment. An alignment is a match if it covers enough of the
item and fills the slots consistently: item values must map one-to-one to document values.

Only a *seed* can start an alignment: a low-frequency window with at least one literal word. A slot-only window would
match every list of numbers, and one from a shared instruction would pair a document with every item that uses it.
Such windows are compared only at the offsets found by seeds, and boilerplate is not evidence for any specific item.

A second, literal tokenization without slots goes through the same join. It catches copies where names can't be
detected, such as all-caps text, and items that are too short or too numeric to have a distinctive template.
"""

from dataclasses import dataclass
from hashlib import blake2b
from itertools import pairwise, product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from shopgrade.functions.arrays import build_struct
from shopgrade.llm.runtime import map_chunks, store
from shopgrade.llm.templates import (
    LINE_BREAK,
    SENTENCE_BREAK,
    TokenizedTexts,
    tokenize_literal_and_template,
)
from shopgrade.llm.words import window_hashes
from shopgrade.operators.relational import salted_join, top_n_by
from shopgrade.storage.scratch import scratch_folder, temporary_results

_WINDOW_COLUMNS = (
    "id bigint, content bigint, form bigint, templated boolean, alone boolean, hash bigint, position int, length int, "
    "fillers array<bigint>, literal_words int"
)
_ALIGNMENT_KEYS = (
    "id",
    "content",
    "item_id",
    "item_content",
    "templated",
    "item_length",
    "own_length",
    "offset",
)
_WINDOW_JOIN_KEYS = ("templated", "alone", "hash")

# Minimum window width at which a line break or a leading capital letter counts as a sentence boundary. A shorter
# window could be the end of a wrapped line, or a name.
_TOKENS_PER_LINE = 3
_BLOOM_BITS_PER_WINDOW = 1024
_MAX_BLOOM_BITS = 2**28
_BLOOM_HASH_SHIFTS = (0, 32)


@dataclass(frozen=True)
class ContaminationCriteria:
    """Thresholds for flagging a document as contaminated.

    Matching windows of `window` tokens must cover either `min_tokens` tokens or a `min_coverage` fraction of an item,
    and at least `min_literal_words` of the covered tokens must be literals rather than slots. `min_consistency` is the
    minimum fraction of slot value mappings that are one-to-one.

    Text shared by more than `max_sharers` items is treated as boilerplate and excluded from these metrics. An item
    that consists only of boilerplate must match in full.

    An item shorter than a window must also match in full. With fewer than `min_embedded_words` literal words, it is
    indistinguishable from a fragment of an ordinary sentence, so it matches only as a standalone sentence or line. In
    that case its template needs only `min_lone_words` literal words.
    """

    window: int = 8
    min_tokens: int = 13
    min_coverage: float = 0.7
    min_consistency: float = 0.8
    min_literal_words: int = 3
    max_sharers: int = 8
    min_embedded_words: int = 4
    min_lone_words: int = 2


class _WindowType(NamedTuple):
    """A window's tokenization (template or literal), whether it must be a standalone sentence, and its width."""

    templated: bool
    alone: bool
    width: int


def _hash_templates(tokenized: TokenizedTexts) -> np.ndarray:
    """Hash each text's symbols and its pattern of equal slots. Texts with the same hash match the same documents."""

    def hash_template(start: int, end: int) -> bytes:
        _, first_indices, inverse = np.unique(
            tokenized.fillers[start:end], return_index=True, return_inverse=True
        )
        return blake2b(
            tokenized.symbols[start:end].tobytes() + first_indices[inverse].tobytes(),
            digest_size=8,
        ).digest()

    return np.frombuffer(
        b"".join(hash_template(*span) for span in pairwise(tokenized.bounds)), np.int64
    )


def _extract_batch_windows(
    batch: pa.RecordBatch,
    tokenized: TokenizedTexts,
    window_type: _WindowType,
    bloom_filter: np.ndarray | None,
) -> pa.Table:
    """Return the windows that pass the optional Bloom filter, dropping texts where none of them has a literal word."""
    hashes, starts = window_hashes(
        tokenized.symbols, tokenized.bounds, window_type.width
    )
    hashes = hashes.view(np.int64)
    for shift in () if bloom_filter is None else _BLOOM_HASH_SHIFTS:
        bit_indices = (hashes >> shift) & (64 * len(bloom_filter) - 1)
        hits = np.flatnonzero(
            (bloom_filter[bit_indices >> 6] >> (bit_indices & 63)) & 1
        )
        hashes, starts = hashes[hits], starts[hits]
    if window_type.alone:
        break_before = tokenized.breaks[starts]
        break_after = tokenized.breaks[starts + window_type.width]
        is_standalone = np.minimum(break_before, break_after) == SENTENCE_BREAK
        if window_type.width >= _TOKENS_PER_LINE:
            is_standalone = (
                (break_before >= LINE_BREAK) | tokenized.is_capitalised[starts]
            ) & (break_after >= LINE_BREAK)
        hashes = hashes[is_standalone]
        starts = starts[is_standalone]
    fillers = tokenized.fillers[starts[:, None] + np.arange(window_type.width)].view(
        np.int64
    )
    text_indices = np.searchsorted(tokenized.bounds, starts, side="right") - 1
    literal_counts = window_type.width - np.count_nonzero(fillers, axis=1)
    columns = {
        **{name: batch[name].take(text_indices) for name in ("id", "content", "form")},
        "templated": np.full(len(text_indices), window_type.templated),
        "alone": np.full(len(text_indices), window_type.alone),
        "hash": hashes,
        "position": starts - tokenized.bounds[text_indices],
        "length": np.diff(tokenized.bounds)[text_indices],
        "fillers": pa.ListArray.from_arrays(
            np.arange(len(text_indices) + 1) * window_type.width, fillers.ravel()
        ),
        "literal_words": literal_counts,
    }
    return pa.table(columns).filter(
        np.isin(text_indices, text_indices[literal_counts > 0])
    )


def _extract_windows(
    texts: DataFrame,
    id_column: str,
    window_types: list[_WindowType],
    bloom_filter: np.ndarray | None = None,
) -> DataFrame:
    """Extract windows of the given types. The template hash `form` is computed only for items (no Bloom filter)."""

    def process_batch(batch: pa.RecordBatch) -> dict:
        tables = []
        for templated, tokenized in enumerate(
            tokenize_literal_and_template(batch["text"].to_pylist())
        ):
            template_hashes = (
                _hash_templates(tokenized)
                if bloom_filter is None
                else np.zeros(len(batch), np.int64)
            )
            hashed_batch = batch.append_column("form", pa.array(template_hashes))
            tables += [
                _extract_batch_windows(
                    hashed_batch, tokenized, window_type, bloom_filter
                )
                for window_type in window_types
                if window_type.templated == templated
            ]
        table = pa.concat_tables(tables)
        return {name: table[name].combine_chunks() for name in table.column_names}

    input_df = texts.select(
        col(id_column).cast("bigint").alias("id"),
        xxhash64("text").alias("content"),
        "text",
    )
    return map_chunks(input_df, process_batch, _WINDOW_COLUMNS)


def _with_item_frequency(windows: DataFrame) -> DataFrame:
    """Add `sharers`: the distinct items containing the exact window or, if more, the templates containing its hash."""
    windows = windows.withColumn("values", xxhash64("fillers"))
    with_counts = windows
    for keys, count_column in (
        ([*_WINDOW_JOIN_KEYS, "values"], "content"),
        (list(_WINDOW_JOIN_KEYS), "form"),
    ):
        counts = (
            windows.groupBy(keys)
            .agg(F.count_distinct(count_column).alias(f"{count_column}s"))
            .filter(f"{count_column}s > 1")
        )
        with_counts = store(
            salted_join(with_counts, counts, keys, spread_by="content", how="left")
        )
    return with_counts.withColumn("sharers", greatest("contents", "forms", lit(1)))


def _build_item_windows(
    benchmark: DataFrame, criteria: ContaminationCriteria
) -> DataFrame:
    """Build the benchmark windows to search for, each with an `is_seed` flag and its range of non-boilerplate tokens.

    The range is [`own_from`, `own_until`), and `own_length` is the item's total number of non-boilerplate tokens.
    """
    width = F.size("fillers")
    position = col("position")
    full_width = criteria.window
    window_types = [
        _WindowType(templated, False, size)
        for templated, size in product((False, True), range(1, full_width + 1))
    ]
    has_enough_literals = ~col("templated") | (
        col("literal_words") >= criteria.min_lone_words
    )
    windows = _extract_windows(benchmark, "item_id", window_types).filter(
        (width == full_width) | ((width == col("length")) & has_enough_literals)
    )
    requires_standalone = (width < full_width) & (
        col("literal_words") < criteria.min_embedded_words
    )
    windows = store(windows.withColumn("alone", requires_standalone).distinct())

    # Keep one representative item per template, so that items sharing a template don't cause join fan-out.
    template_key = when(col("templated"), col("form"))
    item_key = struct("templated", "id", "content")
    item_templates = windows.filter(position == 0).select(
        template_key.alias("family"), item_key.alias("item")
    )
    representatives = top_n_by(
        item_templates.filter(isnotnull("family")), ["family"], ["item"], 1, "place"
    ).drop("place")
    selected_items = item_templates.filter(isnull("family")).union(representatives)

    item_spec = Window.partitionBy("templated", "id", "content").orderBy(position)
    full_item_spec = item_spec.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    boilerplate_position = when(col("sharers") > criteria.max_sharers, position)
    prev_boilerplate_position = F.max(boilerplate_position).over(
        item_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    seed_rank = when(col("literal_words") > 0, struct("sharers", "position"))
    annotations = {
        "is_seed": seed_rank.isNotNull()
        & (
            boilerplate_position.isNull()
            | (seed_rank == F.min(seed_rank).over(full_item_spec))
        ),
        "own_from": zeroifnull(F.max(boilerplate_position).over(item_spec) + width),
        "own_until": coalesce(
            F.min(boilerplate_position).over(item_spec.orderBy(position.desc())),
            "length",
        ),
        "newly_shared": when(
            boilerplate_position.isNotNull(),
            least(width, position - prev_boilerplate_position),
        ).otherwise(0),
    }
    annotated = (
        _with_item_frequency(windows)
        .join(selected_items, item_key == col("item"), "left_semi")
        .withColumns(annotations)
    )
    return annotated.withColumn(
        "own_length", col("length") - F.sum("newly_shared").over(full_item_spec)
    )


def _build_bloom_filter(item_windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter (at most 32 MiB) of the item windows, to drop most other windows before the shuffle."""
    num_bits = min(
        1 << (_BLOOM_BITS_PER_WINDOW * (item_windows.count() + 1)).bit_length(),
        _MAX_BLOOM_BITS,
    )
    bit_indices = array(
        *[
            shiftright("hash", shift).bitwiseAND(num_bits - 1)
            for shift in _BLOOM_HASH_SHIFTS
        ]
    )
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (col("bit") % 64).cast("int")
    )
    words = (
        item_windows.select(explode(bit_indices).alias("bit"))
        .groupBy(shiftright("bit", 6))
        .agg(bit_or(mask))
        .toArrow()
    )
    bloom_filter = np.zeros(num_bits // 64, np.int64)
    bloom_filter[words[0].to_numpy()] = words[1].to_numpy()
    return bloom_filter


def _match_windows(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the seed matches between documents and items, plus the non-seed matches at each seed's `offset`."""
    column_mapping = {
        name: f"item_{name}"
        for name in ("id", "content", "position", "length", "fillers")
    }
    item_windows = item_windows.withColumnsRenamed(column_mapping)
    is_seed = col("is_seed")
    item_columns = ["item_position", "item_fillers", "own_from", "own_until"]
    columns = [*_ALIGNMENT_KEYS, *item_columns, "fillers"]
    seed_matches = salted_join(
        doc_windows, item_windows.filter(is_seed), _WINDOW_JOIN_KEYS, spread_by="id"
    )
    seed_matches = store(
        seed_matches.withColumn(
            "offset", col("position") - col("item_position")
        ).select(*columns)
    )

    item_keys = ["item_content", "templated"]
    non_seed_windows = (
        item_windows.filter(~is_seed)
        .select(*item_keys, *item_columns, "hash")
        .distinct()
    )
    # Wrap the key in a struct to make the join null-safe for ids.
    doc_key = struct("id", "content", "templated")
    expected = salted_join(
        seed_matches.select(*_ALIGNMENT_KEYS).distinct(),
        non_seed_windows,
        item_keys,
        spread_by="id",
    ).withColumns(
        {"document": doc_key, "position": col("item_position") + col("offset")}
    )
    actual = doc_windows.select(
        doc_key.alias("document"), "position", "hash", "fillers"
    )
    return seed_matches.unionByName(
        expected.join(actual, ["document", "position", "hash"]).select(*columns)
    )


def _compute_alignments(doc_windows: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Join the windows and compute metrics per alignment. An alignment has at most as many windows as its item."""

    def build_token_pair(item_filler: Column, index: Column) -> Column:
        position = col("item_position") + index
        is_item_specific = (position >= col("own_from")) & (position < col("own_until"))
        return build_struct(
            at=position,
            is_own=is_item_specific,
            was=item_filler,
            now=get("fillers", index),
        )

    token_pairs = transform("item_fillers", build_token_pair)
    alignments = (
        _match_windows(doc_windows, item_windows)
        .groupBy(*_ALIGNMENT_KEYS)
        .agg(array_distinct(flatten(collect_list(token_pairs))).alias("tokens"))
    )

    def count_distinct(values: Column) -> Column:
        return F.size(array_distinct(values))

    slots = col("slots")
    num_one_to_one = least(count_distinct(slots["was"]), count_distinct(slots["now"]))
    num_mappings = count_distinct(
        transform(slots, lambda slot: xxhash64(slot["was"], slot["now"]))
    )
    return alignments.withColumn(
        "slots", F.filter("tokens", lambda token: token["was"] != 0)
    ).select(
        col("id").alias("doc_id"),
        "content",
        "item_id",
        (F.size("tokens") / col("item_length")).alias("coverage"),
        F.size("tokens").alias("matched_tokens"),
        "templated",
        "item_length",
        "own_length",
        F.size(F.filter("tokens", lambda token: token["is_own"])).alias("own_tokens"),
        (F.size("tokens") - F.size(slots)).alias("literal_words"),
        F.size(F.filter(slots, lambda slot: slot["was"] != slot["now"])).alias(
            "changed_slots"
        ),
        coalesce(try_divide(num_one_to_one, num_mappings), lit(1.0)).alias(
            "consistency"
        ),
    )


def _meets_criteria(criteria: ContaminationCriteria) -> Column:
    """Return a predicate that is true for alignments that meet the contamination criteria."""
    specific_tokens = col("own_tokens")
    specific_length = col("own_length")
    coverage = col("coverage")
    has_total_overlap = (col("matched_tokens") >= criteria.min_tokens) | (
        coverage >= criteria.min_coverage
    )
    has_specific_coverage = (
        specific_tokens / specific_length >= criteria.min_coverage
    ) & (has_total_overlap | (specific_tokens >= criteria.window))
    has_enough_overlap = when(specific_length == 0, coverage == 1).otherwise(
        (specific_tokens >= criteria.min_tokens) | has_specific_coverage
    )
    is_short = col("item_length") < criteria.window
    has_enough_literals = (
        ~col("templated")
        | is_short
        | (col("literal_words") >= criteria.min_literal_words)
    )
    return (
        has_enough_overlap
        & has_enough_literals
        & (col("consistency") >= criteria.min_consistency)
    )


def find_benchmark_matches(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Find the best alignment for each document and each item it contains. `benchmark` needs `item_id` and `text`.

    Returns `doc_id`, `content` (a hash of the text), `item_id`, the item's `coverage`, `matched_tokens`, and the number
    of `changed_slots` among them. If items share a template, a copy with different values reports only the lowest id.

    Null ids are preserved, null and empty texts never match, and duplicate rows in either input count once. Other
    columns are ignored. The benchmark can be any size, since only a size-bounded Bloom filter is broadcast.
    """
    output_dir = scratch_folder(documents.sparkSession)
    with temporary_results():
        item_windows = store(_build_item_windows(benchmark, criteria))
        width = F.size("fillers")
        short_window_types = (
            item_windows.filter(width < criteria.window)
            .select("templated", "alone", width)
            .distinct()
            .collect()
        )
        window_types = [
            _WindowType(templated, False, criteria.window)
            for templated in (False, True)
        ]
        window_types += [_WindowType(*row) for row in short_window_types]
        doc_windows = store(
            _extract_windows(
                documents, "doc_id", window_types, _build_bloom_filter(item_windows)
            ).distinct()
        )

        best = F.max(
            struct(
                "coverage", (-col("changed_slots")).alias("sameness"), "matched_tokens"
            )
        )
        matches = (
            _compute_alignments(doc_windows, item_windows)
            .filter(_meets_criteria(criteria))
            .groupBy("doc_id", "content", "item_id")
            .agg(
                best["coverage"].alias("coverage"),
                best["matched_tokens"].alias("matched_tokens"),
                (-best["sameness"]).alias("changed_slots"),
            )
        )
        return store(matches, output_dir)


def build_contamination_report(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return one row per input row with `doc_id`, `contaminated`, the matched `item_ids` and the highest `coverage`.

    `reparameterised` is true if any matched item appears with slot values that differ from the benchmark's.
    """
    matches = (
        find_benchmark_matches(documents, benchmark, criteria)
        .groupBy("doc_id", "content")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max("coverage").alias("coverage"),
            bool_or(col("changed_slots") > 0).alias("reparameterised"),
        )
    )
    doc_keys = documents.select("doc_id", xxhash64("text").alias("content"))
    join_condition = doc_keys["doc_id"].eqNullSafe(matches["doc_id"]) & (
        doc_keys["content"] == matches["content"]
    )
    return doc_keys.join(matches, join_condition, "left").select(
        doc_keys["doc_id"],
        col("coverage").isNotNull().alias("contaminated"),
        coalesce("item_ids", array()).alias("item_ids"),
        zeroifnull("coverage").alias("coverage"),
        coalesce("reparameterised", lit(False)).alias("reparameterised"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    criteria: ContaminationCriteria = ContaminationCriteria(),
) -> DataFrame:
    """Return the rows that contain no benchmark item, unchanged. An empty benchmark keeps every row."""
    matches = find_benchmark_matches(documents, benchmark, criteria).select(
        "doc_id", "content"
    )
    join_condition = documents["doc_id"].eqNullSafe(matches["doc_id"]) & (
        xxhash64(documents["text"]) == matches["content"]
    )
    return documents.join(matches, join_condition, "left_anti")
