"""Scaled sketches of documents, in built-in functions only.

A sketch keeps every shingle whose hash falls into a fixed fraction of the hash range (Irber et al., "Lightweight
compositional analysis of metagenomes with FracMinHash", 2022). It grows with the text, so a paragraph's sketch is a
subset of the sketch of the book that quotes it, and the sketch of a collection is the union of its members' sketches.
Only sketches made with the same parameters can be compared.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    array_union,
    bitwise_not,
    coalesce,
    col,
    count,
    exists,
    explode,
    explode_outer,
    flatten,
    get,
    greatest,
    lit,
    lower,
    octet_length,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shopgrade.functions.arrays import let
from shopgrade.llm.runtime import sanitize_text
from shopgrade.operators.relational import salted_join

# A run of more bytes than this without white space is no word, and each of its characters counts as one.
_MAX_WORD_LENGTH = 48


def _words(text: Column | str) -> Column:
    def is_long(run: Column) -> Column:
        return octet_length(run) > _MAX_WORD_LENGTH

    def cut(runs: Column) -> Column:
        parts = transform(
            runs, lambda run: when(is_long(run), split(run, "")).otherwise(array(run))
        )
        return when(exists(runs, is_long), flatten(parts)).otherwise(runs)

    return array_remove(let(split(lower(sanitize_text(text)), r"\s+"), cut), "")


def _hashes_or_fallback(hashes: Column, stand_in: Column) -> Column:
    return let(
        hashes,
        lambda own: when(size(own) > 0, own).otherwise(array_compact(array(stand_in))),
    )


def compute_sketch(
    text: Column | str, fraction: float = 0.25, shingle_words: int = 5
) -> Column:
    """The sorted distinct 63-bit hashes of a text's word shingles that lie in the lowest `fraction` of their range.

    Case and the amount of white space are ignored, and text written without spaces is shingled by characters. A text
    with fewer words than a shingle is one shingle. If none of a text's few hashes is low enough, its sketch is the
    complement of the lowest, which is negative. So only a null or blank text has an empty sketch. Estimates from `k`
    retained hashes have a standard error of at most `0.5 / sqrt(k)`; the default suits texts of a few hundred words.
    """
    if not 0 < fraction <= 1 or shingle_words < 1:
        raise ValueError(
            "fraction must lie in (0, 1] and shingle_words must be at least 1"
        )
    highest = int(fraction * 2**63) - 1

    def retained(words: Column) -> Column:
        def shingle(first: Column) -> Column:
            return shiftrightunsigned(
                xxhash64(*[get(words, first + k) for k in range(shingle_words)]), 1
            )

        hashes = transform(
            sequence(lit(0), greatest(size(words) - shingle_words, lit(0))), shingle
        )
        return when(size(words) > 0, let(hashes, below_threshold)).otherwise(array())

    def below_threshold(hashes: Column) -> Column:
        return _hashes_or_fallback(
            F.filter(hashes, lambda value: value <= highest),
            bitwise_not(array_min(hashes)),
        )

    return sort_array(
        array_distinct(
            let(transform(_words(text), lambda word: xxhash64(word)), retained)
        )
    )


def merge_sketches(left: Column, right: Column) -> Column:
    """The sketch of two texts taken together."""

    def merged(both: Column) -> Column:
        return _hashes_or_fallback(
            F.filter(both, lambda value: value >= 0), array_max(both)
        )

    return sort_array(let(array_union(left, right), merged))


def estimate_containment(part: Column, whole: Column) -> Column:
    """Estimate from their sketches what share of the shingles of one text occur in another, whatever their sizes.

    A blank text is contained in another blank one, and in no other.
    """
    shared = try_divide(size(array_intersect(part, whole)), size(part))
    return coalesce(shared, (size(whole) == 0).cast("double"))


def sketch_to_hex(hashes: Column) -> Column:
    """A sketch as a string: its hashes in hexadecimal, separated by spaces."""
    return array_join(transform(hashes, lambda value: F.hex(value)), " ")


def merge_sketches_by_group(sketches: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Merge the column `sketch` within each group. A group's sketch may be huge, so each `hash` gets a row."""
    return sketches.select(*by, explode("sketch").alias("hash")).distinct()


def estimate_corpus_containment(sketches: DataFrame, corpus: DataFrame) -> DataFrame:
    """Estimate for each `doc_id` what share of its shingles occur anywhere in a corpus. Both have a column `sketch`.

    Returns `doc_id`, the number of `hashes` that the estimate rests on, and `containment`, which is 0 without any.
    Rows that share an id, null included, are merged first.
    """
    probes = sketches.select("doc_id", explode_outer("sketch").alias("hash")).distinct()
    known = merge_sketches_by_group(corpus).withColumn("found", lit(True))
    return (
        salted_join(probes, known, ["hash"], spread_by="doc_id", how="left")
        .groupBy("doc_id")
        .agg(count("hash").alias("hashes"), count("found").alias("found"))
        .select(
            "doc_id",
            "hashes",
            (col("found") / greatest("hashes", lit(1))).alias("containment"),
        )
    )
