"""An inverted index from character trigrams to documents, in built-in functions only.

A posting list is cut into *blocks* of 64 consecutive ids, each held as the bits of one integer. So the commonest
trigram is spread over as many keys as the corpus has blocks, and lists are intersected 64 documents at a time.
"""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    array_distinct,
    bit_get,
    bit_or,
    call_function,
    col,
    collect_list,
    exists,
    explode,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    struct,
    transform,
    zeroifnull,
)

from shopgrade.llm.runtime import store, sanitize_text
from shopgrade.llm.trigram_query import MATCH_ALL, TrigramQuery
from shopgrade.operators.relational import evaluate_once

# Texts are read in stretches of this many characters, and two more, so that a long one needs no more memory.
_SEGMENT_LENGTH = 4096


def index_position(doc_id: Column | str) -> Column:
    """A document's place in the index: its id, or 0 if that is null."""
    return zeroifnull(doc_id).cast("bigint")


def _query_bitmap(query: TrigramQuery | str) -> Column:
    """The bits of the documents that satisfy a query, given a block's map of `lists`."""
    if isinstance(query, str):
        return zeroifnull(col("lists")[query])
    terms = [_query_bitmap(term) for term in sorted(query.terms, key=repr)]
    return reduce(
        lambda left, right: (
            left.bitwiseAND(right) if query.all else left.bitwiseOR(right)
        ),
        terms,
    )


@dataclass(frozen=True)
class TrigramIndex:
    """`postings` has the `bits` of each `trigram` and `block`. Without a `vocabulary` it has every trigram."""

    postings: DataFrame
    vocabulary: frozenset[str] | None = None

    def answers(self, query: TrigramQuery) -> bool:
        """Whether the index can rule out any document for a query."""
        return query != MATCH_ALL and (
            self.vocabulary is None or query.trigrams() <= self.vocabulary
        )

    def candidates(self, queries: Sequence[TrigramQuery]) -> DataFrame:
        """The `place` of each document that satisfies any of the queries, with an array of which are `satisfied`.

        Only the postings of the trigrams that the queries name are read, which also bounds the size of a group.
        """
        if not all(map(self.answers, queries)):
            raise ValueError(
                "The index can't answer a query without mandatory trigrams, or with some that it lacks"
            )
        named = sorted(set().union(*[query.trigrams() for query in queries]))
        lists = map_from_entries(collect_list(struct("trigram", "bits")))
        blocks = (
            self.postings.filter(col("trigram").isin(named))
            .groupBy("block")
            .agg(lists.alias("lists"))
        )
        satisfied = transform("answers", lambda bits: bit_get(bits, col("bit")) == 1)
        return (
            evaluate_once(blocks, answers=array(*map(_query_bitmap, queries)))
            .filter(exists("answers", lambda bits: bits != 0))
            .withColumn("bit", explode(sequence(lit(0), lit(63))))
            .select(
                (shiftleft("block", 6) + col("bit")).alias("place"),
                satisfied.alias("satisfied"),
            )
            .filter(array_contains("satisfied", True))
        )


def _trigram_pattern(vocabulary: frozenset[str] | None) -> str:
    """Captures overlapping trigrams, but only those made of the characters that the vocabulary has at each place."""
    if not vocabulary:
        return "(?s)(?=(...))"
    places = [
        sorted(map(ord, set(letters))) for letters in zip(*vocabulary, strict=True)
    ]
    return "(?=([{}][{}][{}]))".format(
        *["".join(rf"\x{{{point:x}}}" for point in points) for points in places]
    )


def build_trigram_index(
    documents: DataFrame,
    vocabulary: Collection[str] | None = None,
    folder: str | None = None,
) -> TrigramIndex:
    """Index the lower-cased trigrams of every whole text, in scratch space or in an empty `folder`.

    An index of all trigrams serves any later pattern, and is about as large as the corpus. One of a `vocabulary` is
    far smaller. Rows that share an id are indexed as one document. Texts of under three characters, null ones and an
    empty table have no postings. Other columns are ignored.
    """
    vocabulary = None if vocabulary is None else frozenset(vocabulary)
    stretches = regexp_extract_all(
        lower(sanitize_text()),
        lit(f"(?s)(?=(.{{3,{_SEGMENT_LENGTH + 2}}})).{{1,{_SEGMENT_LENGTH}}}"),
    )
    trigrams = array_distinct(
        regexp_extract_all("stretch", lit(_trigram_pattern(vocabulary)))
    )
    found = documents.select("doc_id", explode(stretches).alias("stretch")).withColumn(
        "trigram", explode(trigrams)
    )
    if vocabulary is not None:
        found = found.filter(col("trigram").isin(sorted(vocabulary)))
    place = index_position("doc_id")
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), place.bitwiseAND(63).cast("int")
    )
    postings = found.groupBy("trigram", shiftright(place, 6).alias("block")).agg(
        bit_or(bit).alias("bits")
    )
    return TrigramIndex(
        store(postings.sortWithinPartitions("trigram", "block"), folder), vocabulary
    )
