"""Finding credentials in texts through a trigram index, in built-in functions only.

Each rule's pattern is turned into a query for the trigrams that a match must hold. The index answers it, and the
pattern is run only on the documents that it names. A rule without mandatory trigrams is run on every document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    floor,
    get,
    length,
    lit,
    log2,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from shopgrade.functions.arrays import let, build_struct
from shopgrade.llm.runtime import store, sanitize_text
from shopgrade.llm.trigram_index import (
    TrigramIndex,
    build_trigram_index,
    index_position,
)
from shopgrade.llm.trigram_query import build_trigram_query
from shopgrade.operators.key_filter import key_filter
from shopgrade.operators.relational import evaluate_once


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret: the leftmost, non-overlapping matches of a Java `pattern` that never matches empty text.

    A match is dropped if its group `secret`, by default the whole of it, has fewer than `min_length` characters.
    """

    kind: str
    pattern: str
    secret: int = 0
    min_length: int = 1


# A value assigned to a telling name, a cloud access key id, and a long hexadecimal string.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        secret=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# The published forms of private keys, web tokens, credentials in addresses and headers, and some services' keys.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z0-9 ]{0,20}PRIVATE KEY(?: BLOCK)?-----(?:\s+[A-Za-z0-9+/=]{16,})*+",
    ),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"(?<![a-z])[a-z]{2,12}://[^\s:/@]++:[^\s/@]{3,}+@"),
    SecretRule(
        "authorization",
        r"(?i)authorization[\"']?: ?[\"']?(?:bearer|basic) [A-Za-z0-9+/_.=-]{16,}",
    ),
    SecretRule("github", r"gh[opsur]_[A-Za-z0-9]{36,}|github_pat_\w{22,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google", r"AIza[\w-]{35}"),
)


def _prefix_sums(values: Column) -> Column:
    """The sum of an array up to each element. Each of its log n passes adds the total from twice as far back."""
    passes = sequence(lit(0), floor(log2(size(values))).cast("int"))

    def widen(totals: Column, number: Column) -> Column:
        reach = call_function("shiftleft", lit(1), number)
        return transform(
            totals, lambda total, at: total + zeroifnull(get(totals, at - reach))
        )

    return aggregate(passes, values, widen)


def _match_spans(text: Column, rule: SecretRule, rank: int) -> Column:
    """A rule's spans in a text; null if it has no match. They are placed by the lengths of the matches and the gaps."""
    pattern = lit(rule.pattern)

    def located(matches: Column) -> Column:
        gaps = F.slice(split(text, rule.pattern), 1, size(matches))
        strides = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        secrets = (
            regexp_extract_all(text, pattern, rule.secret) if rule.secret else matches
        )
        spans = zip_with(
            matches,
            let(strides, _prefix_sums),
            lambda match, end: build_struct(
                start=end - length(match), rank=lit(rank), end=end, kind=lit(rule.kind)
            ),
        )
        kept = zip_with(
            spans,
            secrets,
            lambda span, secret: when(length(secret) >= rule.min_length, span),
        )
        return when(size(matches) > 0, array_compact(kept))

    return let(regexp_extract_all(text, pattern, 0), located)


def _apply_rules(
    texts: DataFrame, rules: Sequence[SecretRule], conditions: dict[int, Column]
) -> DataFrame:
    """Run on each text the rules, by their rank, whose condition it meets."""
    none = array().cast("array<struct<start: int, rank: int, end: int, kind: string>>")
    found = [
        coalesce(when(condition, _match_spans(col("text"), rules[rank], rank)), none)
        for rank, condition in conditions.items()
    ]
    in_order = sort_array(concat(none, *found))
    spans = transform(
        in_order,
        lambda span: build_struct(
            kind=span["kind"], start=span["start"], end=span["end"]
        ),
    )
    return evaluate_once(texts, spans=spans).select("doc_id", "spans")


def find_secrets(
    documents: DataFrame,
    rules: Sequence[SecretRule] = RULES,
    index: TrigramIndex | None = None,
) -> DataFrame:
    """A row for each input row: its `doc_id` and the `spans` of its secrets, each a `kind`, `start` and `end`.

    A span is a whole match, counted in code points from 0 and without its end. Spans are ordered by start and then by
    rule, and those of different rules may overlap. Without an `index` of these documents, one is built of just the
    trigrams that the rules need. Only the candidates' texts, and a few others, can cross a shuffle.

    A null or empty text has no spans. Rows with a null or repeated id are each scanned on their own text. Other columns
    are ignored, and an empty table stays empty.
    """
    texts = documents.select("doc_id", sanitize_text().alias("text"))
    queries = [build_trigram_query(rule.pattern) for rule in rules]
    index = index or build_trigram_index(
        documents, set().union(*[query.trigrams() for query in queries])
    )
    indexed = [rank for rank, query in enumerate(queries) if index.answers(query)]
    everywhere = {rank: lit(True) for rank in range(len(rules)) if rank not in indexed}
    if not indexed:
        return _apply_rules(texts, rules, everywhere)

    candidates = store(index.candidates([queries[rank] for rank in indexed]))
    texts = texts.withColumn("place", index_position("doc_id"))
    suspected = key_filter(candidates, ["place"])
    named = {rank: col("satisfied")[number] for number, rank in enumerate(indexed)}
    suspects = suspected.passed(texts).join(candidates, "place", "left")
    return _apply_rules(suspected.failed(texts), rules, everywhere).union(
        _apply_rules(suspects, rules, everywhere | named)
    )


def format_spans(spans: Column) -> Column:
    """Spans as one string of `kind:start:end`, separated by commas."""
    written = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(written, ",")
