"""Tests for secret scanning and its trigram index, compared with Python's `re`. All credentials are fake."""

import random
import re
from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from shopgrade.llm import sql
from shopgrade.llm.runs import secret_spans
from shopgrade.llm.secret_scan import RULES, SecretRule, find_secrets
from shopgrade.llm.trigram_index import build_trigram_index
from shopgrade.llm.trigram_query import MATCH_ALL, build_trigram_query
from tests.helpers import (
    make_arrow_table,
    assert_same_rows,
    query_duckdb,
    get_physical_plan,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    COLUMNS,
    EDGE_CASE_ROWS,
    make_corpus_df,
    document,
    make_documents,
    random_text,
    read_table_rows,
    with_conflicting_columns,
)

# Base rule definitions as (pattern, capture group to measure, minimum group length).
BASE_RULES = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]+", 0, 24),
}
ALL_RULES = {
    rule.kind: (rule.pattern, rule.secret, rule.min_length) for rule in RULES
} | BASE_RULES

# One fake credential per rule kind.
FAKE_SECRETS = {
    "assign": "API_KEY' : 'not-real'",
    "access": "AKIA" + "X" * 16,
    "hex": "0123456789abcdef" * 2,
    "private_key": "-----BEGIN TEST PRIVATE KEY-----\n" + "X" * 20,
    "web_token": ".".join(["eyJ" + "X" * 8] * 3),
    "url_password": "db://user:not-real@",
    "authorization": "Authorization: Bearer " + "X" * 16,
    "github": "ghp_" + "X" * 36,
    "slack": "xoxb-" + "X" * 10,
    "stripe": "sk_live_" + "X" * 16,
    "google": "AIza" + "X" * 35,
}


def find_secret_spans(text, rules=ALL_RULES):
    matches = [
        (match.start(), rule_index, kind, match.end())
        for rule_index, (kind, (pattern, group, min_length)) in enumerate(rules.items())
        for match in re.finditer(pattern, text or "", re.ASCII)
        if len(match[group]) >= min_length
    ]
    return [
        {"kind": kind, "start": start, "end": end}
        for start, _, kind, end in sorted(matches)
    ]


def expected_report(rows):
    def format_spans(spans):
        return ",".join("{kind}:{start}:{end}".format(**span) for span in spans)

    for row in rows:
        base_spans = find_secret_spans(row["text"], BASE_RULES)
        counts = {
            f"n_{kind}": sum(span["kind"] == kind for span in base_spans)
            for kind in BASE_RULES
        }
        digest = sha256(format_spans(base_spans).encode()).hexdigest()
        yield row | counts | {
            "base_sha256": digest,
            "spans": format_spans(find_secret_spans(row["text"])),
        }


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if query.all else any)(
        matches_query(text, term) for term in query.terms
    )


def random_pattern(rng, depth=0):
    def random_atom():
        if depth < 2 and rng.random() < 0.25:
            return f"(?:{'|'.join(random_pattern(rng, depth + 1) for _ in range(rng.randint(1, 3)))})"
        return rng.choice(
            ["a", "b", "c", "A", "ab", "abc", "cba", "[ab]", "[a-c]", "[^a]", ".", "é"]
        )

    quantifiers = ["", "", "", "", "?", "{2}", "{1,2}", "{4}"] + ["*+", "++", "{2,}+"]
    return "".join(
        random_atom() + rng.choice(quantifiers) for _ in range(rng.randint(1, 4))
    )


def test_trigram_query_has_no_false_negatives_for_random_patterns():
    rng, num_pruned = random.Random(5), 0
    texts = [
        "".join(rng.choices(["a", "b", "c", "A", "é", "abc"], k=rng.randint(0, 12)))
        for _ in range(150)
    ]
    for _ in range(600):
        pattern = rng.choice(["", "(?i)", "^", "(?<!a)"]) + random_pattern(rng)
        query = build_trigram_query(pattern)
        pruned_texts = [text for text in texts if not matches_query(text, query)]
        assert not any(re.search(pattern, text) for text in pruned_texts), pattern
        num_pruned += len(pruned_texts)
    assert num_pruned > 0.3 * 600 * len(texts)


def test_queries_require_exactly_the_mandatory_trigrams():
    query = build_trigram_query(r"(?i)(?:api_?key|token)\d+end")
    assert [
        matches_query(text, query)
        for text in ("APIKEY end", "end token", "api_key", "api key end")
    ] == [1, 1, 0, 0]
    assert [
        rule.kind for rule in RULES if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


@pytest.mark.parametrize(
    "pattern",
    ["abc|d", "(?:abc)*", r"\p{L}abc", "[a[b]]cde", "[a-c&&b]cd", "(?iu)secret"],
)
def test_pattern_without_required_trigrams_falls_back_to_match_all(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_index_returns_exactly_the_documents_matching_each_query(spark):
    rows = [
        document(doc_id, random_text(doc_id, 12, "abcD")) for doc_id in range(-100, 100)
    ]
    queries = [
        build_trigram_query(pattern)
        for pattern in ("abcd", "(?:dda|bbb).*ccc", "a[bc]d a")
    ]
    candidates = collect_sorted_tuples(
        build_trigram_index(make_corpus_df(spark, rows)).candidates(queries)
    )
    expected_matches = [
        (row["doc_id"], [matches_query(row["text"], query) for query in queries])
        for row in rows
    ]
    assert candidates == [
        (doc_id, match_flags)
        for doc_id, match_flags in expected_matches
        if any(match_flags)
    ]
    assert 20 < len(candidates) < 180


def test_indexed_rules_scan_only_candidates_and_unindexed_rules_scan_all_rows(spark):
    rules = [SecretRule("indexed", "abcd"), SecretRule("unindexed", "wxyz")]
    stale_index = build_trigram_index(
        make_corpus_df(spark, make_documents(["abcd", ""])), {"abc", "bcd"}
    )
    secrets_df = find_secrets(
        make_corpus_df(spark, make_documents(["abcd wxyz"] * 2)), rules, stale_index
    )
    assert collect_sorted_tuples(secrets_df, "doc_id", "spans.kind") == [
        (0, ["indexed", "unindexed"]),
        (1, ["unindexed"]),
    ]


def test_scan_matches_brute_force_for_edge_cases_and_all_secret_kinds(
    spark, tmp_path, plans
):
    assert [
        [span["kind"] for span in find_secret_spans(text)]
        for text in FAKE_SECRETS.values()
    ] == [[kind] for kind in ALL_RULES]
    texts = [
        *(f"😀é漢 {text} İß" for text in FAKE_SECRETS.values()),
        " ".join(FAKE_SECRETS.values()),
        f"token={FAKE_SECRETS['hex']} secret:{FAKE_SECRETS['access']}",
        "token=token: abcdefg, passwd = short, ſecret=abcdefg, toKen=abcdefg",
        f"{FAKE_SECRETS['access'][:-1]} {'a' * 23} {FAKE_SECRETS['access'].lower()}",
        "😀 token=abcdef " * 30_000,
        *("😀" * offset + FAKE_SECRETS["access"] for offset in range(4092, 4098)),
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *(document(1000 + index, text) for index, text in enumerate(texts)),
        *(
            document(doc_id, FAKE_SECRETS["assign"])
            for doc_id in (None, 0, 1, 1, -(2**63), 2**63 - 1)
        ),
    ]
    pq.write_table(make_arrow_table(COLUMNS, rows), tmp_path / "documents.parquet")
    report_df = secret_spans(spark, str(tmp_path))
    assert_same_rows(report_df, expected_report(rows))
    assert not any(
        keyword in plan
        for plan in [*plans, get_physical_plan(report_df)]
        for keyword in ("Python", "Arrow")
    )


def test_ignores_extra_columns_and_handles_empty_table(spark, empty):
    documents_df = with_conflicting_columns(
        make_corpus_df(spark, make_documents([FAKE_SECRETS["access"]]))
    ).selectExpr("*", "1 AS place")
    assert collect_sorted_tuples(find_secrets(documents_df), "doc_id", "spans.end") == [
        (0, [20])
    ]
    assert find_secrets(empty).collect() == []


def test_sample_corpus_scan_matches_brute_force_and_sql(spark, data_dir):
    report_df = secret_spans(spark, data_dir)
    assert_same_rows(report_df, expected_report(read_table_rows(data_dir, "documents")))
    assert_same_rows(
        report_df.drop("spans"),
        query_duckdb(data_dir, sql.load_query("base_secret_spans"), ["documents"]),
    )
