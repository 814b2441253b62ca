"""Tests for scaled sketches, compared with exact shingle sets."""

from itertools import pairwise

import pytest
from pyspark.sql.functions import array, col, explode

from shopgrade.llm.fingerprints import (
    sketch_to_hex,
    estimate_containment,
    estimate_corpus_containment,
    merge_sketches,
    merge_sketches_by_group,
    compute_sketch,
)
from tests.helpers import (
    make_df,
    get_physical_plan,
    collect_rows,
    collect_sorted_tuples,
)
from tests.llm.corpus import (
    make_corpus_df,
    replace_words,
    make_documents,
    random_text,
    random_cjk_text,
    split_words,
)


def get_shingles(text):
    words = [
        word
        for token in split_words((text or "").lower())
        for word in (token if len(token.encode()) > 48 else [token])
    ]
    return {(*words[start : start + 5],) for start in range(max(len(words) - 4, 1))} - {
        ()
    }


def estimates(spark, pairs, fraction):
    pairs_df = make_df(spark, "part string, whole string", pairs)
    return [
        row[0]
        for row in pairs_df.select(
            estimate_containment(
                compute_sketch("part", fraction), compute_sketch("whole", fraction)
            )
        ).collect()
    ]


def test_full_sketches_give_exact_containment(spark):
    text = random_text(1, 60)
    pairs = [
        (text, replace_words(text, {10, 40})),
        (text, text.upper().replace(" ", " \n")),
        ("a b", "a b"),
        ("a b", "a b c"),
    ]
    assert estimates(spark, pairs, 1) == [
        len(get_shingles(a) & get_shingles(b)) / len(get_shingles(a)) for a, b in pairs
    ]


def test_detects_passage_in_100x_longer_text(spark):
    passage = random_text(1, 400)
    book = f"{random_text(2, 20_000)} {random_text(1, 400)} {random_text(3, 20_000)}"
    pairs = [
        (passage, book),
        (f"{passage} {random_text(4, 400)}", book),
        (book, passage),
        (random_text(5, 400), book),
    ]
    assert estimates(spark, pairs, 0.25) == [
        1,
        pytest.approx(0.5, abs=0.1),
        pytest.approx(0.01, abs=0.003),
        0,
    ]


def test_short_and_cjk_texts_match_only_exact_or_near_duplicates(spark):
    short_texts = [random_text(seed, 4) for seed in range(60)]
    cjk_texts = [random_cjk_text(seed, 3000) for seed in range(20)]
    assert set(
        estimates(spark, [*pairwise(short_texts), *pairwise(cjk_texts)], 0.25)
    ) == {0}
    assert set(estimates(spark, [(text, text) for text in short_texts], 0.25)) == {1}
    edited_pairs = [
        (text, text[:2000] + other[:1000]) for text, other in pairwise(cjk_texts)
    ]
    assert estimates(spark, edited_pairs, 0.25) == pytest.approx(
        [2 / 3] * len(edited_pairs), abs=0.06
    )


def test_empty_sketch_is_contained_only_in_empty_sketch(spark):
    assert estimates(spark, [(None, " "), ("", "word"), ("word", None)], 1) == [1, 0, 0]


def test_edge_case_sketches_retain_hashes_below_threshold(odd):
    sketches_df = odd.select(
        "text",
        compute_sketch("text", 1).alias("all"),
        compute_sketch("text", 0.125).alias("kept"),
    )
    assert "Python" not in get_physical_plan(sketches_df)
    for row in collect_rows(
        sketches_df.withColumn("printed", sketch_to_hex(col("kept")))
    ):
        assert len(row["all"]) == len(get_shingles(row["text"]))
        assert row["kept"] == (
            [value for value in row["all"] if value < 2**60]
            or [~value for value in row["all"][:1]]
        )
        assert [int(hex_hash, 16) for hex_hash in row["printed"].split()] == [
            value % 2**64 for value in row["kept"]
        ]


def test_merged_sketches_of_overlapping_halves_match_full_text_sketch(spark):
    words = random_text(1, 300).split()
    texts = [" ".join(part) for part in (words[:154], words[150:], words)]
    df = make_df(spark, "a string, b string, whole string", [texts])
    merged, expected = df.select(
        merge_sketches(compute_sketch("a"), compute_sketch("b")),
        compute_sketch("whole"),
    ).first()
    halves_df = df.select(
        explode(array(compute_sketch("a"), compute_sketch("b"))).alias("sketch")
    )
    assert (
        merged
        == expected
        == [
            value
            for (value,) in collect_sorted_tuples(merge_sketches_by_group(halves_df))
        ]
    )


def test_merges_sketches_with_no_retained_hashes(spark):
    word_lists = [random_text(seed, 7).split() for seed in range(40)]
    df = make_df(
        spark,
        "a string, b string, whole string",
        [map(" ".join, (words[:5], words[1:], words)) for words in word_lists],
    )
    assert df.filter(
        merge_sketches(compute_sketch("a"), compute_sketch("b"))
        != compute_sketch("whole")
    ).isEmpty()


def test_corpus_containment_detects_concatenated_documents(spark, empty):
    def with_sketch(df):
        return df.withColumn("sketch", compute_sketch("text", 1))

    corpus_df = with_sketch(
        make_corpus_df(
            spark,
            make_documents(
                [random_text(1, 104), random_text(2, 104), random_text(2, 104)]
            ),
        )
    )
    queries_df = with_sketch(
        make_corpus_df(
            spark,
            make_documents(
                [
                    f"{random_text(1, 104)} {random_text(2, 104)}",
                    random_text(3, 54),
                    None,
                ]
            ),
        )
    )
    assert collect_sorted_tuples(
        estimate_corpus_containment(queries_df, corpus_df)
    ) == [(0, 204, 200 / 204), (1, 50, 0), (2, 0, 0)]
    assert (
        collect_sorted_tuples(
            estimate_corpus_containment(queries_df, with_sketch(empty)), "containment"
        )
        == [(0,)] * 3
    )
    assert estimate_corpus_containment(with_sketch(empty), corpus_df).isEmpty()
