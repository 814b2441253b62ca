"""Tests for language identification, using a byte-level reference coder and held-out accuracy."""

import math
from collections import Counter, defaultdict
from statistics import fmean
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from shopgrade.llm.language import fit_language_identifier
from shopgrade.llm.runs import run_language_identification
from tests.helpers import collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    document,
    make_documents,
    random_text,
    read_table_rows,
)

MODEL_ORDER = 3
TRAINING_TEXTS = {
    "aa": [random_text(1, 150, "abcdé"), "ab", ""],
    "bb": [random_text(2, 150, "cdefñ"), random_text(3, 20, "cdefñ")],
}


def iter_contexts_and_bytes(text):
    padded = b"\xff" * MODEL_ORDER + text.encode()
    for pos in range(MODEL_ORDER, len(padded)):
        yield [
            padded[pos - depth : pos] for depth in range(MODEL_ORDER, -1, -1)
        ], padded[pos]


def expected_code_length(training_texts, text):
    """Return the code length in bits under PPM method C with exclusion, computed byte by byte."""
    counts = defaultdict(Counter)
    for contexts, byte in (
        step
        for training_text in training_texts
        for step in iter_contexts_and_bytes(training_text)
    ):
        for context in contexts:
            counts[context][byte] += 1
    bits = 0
    for contexts, byte in iter_contexts_and_bytes(text):
        excluded = set()
        for byte_counts in filter(None, map(counts.get, contexts)):
            total = len(byte_counts) + sum(
                count for symbol, count in byte_counts.items() if symbol not in excluded
            )
            bits -= math.log2(byte_counts.get(byte, len(byte_counts)) / total)
            if byte in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        document(0, text, lang)
        for lang, texts in TRAINING_TEXTS.items()
        for text in texts
    ]
    return make_corpus_df(
        spark, [*rows, document(1, "zzzz", lang=None), document(2, None, lang="cc")]
    )


def test_code_lengths_match_reference(labelled):
    texts = [
        random_text(4, 60, "abcdé"),
        "",
        "a",
        random_text(5, 60, "cdefñ"),
        "z漢 abz",
        TRAINING_TEXTS["aa"][0],
    ]
    expected = [
        [
            expected_code_length(training_texts, text)
            for training_texts in TRAINING_TEXTS.values()
        ]
        for text in texts
    ]
    assert fit_language_identifier(labelled, MODEL_ORDER).code_lengths(
        pa.array(texts)
    ) == pytest.approx(np.array(expected))


def test_pruned_trees_respect_max_grams_and_stay_normalized(labelled):
    trees = fit_language_identifier(labelled, MODEL_ORDER, max_grams=600).trees.values()
    assert 100 < sum(len(tree.grams) for tree in trees) <= 600
    for tree in trees:
        for context in (b"abc", b" cd", b"zzc", b"zzz", b"\xff\xff\xff"):
            grams = int.from_bytes(b"\x01" + context + b"\x00") + np.arange(256)
            assert np.exp2(-tree.bits(grams)).sum() == pytest.approx(1)


def test_code_lengths_stay_exact_when_model_exceeds_max_grams(
    spark, labelled, odd, empty
):
    texts = [
        random_text(4, 60, "abcdé"),
        "a",
        "a",
        "cd",
        random_text(5, 60, "cdefñ"),
        "z漢 abz",
        TRAINING_TEXTS["aa"][0],
    ]
    bounded_model = fit_language_identifier(labelled, MODEL_ORDER, max_grams=600)
    actual = collect_sorted_tuples(
        bounded_model.identify(make_corpus_df(spark, make_documents(texts))),
        "doc_id",
        "lang_pred",
        "score",
        "bits",
    )
    for text, (_, language, *metrics) in zip(texts, actual, strict=True):
        code_lengths = {
            lang: expected_code_length(training_texts, text)
            for lang, training_texts in TRAINING_TEXTS.items()
        }
        min_bits = min(code_lengths.values())
        assert language == min(code_lengths, key=code_lengths.get)
        assert metrics == pytest.approx(
            [
                1 / sum(2 ** (min_bits - bits) for bits in code_lengths.values()),
                min_bits,
            ]
        )

    full_model = fit_language_identifier(labelled, MODEL_ORDER)
    actual, expected = (
        collect_rows(model.identify(odd).orderBy("doc_id", "text"))
        for model in (bounded_model, full_model)
    )
    assert actual == [
        row | {name: pytest.approx(row[name]) for name in ("score", "bits")}
        for row in expected
    ]
    assert bounded_model.identify(empty).isEmpty()
    assert bounded_model.slices > 1


def test_ties_are_broken_alphabetically(spark):
    identifier = fit_language_identifier(
        make_corpus_df(spark, [document(0, "same", "zz"), document(1, "same", "aa")])
    )
    assert collect_sorted_tuples(
        identifier.identify(make_corpus_df(spark, make_documents(["sam"]))),
        "lang_pred",
        "score",
    ) == [("aa", 0.5)]


def test_only_edge_case_rows_without_letters_are_undetermined(odd):
    predictions = collect_rows(fit_language_identifier(odd, MODEL_ORDER).identify(odd))
    assert len(predictions) == len(EDGE_CASE_ROWS)
    for row in predictions:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] == row["lang"] and 0.5 <= row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["bits"]) == ("und", 0, None)


def test_empty_training_set_predicts_undetermined(spark, empty):
    identifier = fit_language_identifier(empty)
    assert identifier.identify(empty).isEmpty()
    assert collect_sorted_tuples(
        identifier.identify(make_corpus_df(spark, make_documents(["text"]))),
        "lang_pred",
        "score",
    ) == [("und", 0)]


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    labels = {
        row["doc_id"]: row["lang"]
        for row in read_table_rows(data_dir, "documents")
        if row["text"] and row["lang"]
    }
    held_out = collect_rows(
        run_language_identification(spark, data_dir).filter("held_out")
    )
    doc_ids = [row["doc_id"] for row in read_table_rows(data_dir, "documents")]
    assert sorted(row["doc_id"] for row in held_out) == sorted(
        doc_id for doc_id in doc_ids if crc32(b"%d" % doc_id) % 4 == 2
    )
    assert (
        fmean(
            row["lang_pred"] == labels[row["doc_id"]]
            for row in held_out
            if row["doc_id"] in labels
        )
        >= 0.98
    )
