"""Tests for the quality classifier's gradients, attention and held-out accuracy."""

import math
from itertools import pairwise
from statistics import fmean
from zlib import crc32

import numpy as np
import pytest

from shopgrade.llm.passages import NUM_FEATURES, PASSAGE_WORDS
from shopgrade.llm.quality import (
    TrainingConfig,
    fit_quality_model,
    forward,
    compute_gradients,
    init_weights,
)
from shopgrade.llm.runs import run_quality_scoring
from tests.bruteforce.values import groups
from tests.helpers import make_df, collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    make_documents,
    random_text,
    read_table_rows,
    split_words,
)

LABEL_COLUMNS = "doc_id bigint, quality int"


def make_article(seed, num_passages, spoilt=None):
    """Generate a synthetic article, corrupting the passage at index `spoilt` with uppercase and exclamation marks."""
    passages = [
        random_text(f"{seed}/{index}", PASSAGE_WORDS) for index in range(num_passages)
    ]
    return " ".join(
        passage.upper().replace(" ", "!! ") if index == spoilt else passage
        for index, passage in enumerate(passages)
    )


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        make_article(seed, 1 + seed % 6, spoilt=None if seed % 5 else 0)
        for seed in range(200)
    ]
    labels = [(seed, int(bool(seed % 5) != (seed % 41 == 7))) for seed in range(200)]
    return fit_quality_model(
        make_corpus_df(spark, make_documents(texts)),
        make_df(spark, LABEL_COLUMNS, labels),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = {
        name: rng.normal(0, 0.3, initial.shape)
        for name, initial in init_weights(TrainingConfig()).items()
    }
    features = rng.normal(0, 0.2, (9, NUM_FEATURES))
    bounds = np.array([0, 1, 5, 9])
    labels = np.array([1, 0, 0.5])

    def compute_loss(name, delta):
        noisy_probs = (
            0.1
            + 0.8
            * forward(weights | {name: weights[name] + delta}, features, bounds).scores
        )
        return -np.mean(
            labels * np.log(noisy_probs) + (1 - labels) * np.log(1 - noisy_probs)
        )

    for name, gradient in compute_gradients(
        weights, features, bounds, labels, 0.1
    ).items():
        delta = rng.normal(0, 1e-6, gradient.shape)
        assert (
            compute_loss(name, delta) - compute_loss(name, -delta)
        ) / 2 == pytest.approx(np.sum(gradient * delta), rel=1e-4)


def test_attention_detects_corrupted_passage_at_end_of_long_text(spark, model):
    documents_df = make_corpus_df(
        spark,
        make_documents([make_article("new", 40), make_article("new", 40, spoilt=39)]),
    )
    clean, corrupted = collect_rows(
        documents_df.select(model.assess().alias("result")).select("result.*")
    )
    assert clean["score"] > 0.5 > corrupted["score"]
    assert (
        sum(corrupted["attention"]) == pytest.approx(1)
        and corrupted["attention"][39] > 0.5
    )


def test_fit_learns_from_single_corrupted_passage_in_long_text(spark):
    texts = [
        make_article(seed, 34, spoilt=None if seed % 2 else 33) for seed in range(44)
    ]
    labels_df = make_df(spark, LABEL_COLUMNS, [(seed, seed % 2) for seed in range(32)])
    documents_df = make_corpus_df(spark, make_documents(texts))
    model = fit_quality_model(
        documents_df, labels_df, TrainingConfig(batch_documents=16)
    )
    assert collect_sorted_tuples(
        model.keep_good(documents_df.filter("doc_id >= 32")), "doc_id"
    ) == [(doc_id,) for doc_id in range(33, 44, 2)]


def test_scores_all_edge_case_rows_and_rejects_blank_text(odd, model):
    scored_rows = collect_rows(model.score(odd))
    assert len(scored_rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 < row["score"] <= 1 if split_words(row["text"]) else row["score"] == 0
        for row in scored_rows
    )
    filtered_df = model.keep_good(odd)
    assert collect_sorted_tuples(filtered_df, "score") == [("mine",)] * sum(
        row["score"] >= 0.5 for row in scored_rows
    )


def test_scores_match_per_bag_gated_attention_reference():
    def score_bag(bag):
        encoded = [
            np.tanh(passage @ weights["encoder"] + weights["encoder_bias"])
            for passage in bag
        ]
        gated = [
            np.tanh(hidden @ weights["content"])
            / (1 + np.exp(-hidden @ weights["gate"]))
            for hidden in encoded
        ]
        attention_weights = [
            math.exp(hidden @ weights["attention"]) for hidden in gated
        ]
        pooled = sum(
            weight * hidden
            for weight, hidden in zip(attention_weights, encoded, strict=True)
        ) / sum(attention_weights)
        return 1 / (
            1 + math.exp(-pooled @ weights["output"] - weights["output_bias"][0])
        )

    rng = np.random.default_rng(0)
    bounds = np.array([0, 1, 4, 30])
    weights = {
        name: rng.normal(0, 0.3, initial.shape)
        for name, initial in init_weights(TrainingConfig()).items()
    }
    features = rng.normal(size=(30, NUM_FEATURES))
    expected = [score_bag(features[start:end]) for start, end in pairwise(bounds)]
    assert forward(weights, features, bounds).scores == pytest.approx(expected)


def test_fit_ignores_unusable_and_duplicate_labels(spark, odd):
    valid_labels = [(1, 1), (6, 1), (7, 0), (9, 1)]
    ignored_labels = [(None, 0), (2, None), (8, 7), (4, 1), (9, 1), (404, 0)]
    label_dfs = [
        make_df(spark, LABEL_COLUMNS, rows)
        for rows in (valid_labels, valid_labels + ignored_labels)
    ]
    models = [
        fit_quality_model(odd, labels_df, TrainingConfig(steps=5))
        for labels_df in label_dfs
    ]
    assert np.array_equal(models[0].weights["encoder"], models[1].weights["encoder"])


def test_model_without_labels_rejects_only_blank_text(spark, empty):
    model = fit_quality_model(empty, make_df(spark, LABEL_COLUMNS, []))
    assert collect_sorted_tuples(
        model.score(make_corpus_df(spark, make_documents(["text", ""]))),
        "doc_id",
        "score",
    ) == [(0, 0.5), (1, 0)]
    assert model.score(empty).isEmpty()


def test_held_out_accuracy_on_sample_corpus(spark, data_dir):
    ids_with_text = {
        row["doc_id"]
        for row in read_table_rows(data_dir, "documents")
        if row["text"] is not None
    }
    labels = {
        row["doc_id"]: row["quality"]
        for row in read_table_rows(data_dir, "labels")
        if row["doc_id"] in ids_with_text
    }
    held_out = collect_rows(run_quality_scoring(spark, data_dir).filter("held_out"))
    doc_ids = [row["doc_id"] for row in read_table_rows(data_dir, "documents")]
    assert sorted(row["doc_id"] for row in held_out) == sorted(
        doc_id for doc_id in doc_ids if crc32(b"%d" % doc_id) % 3 == 1
    )
    rows_by_label = groups(
        [row | {"label": labels.get(row["doc_id"])} for row in held_out], "label"
    )
    recalls = [
        fmean(row["predicted"] == label for row in rows_by_label[label])
        for label in (0, 1)
    ]
    assert recalls[0] >= 0.9 and recalls[1] >= 0.98
