"""Tests for the Pitman-Yor model, compared with exact posteriors, a sequential Gibbs sampler and token counts."""

import math
import random
from collections import Counter, defaultdict
from itertools import pairwise
from zlib import crc32

import numpy as np
import pytest

from shopgrade.llm.key_ranges import argsort_hashes
from shopgrade.llm.pitman_yor import SamplingConfig, fit_pitman_yor
from shopgrade.llm.runs import run_perplexity_scoring
from shopgrade.llm.seating import PitmanYorPrior
from tests.bruteforce.values import column_sum
from tests.helpers import assert_same_rows, collect_rows, collect_sorted_tuples
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_corpus_df,
    document,
    make_documents,
    read_table_rows,
)

PRIOR = PitmanYorPrior()
WORDS = [f"w{rank}" for rank in range(30)]
FAST_SAMPLING = SamplingConfig(burn_in=0, samples=1)


def tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def get_bigrams(text):
    return list(pairwise([None, *tokenize(text)]))


def make_skewed_text(seed):
    """Generate Zipf-distributed text in which one word has more than half of the probability mass."""
    return " ".join(
        random.Random(seed).choices(WORDS, [1 / rank**2 for rank in range(1, 31)], k=60)
    )


def expected_counts(training, rows):
    counts = Counter(token for row in training for token in tokenize(row["text"]))
    total = counts.total()
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    for row in rows:
        tokens = tokenize(row["text"])
        yield {
            "doc_id": row["doc_id"],
            "n_tokens": len(tokens),
            "n_known": sum(token in counts for token in tokens),
            "train_tokens": total,
            "base_score": sum(
                math.log10((counts[token] + 0.1) / smoothed_total) for token in tokens
            ),
        }


class ReferenceSampler:
    """Standard Chinese restaurant process Gibbs sampler that reseats one customer at a time."""

    def __init__(self, parent, dishes):
        self.parent = parent
        self.dishes = dishes
        self.random = parent.random if parent else random.Random(0)
        self.sizes = defaultdict(list)
        self.customers = 0
        self.tables = 0

    def weights(self, dish):
        base_probability = (
            self.parent.probability(dish) if self.parent else 1 / self.dishes
        )
        return [
            *(size - PRIOR.discount for size in self.sizes[dish]),
            PRIOR.unseated_mass(self.tables) * base_probability,
        ]

    def probability(self, dish):
        return sum(self.weights(dish)) / (PRIOR.strength + self.customers)

    def seat(self, dish):
        table_sizes = self.sizes[dish]
        [table] = self.random.choices(range(len(table_sizes) + 1), self.weights(dish))
        if table == len(table_sizes):
            table_sizes.append(0)
            self.tables += 1
            if self.parent:
                self.parent.seat(dish)
        table_sizes[table] += 1
        self.customers += 1

    def unseat(self, dish):
        table_sizes = self.sizes[dish]
        [table] = self.random.choices(range(len(table_sizes)), table_sizes)
        table_sizes[table] -= 1
        self.customers -= 1
        if not table_sizes[table]:
            del table_sizes[table]
            self.tables -= 1
            if self.parent:
                self.parent.unseat(dish)


@pytest.fixture(scope="module")
def training():
    return [make_skewed_text(seed) for seed in range(25)]


@pytest.fixture(scope="module")
def model(spark, training):
    return fit_pitman_yor(
        make_corpus_df(spark, make_documents(training)), SamplingConfig(shard_bytes=600)
    )


@pytest.mark.parametrize(
    ("customers", "rate"),
    [
        (2, 0.3),
        (9, 2),
        (256, 15),
        (257, 15),
        (600, 0.2),
        (600, 90),
        (600, 300),
        (600, 5000),
    ],
)
def test_sampled_table_counts_match_exact_distribution(customers, rate):
    counts = np.arange(customers + 1)
    logits = np.full(customers + 1, -np.inf)
    logits[1] = 0
    for num_seated in range(1, customers):
        log_join_weights = np.log(
            np.maximum(num_seated - PRIOR.discount * counts, 1e-9)
        )
        logits = np.logaddexp(
            logits + log_join_weights, np.roll(logits, 1) + math.log(rate)
        )
    exact_pmf = np.exp(logits - np.logaddexp.reduce(logits))
    mean = exact_pmf @ counts
    samples = PRIOR.draw_tables(
        np.full(20_000, customers),
        np.full(20_000, float(rate)),
        np.random.default_rng(0),
    )
    assert samples.mean() == pytest.approx(mean, rel=0.03)
    assert samples.std() == pytest.approx(
        math.sqrt(exact_pmf @ (counts - mean) ** 2), rel=0.1
    )


def test_argsort_hashes_distinguishes_low_order_bits():
    rng = np.random.default_rng(0)
    keys = rng.choice([-(2**63), -64, 0, 2**63 - 40], 500) + rng.integers(0, 40, 500)
    order, group_starts = argsort_hashes(keys)
    assert order.tolist() == np.argsort(keys, kind="stable").tolist()
    assert keys[order[group_starts]].tolist() == np.unique(keys).tolist()


def test_scores_match_reference_sampler(spark, training, model):
    bigrams = [bigram for text in training for bigram in get_bigrams(text)]
    texts = [make_skewed_text(-seed) for seed in range(30, 40)]
    root = ReferenceSampler(None, len({word for _, word in bigrams}) + 1)
    context_samplers = defaultdict(lambda: ReferenceSampler(root, None))
    probability_sums = Counter()
    for sweep in range(60):
        for context, word in bigrams:
            if sweep:
                context_samplers[context].unseat(word)
            context_samplers[context].seat(word)
        if sweep >= 20:
            probability_sums.update(
                {
                    bigram: context_samplers[bigram[0]].probability(bigram[1])
                    for text in texts
                    for bigram in get_bigrams(text)
                }
            )
    expected = [
        sum(math.log10(probability_sums[bigram] / 40) for bigram in get_bigrams(text))
        for text in texts
    ]
    scores = [
        score
        for _, score in collect_sorted_tuples(
            model.score(make_corpus_df(spark, make_documents(texts))), "doc_id", "score"
        )
    ]
    assert scores == pytest.approx(expected, rel=0.02)


def test_next_word_probabilities_sum_to_one(spark, training, model):
    """Empty text has only the end token; ratios of two-word to one-word probabilities give the other transitions."""
    words = [*{word for text in training for word in text.split()}, "unknown"]
    texts = ["", *words, *(f"{first} {second}" for first in words for second in words)]
    scored_rows = collect_sorted_tuples(
        model.score(make_corpus_df(spark, make_documents(texts)).repartition(4)),
        "doc_id",
        "score",
    )
    empty_prob, one_word_probs, two_word_probs = np.split(
        10 ** np.array(scored_rows)[:, 1], [1, 1 + len(words)]
    )
    transitions = two_word_probs.reshape(len(words), -1) / one_word_probs[:, None]
    assert model.shards == 8
    assert empty_prob[0] + one_word_probs @ np.linalg.inv(
        np.eye(len(words)) - transitions
    ).sum(axis=1) == pytest.approx(1)


def test_edge_case_counts_are_exact_regardless_of_partitioning(odd):
    scores_df, repartitioned_scores_df = (
        fit_pitman_yor(df, FAST_SAMPLING).score(df) for df in (odd, odd.repartition(5))
    )
    assert_same_rows(
        scores_df.drop("score", "perplexity"),
        expected_counts(EDGE_CASE_ROWS, EDGE_CASE_ROWS),
    )
    assert_same_rows(repartitioned_scores_df, collect_rows(scores_df))


def test_rows_with_duplicate_ids_are_scored_independently(spark, model):
    texts = ["w0 w1", "w0 w0 w2 w1"]
    rows = make_documents(texts) + [
        document(doc_id, text) for doc_id in (None, 7, 7, 7) for text in texts
    ]
    scored_rows = collect_rows(model.score(make_corpus_df(spark, rows)))
    baseline_by_text = {
        texts[row["doc_id"]]: row for row in scored_rows if row["doc_id"] in (0, 1)
    }
    assert Counter(
        (row["doc_id"], row["n_tokens"], round(row["score"], 9)) for row in scored_rows
    ) == Counter(
        (
            row["doc_id"],
            len(tokenize(row["text"])),
            round(baseline_by_text[row["text"]]["score"], 9),
        )
        for row in rows
    )


def test_empty_training_set_gives_perplexity_of_one(spark, empty):
    model = fit_pitman_yor(empty, FAST_SAMPLING)
    assert model.score(empty).isEmpty()
    assert collect_sorted_tuples(
        model.score(make_corpus_df(spark, make_documents(["a b"])))
    ) == [(0, 3, 0, 0, 0, 0, 1)]


def test_outperforms_unigram_baseline_on_held_out_sample_documents(spark, data_dir):
    rows = read_table_rows(data_dir, "documents")
    result_df = run_perplexity_scoring(spark, data_dir)
    training_rows = [row for row in rows if crc32(str(row["doc_id"]).encode()) % 10]
    assert_same_rows(
        result_df.drop("held_out", "score", "perplexity"),
        expected_counts(training_rows, rows),
    )
    held_out = collect_rows(result_df.filter("held_out"))
    assert len(held_out) == len(rows) - len(training_rows)
    assert column_sum(held_out, "score") > 0.9 * column_sum(held_out, "base_score")
