"""A hierarchical Pitman-Yor bigram model, fitted to a whole corpus by Gibbs sampling.

In Chinese restaurant process terms, each context word is a restaurant whose customers are the tokens that follow it.
Each of its tables adds a customer to the shared root restaurant, whose base distribution is uniform over the
vocabulary plus one unknown word (Teh, "A Hierarchical Bayesian Language Model based on Pitman-Yor Processes", 2006).

The model is sharded and never collected on one machine. Each Gibbs sweep resamples the context table counts per bigram
shard, then the root table counts per vocabulary shard. Singleton bigrams always have one table, so they are skipped.
Each shard (or block of texts, when scoring) receives only the values for its own keys, so shuffle size is at most
linear in corpus size. A token's probability is its predictive probability averaged over the samples from the final
sweeps.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    shiftright,
    zeroifnull,
)

from shopgrade.llm.bigrams import (
    TokenBlock,
    count_bigrams,
    count_tokens,
    tokenize_block,
)
from shopgrade.llm.key_ranges import (
    DOUBLES,
    FLOATS,
    INTS,
    LONGS,
    ArrowRows,
    split_by_shard,
    map_blocks,
    map_groups,
    map_rows,
    flat,
    argsort_hashes,
    make_single_row,
    build_lookup_requests,
    store_arrays,
    lookup_values,
)
from shopgrade.llm.runtime import store
from shopgrade.llm.seating import PitmanYorPrior
from shopgrade.llm.words import lengths_to_bounds
from shopgrade.operators.relational import empty_frame, union_all
from shopgrade.storage.scratch import scratch_folder, temporary_results

_BASE_PSEUDOCOUNT = 0.1

_REPORT_COLUMNS = f"shard bigint, keys {LONGS}, opened {LONGS}, sent {LONGS}"
_RATE_COLUMNS = f"openings {FLOATS}, dishes {FLOATS}"
_ROOT_COLUMNS = f"shard bigint, keys {LONGS}, {_RATE_COLUMNS}, opened {FLOATS}, seated {FLOATS}, customers bigint, tables bigint"
_BLOCK_COLUMNS = (
    f"size bigint, doc_ids array<bigint>, lengths {LONGS}, tokens {LONGS}, codes {INTS}"
)
_SCORE_COLUMNS = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"


@dataclass(frozen=True)
class SamplingConfig:
    """Gibbs sampler settings: priors for both levels, burn-in and sample sweep counts, and bytes of text per shard."""

    contexts: PitmanYorPrior = PitmanYorPrior()
    root: PitmanYorPrior = PitmanYorPrior()
    burn_in: int = 4
    samples: int = 3
    shard_bytes: int = 2**23
    seed: int = 0

    def __post_init__(self) -> None:
        if self.burn_in < 0 or min(self.samples, self.shard_bytes) < 1:
            raise ValueError(f"Impossible sampling: {self}")

    def random(self, sweep: int, level: int, shard: int) -> np.random.Generator:
        """Return an RNG seeded per sweep, level and shard, so that task retries are deterministic."""
        return np.random.default_rng([self.seed, sweep, level, shard])


@dataclass(frozen=True)
class RootSample:
    """Total customer and table counts of the root restaurant after a sweep."""

    sweep: int
    customers: int
    tables: int


def _sample_context_tables(
    sampling: SamplingConfig, before: RootSample, bigrams: ArrowRows, rates: ArrowRows
) -> dict:
    """Sample table counts for a shard's repeated bigrams and sum them by token. Sweep 0 uses one table per bigram."""
    keys, contexts, words, customers = (
        flat(bigrams, name) for name in ("keys", "contexts", "words", "customers")
    )
    shard, sweep, tables = (
        bigrams["block"][0].as_py(),
        before.sweep + 1,
        np.ones_like(customers),
    )
    if sweep:
        rates = rates.sort_by("shard")
        root_probs = flat(rates, "dishes").astype(float) / (
            sampling.root.strength + before.customers
        )
        bigram_rates = flat(rates, "openings")[contexts] * root_probs[words]
        tables = sampling.contexts.draw_tables(
            customers, bigram_rates, sampling.random(sweep, 2, shard)
        )
    tables_by_context, tables_by_word = (
        np.bincount(tokens, tables, len(keys)) for tokens in (contexts, words)
    )
    return make_single_row(
        shard=shard,
        keys=keys,
        opened=tables_by_context,
        sent=tables_by_word,
        tables=tables,
    )


def _sample_root_tables(
    sampling: SamplingConfig,
    dishes: int,
    before: RootSample,
    vocabulary: ArrowRows,
    reports: ArrowRows,
) -> dict:
    """Sample root table counts for a vocabulary shard, then its tokens' new-table rates for the next sweep.

    The root distribution is sampled for occupied tables only; the remaining mass and the total use their expectations.
    """
    shard = vocabulary["shard"][0].as_py()
    keys = flat(vocabulary, "keys")
    key_indices = np.searchsorted(keys, flat(reports, "keys"))
    tables_by_context, customers = (
        flat(vocabulary, name)
        + np.bincount(key_indices, flat(reports, name), len(keys)).astype(np.int64)
        for name in ("opened", "sent")
    )
    root_prior = sampling.root
    sweep = before.sweep + 1
    new_table_rate = root_prior.opening_rates(
        before.tables, sampling.random(sweep, 0, 0)
    )
    rng = sampling.random(sweep, 1, shard)
    tables = root_prior.draw_tables(
        customers, np.full(len(keys), new_table_rate / dishes), rng
    )
    discounted_counts = customers - root_prior.discount * tables
    rates = {
        "openings": sampling.contexts.opening_rates(tables_by_context, rng),
        "dishes": rng.gamma(discounted_counts)
        + root_prior.unseated_mass(before.tables) / dishes,
    }
    rates = {
        name: np.maximum(values, np.finfo(np.float32).tiny)
        for name, values in rates.items()
    }
    totals = {"customers": customers.sum(), "tables": tables.sum()}
    return make_single_row(
        shard=shard,
        keys=keys,
        opened=tables_by_context,
        seated=discounted_counts,
        **rates,
        **totals,
    )


def _average_table_counts(samples: ArrowRows) -> dict:
    return make_single_row(
        shard=samples["shard"][0].as_py(),
        tables=flat(samples, "tables").reshape(len(samples), -1).mean(0),
    )


def _compute_discounted_counts(
    prior: PitmanYorPrior, bigrams: ArrowRows, means: ArrowRows
) -> dict:
    """Return each bigram's count minus the discount times its mean table count."""
    is_repeated = flat(bigrams, "is_repeated") > 0
    discounted_counts = np.full(len(is_repeated), 1 - prior.discount)
    discounted_counts[is_repeated] = flat(bigrams, "customers") - prior.discount * flat(
        means, "tables"
    )
    return make_single_row(
        shard=bigrams["shard"][0].as_py(),
        keys=flat(bigrams, "keys"),
        own=discounted_counts,
    )


@dataclass(frozen=True)
class _Predictor:
    """Global model state that a task needs to score a block of texts."""

    sampling: SamplingConfig
    samples: list[RootSample]
    train_tokens: int
    dishes: int

    def score_block(self, texts: ArrowRows, values: ArrowRows) -> dict:
        block, values = TokenBlock(
            flat(texts, "tokens"), flat(texts, "codes").astype(np.intp)
        ), values.sort_by("shard")
        contexts = block.codes[:-1]
        words = block.codes[1:]
        counts = flat(values, "occurrences")
        context_prior = self.sampling.contexts
        root_prior = self.sampling.root
        (order, group_starts), mass = argsort_hashes(block.bigram_keys()), np.empty(
            len(words)
        )
        mass[order] = np.repeat(
            flat(values, "own"), np.diff(group_starts, append=len(words))
        )
        for sample in self.samples:
            tables_by_context, discounted_counts = (
                flat(values, f"{name}{sample.sweep}").astype(float)
                for name in ("opened", "seated")
            )
            root_probs = (
                discounted_counts
                + root_prior.unseated_mass(sample.tables) / self.dishes
            )
            root_probs /= (root_prior.strength + sample.customers) * len(self.samples)
            mass += (
                context_prior.unseated_mass(tables_by_context)[contexts]
                * root_probs[words]
            )
        unigram_log_probs = np.log10(
            (counts + _BASE_PSEUDOCOUNT)
            / (self.train_tokens + _BASE_PSEUDOCOUNT * self.dishes)
        )

        lengths = flat(texts, "lengths")
        text_starts = lengths_to_bounds(lengths)[:-1]
        return {
            "doc_id": pc.list_flatten(texts["doc_ids"]),
            "n_tokens": lengths,
            "n_known": np.add.reduceat(
                (counts > 0)[words], text_starts, dtype=np.int64
            ),
            "train_tokens": np.full(len(lengths), self.train_tokens),
            "base_score": np.add.reduceat(unigram_log_probs[words], text_starts),
            "score": np.add.reduceat(
                np.log10(mass / (context_prior.strength + counts)[contexts]),
                text_starts,
            ),
        }


def _encode_block(chunk: ArrowRows) -> dict:
    block, lengths = tokenize_block(chunk["text"])
    size = pc.sum(pc.binary_length(chunk["text"])).as_py() + len(chunk)
    return make_single_row(
        size=size, doc_ids=chunk["doc_id"], lengths=lengths, **block._asdict()
    )


def _distinct_bigram_keys(texts: ArrowRows) -> np.ndarray:
    keys = np.sort(
        TokenBlock(flat(texts, "tokens"), flat(texts, "codes")).bigram_keys()
    )
    return keys[np.append(True, keys[1:] != keys[:-1])]


@dataclass(frozen=True)
class PitmanYorModel:
    """A fitted model, stored as two materialized DataFrames that are each split into `shards` shards.

    `bigrams` holds each bigram's discounted count (`own`). `tokens` holds each token's `occurrences` and, per sampled
    sweep, its table count as a context (`opened`) and its discounted count in the root (`seated`).
    """

    shards: int
    bigrams: DataFrame
    tokens: DataFrame
    predictor: _Predictor

    def score(self, documents: DataFrame, passes: int = 3) -> DataFrame:
        """Score the full text of each document. Columns other than `doc_id` and `text` are ignored.

        Returns `doc_id`, `n_tokens`, `n_known` (seen in training), `train_tokens`, `base_score`, `score` and
        `perplexity`. `score` is the text's log10 probability; `base_score` is the same under a unigram model with
        add-0.1 smoothing. A null or empty text is scored as just the end token. Rows are scored independently,
        including duplicate rows and rows with null or duplicate ids. Empty input gives empty output.

        Each block of texts looks up the values for its distinct tokens and bigrams, and is then scored in one task.
        The blocks are split across `passes` passes; more passes use less scratch disk.
        """
        folders = [scratch_folder(documents.sparkSession) for _ in range(passes)]
        with temporary_results():
            texts = documents.select(col("doc_id").cast("bigint"), "text")
            blocks = map_blocks(texts, _encode_block, _BLOCK_COLUMNS).withColumn(
                "block", monotonically_increasing_id()
            )
            # A block id holds the partition id in its upper bits and the row index in its lower bits. Materialize the
            # pass id so that each pass can skip the other passes' row groups.
            pass_id = (shiftright("block", 33) + col("block") % 2**33) % passes
            blocks = store_arrays(blocks.withColumn("share", pass_id))
            text_bytes = blocks.agg(F.sum("size")).first()[0] or 1
            num_replicas = math.ceil(
                text_bytes / passes / self.shards / self.predictor.sampling.shard_bytes
            )
            return union_all(
                self._scored(blocks.filter(col("share") == n), num_replicas, folders[n])
                for n in range(passes)
            )

    def _scored(self, blocks: DataFrame, num_replicas: int, folder: str) -> DataFrame:
        with temporary_results():
            bigram_requests = build_lookup_requests(
                blocks.select("block", "tokens", "codes"),
                _distinct_bigram_keys,
                self.shards,
            )
            token_requests = build_lookup_requests(
                blocks.select("block", "tokens"),
                partial(flat, name="tokens"),
                self.shards,
            )
            bigram_values = store_arrays(
                lookup_values(bigram_requests, self.bigrams, num_replicas)
            )
            token_values = lookup_values(token_requests, self.tokens, num_replicas)
            inputs = [blocks, union_all([bigram_values, token_values])]
            scores = map_groups(
                ["block"], inputs, self.predictor.score_block, _SCORE_COLUMNS
            )
            return store(
                scores.withColumn(
                    "perplexity", F.pow(10, -col("score") / col("n_tokens"))
                ),
                folder,
            )


@dataclass(frozen=True)
class _Sampler:
    """Gibbs sampler over sharded counts. Each shard of `repeated` bigrams is a `block` with its lookup `requests`."""

    sampling: SamplingConfig
    shards: int
    repeated: DataFrame
    requests: DataFrame
    vocabulary: DataFrame
    dishes: int

    def seat_contexts(self, before: RootSample, root: DataFrame | None) -> DataFrame:
        rates = empty_frame(
            self.repeated.sparkSession, f"block bigint, {_RATE_COLUMNS}"
        )
        if root is not None:
            rates = lookup_values(
                self.requests, root.select("shard", "keys", "openings", "dishes")
            )
        kernel = partial(_sample_context_tables, self.sampling, before)
        return map_groups(
            ["block"],
            [self.repeated, rates],
            kernel,
            f"{_REPORT_COLUMNS}, tables {LONGS}",
        )

    def seat_root(
        self, before: RootSample, contexts: DataFrame, folder: str | None = None
    ) -> tuple[RootSample, DataFrame]:
        def partition_counts(row: ArrowRows, num_shards: int = self.shards) -> dict:
            return split_by_shard(
                num_shards,
                flat(row, "keys"),
                opened=flat(row, "opened"),
                sent=flat(row, "sent"),
            )

        partial_counts = map_rows(
            contexts.drop("tables"), partition_counts, _REPORT_COLUMNS
        )
        kernel = partial(_sample_root_tables, self.sampling, self.dishes, before)
        root = store_arrays(
            map_groups(
                ["shard"], [self.vocabulary, partial_counts], kernel, _ROOT_COLUMNS
            ),
            folder,
        )
        return (
            RootSample(
                before.sweep + 1,
                *root.agg(F.sum("customers"), F.sum("tables")).fillna(0).first(),
            ),
            root,
        )

    def burn_in(self) -> tuple[RootSample, DataFrame]:
        """Run the initialization and burn-in sweeps, keeping only the final root state on disk."""
        state = RootSample(-1, 0, self.dishes - 1)
        root = None
        folder = scratch_folder(self.repeated.sparkSession)
        with temporary_results():
            for _ in range(self.sampling.burn_in):
                state, root = self.seat_root(state, self.seat_contexts(state, root))
            return self.seat_root(state, self.seat_contexts(state, root), folder)

    def run(self) -> tuple[list[RootSample], DataFrame, DataFrame]:
        """Return the root totals and token state for each sampled sweep, and the repeated bigrams' mean table counts."""
        state, root = self.burn_in()
        samples = []
        tokens = self.vocabulary.select("shard", "keys", "occurrences")
        table_counts = []
        for _ in range(self.sampling.samples):
            contexts = store_arrays(self.seat_contexts(state, root))
            state, root = self.seat_root(state, contexts)
            samples.append(state)
            table_counts.append(contexts.select("shard", "tables"))
            sweep_counts = root.select(
                "shard",
                *[
                    col(name).alias(f"{name}{state.sweep}")
                    for name in ("opened", "seated")
                ],
            )
            tokens = tokens.join(sweep_counts.hint("merge"), "shard")
        means = map_groups(
            ["shard"],
            [union_all(table_counts)],
            _average_table_counts,
            f"shard bigint, tables {DOUBLES}",
        )
        return samples, tokens, means


def fit_pitman_yor(
    documents: DataFrame, sampling: SamplingConfig = SamplingConfig()
) -> PitmanYorModel:
    """Fit the model to every token in the `text` column, without pruning rare words or bigrams.

    Rows are not deduplicated. The same texts and seed give the same model regardless of input partitioning. A model
    fitted to empty input contains only the unknown word and assigns probability 1 to every text.
    """
    spark = documents.sparkSession
    text_bytes = (
        documents.agg(F.sum(zeroifnull(octet_length("text")) + 1)).first()[0] or 1
    )
    num_shards = math.ceil(text_bytes / sampling.shard_bytes)
    bigram_folder = scratch_folder(spark)
    token_folder = scratch_folder(spark)
    with temporary_results():
        bigram_counts = store_arrays(count_bigrams(documents, num_shards))
        mean_folder = scratch_folder(spark)
        with temporary_results():
            vocabulary = store_arrays(count_tokens(bigram_counts, num_shards))
            train_tokens, vocab_size = (
                vocabulary.agg(F.sum("n_tokens"), F.sum("n_distinct")).fillna(0).first()
            )
            key_columns = col("shard").alias("block"), col("repeated_tokens").alias(
                "keys"
            )
            repeated = bigram_counts.select(
                *key_columns, "contexts", "words", "customers"
            )
            requests = store(
                build_lookup_requests(
                    repeated.select("block", "keys"),
                    partial(flat, name="keys"),
                    num_shards,
                )
            )
            samples, tokens, means = _Sampler(
                sampling, num_shards, repeated, requests, vocabulary, vocab_size + 1
            ).run()
            tokens, means = store_arrays(tokens, token_folder), store_arrays(
                means, mean_folder
            )
        inputs = [
            bigram_counts.select("shard", "keys", "is_repeated", "customers"),
            means,
        ]
        schema = f"shard bigint, keys {LONGS}, own {FLOATS}"
        bigrams = map_groups(
            ["shard"],
            inputs,
            partial(_compute_discounted_counts, sampling.contexts),
            schema,
        )
        bigrams = store_arrays(bigrams, bigram_folder)
    return PitmanYorModel(
        num_shards,
        bigrams,
        tokens,
        _Predictor(sampling, samples, train_tokens, vocab_size + 1),
    )
