"""Mix sources to target weights by sampling blocks of words, using only built-in Spark functions.

Each source's documents are concatenated and split into fixed-length blocks. Every output shard samples its per-source
block counts from a multinomial distribution. A source's samples are numbered consecutively across shards, and a keyed
permutation per source and epoch maps each sample index to a block index, so no block repeats until all have been used.
A single join on the block index then locates the words. Texts are only shuffled if the caller requests them.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    regexp_extract_all,
    sequence,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
    zip_with,
)

from shopgrade.functions.arrays import let
from shopgrade.llm.ordering import (
    get_key_range_bits,
    with_start_offsets,
    permute,
    integer_divide,
    exclusive_prefix_sum,
)
from shopgrade.llm.runtime import store, sanitize_text
from shopgrade.operators.relational import evaluate_once, salted_join
from shopgrade.session import get_shuffle_partitions


@dataclass(frozen=True)
class MixingConfig:
    """Mixing settings. The output has `budget` times the input's word count, with at most `max_epochs` per source."""

    budget: float = 1.0
    max_epochs: int = 3
    block_words: int = 256
    blocks_per_shard: int = 16_384
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.budget < 0
            or min(self.max_epochs, self.block_words, self.blocks_per_shard) < 1
        ):
            raise ValueError(f"Impossible recipe: {self}")


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture. `stream` wraps `source` in a struct to make it a null-safe join key.

    - `placed` has one row per input row: `stream`, `doc_id`, `identity`, `size` and its `start` offset in the stream.
    - `targets` has one row per source: `stream`, `source_size`, `target` words, `blocks` and the sample `quota`.
    - `counts` has the number of blocks, `count`, that each `shard` samples from each `stream`.
    - `spans` has one row per document span in a sampled block: `shard`, `slot`, `epoch`, `block`, `first_word`,
      `n_words` and the columns of `placed`.
    """

    documents: DataFrame
    placed: DataFrame
    targets: DataFrame
    counts: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return `doc_id`, `size`, `source_size`, the source's `target`, words `taken` and `source` per input row."""
        row_cols = self.placed.columns
        sampled_words = self.spans.groupBy(struct(*row_cols).alias("row")).agg(
            F.sum("n_words").alias("taken")
        )
        usage = self.placed.join(
            sampled_words, struct(*row_cols) == col("row"), "left"
        ).fillna(0, ["taken"])
        return salted_join(
            usage, self.targets, ["stream"], spread_by="identity"
        ).select("doc_id", "size", "source_size", "target", "taken", "stream.source")

    def blocks(self) -> DataFrame:
        """Return one row per block: `shard`, `slot`, `source`, `epoch`, `n_words`, `doc_ids` and `text`.

        `shard` and `slot` define the training order. Documents within a block are separated by a newline. Only a
        source's last block in each epoch can be partial.
        """
        parts = self._with_parts(col("doc_id")).select(
            "stream", "start", "doc_id", inline("parts")
        )
        sorted_parts = sort_array(collect_list(struct("start", "doc_id", "text")))
        return parts.groupBy(
            "shard", "slot", col("stream.source").alias("source"), "epoch"
        ).agg(
            F.sum("n_words").alias("n_words"),
            sorted_parts["doc_id"].alias("doc_ids"),
            array_join(sorted_parts["text"], "\n").alias("text"),
        )

    def as_documents(self) -> DataFrame:
        """Return the mixture with the input's columns, one row per contiguous run of a document's words per epoch.

        `text` holds the run with its original whitespace, so it is always a substring of the document's text, and
        equals the full text if the whole document is sampled.
        """

        def merge_contiguous_parts(parts: Column) -> Column:
            def index_if_run_start(part: Column, index: Column) -> Column:
                previous = get(parts, index - 1)
                return when(
                    ~part["first_word"].eqNullSafe(
                        previous["first_word"] + previous["n_words"]
                    ),
                    index,
                )

            def concat_run(start: Column, end: Column) -> Column:
                return array_join(
                    F.slice(parts, start + 1, coalesce(end, F.size(parts)) - start)[
                        "text"
                    ],
                    "",
                )

            run_starts = array_compact(transform(parts, index_if_run_start))
            return let(
                run_starts,
                lambda starts: zip_with(
                    starts, F.slice(starts, 2, F.size(starts)), concat_run
                ),
            )

        def get_epoch_texts(epoch: Column) -> Column:
            return let(
                F.filter("parts", lambda part: part["epoch"] == epoch),
                merge_contiguous_parts,
            )

        texts = flatten(transform(array_distinct(col("parts.epoch")), get_epoch_texts))
        aliases = {
            name: f"carried_{i}"
            for i, name in enumerate(self.documents.columns)
            if name != "text"
        }
        sampled = self._with_parts(
            *[
                self.documents[f"`{name}`"].alias(alias)
                for name, alias in aliases.items()
            ]
        )
        exploded = sampled.withColumn("text", explode(texts))
        return exploded.select(
            *[
                col(aliases.get(name, name)).alias(name)
                for name in self.documents.columns
            ]
        )

    def _with_parts(self, *columns: Column) -> DataFrame:
        """Select the given columns of each sampled document, and add its spans and their texts as `parts`."""
        join_keys = ["stream", "identity", "owner"]
        doc_key = struct("doc_id").alias("owner")
        span = struct("first_word", "n_words", "epoch", "shard", "slot")
        grouped_spans = self.spans.select("*", doc_key).groupBy(*join_keys, "start")
        doc_spans = grouped_spans.agg(sort_array(collect_list(span)).alias("spans"))
        keyed_docs = self.documents.select(
            *columns, "text", doc_key, *_identity_columns()
        )

        def extract_parts(words: Column) -> Column:
            def with_text(span: Column) -> Column:
                indices = sequence(
                    span["first_word"], span["first_word"] + span["n_words"] - 1
                )
                return span.withField(
                    "text", array_join(transform(indices, lambda i: get(words, i)), "")
                )

            return transform("spans", with_text)

        words = regexp_extract_all(sanitize_text(), lit(r"\s*+\S+\s*"), 0)
        return evaluate_once(
            keyed_docs.dropDuplicates(join_keys).join(doc_spans, join_keys),
            parts=let(words, extract_parts),
        )


def _identity_columns() -> list[Column]:
    return [
        struct("source").alias("stream"),
        xxhash64("doc_id", "text").alias("identity"),
    ]


def _compute_source_targets(
    doc_offsets: DataFrame, weights: DataFrame, config: MixingConfig
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap (water-filling).

    The solution is a single words-per-weight level shared by all sources. Sources reach their caps in order of cap per
    weight. Capping any prefix of that order gives a lower bound on the true level, which is the maximum of those
    bounds. The unpartitioned windows here process only one row per source.
    """
    valid_weights = weights.filter((col("weight") > 0) & (col("weight") < float("inf")))
    max_weights = valid_weights.groupBy(struct("source").alias("stream")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = (
        doc_offsets.groupBy("stream")
        .agg(F.sum("size").alias("source_size"))
        .join(max_weights, "stream", "left")
    )
    size = col("source_size")
    weight = coalesce("weight", lit(0.0))
    cap = when(weight > 0, size * config.max_epochs).otherwise(0)

    global_window = Window.partitionBy()
    cap_window = Window.orderBy(try_divide(cap, weight), "stream")
    remaining_budget = config.budget * F.sum(size).over(
        global_window
    ) - exclusive_prefix_sum(cap, cap_window)
    uncapped_weight = F.sum(weight).over(global_window) - exclusive_prefix_sum(
        weight, cap_window
    )
    target = least(cap, weight * F.max("level").over(global_window)).cast("double")

    def count_blocks(num_words: Column) -> Column:
        return integer_divide(num_words + config.block_words - 1, config.block_words)

    target_words = col("wanted")
    epoch_words = greatest(size, lit(1))
    return (
        sources.withColumn("level", try_divide(remaining_budget, uncapped_weight))
        .select(
            "stream",
            "source_size",
            target.alias("target"),
            count_blocks(size).alias("blocks"),
        )
        .withColumn("wanted", F.round("target").cast("bigint"))
        .withColumn(
            "quota",
            integer_divide(target_words, epoch_words) * col("blocks")
            + count_blocks(target_words % epoch_words),
        )
    )


def _count_samples_by_stream(
    samples: DataFrame, quotas: DataFrame, total: int
) -> DataFrame:
    """Count samples per `stream` and `shard` using a bucketed range join.

    Each stream covers `held` consecutive values of `range(total)`. A sample belongs to the stream whose range contains
    its `ticket`.
    """
    bucket_width = (total >> get_key_range_bits(samples.sparkSession)) + 1
    first = col("first")
    last = col("first") + col("held") - 1
    ranges = (
        quotas.filter(col("held") > 0)
        .withColumn("first", exclusive_prefix_sum("held", Window.orderBy("stream")))
        .withColumn(
            "lane",
            explode(
                sequence(
                    integer_divide(first, bucket_width),
                    integer_divide(last, bucket_width),
                )
            ),
        )
    )
    value = col("ticket")
    matched = samples.join(
        ranges,
        (integer_divide(value, bucket_width) == col("lane"))
        & value.between(first, last),
    )
    return matched.groupBy("stream", "shard").count()


def _sample_shard_counts(
    targets: DataFrame, total: int, config: MixingConfig
) -> DataFrame:
    """Sample each shard's per-source counts from a multinomial over the quotas, then adjust them to match the quotas.

    Independent samples overshoot some quotas, which could exceed the epoch limit. Samples beyond a source's quota are
    therefore rejected and resampled, without replacement, from the unfilled quotas of the other sources.
    """
    samples = targets.sparkSession.range(total).select(
        integer_divide(col("id"), config.blocks_per_shard).alias("shard"),
        pmod(xxhash64(lit(config.seed), "id"), lit(max(total, 1))).alias("ticket"),
    )
    initial_counts = _count_samples_by_stream(
        samples, targets.select("stream", col("quota").alias("held")), total
    )
    remaining_quota = col("quota") - exclusive_prefix_sum(
        "count", Window.partitionBy("stream").orderBy("shard")
    )
    capped_counts = store(
        initial_counts.join(targets.select("stream", "quota"), "stream")
        .withColumn("granted", greatest(least("count", remaining_quota), lit(0)))
        .select(
            "stream",
            "shard",
            "granted",
            (col("count") - col("granted")).alias("refused"),
        )
    )

    num_rejected = capped_counts.agg(F.sum("refused")).first()[0] or 0
    resampled = (
        capped_counts.filter(col("refused") > 0)
        .withColumn(
            "first", exclusive_prefix_sum("refused", Window.orderBy("stream", "shard"))
        )
        .withColumn(
            "number", explode(sequence("first", col("first") + col("refused") - 1))
        )
        .select(
            "shard", permute(col("number"), num_rejected, config.seed).alias("ticket")
        )
    )
    accepted = capped_counts.groupBy("stream").agg(F.sum("granted").alias("had"))
    deficits = targets.join(accepted, "stream", "left").select(
        "stream", (col("quota") - zeroifnull("had")).alias("held")
    )
    combined = capped_counts.select(
        "stream", "shard", col("granted").alias("count")
    ).union(_count_samples_by_stream(resampled, deficits, num_rejected))
    return (
        combined.groupBy("stream", "shard")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") > 0)
    )


def _assign_blocks_to_slots(
    counts: DataFrame, targets: DataFrame, total: int, config: MixingConfig
) -> DataFrame:
    """Assign a `stream`, `epoch` and `block` to each `slot` of each `shard`.

    A source's partial block comes last in each epoch, so the words remaining to reach its target (`owed`) can be
    derived from the sample index.
    """
    with_offsets = counts.join(
        targets.select("stream", "source_size", "blocks", "wanted"), "stream"
    ).withColumns(
        {
            "first_draw": exclusive_prefix_sum(
                "count", Window.partitionBy("stream").orderBy("shard")
            ),
            "first_place": exclusive_prefix_sum(
                "count", Window.partitionBy("shard").orderBy("stream")
            ),
        }
    )
    # Each row explodes into thousands of samples, so this small DataFrame must not be coalesced into one partition.
    repartitioned = with_offsets.repartition(
        get_shuffle_partitions(counts.sparkSession), "stream", "shard"
    )
    samples = repartitioned.withColumn(
        "nth", explode(sequence(lit(0), col("count") - 1))
    )
    seed = lit(config.seed)
    num_blocks = col("blocks")
    sample_idx = col("first_draw") + col("nth")
    epoch = integer_divide(sample_idx, num_blocks)
    shard_size = least(
        lit(config.blocks_per_shard), total - col("shard") * config.blocks_per_shard
    )
    slot = permute(col("first_place") + col("nth"), shard_size, xxhash64(seed, "shard"))
    position = sample_idx % num_blocks
    full_blocks = integer_divide(col("source_size"), config.block_words)
    block = when(
        position < full_blocks,
        permute(position, full_blocks, xxhash64(seed, "stream", epoch)),
    ).otherwise(position)
    remaining_words = (
        col("wanted") - epoch * col("source_size") - position * config.block_words
    )
    assignments = evaluate_once(
        samples, slot=slot, epoch=epoch, block=block, owed=remaining_words
    )
    return assignments.select("shard", "slot", "stream", "epoch", "block", "owed")


def _split_at_block_boundaries(doc_offsets: DataFrame, block_words: int) -> DataFrame:
    """Split each document into one span per block that it overlaps."""
    start = col("start")
    end = col("start") + col("size")
    blocks = sequence(
        integer_divide(start, block_words), integer_divide(end - 1, block_words)
    )
    span_start = greatest(start, col("block") * block_words)
    return (
        doc_offsets.filter(col("size") > 0)
        .withColumn("block", explode(blocks))
        .withColumn("first_word", (span_start - start).cast("int"))
        .withColumn(
            "n_words",
            (least(end, (col("block") + 1) * block_words) - span_start).cast("int"),
        )
    )


def mix(
    documents: DataFrame, weights: DataFrame, config: MixingConfig = MixingConfig()
) -> Mixture:
    """Sample a mixture from documents with a `source` column, given a table of `source` and `weight`.

    Each source contributes exactly its rounded target word count, because its last sampled block is trimmed to fit. No
    word is sampled more than `max_epochs` times. If the source caps sum to less than the budget, the mixture shrinks
    accordingly. The result is deterministic for the same rows and config, regardless of input partitioning.

    A null source is treated like any other. Sources without a positive, finite weight are excluded; if a source has
    several weights, the largest is used. Texts without words are never sampled. Duplicate rows and rows with a null id
    count as separate documents, other columns are passed through regardless of name, and empty input gives an empty
    mixture.
    """
    word_count = regexp_count(sanitize_text(), lit(r"\S+")).cast("bigint")
    doc_offsets = store(
        with_start_offsets(
            documents.select("doc_id", *_identity_columns(), word_count.alias("size")),
            by=["stream"],
        )
    )
    targets = store(_compute_source_targets(doc_offsets, weights, config))
    total = targets.agg(F.sum("quota")).first()[0] or 0
    counts = _sample_shard_counts(targets, total, config)
    # Force a sort-merge join: Spark estimates the size from the unexploded counts and would otherwise broadcast this.
    assignments = _assign_blocks_to_slots(counts, targets, total, config).hint("merge")
    spans = _split_at_block_boundaries(doc_offsets, config.block_words).join(
        assignments, ["stream", "block"]
    )
    offset_in_block = (
        col("start") + col("first_word") - col("block") * config.block_words
    )
    trimmed = spans.withColumn(
        "n_words", least("n_words", col("owed") - offset_in_block).cast("int")
    )
    return Mixture(
        documents,
        doc_offsets,
        targets,
        counts,
        trimmed.filter(col("n_words") > 0).drop("owed"),
    )
