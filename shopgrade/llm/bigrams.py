"""Count the tokens and bigrams in a corpus.

A text is tokenized into ASCII-lowercased words followed by an end token, which also serves as the context of the first
word. Tokens and bigrams are keyed by 64-bit hashes, so even the most frequent word's bigrams are spread across all
shards. Counts are pre-aggregated in *blocks* of a few megabytes of text before any shuffle.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from shopgrade.llm.key_ranges import (
    FLAGS,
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
    assign_shards,
)
from shopgrade.llm.words import GOLDEN_RATIO_64, mix64, word_hashes

_END_TOKEN = 0
_TEXTS_PER_SLICE = 256

_TOKEN_COUNT_COLUMNS = ("occurrences", "opened", "sent")
_VOCABULARY_COLUMNS = "shard bigint, " + ", ".join(
    f"{name} {LONGS}" for name in ("keys", *_TOKEN_COUNT_COLUMNS)
)
_BIGRAM_COLUMNS = (
    f"{_VOCABULARY_COLUMNS}, is_repeated {FLAGS}, tokens {LONGS}, "
    f"repeated_tokens {LONGS}, contexts {INTS}, words {INTS}, customers {LONGS}"
)


def _hash_bigrams(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    return mix64(
        contexts.view(np.uint64) * GOLDEN_RATIO_64 + words.view(np.uint64)
    ).view(np.int64)


class TokenBlock(NamedTuple):
    """Dictionary-encoded texts: `codes` index into the sorted distinct `tokens` and start with an end token."""

    tokens: np.ndarray
    codes: np.ndarray

    def bigram_keys(self) -> np.ndarray:
        """Return the hash of the bigram ending at each token of the texts."""
        stream = self.tokens[self.codes]
        return _hash_bigrams(stream[:-1], stream[1:])


def tokenize_block(texts: pa.Array) -> tuple[TokenBlock, np.ndarray]:
    """Tokenize texts and return the block along with each text's token count."""
    stream, lengths = [[_END_TOKEN]], []
    for start in range(0, len(texts), _TEXTS_PER_SLICE):
        hashes, offsets = word_hashes(
            pc.ascii_lower(texts[start : start + _TEXTS_PER_SLICE])
        )
        stream.append(np.insert(hashes.view(np.int64), offsets[1:], _END_TOKEN))
        lengths.append(np.diff(offsets) + 1)
    return TokenBlock(*_dictionary_encode(np.concatenate(stream))), np.concatenate(
        lengths
    )


def _dictionary_encode(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct tokens and each token's index. Deduplicating by hash first keeps the sort small."""
    encoded = pa.array(tokens).dictionary_encode()
    distinct, inverse = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return distinct, inverse.astype(np.int32)[encoded.indices.to_numpy()]


def _count_block_bigrams(shards: int, chunk: ArrowRows) -> dict:
    """Count a block's distinct bigrams. Each shard stays sorted by context, which compresses well."""
    (tokens, codes), _ = tokenize_block(chunk["text"])
    pairs, counts = np.unique(
        codes[:-1].astype(np.int64) << 32 | codes[1:], return_counts=True
    )
    contexts = tokens[pairs >> 32]
    words = tokens[pairs & 0xFFFFFFFF]
    keys = _hash_bigrams(contexts, words)
    order = np.argsort(assign_shards(keys, shards), kind="stable")
    return split_by_shard(
        shards,
        keys[order],
        contexts=contexts[order],
        words=words[order],
        counts=counts[order],
    )


def _merge_bigrams(tallies: ArrowRows) -> dict:
    contexts = flat(tallies, "contexts")
    words = flat(tallies, "words")
    keys = _hash_bigrams(contexts, words)
    order, group_starts = argsort_hashes(keys)
    unique_idx = order[group_starts]
    counts = np.add.reduceat(
        flat(tallies, "counts")[order], group_starts, dtype=np.int64
    )
    tokens, codes = _dictionary_encode(
        np.concatenate([contexts[unique_idx], words[unique_idx]])
    )
    (contexts, words), is_repeated = codes.reshape(2, -1), counts > 1
    repeated_codes = np.concatenate([contexts[is_repeated], words[is_repeated]])
    in_repeated_bigram = np.bincount(repeated_codes, minlength=len(tokens)) > 0
    codes = (np.cumsum(in_repeated_bigram) - 1)[repeated_codes]
    return make_single_row(
        shard=tallies["shard"][0].as_py(),
        keys=keys[unique_idx],
        is_repeated=is_repeated,
        tokens=tokens,
        occurrences=np.bincount(words, counts, len(tokens)),
        opened=np.bincount(contexts[~is_repeated], minlength=len(tokens)),
        sent=np.bincount(words[~is_repeated], minlength=len(tokens)),
        repeated_tokens=tokens[in_repeated_bigram],
        contexts=codes[: len(codes) // 2],
        words=codes[len(codes) // 2 :],
        customers=counts[is_repeated],
    )


def count_bigrams(documents: DataFrame, shards: int) -> DataFrame:
    """Count bigrams and return one row per `shard`, with the bigram `keys` and their `is_repeated` flags.

    Repeated bigrams have their counts in `customers`, and their `contexts` and `words` as indices into
    `repeated_tokens`. Singleton bigrams are only aggregated per token: each of the shard's `tokens` has its total
    `occurrences` and the number of singleton bigrams in which it is the context (`opened`) or the word (`sent`).
    """
    schema = f"shard bigint, contexts {LONGS}, words {LONGS}, counts {INTS}"
    partial_counts = map_blocks(
        documents.select("text"), partial(_count_block_bigrams, shards), schema
    )
    return map_groups(["shard"], [partial_counts], _merge_bigrams, _BIGRAM_COLUMNS)


def count_tokens(bigrams: DataFrame, shards: int) -> DataFrame:
    """Return one row per token `shard`, with the token `keys` and their total `occurrences`, `opened` and `sent`.

    `n_tokens` is the sum of the shard's occurrences, and `n_distinct` is its number of keys.
    """

    def shard_by_token(row: ArrowRows) -> dict:
        return split_by_shard(
            shards,
            flat(row, "tokens"),
            **{name: flat(row, name) for name in _TOKEN_COUNT_COLUMNS},
        )

    def merge_counts(partial_counts: ArrowRows) -> dict:
        keys, codes = _dictionary_encode(flat(partial_counts, "keys"))
        sums = {
            name: np.bincount(codes, flat(partial_counts, name))
            for name in _TOKEN_COUNT_COLUMNS
        }
        sizes = {
            "n_tokens": flat(partial_counts, "occurrences").sum(),
            "n_distinct": len(keys),
        }
        return make_single_row(
            shard=partial_counts["shard"][0].as_py(), keys=keys, **sums, **sizes
        )

    partial_counts = map_rows(
        bigrams.select("tokens", *_TOKEN_COUNT_COLUMNS),
        shard_by_token,
        _VOCABULARY_COLUMNS,
    )
    return map_groups(
        ["shard"],
        [partial_counts],
        merge_counts,
        f"{_VOCABULARY_COLUMNS}, n_tokens bigint, n_distinct bigint",
    )
