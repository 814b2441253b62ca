"""Per-passage text features: character classes, word lengths, hashed vocabulary and n-gram repetition."""

import numpy as np
import pyarrow as pa

from shopgrade.llm.words import (
    CharClass,
    lengths_to_bounds,
    character_tables,
    code_points,
    hash_spans,
    run_indices,
    positions_in_run,
    find_spans,
    window_hashes,
)

PASSAGE_WORDS = 64

_MAX_WORD_LENGTH = 16
_VOCABULARY_BUCKETS = 32
_REPETITION_NGRAM_SIZES = (1, 3)
NUM_FEATURES = (
    len(CharClass) ** 2
    + _MAX_WORD_LENGTH
    + _VOCABULARY_BUCKETS
    + 2 * len(_REPETITION_NGRAM_SIZES)
    + 1
)


def _category_fractions(
    passage_ids: np.ndarray,
    category_ids: np.ndarray,
    num_passages: int,
    num_categories: int,
) -> np.ndarray:
    """Return the fraction of each passage's elements in each category."""
    counts = np.bincount(
        passage_ids * num_categories + category_ids,
        minlength=num_passages * num_categories,
    ).reshape(-1, num_categories)
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _repetition_fractions(
    hashes: np.ndarray, passage_ids: np.ndarray, passage_to_text: np.ndarray
) -> np.ndarray:
    """Return the fractions of each passage's hashes last seen in that passage and in an earlier passage of its text."""
    id_bits = len(passage_to_text).bit_length()
    sorted_keys = np.sort(hashes >> id_bits << id_bits | passage_ids.view(np.uint64))
    sorted_passage_ids = (sorted_keys & (2**id_bits - 1)).view(np.int64)
    is_repeat = (np.diff(sorted_keys >> id_bits) == 0) & (
        np.diff(passage_to_text[sorted_passage_ids]) == 0
    )
    category_ids = np.zeros(len(sorted_keys), np.int64)
    category_ids[1:] = is_repeat * (1 + (np.diff(sorted_passage_ids) > 0))
    return _category_fractions(
        sorted_passage_ids, category_ids, len(passage_to_text), 3
    )[:, 1:]


def extract_passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a row of `NUM_FEATURES` values in [0, 1] per passage, and the bounds of each text's passages.

    Each text is split evenly into the fewest passages of at most `PASSAGE_WORDS` words. A blank text has no passages.
    """
    codepoints, text_bounds = code_points(texts.to_pylist())
    class_table, lowercase_table = character_tables()
    char_classes = class_table[codepoints]
    words = find_spans(char_classes > CharClass.NEWLINE, text_bounds)
    word_counts = np.diff(words.bounds)
    bounds = lengths_to_bounds(-(-word_counts // PASSAGE_WORDS))
    num_passages = bounds[-1]
    passage_to_text = run_indices(bounds)
    offsets = (
        positions_in_run(bounds)
        * word_counts[passage_to_text]
        // np.diff(bounds)[passage_to_text]
    )
    word_bounds = np.append(words.bounds[passage_to_text] + offsets, words.bounds[-1])
    passage_ids = run_indices(word_bounds)

    # Characters between passages are counted in an extra row, which is then dropped.
    edges = np.column_stack(
        [words.starts[word_bounds[:-1]], words.ends[word_bounds[1:] - 1]]
    ).ravel()
    segment_to_row = np.full(2 * num_passages + 1, num_passages)
    segment_to_row[1::2] = np.arange(num_passages)
    char_to_row = np.repeat(
        segment_to_row, np.diff(edges, prepend=0, append=len(char_classes) - 1)
    )
    class_bigram_fractions = _category_fractions(
        char_to_row,
        char_classes[:-1] * len(CharClass) + char_classes[1:],
        num_passages + 1,
        len(CharClass) ** 2,
    )[:-1]

    hashes = hash_spans(lowercase_table[codepoints], words.starts, words.ends)
    feature_groups = [
        class_bigram_fractions,
        _category_fractions(
            passage_ids,
            np.minimum(words.ends - words.starts, _MAX_WORD_LENGTH) - 1,
            num_passages,
            _MAX_WORD_LENGTH,
        ),
        _category_fractions(
            passage_ids,
            (hashes % _VOCABULARY_BUCKETS).view(np.int64),
            num_passages,
            _VOCABULARY_BUCKETS,
        ),
        np.diff(word_bounds)[:, None] / PASSAGE_WORDS,
    ]
    for ngram_size in _REPETITION_NGRAM_SIZES:
        ngram_hashes, ngram_starts = window_hashes(hashes, words.bounds, ngram_size)
        feature_groups.append(
            _repetition_fractions(
                ngram_hashes, passage_ids[ngram_starts], passage_to_text
            )
        )
    return np.sqrt(np.hstack(feature_groups)).astype(np.float32), bounds
