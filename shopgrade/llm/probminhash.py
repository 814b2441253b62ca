"""Weighted shingle sets, ProbMinHash signatures and exact probability Jaccard similarity.

See Ertl, "ProbMinHash - A Class of Locality-Sensitive Hash Algorithms for the (Probability) Jaccard Similarity", 2020.
When no shingle is repeated, probability Jaccard similarity equals standard Jaccard similarity.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shopgrade.llm.words import (
    GOLDEN_RATIO_64,
    lengths_to_bounds,
    lookup_sorted,
    mix64,
    run_indices,
    window_hashes,
    word_hashes,
)

# Allowance for floating-point rounding error when comparing a similarity to a threshold.
TOLERANCE = 1e-9

# The text index is packed into the bits above the shingle hash, so a whole chunk needs only one sort.
_SHINGLE_BITS = 44
_COLUMNS_PER_PRODUCT = 2048
_SINGLE_PRECISION_TOLERANCE = 1e-3


class Shingles(NamedTuple):
    """Sorted distinct shingle hashes per text, their weights (summing to 1 per text), and each text's bounds."""

    hashes: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    def of(self, text_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes and weights of one text."""
        text_slice = slice(self.bounds[text_id], self.bounds[text_id + 1])
        return self.hashes[text_slice], self.weights[text_slice]


def compute_shingles(texts: pa.Array, width: int) -> Shingles:
    """Compute shingles of `width` lowercased words. Shorter texts, including empty ones, are padded to one shingle.

    Each ideograph counts as a word. A shingle that occurs n times has weight 1 + ln n, so repetition counts but cannot
    dominate the rest of the text.
    """
    words, bounds = word_hashes(pc.utf8_lower(texts), single_ideographs=True)
    pad_lengths = np.maximum(width - np.diff(bounds), 0)
    words = np.insert(words, np.repeat(bounds[1:], pad_lengths), 0)
    bounds = bounds + lengths_to_bounds(pad_lengths)
    ngram_hashes, ngram_starts = window_hashes(words, bounds, width)
    hashes = (ngram_hashes >> (64 - _SHINGLE_BITS)).view(np.int64)
    keys, counts = np.unique(
        (run_indices(bounds)[ngram_starts] << _SHINGLE_BITS) | hashes,
        return_counts=True,
    )
    text_ids = keys >> _SHINGLE_BITS
    weights = 1 + np.log(counts)
    weights /= np.bincount(text_ids, weights)[text_ids]
    return Shingles(
        keys & (2**_SHINGLE_BITS - 1), weights, lengths_to_bounds(np.bincount(text_ids))
    )


def compute_signatures(shingles: Shingles, num_registers: int) -> np.ndarray:
    """Compute one signature per text. The collision probability per register equals the two texts' similarity.

    Each shingle is a Poisson process with its weight as the rate and its hash as the seed. Each arrival is assigned to
    a random register, which keeps the earliest shingle. A shingle is dropped once its arrival time exceeds that of
    every register of its text, which is usually immediate for long texts. The rest advance in growing batches.
    """
    num_texts = len(shingles.bounds) - 1
    min_times = np.full(num_texts * num_registers, np.inf)
    signatures = np.zeros(num_texts * num_registers, np.uint64)
    seeds = mix64(shingles.hashes.view(np.uint64))
    rates = shingles.weights
    text_ids = run_indices(shingles.bounds)
    last_times, num_drawn = np.zeros(len(seeds)), 0
    while len(seeds):
        batch_size = num_drawn // 4 + 1
        random_bits = mix64(
            seeds
            + GOLDEN_RATIO_64
            * np.arange(num_drawn + 1, num_drawn + batch_size + 1, dtype=np.uint64)[
                :, None
            ]
        )
        wait_times = -np.log(((random_bits >> 24).view(np.int64) + 0.5) / 2**40)
        times = last_times + np.cumsum(wait_times, axis=0) / rates
        registers = text_ids * num_registers + (
            ((random_bits & (2**24 - 1)).view(np.int64) * num_registers) >> 24
        )
        np.minimum.at(min_times, registers.ravel(), times.ravel())
        min_indices = np.flatnonzero(min_times[registers] == times)
        signatures[registers.ravel()[min_indices]] = seeds[min_indices % len(seeds)]
        active = np.flatnonzero(
            times[-1]
            < min_times.reshape(num_texts, num_registers).max(axis=1)[text_ids]
        )
        seeds = seeds[active]
        rates = rates[active]
        text_ids = text_ids[active]
        last_times = times[-1, active]
        num_drawn += batch_size
    return signatures.reshape(num_texts, num_registers)


def hash_bands(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of consecutive registers, salted by position."""
    salted = mix64(
        signatures + GOLDEN_RATIO_64 * np.arange(signatures.shape[1], dtype=np.uint64)
    )
    return salted.reshape(len(signatures), num_bands, -1).sum(axis=2).view(np.int64)


def probability_jaccard(shingles: Shingles, left: int, right: int) -> float:
    """Return two texts' exact similarity: the sum over shared shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i).

    With shared shingles sorted by x / y, the maximum is the y term before i and the x term from i onward, so two
    cumulative sums suffice.
    """
    (x_hashes, x), (y_hashes, y) = shingles.of(left), shingles.of(right)
    y_indices = lookup_sorted(y_hashes, x_hashes)
    is_shared = y_indices < len(y_hashes)
    x, y = x[is_shared], y[y_indices[is_shared]]
    order = np.argsort(x / y)
    x, y = x[order], y[order]
    return float(
        np.sum(1 / ((1 - np.cumsum(x)) / x + (1 - y.sum() + np.cumsum(y)) / y))
    )


def _similarity_upper_bounds(shingles: Shingles) -> np.ndarray:
    """Return an upper bound on the similarity of each pair of texts. The bound is exact for uniform weights.

    If shared shingles account for fractions a and b of the two texts' weights, the bound is 1 / (1/a + 1/b - 1). All
    fractions come from one matrix product over the shingles that occur in multiple texts.
    """
    num_texts = len(shingles.bounds) - 1
    order = np.argsort(shingles.hashes)
    is_repeat = np.diff(shingles.hashes[order]) == 0
    order = order[np.append(is_repeat, False) | np.append(False, is_repeat)]
    columns = np.cumsum(np.diff(shingles.hashes[order], prepend=-1) > 0) - 1
    rows = run_indices(shingles.bounds)[order]
    weights = shingles.weights[order]
    overlaps = np.full((num_texts, num_texts), 1e-20, np.float32)
    for start in range(0, columns.max(initial=-1) + 1, _COLUMNS_PER_PRODUCT):
        block = slice(*np.searchsorted(columns, [start, start + _COLUMNS_PER_PRODUCT]))
        matrix = np.zeros((num_texts, columns[block][-1] - start + 1), np.float32)
        matrix[rows[block], columns[block] - start] = weights[block]
        overlaps += matrix @ np.sign(matrix).T
    reciprocals = 1 / overlaps
    return 1 / (reciprocals + reciprocals.T - 1)


def merge_similar_classes(
    shingles: Shingles, class_ids: np.ndarray, threshold: float
) -> np.ndarray:
    """Merge classes linked by a similarity of at least `threshold`, giving each text its component's lowest class id.

    Exact similarity is computed only for pairs that pass the upper-bound filter and are not already connected.
    """
    class_ids = class_ids.copy()
    upper_bounds = _similarity_upper_bounds(shingles)
    for text_id in range(1, len(class_ids)):
        candidates = np.flatnonzero(
            upper_bounds[text_id, :text_id] >= threshold - _SINGLE_PRECISION_TOLERANCE
        )
        candidates = candidates[np.argsort(-upper_bounds[text_id, candidates])]
        while len(
            candidates := candidates[class_ids[candidates] != class_ids[text_id]]
        ):
            other_id = candidates[0]
            candidates = candidates[1:]
            if (
                probability_jaccard(shingles, text_id, other_id)
                >= threshold - TOLERANCE
            ):
                low, high = sorted((class_ids[text_id], class_ids[other_id]))
                class_ids[class_ids == high] = low
    return class_ids
