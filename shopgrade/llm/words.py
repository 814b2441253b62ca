"""Vectorized word tokenization and hashing for batches of texts.

A batch's texts are concatenated into one array. *Bounds* are offsets into it: run `i` is `bounds[i]:bounds[i + 1]`.
"""

import sys
from enum import IntEnum
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

# The range of UTF-8 lead bytes for U+3000 to U+9FFF. These characters are written without spaces and take three bytes.
_IDEOGRAPH_LEAD_BYTES = 0xE3, 0xE9


class CharClass(IntEnum):
    """Character classes. `LOWER` includes combining marks and letters from caseless scripts."""

    SPACE = 0
    NEWLINE = 1
    PERIOD = 2
    COMMA = 3
    PUNCTUATION = 4
    SYMBOL = 5
    DIGIT = 6
    LOWER = 7
    UPPER = 8


class Spans(NamedTuple):
    """The start and end offsets of each word, and the bounds that group the words by text."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """Convert the lengths of consecutive runs to their bounds."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def run_indices(bounds: np.ndarray) -> np.ndarray:
    """Return the index of the run that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def positions_in_run(bounds: np.ndarray) -> np.ndarray:
    """Return the zero-based position of each element within its run."""
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], np.diff(bounds))


def lookup_sorted(keys: np.ndarray, queries: np.ndarray) -> np.ndarray:
    """Return the index of each query in the sorted `keys`, or `len(keys)` if it is not found."""
    indices = np.searchsorted(keys, queries)
    return (
        np.where(keys.take(indices, mode="clip") == queries, indices, len(keys))
        if len(keys)
        else indices
    )


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts, and their bounds."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def code_points(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts, with a space after each text, and their bounds."""
    points = np.frombuffer(" ".join([*texts, ""]).encode("utf-32-le"), "<u4")
    return points, lengths_to_bounds([len(text) + 1 for text in texts])


@cache
def character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build lookup tables of the `CharClass` and the lowercase form of every code point."""
    points = np.arange(sys.maxunicode + 1, dtype="<u4")
    points[0xD800:0xE000] = 0xFFFD
    byte_widths = 1 + np.searchsorted([0x80, 0x800, 0x10000], points, side="right")
    encoded = points.tobytes().decode("utf-32-le").encode()
    characters = pa.LargeStringArray.from_buffers(
        len(points), pa.py_buffer(lengths_to_bounds(byte_widths)), pa.py_buffer(encoded)
    )
    patterns = {
        CharClass.PUNCTUATION: r"\pP",
        CharClass.PERIOD: r"\.",
        CharClass.COMMA: ",",
        CharClass.SPACE: r"[\pZ\t]",
        CharClass.NEWLINE: r"[\n-\r]",
        CharClass.DIGIT: r"\p{Nd}",
        CharClass.LOWER: r"[\pL\pM]",
        CharClass.UPPER: r"[\p{Lu}\p{Lt}]",
    }
    char_classes = np.full(len(points), CharClass.SYMBOL, np.uint8)
    for char_class, pattern in patterns.items():
        char_classes[
            pc.match_substring_regex(characters, pattern).to_numpy(zero_copy_only=False)
        ] = char_class
    lowercase = (
        text_bytes(pc.utf8_lower(pc.utf8_upper(characters)))[0].tobytes().decode()
    )
    return char_classes, np.frombuffer(lowercase.encode("utf-32-le"), "<u4")


def is_ascii_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the bytes that are ASCII whitespace: a space, a tab or a line break."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def find_spans(mask: np.ndarray, bounds: np.ndarray) -> Spans:
    """Find the maximal spans of true values in `mask`, splitting them at text boundaries."""
    is_continuation = np.zeros(len(mask) + 1, bool)
    is_continuation[1:-1] = mask[:-1] & mask[1:]
    is_continuation[bounds] = False
    starts = np.flatnonzero(mask & ~is_continuation[:-1])
    return Spans(
        starts,
        np.flatnonzero(mask & ~is_continuation[1:]) + 1,
        np.searchsorted(starts, bounds),
    )


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each non-empty span of an array. Spans of any length are read in 8-byte blocks."""
    padded = np.concatenate([data.view(np.uint8), np.zeros(8, np.uint8)])
    uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)
    byte_lengths = (ends - starts) * data.itemsize
    block_counts = (byte_lengths + 7) >> 3
    bounds = lengths_to_bounds(block_counts)
    positions = positions_in_run(bounds)
    blocks = uint64_view[
        np.repeat(starts * data.itemsize, block_counts) + 8 * positions
    ]
    blocks[bounds[1:] - 1] <<= (8 * (-byte_lengths & 7)).view(np.uint64)
    blocks = mix64(mix64(blocks) + GOLDEN_RATIO_64 * (positions + 1).view(np.uint64))
    return mix64(np.add.reduceat(blocks, bounds[:-1]) + byte_lengths.view(np.uint64))


def word_hashes(
    texts: pa.Array, single_ideographs: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Return word hashes and their bounds per text. With `single_ideographs`, each ideograph or kana is one word."""
    data, bounds = text_bytes(texts)
    ideograph_starts = (
        np.flatnonzero(
            (data >= _IDEOGRAPH_LEAD_BYTES[0]) & (data <= _IDEOGRAPH_LEAD_BYTES[1])
        )
        if single_ideographs
        else []
    )
    words = find_spans(
        ~is_ascii_space(data),
        np.concatenate([bounds, ideograph_starts, np.add(ideograph_starts, 3)]).astype(
            np.int64
        ),
    )
    return hash_spans(data, words.starts, words.ends), words.bounds[: len(bounds)]


def window_hashes(
    hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and start index of every sliding window of `width` elements that fits within one run."""
    n_windows = max(len(hashes) - width + 1, 0)
    windows = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        windows ^= windows >> 32
        windows *= GOLDEN_RATIO_64
        windows += hashes[offset : offset + n_windows]
    starts = np.flatnonzero(
        np.repeat(bounds[1:], np.diff(bounds)) - np.arange(len(hashes)) >= width
    )
    return mix64(windows[starts]), starts
