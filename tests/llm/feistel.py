"""Scalar reference implementation of the keyed Feistel permutation."""

import math
import struct

import xxhash


def spark_xxhash64(format_codes, *values):
    """Reproduce Spark's `xxhash64`. Each value takes one format code: a `struct` integer code, or `s` for bytes."""
    state = 42
    for code, value in zip(format_codes, values, strict=True):
        state = xxhash.xxh64_intdigest(
            value if code == "s" else struct.pack(f"<{code}", value), state
        )
    return state - 2**64 * (state >= 2**63)


def permute_index(index, size, key):
    height = math.isqrt(size - 1) + 1
    width = -(-size // height)
    while True:
        for round_index in range(6):
            left, right = divmod(index, width)
            index = (
                height * right
                + (left + spark_xxhash64("qiq", key, round_index, right)) % height
            )
        if index < size:
            return index
