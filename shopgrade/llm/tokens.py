"""Encode text to token ids with a published byte-level BPE vocabulary."""

import base64
import os
from dataclasses import dataclass, field
from functools import cached_property, lru_cache
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column

from shopgrade.llm.runtime import apply_text_kernel
from shopgrade.llm.words import is_ascii_space, text_bytes

# GPT-2 style pre-tokenization regex, applied before the BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

_CHUNK_BYTES = 2**23
_MAX_CACHE_BYTES = 24 * 2**20


@dataclass(frozen=True)
class Vocabulary:
    """A BPE vocabulary backed by a tiktoken rank file. The first unused id is the end-of-text token."""

    rank_file: bytes = field(repr=False)

    @classmethod
    def load(
        cls, name: str = "byte_bpe_50k.tiktoken", directory: str | None = None
    ) -> Self:
        """Load a rank file from `directory`, which defaults to `TOKENIZER_DIR`.

        The contents are shipped to the executors, so they don't need access to the file.
        """
        if not (directory := directory or os.environ.get("TOKENIZER_DIR")):
            raise ValueError("Name the folder of the rank files, or set TOKENIZER_DIR")
        return cls(Path(directory, name).read_bytes())

    @cached_property
    def end_of_text(self) -> int:
        """The token id appended to every text."""
        return max(map(int, self.rank_file.split()[1::2])) + 1

    @property
    def dtype(self) -> np.dtype:
        """The smallest little-endian dtype that fits every token id."""
        return np.dtype("<u2" if self.end_of_text < 2**16 else "<u4")

    def encoding(self) -> tiktoken.Encoding:
        """Build the tiktoken encoding. It defines no special tokens, so input text cannot inject one."""
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in map(bytes.split, self.rank_file.splitlines())
        }
        return tiktoken.Encoding(
            "corpus", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def tokenize(self, text: Column | str = "text") -> Column:
        """Return token ids plus `end_of_text` as packed `dtype` bytes. Null or empty text yields only `end_of_text`."""
        return apply_text_kernel(self.encode, "binary", text, _CHUNK_BYTES)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode a chunk of texts by tokenizing each distinct word (with leading whitespace) once and concatenating."""
        data, bounds = text_bytes(texts)
        split_offsets = _safe_split_offsets(data, bounds)
        buffers = [None, pa.py_buffer(split_offsets), pa.py_buffer(data)]
        words = pa.Array.from_buffers(
            pa.large_string(), len(split_offsets) - 1, buffers
        ).dictionary_encode()
        ids, id_offsets = text_bytes(
            _get_word_cache(self).encode(words.dictionary).take(words.indices)
        )
        eot_bytes = np.array(self.end_of_text, self.dtype).tobytes()
        ids_per_text = np.split(
            ids, id_offsets[np.searchsorted(split_offsets, bounds[1:-1])]
        )
        return pa.array(
            [text_ids.tobytes() + eot_bytes for text_ids in ids_per_text], pa.binary()
        )


def _safe_split_offsets(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Return offsets that no `SPLIT_PATTERN` match crosses: text boundaries and whitespace after a visible character.

    Visible characters are detected at the byte level: printable ASCII and U+00C0 to U+07FF, which has no whitespace.
    Skipping a split point after any other character does not affect the resulting tokens.
    """
    is_visible_char_end = (data > 0x20) & (data < 0x7F)
    is_visible_char_end[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_visible_char_end[:-1] & is_ascii_space(data[1:])
    is_boundary[bounds] = True
    return np.flatnonzero(is_boundary)


class _WordCache:
    """A cache of token ids by word, local to each Python worker. It is cleared once it exceeds `_MAX_CACHE_BYTES`."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        self._encoding = vocabulary.encoding()
        self._dtype = vocabulary.dtype
        self._forget()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.large_string()), pa.array(
            [], pa.large_binary()
        )

    def encode(self, words: pa.Array) -> pa.Array:
        """Return the packed token ids of each word. `words` must be distinct."""
        if self._words.nbytes + self._ids.nbytes > _MAX_CACHE_BYTES:
            self._forget()
        indices = np.array(pc.index_in(words, self._words).fill_null(-1))
        misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(misses))
        ids = [
            np.array(self._encoding.encode_ordinary(word), self._dtype).tobytes()
            for word in misses.to_numpy(False)
        ]
        self._words = pa.concat_arrays([self._words, misses])
        self._ids = pa.concat_arrays([self._ids, pa.array(ids, pa.large_binary())])
        return self._ids.take(indices)


_get_word_cache = lru_cache(maxsize=1)(_WordCache)
