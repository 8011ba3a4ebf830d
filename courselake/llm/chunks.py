"""Chunk-level caching to avoid tokenising repeated text.

Texts are split into roughly word-sized chunks at boundaries that no token can span. Most chunks in
a corpus are duplicates, so each worker caches its results and only computes cache misses.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from courselake.llm.arrays import to_binary_array, flatten_strings

# Capacity of each worker's LRU cache, in bytes of chunk text.
CACHE_BYTES = 7_000_000

# Tokenizer files are broadcast; the largest public ones are a few tens of megabytes.
LARGEST_TOKENIZER_BYTES = 128 << 20

# Returns a mask of the bytes that may start a new chunk.
SplitRule = Callable[[np.ndarray], np.ndarray]


def _build_byte_mask(byte_values: bytes) -> np.ndarray:
    return np.isin(np.arange(256), list(byte_values))


_LETTER = _build_byte_mask(string.ascii_letters.encode())
# The second-last UTF-8 byte of every non-ASCII whitespace character.
_WIDE_SPACE = _build_byte_mask(b"\x80\x81\x9a\xa0\xc2")


def read_tokenizer_file(path: str) -> bytes:
    """Read a local tokenizer file, resolving relative paths against ``TOKENIZER_DIR`` if it is set."""
    file = Path(os.environ.get("TOKENIZER_DIR", "")) / path
    if file.stat().st_size > LARGEST_TOKENIZER_BYTES:
        raise ValueError(f"{file} is too large to be a tokenizer")
    return file.read_bytes()


def between_words(data: np.ndarray) -> np.ndarray:
    """Return a mask of the positions where byte-level pre-tokenizers always split.

    Marks each space or line feed that follows a non-whitespace character, and each full stop or
    comma that follows an ASCII letter.
    """
    is_boundary = np.zeros(len(data), bool)
    tail = data[2:]
    spaces = np.flatnonzero((tail == ord(" ")) | (tail == ord("\n"))) + 2
    prev_byte = data[spaces - 1]
    second_prev_byte = data[spaces - 2]
    is_boundary[spaces] = (prev_byte > ord(" ")) & (
        (prev_byte < 0x80) | ~_WIDE_SPACE[second_prev_byte]
    )
    punctuation = np.flatnonzero((tail == ord(".")) | (tail == ord(","))) + 2
    is_boundary[punctuation] = _LETTER[data[punctuation - 1]]
    return is_boundary


class ChunkCache:
    """LRU cache of per-chunk values. ``compute`` receives a batch of cache misses and returns one value per chunk."""

    def __init__(
        self,
        split_rule: SplitRule,
        compute: Callable[[pa.StringArray], pa.Array],
        capacity: int = CACHE_BYTES,
    ):
        self._cut_rule = split_rule
        self._compute = compute
        self._capacity = capacity
        self._chunks = pa.array([], pa.binary())
        self._values = compute(pa.array([], pa.string()))

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into chunks and return each chunk's value, along with the per-text chunk offsets."""
        data, offsets = flatten_strings(texts)
        is_boundary = np.append(self._cut_rule(data), True)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = to_binary_array(data, boundaries).dictionary_encode()
        return self._look_up(chunks.dictionary).take(chunks.indices), np.searchsorted(
            boundaries, offsets
        )

    def _look_up(self, distinct_chunks: pa.BinaryArray) -> pa.Array:
        """Return the chunks' values, computing cache misses, and mark the chunks as most recently used."""
        request_indices = pc.index_in(self._chunks, value_set=distinct_chunks)
        hits = request_indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(distinct_chunks)), hits)
        computed = self._compute(distinct_chunks.take(misses).cast(pa.string()))
        positions = np.empty(len(distinct_chunks), np.int32)
        positions[np.concatenate([hits, misses])] = np.arange(len(distinct_chunks))
        values = pa.concat_arrays(
            [self._values.filter(request_indices.is_valid()), computed]
        ).take(positions)

        # Reassign after each copy to free the previous one, so three copies of the cache are never in memory at once.
        self._chunks = self._chunks.filter(request_indices.is_null())
        self._chunks = pa.concat_arrays([distinct_chunks, self._chunks])
        self._values = self._values.filter(request_indices.is_null())
        self._values = pa.concat_arrays([values, self._values])
        num_retained = (
            np.searchsorted(flatten_strings(self._chunks)[1], self._capacity, "right")
            - 1
        )
        self._chunks, self._values = (
            self._chunks[:num_retained],
            self._values[:num_retained],
        )
        return values
