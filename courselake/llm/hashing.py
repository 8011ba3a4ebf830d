"""Vectorised 64-bit hashing of words and word n-grams."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from courselake.llm.arrays import EncodedWords

# The odd integer nearest to 2 ** 64 divided by the golden ratio.
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, which is a bijection."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def hash_strings(strings: pa.Array) -> np.ndarray:
    byte_strings = strings.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, byte_strings), np.uint64, len(byte_strings)
    )


def hash_words(words: EncodedWords) -> np.ndarray:
    return hash_strings(words.vocabulary)[words.codes]


def hash_phrases(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Combine word hashes into one hash per sliding window of ``ngram_size`` consecutive words."""
    ngram_hashes = np.zeros(max(len(word_hashes) - ngram_size + 1, 0), np.uint64)
    for offset in range(ngram_size):
        ngram_hashes *= _MULTIPLIER
        ngram_hashes += word_hashes[offset : offset + len(ngram_hashes)]
    return mix64(ngram_hashes)
