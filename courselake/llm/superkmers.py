"""Compute sliding word windows, their minimisers and their exact ranks for a bounded batch of text within a task.

A window's minimiser is the smallest hash among its word n-grams. It depends only on the window's
words, so identical windows have the same minimiser. Adjacent windows usually share one, and a run of
such windows is a super-k-mer (Li et al., "Memory efficient minimum substring partitioning", 2013).
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from courselake.llm.arrays import (
    EncodedWords,
    flatten_strings,
    parent_indices,
    split_words,
)
from courselake.llm.hashing import hash_phrases, hash_words

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))


class SuperKmers(NamedTuple):
    """Parallel arrays holding each super-k-mer's text index, word range (end-exclusive) and minimiser.

    ``sightings`` counts the distinct occurrences of the minimiser that the run's windows selected.
    Identical windows select different occurrences, so if a minimiser is counted only once in a
    corpus, all of its windows are unique.
    """

    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    minimiser: np.ndarray
    sightings: np.ndarray


@dataclass(frozen=True)
class WindowConfig:
    """Window and minimiser lengths, in words. Only the window length affects which repeats are found."""

    words: int = 35
    minimiser_words: int = 8

    def __post_init__(self) -> None:
        if not 1 <= self.minimiser_words <= self.words:
            raise ValueError(
                "A minimiser has at least one word, and at most as many as a window"
            )

    def starts(self, words: EncodedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return each window's start position in the flattened word array, and its text index."""
        text_idx = parent_indices(words.offsets)
        positions = np.flatnonzero(
            np.arange(len(text_idx)) + self.words <= words.offsets[text_idx + 1]
        )
        return positions, text_idx[positions]

    def super_kmers(self, texts: pa.Array) -> SuperKmers:
        words = split_words(texts)
        positions, text_idx = self.starts(words)
        hashes = hash_phrases(hash_words(words), self.minimiser_words)
        # Store the n-gram's position in the low 32 bits so that ties resolve to the leftmost occurrence.
        keys = hashes >> 32 << 32 | np.arange(len(hashes), dtype=np.uint64)
        for step in _doubling_steps(self.words - self.minimiser_words + 1):
            keys = np.minimum(keys[:-step], keys[step:])
        minimiser_positions = (keys[positions] & 0xFFFFFFFF).astype(np.int64)
        minimisers = hashes[minimiser_positions]
        start = positions - words.offsets[text_idx]

        is_run_start = start == 0
        is_run_start[1:] |= minimisers[1:] != minimisers[:-1]
        # Cap the run length, since a text that repeats one phrase would otherwise form a single unbounded run.
        run_start = np.maximum.accumulate(np.where(is_run_start, positions, 0))
        is_run_start |= (positions - run_start) % (2 * self.words) == 0
        run_offsets = np.append(np.flatnonzero(is_run_start), len(positions))
        first = run_offsets[:-1]
        last = run_offsets[1:] - 1
        cumulative_occurrences = np.cumsum(
            np.diff(minimiser_positions, prepend=-1) != 0
        )
        occurrences = cumulative_occurrences[last] - cumulative_occurrences[first] + 1
        return SuperKmers(
            text_idx[first],
            start[first],
            start[last] + self.words,
            minimisers[first],
            occurrences,
        )

    def ranks(self, words: EncodedWords) -> np.ndarray:
        """Rank the window at each position by prefix doubling. Only identical windows share a rank."""
        ranks = words.codes.astype(np.int64)
        for step in _doubling_steps(self.words):
            ranks = np.unique(ranks[:-step] << 32 | ranks[step:], return_inverse=True)[
                1
            ]
        return ranks


def _doubling_steps(length: int) -> list[int]:
    """Return the shifts that grow a span from 1 to ``length`` when each step merges it with its shifted copy."""
    return [
        min(1 << power, length - (1 << power))
        for power in range((length - 1).bit_length())
    ]


class WordBounds(NamedTuple):
    """Concatenated text bytes, with each word's byte range (end-exclusive) and each text's byte and word offsets."""

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray


def find_word_bounds(texts: pa.Array) -> WordBounds:
    data, text_offsets = flatten_strings(texts)
    starts, ends = runs(~_IS_SPACE[data], text_offsets)
    return WordBounds(
        data, text_offsets, starts, ends, np.searchsorted(starts, text_offsets)
    )


def runs(mask: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of True values, splitting runs at ``offsets``."""
    continues_run = np.zeros(len(mask) + 1, bool)
    continues_run[1:-1] = mask[1:] & mask[:-1]
    continues_run[offsets] = False
    return (
        np.flatnonzero(mask & ~continues_run[:-1]),
        np.flatnonzero(mask & ~continues_run[1:]) + 1,
    )


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a mask of size ``length`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:-1]) > 0
