"""Shingle sets, bottom-k sketches, and similarity comparison of a bounded block of sets within a task.

Each set is a sorted array of distinct 64-bit shingle hashes, so its sketch is simply its first k values.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from courselake.llm.arrays import to_list_array, lengths_to_offsets, split_words
from courselake.llm.hashing import mix64, hash_words

_ABSENT = np.int64(np.iinfo(np.int64).max)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and sketch accuracy settings for near-duplicate detection.

    A pair with a Jaccard similarity of exactly ``percent`` is missed with probability at most
    ``miss_probability``, and more similar pairs far less often. Pairs with at most ``sketch_size``
    shingles are never missed.
    """

    shingle_words: int = 5
    percent: int = 80
    sketch_size: int = 64
    miss_probability: float = 1e-6

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.least_overlap < 1
        ):
            raise ValueError(f"No sketch can deliver {self}")

    @cached_property
    def least_overlap(self) -> int:
        """Minimum overlap required among the k smallest values of a pair's union, computed as a binomial quantile."""
        k, p = self.sketch_size, self.percent / 100
        pmf = (
            math.comb(k, overlap) * p**overlap * (1 - p) ** (k - overlap)
            for overlap in range(k + 1)
        )
        return sum(cdf <= self.miss_probability for cdf in accumulate(pmf))

    def needed_overlap(self, union_sizes: np.ndarray) -> np.ndarray:
        """Return the minimum overlap for each union size. A union that fits in a sketch is known exactly."""
        return np.minimum(-(-self.percent * union_sizes // 100), self.least_overlap)


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's set of shingle hashes, after lowercasing ASCII letters.

    A text with fewer than ``shingle_words`` words has one shingle, and a text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    # Zero-pad each text so that a short text still forms one full shingle.
    pad_width = shingle_words - 1
    padded = np.insert(hash_words(words), np.repeat(words.offsets[1:], pad_width), 0)
    shingles = np.zeros(len(padded) - pad_width, np.uint64)
    for offset in range(shingle_words):
        shingles = mix64(shingles + padded[offset : offset + len(shingles)])
    word_counts = np.diff(words.offsets)
    starts = words.offsets[:-1] + pad_width * np.arange(len(texts))
    ends = starts + np.maximum(word_counts - pad_width, word_counts > 0)
    return [
        _distinct(shingles[start:end].view(np.int64))
        for start, end in zip(starts.tolist(), ends.tolist())
    ]


def _distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    is_first = np.ones(len(values), bool)
    is_first[1:] = values[1:] != values[:-1]
    return values[is_first]


def sets_to_list_array(sets: list[np.ndarray]) -> pa.ListArray:
    return to_list_array(
        np.concatenate(sets), lengths_to_offsets(np.fromiter(map(len, sets), np.int64))
    )


class ShingleBlock:
    """A block of a few hundred non-empty shingle sets, or just their sketches, with the ``sizes`` of the full sets."""

    def __init__(
        self,
        values: np.ndarray,
        offsets: np.ndarray,
        sizes: np.ndarray,
        config: SimilarityConfig,
    ):
        self._values = values
        self._offsets = offsets
        self._sizes = sizes
        self._similarity = config
        positions = offsets[:-1, None] + np.arange(config.sketch_size)
        in_bounds = positions < offsets[1:, None]
        self._sketches = np.where(
            in_bounds, values.take(positions, mode="clip"), _ABSENT
        )

        # Build an incidence matrix with one column per shared hash. Multiplying it by its transpose counts overlaps.
        codes, _ = pd.factorize(self._sketches[in_bounds])
        is_shared = np.bincount(codes) > 1
        entry_mask = is_shared[codes]
        incidence = np.zeros((len(sizes), is_shared.sum()), np.float32)
        np.add.at(
            incidence,
            (
                np.nonzero(in_bounds)[0][entry_mask],
                (np.cumsum(is_shared) - 1)[codes[entry_mask]],
            ),
            1,
        )
        min_sizes = np.minimum.outer(sizes, sizes)
        max_sizes = np.maximum.outer(sizes, sizes)
        self._overlapping = incidence @ incidence.T >= config.needed_overlap(max_sizes)
        self._overlapping &= 100 * min_sizes >= config.percent * max_sizes
        np.fill_diagonal(self._overlapping, False)

    def overlaps_any(self) -> np.ndarray:
        """Return a mask of the sketches that overlap another enough to justify fetching their full sets."""
        return self._overlapping.any(axis=1)

    def connect(self, labels: np.ndarray, probes: np.ndarray) -> np.ndarray:
        """Return the connected component labels after linking each probe to its near duplicates.

        Sets already in the probe's component are skipped. Merged components take their smallest label.
        """
        labels = labels.copy()
        codes, unique_hashes = pd.factorize(self._values)
        sets = np.split(codes, self._offsets[1:-1])
        in_probe = np.zeros(len(unique_hashes), bool)
        unvisited = np.ones(len(labels), bool)
        for probe in probes:
            unvisited[probe] = False
            candidates = np.flatnonzero(
                self._overlapping[probe] & unvisited & (labels != labels[probe])
            )
            if len(candidates := candidates[self._estimate_passes(probe, candidates)]):
                in_probe[sets[probe]] = True
                overlap = np.array(
                    [
                        np.count_nonzero(in_probe[sets[candidate]])
                        for candidate in candidates
                    ]
                )
                in_probe[sets[probe]] = False
                union = self._sizes[probe] + self._sizes[candidates] - overlap
                matched_labels = labels[
                    np.append(
                        candidates[100 * overlap >= self._similarity.percent * union],
                        probe,
                    )
                ]
                labels[np.isin(labels, matched_labels)] = matched_labels.min()
        return labels

    def _estimate_passes(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Return a mask of the candidates that pass the sketch-based similarity filter.

        The k smallest values of two sketches sample the union; the fraction in both estimates Jaccard similarity.
        """
        merged = np.sort(
            np.hstack(
                [
                    self._sketches[candidates],
                    self._sketches[np.full(len(candidates), probe)],
                ]
            )
        )
        is_present = merged != _ABSENT
        is_repeat = np.zeros_like(is_present)
        is_repeat[:, 1:] = merged[:, 1:] == merged[:, :-1]
        sampled = is_present & (
            np.cumsum(~is_repeat, axis=1) <= self._similarity.sketch_size
        )
        return (sampled & is_repeat).sum(axis=1) >= self._similarity.needed_overlap(
            (sampled & ~is_repeat).sum(axis=1)
        )
