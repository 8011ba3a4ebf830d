"""One island of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

Each gene is a whole bin, so offspring inherit their parents' well-filled bins.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from typing import NamedTuple

import numpy as np

_UNPLACED = -1
_MOST_INJECTED, _MOST_DISSOLVED = 8, 4
# Relative noise applied to item lengths when sorting them for every initial packing but the first.
_INITIAL_POPULATION_NOISE = 0.01


class Packing(NamedTuple):
    """A candidate solution: the bin index of each item and the total length in each bin."""

    bins: np.ndarray
    fills: np.ndarray

    @property
    def fitness(self) -> tuple[int, int]:
        """Prefer fewer bins, then uneven fills, since a nearly empty bin is the easiest to eliminate."""
        return -len(self.fills), int(self.fills @ self.fills)


class Island:
    """Evolves a population of packings. Item ``lengths`` must be positive and at most ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths.astype(np.int64)
        self._capacity = capacity
        self._random = rng
        self.fewest_bins = fewest_bins(self._lengths, capacity)

    def packing(self, bins: np.ndarray) -> Packing:
        return Packing(
            bins.astype(np.int64), np.bincount(bins, self._lengths).astype(np.int64)
        )

    def found(self, size: int) -> list[Packing]:
        """Seed the population with best-fit decreasing and noisy variants, so the result is never worse than it."""
        empty_packing = Packing(
            np.full(len(self._lengths), _UNPLACED), np.zeros(0, np.int64)
        )
        noise = self._random.normal(
            1, _INITIAL_POPULATION_NOISE, (size, len(self._lengths))
        )
        noise[0] = 1
        return [
            self._best_fit(
                empty_packing, np.argsort(-self._lengths * factors, kind="stable")
            )
            for factors in noise
        ]

    def evolve(
        self, population: list[Packing], size: int, generations: int
    ) -> list[Packing]:
        """Breed one child per generation, stopping early at an optimum. Return the ``size`` fittest, best first."""
        population = _select_fittest(population, size)
        for _ in range(generations):
            if len(population[0].fills) == self.fewest_bins:
                break
            receiver, donor = self._random.integers(len(population), size=(2, 2)).min(
                axis=1
            )
            child = self._repair(
                self._mutate(self._cross(population[receiver], population[donor]))
            )
            population = _select_fittest([*population, child], size)
        return population

    def _cross(self, receiver: Packing, donor: Packing) -> Packing:
        """Apply crossover: inject some of the donor's fuller bins and remove the receiver's bins that overlap them."""
        well_filled = np.flatnonzero(donor.fills >= donor.fills.mean())
        injected_bins = np.unique(
            self._random.choice(well_filled, self._random.integers(_MOST_INJECTED) + 1)
        )
        moved_items = np.flatnonzero(np.isin(donor.bins, injected_bins))
        child = _remove_bins(receiver, receiver.bins[moved_items])
        child.bins[moved_items] = len(child.fills) + np.searchsorted(
            injected_bins, donor.bins[moved_items]
        )
        return Packing(
            child.bins, np.concatenate([child.fills, donor.fills[injected_bins]])
        )

    def _mutate(self, packing: Packing) -> Packing:
        """Remove a few random bins, favouring those with more unused capacity."""
        waste = (self._capacity - packing.fills) * self._random.exponential(
            size=len(packing.fills)
        )
        return _remove_bins(
            packing, np.argsort(-waste)[: self._random.integers(_MOST_DISSOLVED) + 1]
        )

    def _repair(self, packing: Packing) -> Packing:
        """Swap each unplaced item with a shorter placed one where it fits, then place the rest by best fit."""
        lengths, (bins, fills) = self._lengths, packing
        unplaced = np.flatnonzero(bins == _UNPLACED)
        placed = np.flatnonzero(bins != _UNPLACED)
        candidates = placed[fills[bins[placed]] < self._capacity]
        for i, item in enumerate(unplaced if len(candidates) else ()):
            gains = lengths[item] - lengths[candidates]
            new_fills = fills[bins[candidates]] + gains
            new_fills[(gains <= 0) | (new_fills > self._capacity)] = 0
            if new_fills[best := new_fills.argmax()]:
                evicted = unplaced[i] = candidates[best]
                bins[item], bins[evicted], candidates[best] = (
                    bins[evicted],
                    _UNPLACED,
                    item,
                )
                fills[bins[item]] = new_fills[best]
        return self._best_fit(
            packing, unplaced[np.argsort(-lengths[unplaced], kind="stable")]
        )

    def _best_fit(self, packing: Packing, items: np.ndarray) -> Packing:
        """Place each item, in order, in the fullest bin that fits it, opening a new bin if none does."""
        bins = packing.bins.copy()
        n_bins = len(packing.fills)
        usable = np.flatnonzero(
            packing.fills + self._lengths[items].min() <= self._capacity
        )
        open_bins = sorted(
            zip((self._capacity - packing.fills[usable]).tolist(), usable.tolist())
        )
        assignments = []
        for length in self._lengths[items].tolist():
            best = bisect_left(open_bins, (length,))
            free_space, bin_id = (
                open_bins.pop(best)
                if best < len(open_bins)
                else (self._capacity, n_bins)
            )
            n_bins = max(n_bins, bin_id + 1)
            assignments.append(bin_id)
            if free_space > length:
                insort(open_bins, (free_space - length, bin_id))
        bins[items] = assignments
        return self.packing(bins)


def fewest_bins(lengths: np.ndarray, capacity: int) -> int:
    """Return the Martello-Toth L2 lower bound on the number of bins.

    For any small threshold s, an item that leaves less than s free cannot share its bin with an
    item of length s or more. In addition, no two items longer than half the capacity share a bin.
    """
    sorted_lengths = np.sort(lengths)
    prefix_sums = np.concatenate([[0], np.cumsum(sorted_lengths)])
    cutoffs = np.append(sorted_lengths[2 * sorted_lengths <= capacity], 0)
    lo = np.searchsorted(sorted_lengths, cutoffs)
    hi = np.searchsorted(sorted_lengths, capacity - cutoffs, "right")
    bounds = len(sorted_lengths) - hi - (prefix_sums[lo] - prefix_sums[hi]) // capacity
    return int(max(bounds.max(), np.count_nonzero(2 * sorted_lengths > capacity)))


def _remove_bins(packing: Packing, bin_ids: np.ndarray) -> Packing:
    keep_mask = np.ones(len(packing.fills), bool)
    keep_mask[bin_ids] = False
    # Items that are already unplaced index the trailing sentinel and stay unplaced.
    new_bin_ids = np.append(
        np.where(keep_mask, np.cumsum(keep_mask) - 1, _UNPLACED), _UNPLACED
    )
    return Packing(new_bin_ids[packing.bins], packing.fills[keep_mask])


def _select_fittest(population: list[Packing], size: int) -> list[Packing]:
    """Return the ``size`` fittest packings, keeping only the latest per fitness value to preserve diversity."""
    by_fitness = {packing.fitness: packing for packing in population}
    return [by_fitness[fitness] for fitness in sorted(by_fitness, reverse=True)[:size]]
