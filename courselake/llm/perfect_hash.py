"""A minimal perfect hash function over 128-bit digests.

Implements the BBHash algorithm from Limasset et al., "Fast and scalable minimal perfect hashing for massive
key sets" (2017). Each level hashes the remaining keys into a table with two cells per key and places those
that do not collide. A key's slot is the number of occupied cells before its own.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from courselake.llm.arrays import to_binary_array, flatten_strings
from courselake.llm.hashing import mix64

DIGEST_BYTES = 16


class PerfectHash:
    """Maps n distinct digests to the slots 0 to n - 1."""

    def __init__(self, digests: pa.Array):
        keys = remaining = _digests_to_keys(digests.unique())
        # Per level, the slot of each cell, or -1 if the cell is empty or has a collision.
        self._levels: list[np.ndarray] = []
        self._keys = np.empty_like(keys)
        while len(remaining):
            cells = _hash_to_cells(remaining, len(self._levels), 2 * len(remaining))
            is_singleton = np.bincount(cells, minlength=2 * len(remaining)) == 1
            self._levels.append(
                np.where(
                    is_singleton,
                    len(keys) - len(remaining) + np.cumsum(is_singleton) - 1,
                    -1,
                )
            )
            is_placed = is_singleton[cells]
            self._keys[self._levels[-1][cells[is_placed]]] = remaining[is_placed]
            remaining = remaining[~is_placed]

    def __len__(self) -> int:
        return len(self._keys)

    @property
    def digests(self) -> pa.BinaryArray:
        """The digests in slot order."""
        return to_binary_array(self._keys.ravel(), 2 * np.arange(len(self) + 1))

    def slots(self, digests: pa.Array) -> np.ndarray:
        """Return the slot of each digest, or raise ``KeyError`` if any is unknown.

        An unknown digest may collide with a known one, so each is verified against the stored key.
        """
        keys = _digests_to_keys(digests)
        slots = np.full(len(keys), -1)
        unresolved = np.arange(len(keys))
        for level_idx, level in enumerate(self._levels):
            slots[unresolved] = level[
                _hash_to_cells(keys[unresolved], level_idx, len(level))
            ]
            unresolved = unresolved[slots[unresolved] < 0]
        if len(unresolved) or (self._keys[slots] != keys).any():
            raise KeyError("A digest is not among those that the table was built for")
        return slots


def _digests_to_keys(digests: pa.Array) -> np.ndarray:
    return flatten_strings(digests)[0].view(np.uint64).reshape(-1, DIGEST_BYTES // 8)


def _hash_to_cells(keys: np.ndarray, level: int, n_cells: int) -> np.ndarray:
    return (mix64(mix64(keys[:, 0] + level) ^ keys[:, 1]) % n_cells).astype(np.int64)
