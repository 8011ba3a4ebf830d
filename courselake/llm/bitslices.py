"""Arithmetic on bit-sliced integers (Rinfret, O'Neil and O'Neil, "Bit-sliced index arithmetic", 2001).

Slice i of a column of non-negative integers is the bitmap of the rows whose value has bit i set.
The first array axis indexes the slices and the last indexes a bitmap's 64-bit words, so one
machine instruction processes 64 rows. Intermediate axes index attributes or queries.
"""

from __future__ import annotations

import numpy as np

WORD_DTYPE = np.dtype("<u8")


def pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    """Pack the last axis into 64-bit words, zero-padding the final word."""
    padded = np.zeros((*flags.shape[:-1], -(-flags.shape[-1] // 64) * 64), bool)
    padded[..., : flags.shape[-1]] = flags
    return np.packbits(padded, axis=-1, bitorder="little").view(WORD_DTYPE)


def to_bit_slices(values: np.ndarray) -> np.ndarray:
    return np.stack(
        [
            pack_bitmaps(values >> bit & 1)
            for bit in range(max(int(values.max()).bit_length(), 1))
        ]
    )


def add(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute row-wise sums with a ripple-carry adder built from bitmap operations."""
    if len(left) < len(right):
        left, right = right, left
    total = np.empty((len(left) + 1, *left.shape[1:]), WORD_DTYPE)
    carry = total[-1]
    carry[...] = 0
    for bit, left_slice in enumerate(left):
        half_sum = left_slice ^ right[bit] if bit < len(right) else left_slice
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        if bit < len(right):
            carry |= left_slice & right[bit]
    return total if carry.any() else total[:-1]


def weighted_sums(
    attributes: np.ndarray, weights: np.ndarray, dtype: type = np.int64
) -> tuple[np.ndarray, ...]:
    """Return bit-sliced attribute sums under each query's integer weights, and a correction term to add to them.

    Uses shift-and-add multiplication. A negative weight uses the attribute's bitwise complement,
    which adds the same bias to every row; the correction term cancels it. Sums gain slices as
    needed, but the correction wraps modulo 2 ** 64 unless ``dtype`` is ``object``.
    """
    num_slices, num_attributes, num_words = attributes.shape
    terms = np.concatenate(
        [attributes, ~attributes, np.zeros((num_slices, 1, num_words), WORD_DTYPE)],
        axis=1,
    )
    term_indices = np.arange(num_attributes) + num_attributes * (weights < 0)
    magnitudes = np.abs(weights)

    def sum_terms(indices: np.ndarray) -> np.ndarray:
        mid = len(indices) // 2
        return (
            add(sum_terms(indices[:mid]), sum_terms(indices[mid:]))
            if mid
            else terms.take(indices[0], axis=1)
        )

    num_shifts = int(magnitudes.max()).bit_length()
    total = np.zeros((num_shifts + 1, len(weights), num_words), WORD_DTYPE)
    for shift in range(num_shifts):
        has_bit = magnitudes >> shift & 1
        if max_terms := has_bit.sum(axis=1).max():
            # Queries with fewer terms at this bit are padded with the zero term, which sorts last.
            indices = np.sort(np.where(has_bit, term_indices, 2 * num_attributes))[
                :, :max_terms
            ]
            total = np.concatenate(
                [total[:shift], add(total[shift:], sum_terms(indices.T))]
            )
    negative_weight_sums = np.minimum(weights, 0).astype(dtype).sum(axis=1)
    return total, (negative_weight_sums << num_slices) - negative_weight_sums


def select_top_k_rows(
    sums: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's k largest eligible sums, breaking ties by lowest row index.

    Scans from the most significant slice down. If selecting the tied rows with the bit set would
    exceed k, the other tied rows are eliminated; otherwise the rows with the bit set are selected.
    """
    confirmed = np.zeros_like(eligible)
    tied = eligible
    for bits in sums[::-1]:
        candidates = confirmed | tied & bits
        exceeds_k = np.bitwise_count(candidates).sum(axis=1, keepdims=True) > k
        confirmed = np.where(exceeds_k, confirmed, candidates)
        tied = tied & np.where(exceeds_k, bits, ~bits)
    queries, words = np.nonzero(confirmed | tied)
    matches, bits = np.nonzero(
        (confirmed | tied)[queries, words, None] >> np.arange(64, dtype=WORD_DTYPE) & 1
    )
    queries = queries[matches]
    rows = 64 * words[matches] + bits
    order = np.lexsort((rows, decode_values_at(tied[None], queries, rows), queries))
    top_k = order[np.arange(len(order)) - np.searchsorted(queries, queries) < k]
    return queries[top_k], rows[top_k]


def decode_values_at(
    sums: np.ndarray, queries: np.ndarray, rows: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Decode the values at the given query and row indices, modulo 2 ** 64 unless ``dtype`` is ``object``."""
    bits = sums[:, queries, rows // 64] >> (rows % 64).astype(WORD_DTYPE) & 1
    return (bits.astype(dtype) << np.arange(len(bits)).astype(dtype)[:, None]).sum(
        axis=0
    )
