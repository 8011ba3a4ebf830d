"""Aggregate expressions shared across jobs."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

from courselake.functions.text import empty_to_null


def sorted_set(value: Column | str) -> Column:
    """Collect a group's distinct non-NULL values in ascending order."""
    return F.sort_array(F.collect_set(value))


def count_distinct_non_empty(value: Column | str) -> Column:
    """Count distinct values, excluding NULLs and empty strings."""
    return F.count_distinct(empty_to_null(value))


def sum_positive(value: Column | str) -> Column:
    """Sum the positive values. Return 0 if there are none, or NULL on 64-bit overflow."""
    return F.try_sum(F.greatest(value, F.lit(0)))


def weighted_mean(value_column: str, weight_column: str) -> Column:
    """Compute the weighted mean. Weights of NULL values still count in the denominator.

    Return NULL if the weights sum to zero.
    """
    weights = F.col(weight_column).cast("double")
    return F.try_divide(F.sum(weights * F.col(value_column)), F.sum(weights))


def set_fingerprint(column: str, window: WindowSpec | None = None) -> Column:
    """Compute an order-independent 192-bit hash of a group of distinct values without collecting them."""
    hashes = [F.bit_xor(F.xxhash64(F.lit(seed), column)) for seed in range(3)]
    return F.array(
        *[
            hash_expr if window is None else hash_expr.over(window)
            for hash_expr in hashes
        ]
    )


def row_digest() -> Column:
    """Hash a model row (SHA-256 truncated to 128 bits) to compare rows without shuffling them. NULL differs from ""."""
    return F.unhex(F.substring(F.sha2(F.to_json(F.struct("*")), 256), 1, 32)).alias(
        "digest"
    )
