"""Bloom filter joins that avoid shuffling wide rows when few of them match a narrow lookup table.

Spark's built-in runtime Bloom filter only discards rows, so it cannot be used for an outer join. This
module stores a Parquet-style split block Bloom filter as an ordinary table of bounded size: each key
hashes to one row (block) and sets one bit in each of that row's integers (lanes).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.operators.joins import (
    MAX_BROADCAST_ROWS,
    get_broadcast_limit,
    null_safe_semi_join,
    skew_join,
    union_all,
)

# 16 bits per key gives a false positive rate of about 0.1%. The largest filter is about 100 MB to
# broadcast; above 33 million keys, more false positives reach the exact join.
KEYS_PER_BLOCK = 32
MAX_BLOCKS = 1 << 20
# Up to this many keys, Spark broadcasts automatically and a Bloom filter has no benefit.
BLOOM_KEY_THRESHOLD = 1000

_LANE_COLUMNS = [f"_lane{index}" for index in range(8)]


def bloom_split(
    probe_df: DataFrame, build_df: DataFrame, key: str, count: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``probe_df`` into possible matches and definite non-matches without shuffling it.

    The Bloom filter is built from the ``key`` column of ``build_df`` and sized for ``count`` keys.
    """
    block = F.pmod(
        F.xxhash64(key), F.lit(min(count // KEYS_PER_BLOCK + 1, MAX_BLOCKS))
    ).alias("_block")

    def get_bit_index(lane: str) -> Column:
        return (
            F.shiftright(F.xxhash64(key, F.lit(1)), 6 * _LANE_COLUMNS.index(lane))
            .bitwiseAND(63)
            .cast("int")
        )

    masks = [
        F.bit_or(
            F.call_function("shiftleft", F.lit(1).cast("long"), get_bit_index(lane))
        ).alias(lane)
        for lane in _LANE_COLUMNS
    ]
    probed = probe_df.select("*", block).join(
        F.broadcast(build_df.groupBy(block).agg(*masks)), "_block", "left"
    )
    might_match = F.least(
        *[F.bit_get(lane, get_bit_index(lane)) for lane in _LANE_COLUMNS]
    ).eqNullSafe(1)
    return probed.filter(might_match).drop("_block", *_LANE_COLUMNS), probed.filter(
        ~might_match
    ).drop("_block", *_LANE_COLUMNS)


def should_use_bloom_filter(keys: DataFrame) -> bool:
    return keys.count() > BLOOM_KEY_THRESHOLD


def bloom_split_by_keys(df: DataFrame, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible null-safe matches and definite non-matches on all columns of materialised ``keys``."""
    key_hash = F.xxhash64(*keys.columns).alias("_keys")
    candidates, unmatched = bloom_split(
        df.select("*", key_hash), keys.select(key_hash), "_keys", keys.count()
    )
    return candidates.drop("_keys"), unmatched.drop("_keys")


def bloom_semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Run ``null_safe_semi_join``, using a Bloom filter for large key sets so few unmatched rows are shuffled."""
    return null_safe_semi_join(
        bloom_split_by_keys(df, keys)[0] if should_use_bloom_filter(keys) else df, keys
    )


def bloom_join(
    df: DataFrame,
    lookup_df: DataFrame,
    key: str,
    how: str = "inner",
    *,
    at_most: int = MAX_BROADCAST_ROWS,
    known_bound: int | None = None,
) -> DataFrame:
    """Run an inner or left join that shuffles at most the matching rows of ``df`` and a few false positives.

    The narrow ``lookup_df`` is broadcast if it has no more than ``at_most`` rows. Counting it is skipped
    if ``known_bound``, an upper bound on its row count, is within the limit. For a larger table, a Bloom
    filter on its keys selects candidate rows and an exact join resolves the false positives.
    """
    if how not in ("inner", "left"):
        raise ValueError("how must be inner or left")
    broadcast_limit = get_broadcast_limit(df.sparkSession, at_most)
    lookup_count = (
        known_bound
        if known_bound is not None and known_bound <= broadcast_limit
        else lookup_df.count()
    )
    if lookup_count <= broadcast_limit:
        return skew_join(df, F.broadcast(lookup_df), key, how)
    candidates, unmatched = bloom_split(df, lookup_df, key, lookup_count)
    joined = skew_join(candidates, lookup_df.hint("merge"), key, how)
    return joined if how == "inner" else union_all([joined, unmatched])
