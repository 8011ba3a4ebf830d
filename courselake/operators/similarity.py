"""Approximate top-k set similarity search that avoids enumerating all similar pairs.

For each of many random permutations, a set is bucketed by its first token, its first two, and so on:
MinHash bands of increasing length, as in an LSH forest (Bawa, Condie and Ganesan, 2005). Short bands
find matches for rare sets, and long bands for common ones. Each bucket is capped at a few
representatives, so the number of candidates per set is bounded regardless of the number of sets.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courselake.operators.joins import skew_join, spread
from courselake.operators.latest import get_top_n_per_key
from courselake.sources.scratch import checkpoint

NUM_PERMUTATIONS = 48
MAX_BAND_SIZE = 4
# Buckets are split by size class. Sets with Jaccard similarity >= 0.5 are at most this many classes apart.
_SIZE_CLASSES_PER_DOUBLING = 3


def find_similar_items(items: DataFrame, top_k: int) -> DataFrame:
    """Find up to ``top_k`` matches per ``item`` with a different ``owner`` and ``tokens`` Jaccard similarity >= 0.5.

    ``tokens`` must be a sorted, non-empty array without duplicates. The result has ``item``, ``match`` and the
    exact Jaccard similarity as ``overlap``. There are no false positives, but a match is occasionally missed.
    """
    items = checkpoint(
        items.withColumn("token_set", F.unhex(F.md5(F.to_json("tokens"))))
    )
    candidate_items = checkpoint(_limit_bucket_candidates(items, ["token_set"], top_k))

    intersection_size = F.size(F.array_intersect("asked", "tokens"))
    jaccard = intersection_size / (
        F.size("asked") + F.size("tokens") - intersection_size
    )
    pairs = candidates(candidate_items, top_k).select(
        "asker", "item", "owner", jaccard.alias("overlap")
    )
    matches = pairs.filter(F.col("overlap") >= 0.5).distinct()
    ranked_matches = (
        _limit_bucket_candidates(matches, ["asker"], top_k, [F.desc("overlap")])
        .groupBy(F.col("asker").alias("token_set"))
        .agg(
            F.sort_array(
                F.collect_list(F.struct("place", "item", "owner", "overlap"))
            ).alias("shortlist")
        )
    )
    top_matches = F.slice(
        F.filter("shortlist", lambda candidate: candidate["owner"] != F.col("owner")),
        1,
        top_k,
    )
    return (
        skew_join(items, ranked_matches, "token_set")
        .select("item", F.explode(top_matches).alias("offer"))
        .select("item", F.col("offer.item").alias("match"), "offer.overlap")
    )


def candidates(items: DataFrame, top_k: int) -> DataFrame:
    """Pair each query ``token_set`` (``asker``) with every similarly sized representative ``item`` in its LSH buckets.

    A pair appears once per shared band, with the query tokens (``asked``) and the item's ``tokens`` and ``owner``.
    Pairs far outnumber bands and few are matches, so they carry enough to be scored in the join task without a shuffle.
    """

    def compute_band_hashes(seed: Column) -> Column:
        prefix = F.slice(
            F.sort_array(F.transform("tokens", lambda token: _hash_token(seed, token))),
            1,
            MAX_BAND_SIZE,
        )
        # XOR is order-independent, so the same tokens get the same band hash under any permutation.
        return F.aggregate(
            prefix["hash"],
            F.array().cast("array<long>"),
            lambda acc, token_hash: F.array_prepend(
                acc, token_hash.bitwiseXOR(F.zeroifnull(F.get(acc, 0)))
            ),
        )

    band_hashes = F.array_distinct(
        F.flatten(
            F.transform(
                F.sequence(F.lit(1), F.lit(NUM_PERMUTATIONS)), compute_band_hashes
            )
        )
    )
    size_class = F.floor(F.log2(F.size("tokens")) * _SIZE_CLASSES_PER_DOUBLING + 1e-9)
    with_size_class = spread(items, "item").withColumn("size_class", size_class)
    bucketed = checkpoint(
        with_size_class.withColumn("band", F.explode(band_hashes)).drop("tokens")
    )
    representatives = _limit_bucket_candidates(
        bucketed.drop("token_set"),
        ["band", "size_class"],
        top_k,
        [F.xxhash64("band", "item")],
    )
    item_tokens = items.select("item", "tokens")
    probes = skew_join(bucketed.filter(F.col("place") == 1), item_tokens, "item")
    probes = probes.select("band", "token_set", "tokens", "size_class").toDF(
        "band", "asker", "asked", "own"
    )
    is_similar_size = (
        F.abs(F.col("own") - F.col("size_class")) <= _SIZE_CLASSES_PER_DOUBLING
    )
    pairs = skew_join(
        probes,
        skew_join(representatives, item_tokens, "item"),
        "band",
        condition=is_similar_size,
    )
    return pairs.select("asker", "asked", "item", "owner", "tokens")


def _hash_token(seed: Column, token: Column) -> Column:
    return F.struct(
        F.xxhash64(seed, token).alias("draw"), F.xxhash64(token).alias("hash")
    )


def _limit_bucket_candidates(
    items: DataFrame,
    bucket_keys: Sequence[str],
    top_k: int,
    order_by: Sequence[Column] = (),
) -> DataFrame:
    """Keep up to ``top_k`` candidates per owner in each bucket and twice that per bucket, ranked in ``place``.

    Whichever owner is later excluded, ``top_k`` candidates from other owners remain if the bucket had that many.
    """
    per_owner = get_top_n_per_key(
        items.drop("place"), [*bucket_keys, "owner"], [*order_by, "item"], top_k, "turn"
    )
    return get_top_n_per_key(
        per_owner, bucket_keys, [*order_by, "turn", "item"], 2 * top_k, "place"
    ).drop("turn")
