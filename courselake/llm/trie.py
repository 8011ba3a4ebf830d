"""Build a prefix trie of conversations to measure shared prefixes and potential prefix cache savings.

Each node is keyed by a digest of the turns on its path, so no text is shuffled. Conversations are
sharded by their first turn, and hot keys are salted across several shards. Each shard maps its distinct
nodes to slots with a minimal perfect hash, scatters counts into flat arrays, and aggregates them
bottom-up, one level at a time.

A node that appears in several shards is owned by the shard with its minimum ``conv_id``, and only
the owner counts it as a node. This makes every metric additive across shards, so even the root is
merged from one row per shard, and the number of Spark stages is independent of trie depth.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import accumulate, groupby, islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.arrays import flatten_lists, parent_indices
from courselake.llm.corpus import read_conversations
from courselake.llm.perfect_hash import DIGEST_BYTES, PerfectHash
from courselake.llm.tasks import sliced_udf
from courselake.operators.joins import skew_join
from courselake.sources.scratch import Store, scratch_space, stored

# Approximate maximum number of turns per shard, which uses about 50 MB of task memory.
SHARD_TURNS = 200_000

_ROOT = bytes(DIGEST_BYTES)
_NODE_COLUMNS = ("node", "parent", "depth", "n_bytes")
_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PARTIAL_AGGREGATE_SCHEMA = "node binary, parent binary, " + ", ".join(
    f"{name} long" for name in (*_NODE_COLUMNS[2:], "conv_id", *_SUM_COLUMNS)
)
_TURNS_PER_SLICE = 50_000
# Ids that differ only in this many low bits are concatenated into runs before being shuffled to one task for hashing.
_ID_RUN_BITS = 12
_DIGESTS_PER_BATCH = 8192


class Trie(NamedTuple):
    """The trie's ``nodes``, plus ``endings``, which maps each ``conv_id`` to its terminal ``node``."""

    nodes: DataFrame
    endings: DataFrame


def build_trie(
    turns_df: DataFrame,
    conversations_df: DataFrame | None = None,
    *,
    shard_turns: int = SHARD_TURNS,
) -> Trie:
    """Build a trie with one node per distinct conversation prefix, comparing turns by ``role`` and ``text``.

    Each row has the ``node`` and ``parent`` digests, ``depth``, ``n_bytes`` (size of the last turn's text),
    ``n_convs`` (conversations with this prefix), ``conv_id`` (their minimum id), ``parent_conv_id`` and
    ``n_children``. ``n_leaves`` and ``saved_tokens`` are totals over the subtree, including the node
    itself, where each node saves ``n_bytes * (n_convs - 1)``. The root has depth 0, no text and no parent.

    Turns are ordered by ``turn``, NULLs first, with ties broken by digest. Duplicate rows count as
    separate turns. A NULL role or text is treated as empty, and text is always hashed in full. Rows
    with a NULL ``conv_id``, and other columns, are ignored. ``conversations_df`` may supply additional
    ids; those without turns end at the root. With no conversations there is no root. Each
    conversation's digests must fit in one row. ``shard_turns`` affects memory use but not the result.
    """
    with scratch_space(turns_df.sparkSession) as store:
        paths = store(_build_paths(turns_df, conversations_df))
        endings_df = stored(
            paths.select(F.element_at("nodes", -1).alias("node"), "conv_id")
        )
        sharded_df = _assign_path_shards(paths, shard_turns, store)
        exploded_df = sharded_df.select(
            "*",
            F.size("nodes").alias("length"),
            F.posexplode("nodes").alias("depth", "node"),
        )
        is_leaf = F.bool_and(F.col("depth") == F.col("length") - 1).alias("is_leaf")
        owners_df = exploded_df.groupBy("node").agg(
            F.min_by("shard", "conv_id").alias("owner"), is_leaf
        )
        partials_df = (
            sharded_df.groupBy("shard")
            .cogroup(owners_df.groupBy("owner"))
            .applyInArrow(_aggregate_shard, _PARTIAL_AGGREGATE_SCHEMA)
        )
        agg_exprs = [
            F.min("conv_id").alias("conv_id"),
            *[F.sum(name).alias(name) for name in _SUM_COLUMNS],
        ]
        nodes_df = stored(partials_df.groupBy(*_NODE_COLUMNS).agg(*agg_exprs))

    # A parent with one conversation has the same minimum conv_id as its child, so it needs no lookup.
    shared_parents_df = (
        nodes_df.filter(F.col("n_convs") > 1)
        .select("node", "conv_id")
        .toDF("parent", "parent_conv_id")
    )
    parent_conv_id = F.when(F.col("depth") > 0, F.coalesce("parent_conv_id", "conv_id"))
    return Trie(
        skew_join(nodes_df, shared_parents_df, "parent", "left").withColumn(
            "parent_conv_id", parent_conv_id
        ),
        endings_df,
    )


def _build_paths(turns_df: DataFrame, conversations_df: DataFrame | None) -> DataFrame:
    """Return each conversation's path from the root, as node digests (``nodes``) and text byte lengths (``sizes``)."""

    def chain_digests(turn_digests: pa.ListArray) -> pa.ListArray:
        def extend_digest(prefix_digest: bytes, turn_digest: bytes) -> bytes:
            return hashlib.blake2b(
                prefix_digest + turn_digest, digest_size=DIGEST_BYTES
            ).digest()

        paths = [
            list(accumulate(digests, extend_digest, initial=_ROOT))
            for digests in turn_digests.to_pylist()
        ]
        return pa.array(paths, pa.list_(pa.binary()))

    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    digest = F.unhex(
        F.left(
            F.sha2(F.concat_ws(":", F.octet_length(role), role, text), 256),
            F.lit(2 * DIGEST_BYTES),
        )
    )
    turn_struct = F.struct(
        "turn", digest.alias("digest"), F.octet_length(text).alias("size")
    )
    hashed_df = turns_df.select(
        F.col("conv_id").cast("long"), turn_struct.alias("said")
    )
    if conversations_df is not None:
        hashed_df = hashed_df.unionByName(
            conversations_df.select("conv_id"), allowMissingColumns=True
        )
    sorted_turns = F.sort_array(F.collect_list("said")).alias("said")
    nodes = sliced_udf(chain_digests, "array<binary>", _TURNS_PER_SLICE)(
        F.col("said.digest")
    )
    grouped_df = hashed_df.dropna(subset="conv_id").groupBy("conv_id").agg(sorted_turns)
    return grouped_df.select(
        "conv_id", nodes.alias("nodes"), F.array_prepend("said.size", 0).alias("sizes")
    )


def _assign_path_shards(paths: DataFrame, shard_turns: int, store: Store) -> DataFrame:
    """Add a ``shard`` column by hashing the first turn, salting hot keys into buckets of about a quarter shard."""
    total_path_length = paths.agg(F.sum(F.size("sizes"))).first()[0] or 1
    n_shards = max(
        -(-total_path_length // shard_turns),
        int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    keyed_df = paths.withColumn("opening", F.xxhash64(F.get("nodes", 1)))
    salt_counts_df = keyed_df.groupBy("opening").agg(
        F.ceil(F.sum(F.size("sizes")) * (4 * n_shards / total_path_length)).alias(
            "lots"
        )
    )
    salt = F.pmod(F.xxhash64("conv_id"), F.col("lots"))
    joined_df = skew_join(
        keyed_df, store(salt_counts_df.filter(F.col("lots") > 1)), "opening", "left"
    )
    return joined_df.select(
        *paths.columns,
        F.pmod(F.xxhash64("opening", salt), F.lit(n_shards)).alias("shard"),
    )


def _aggregate_shard(paths: pa.Table, claims: pa.Table) -> pa.Table:
    """Compute partial aggregates for every node on this shard's paths. ``claims`` lists the nodes it owns."""
    digests = paths["nodes"].combine_chunks().flatten()
    node_index = PerfectHash(digests)
    path_slots = node_index.slots(digests)
    owned_slots = node_index.slots(claims["node"].combine_chunks())
    sizes, offsets = flatten_lists(paths["sizes"])
    path_indices = parent_indices(offsets)

    parent, depth, n_bytes, is_owned, n_leaves = np.zeros(
        (5, len(node_index)), np.int64
    )
    parent[path_slots] = np.roll(path_slots, 1)
    depth[path_slots] = np.arange(len(path_slots)) - offsets[path_indices]
    n_bytes[path_slots] = sizes
    is_owned[owned_slots], n_leaves[owned_slots] = 1, claims["is_leaf"].to_numpy()
    n_convs = np.bincount(path_slots)
    min_conv_id = np.full(len(node_index), np.iinfo(np.int64).max)
    np.minimum.at(min_conv_id, path_slots, paths["conv_id"].to_numpy()[path_indices])

    n_children = np.zeros_like(n_convs)
    saved_tokens = (n_convs - is_owned) * n_bytes
    _, *levels = np.split(np.argsort(depth), np.cumsum(np.bincount(depth))[:-1])
    for level in reversed(levels):
        np.add.at(n_children, parent[level], is_owned[level])
        np.add.at(n_leaves, parent[level], n_leaves[level])
        np.add.at(saved_tokens, parent[level], saved_tokens[level])

    parent_digests = node_index.digests.take(pa.array(parent, mask=depth == 0))
    columns = [
        node_index.digests,
        parent_digests,
        depth,
        n_bytes,
        min_conv_id,
        n_convs,
        n_children,
        n_leaves,
        saved_tokens,
    ]
    return pa.table(columns, [*_NODE_COLUMNS, "conv_id", *_SUM_COLUMNS])


def compute_ending_digests(endings_df: DataFrame) -> DataFrame:
    """Compute ``ends_sha256`` per ``node`` from the sorted, comma-separated ids of the conversations ending there.

    Hashing is sequential, so a node's ids stream through a single task without all being held in memory.
    """

    def hash_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def iter_digests() -> Iterator[dict]:
            rows = (
                row
                for batch in batches
                for row in zip(batch["node"].to_pylist(), batch["ids"].to_pylist())
            )
            for node, runs in groupby(rows, itemgetter(0)):
                digest = hashlib.sha256(next(runs)[1])
                for _, ids in runs:
                    digest.update(b"," + ids)
                yield {"node": node, "ends_sha256": digest.hexdigest()}

        digest_rows = iter_digests()
        while rows := list(islice(digest_rows, _DIGESTS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows)

    ids = F.array_join(
        F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
    ).cast("binary")
    runs_df = endings_df.groupBy(
        "node", F.shiftright("conv_id", _ID_RUN_BITS).alias("run")
    ).agg(ids.alias("ids"))
    sorted_df = runs_df.repartition("node").sortWithinPartitions("node", "run")
    return sorted_df.mapInArrow(hash_runs, "node binary, ends_sha256 string")


def describe_trie(trie: Trie) -> DataFrame:
    """Return node metrics keyed by minimum ``conv_id`` and depth, with a digest of the conversation ids ending there."""
    ends_sha256 = F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias(
        "ends_sha256"
    )
    joined_df = trie.nodes.join(
        compute_ending_digests(trie.endings).hint("merge"), "node", "left"
    )
    return joined_df.select(
        "conv_id", "depth", "parent_conv_id", *_SUM_COLUMNS, ends_sha256
    )


def conversation_prefixes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each distinct conversation prefix with its conversation count and the bytes saved by caching."""
    return describe_trie(build_trie(read_conversations(spark, data_dir)))
