"""Near-duplicate document detection using bottom-k MinHash, verified against full shingle sets.

1. Compute a sketch for each text: the k smallest values of one hash function over its shingles.
   Documents with identical shingle sets are deduplicated into a single set.
2. Build an inverted index on each set's rarest sketch values (prefix filtering). The most frequent
   values are skipped, but fewer than any two near duplicates share, so they still share a posting list.
   Boilerplate therefore produces no long posting lists, unless a text is mostly boilerplate.
3. Pick the most typical member of each posting list as its leader; a leader's lists form a neighbourhood.
   Compare neighbourhoods in bounded-size blocks that each include the leader: generate candidates by
   overlap, filter by the union-sketch estimate, verify with exact Jaccard, and emit only spanning edges.
4. Compare outliers (members not connected to the leader within their block) with the rest of the
   neighbourhood, unless they have too many unique shingles to match anything. No edge is lost, and
   the cost stays linear for any number of duplicates or pages generated from one template.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.llm.arrays import flatten_lists
from courselake.llm.corpus import (
    nest_columns,
    read_documents,
    unnest_columns,
    sanitise_text,
)
from courselake.llm.sketches import (
    ShingleBlock,
    SimilarityConfig,
    sets_to_list_array,
    build_shingle_sets,
)
from courselake.llm.tasks import map_groups, sliced_udf
from courselake.operators.bloom import bloom_join
from courselake.operators.graphs import connected_components
from courselake.operators.joins import broadcast_if_small, skew_join
from courselake.operators.latest import get_first_per_key
from courselake.sources.scratch import Store, scratch_space, stored

# Target number of sets per block. Sets larger than SHINGLES_PER_SET count as proportionally more than one.
BLOCK_SETS = 512
SHINGLES_PER_SET = 2048


def group_near_duplicates(
    documents: DataFrame,
    config: SimilarityConfig = SimilarityConfig(),
    *,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (the component's smallest id) and ``kept`` for each row.

    Texts that are NULL or have no words match nothing. Duplicate rows are all returned with the same result.
    A row with a NULL id is matched as usual, but ``component_id`` is NULL only if no member has an id.
    Texts are never truncated, and empty input produces no groups. Other columns are ignored.
    ``block_sets`` affects memory usage but not the result.
    """
    grouped = _assign_representatives(documents, config, block_sets)
    is_representative = F.col("identity.doc_id").eqNullSafe(F.col("survivor.doc_id"))
    return grouped.select(
        "identity.doc_id",
        "n_shingles",
        F.col("survivor.doc_id").alias("component_id"),
        is_representative.alias("kept"),
    )


def drop_near_duplicates(
    documents: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep exactly one full row per group: the one with the smallest ``doc_id``, even if that row is duplicated."""
    key_counts = (
        _assign_representatives(documents, config, BLOCK_SETS)
        .groupBy("identity", "survivor")
        .count()
    )
    is_representative = F.col("identity") == F.col("survivor")
    duplicate_keys = stored(
        key_counts.filter(~is_representative | (F.col("count") > 1)).select(
            "identity", is_representative.alias("survives")
        )
    )
    rows = nest_columns(documents, identity=_document_key())
    deduplicated = bloom_join(rows, duplicate_keys, "identity", "left").filter(
        F.isnull("survives")
    )
    if not duplicate_keys.filter("survives").isEmpty():
        duplicate_rows = bloom_join(rows, duplicate_keys.filter("survives"), "identity")
        deduplicated = deduplicated.unionByName(
            get_first_per_key(
                duplicate_rows, ["identity"], [F.col("row").cast("string")]
            )
        )
    return unnest_columns(deduplicated)


def _document_key() -> Column:
    """Build a key that distinguishes different texts with the same id and sorts by id, NULLs last."""
    return F.struct(
        F.isnull("doc_id").alias("anonymous"),
        F.col("doc_id"),
        F.xxhash64("text").alias("version"),
    )


def _assign_representatives(
    documents: DataFrame, config: SimilarityConfig, block_sets: int
) -> DataFrame:
    """Return each row's key (``identity``), ``n_shingles`` and the smallest key in its group (``survivor``)."""
    texts = documents.select(_document_key().alias("identity"), "text")
    with scratch_space(documents.sparkSession) as store:
        sketches = store(_compute_sketches(texts, config))
        distinct_sketches = get_first_per_key(
            sketches.filter(F.col("n_shingles") > 0), ["fingerprint"], ["identity"]
        )
        sets = store(
            distinct_sketches.withColumn("set_id", F.monotonically_increasing_id())
        )

        components = connected_components(
            _find_duplicate_edges(texts, sets, config, block_sets, store)
        )
        labelled = sets.join(components.toDF("set_id", "component"), "set_id", "left")
        labelled = labelled.select(
            "fingerprint",
            "identity",
            F.coalesce("component", "set_id").alias("component"),
        )
        min_keys = labelled.groupBy("component").agg(
            F.min("identity").alias("survivor")
        )
        representatives = skew_join(labelled.drop("identity"), min_keys, "component")
        grouped = skew_join(sketches, representatives, "fingerprint", "left")
        return stored(
            grouped.select(
                "identity",
                "n_shingles",
                F.coalesce("survivor", "identity").alias("survivor"),
            )
        )


def _compute_sketches(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def sketch_texts(texts: pa.Array) -> pa.StructArray:
        sets = build_shingle_sets(texts, config.shingle_words)
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "fingerprint": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "hashes": sets_to_list_array(
                [hashes[: config.sketch_size] for hashes in sets]
            ),
        }
        return pa.StructArray.from_arrays(columns.values(), list(columns))

    sketch_udf = sliced_udf(
        sketch_texts, "n_shingles long, fingerprint binary, hashes array<long>"
    )
    return texts.select("identity", F.inline(F.array(sketch_udf(sanitise_text()))))


def _find_duplicate_edges(
    texts: DataFrame,
    sets: DataFrame,
    config: SimilarityConfig,
    block_sets: int,
    store: Store,
) -> DataFrame:
    """Return set id pairs (``first``, ``second``) that form the same connected components as all verified matches."""
    members = store(
        _build_neighbourhoods(store(_build_inverted_index(sets, config, store)), store)
    )
    large_neighbourhoods = store(
        members.groupBy("leader")
        .agg(_block_count(block_sets).alias("blocks"))
        .filter(F.col("blocks") > 1)
    )
    blocks = store(_assign_blocks(members, large_neighbourhoods, sets, config))
    full_sets = _load_full_shingle_sets(
        texts, sets.join(blocks, "set_id", "semi"), config, store
    )

    initial_tiles = blocks.withColumns({"label": F.col("set_id"), "probe": F.lit(True)})
    labels = store(
        _compare_within_tiles(initial_tiles, ["leader", "block"], full_sets, config)
    )
    unresolved_leaders = store(
        skew_join(labels.filter("stray"), large_neighbourhoods, "leader", "semi")
        .select("leader")
        .distinct()
    )
    if not unresolved_leaders.isEmpty():
        candidates = store(
            _prune_candidates(
                skew_join(labels, unresolved_leaders, "leader", "semi"),
                full_sets,
                config,
            )
        )
        outlier_tiles = store(_build_outlier_tiles(candidates, block_sets))
        labels = labels.union(
            _compare_within_tiles(
                outlier_tiles, ["leader", "series", "batch", "block"], full_sets, config
            )
        )
    return labels.select(F.col("set_id").alias("first"), F.col("label").alias("second"))


def _build_inverted_index(
    sets: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Return one row per posting ``list`` and set, with the summed frequency of the set's values as ``typical``.

    Under any global ordering of values, two sets with m values in common share one that is not among
    the first m - 1 of either. Near duplicates are at most one size bucket apart, so each posting list
    covers two adjacent buckets, and a value that no two such sets share is not indexed.
    """
    size_bucket = F.floor(F.log("n_shingles") / (math.log(100 / config.percent) + 1e-6))
    postings = sets.select("set_id", "n_shingles", F.explode("hashes").alias("value"))
    # Track the size buckets of the sets containing each value in a circular 64-bit mask.
    bucket_mask = F.bit_or(
        F.call_function("shiftleft", F.lit(1).cast("long"), size_bucket.cast("int"))
    )
    count = F.count("*")
    has_adjacent_buckets = (
        bucket_mask.bitwiseAND(
            F.shiftrightunsigned(bucket_mask, 1).bitwiseOR(F.shiftleft(bucket_mask, 63))
        )
        != 0
    )
    frequencies = postings.groupBy("value").agg(
        F.when(has_adjacent_buckets | (count > F.bit_count(bucket_mask)), count).alias(
            "count"
        )
    )
    frequency_window = Window.partitionBy("set_id").orderBy(F.desc("count"), "value")
    unbounded_window = frequency_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    ranked = postings.join(store(frequencies.dropna()), "value").withColumns(
        {
            "place": F.row_number().over(frequency_window),
            "typical": F.sum("count").over(unbounded_window),
        }
    )
    min_overlap = F.least(
        F.ceil(F.col("n_shingles") * config.percent / 100), F.lit(config.least_overlap)
    )
    list_id = F.explode(
        F.array(F.xxhash64("value", size_bucket), F.xxhash64("value", size_bucket + 1))
    )
    return ranked.filter(F.col("place") >= min_overlap).select(
        list_id.alias("list"), "set_id", "n_shingles", "typical"
    )


def _build_neighbourhoods(postings: DataFrame, store: Store) -> DataFrame:
    """Pair each ``leader`` with its lists' members. Both join sides are materialised so Spark can split skewed lists."""
    leader = F.when(F.count("*") > 1, F.max_by("set_id", F.struct("typical", "set_id")))
    leaders = store(postings.groupBy("list").agg(leader.alias("leader")).dropna())
    return (
        postings.join(leaders, "list")
        .select("leader", "set_id", "n_shingles")
        .distinct()
    )


def _assign_blocks(
    members: DataFrame,
    large_neighbourhoods: DataFrame,
    sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Assign a ``block`` to each member whose full shingle set is needed. Large neighbourhoods span several blocks.

    A single-block neighbourhood is processed as one group, so its sketches determine which sets are needed.
    The low bits of each hash are sufficient, since truncating hashes can only increase an overlap.
    """

    def filter_candidates(table: pa.Table) -> list[np.ndarray]:
        is_candidate = _to_shingle_block(table, config).overlaps_any()
        return [table[name].to_numpy()[is_candidate] for name in ("leader", "set_id")]

    single_block_members = skew_join(
        members.select("leader", "set_id"), large_neighbourhoods, "leader", "anti"
    )
    low_bits = F.transform(
        "hashes", lambda value: value.bitwiseAND(0x7FFF).cast("short")
    ).alias("hashes")
    sketches = sets.select("set_id", "n_shingles", low_bits).join(
        broadcast_if_small(single_block_members), "set_id"
    )
    candidates = map_groups(
        sketches, ["leader"], filter_candidates, "leader long, set_id long"
    ).withColumn("block", F.lit(0))
    block_id = _assign_or_replicate("blocks", F.col("set_id") != F.col("leader")).alias(
        "block"
    )
    return (
        skew_join(members, large_neighbourhoods, "leader")
        .select("leader", "set_id", block_id)
        .unionByName(candidates)
    )


def _load_full_shingle_sets(
    texts: DataFrame, sets: DataFrame, config: SimilarityConfig, store: Store
) -> DataFrame:
    """Re-read the texts of the given sets and compute all their shingle ``hashes``."""

    def shingle_texts(texts: pa.Array) -> pa.ListArray:
        return sets_to_list_array(build_shingle_sets(texts, config.shingle_words))

    required_sets = store(sets.select("identity", "set_id", "n_shingles"))
    hashes = sliced_udf(shingle_texts, "array<long>")(sanitise_text()).alias("hashes")
    full_sets = store(
        bloom_join(texts, required_sets, "identity").select(
            "set_id", "n_shingles", hashes
        )
    )
    has_duplicate_rows = full_sets.count() > required_sets.count()
    return (
        get_first_per_key(full_sets, ["set_id"], ["n_shingles"])
        if has_duplicate_rows
        else full_sets
    )


def _compare_within_tiles(
    tiles: DataFrame,
    keys: Sequence[str],
    full_sets: DataFrame,
    config: SimilarityConfig,
) -> DataFrame:
    """Compare each ``probe`` with the other sets in its tile and assign connected sets the same ``label``."""

    def label_components(table: pa.Table) -> list[np.ndarray]:
        leaders, set_ids, sizes = (
            table[name].to_numpy() for name in ("leader", "set_id", "n_shingles")
        )
        leader_first = np.argsort(set_ids != leaders, kind="stable")
        probes = leader_first[table["probe"].to_numpy()[leader_first]]
        labels = _to_shingle_block(table, config).connect(
            table["label"].to_numpy(), probes
        )
        return [leaders, set_ids, sizes, labels, labels != labels[leader_first[0]]]

    schema = "leader long, set_id long, n_shingles long, label long, stray boolean"
    return map_groups(
        skew_join(full_sets, broadcast_if_small(tiles), "set_id"),
        keys,
        label_components,
        schema,
    )


def _to_shingle_block(table: pa.Table, config: SimilarityConfig) -> ShingleBlock:
    return ShingleBlock(
        *flatten_lists(table["hashes"]), table["n_shingles"].to_numpy(), config
    )


def _block_count(block_sets: int) -> Column:
    return F.ceil(
        F.sum(F.greatest(F.col("n_shingles") / SHINGLES_PER_SET, F.lit(1))) / block_sets
    )


def _assign_or_replicate(count: str, assign_once: Column) -> Column:
    """Hash a row to one bucket by set id if ``assign_once`` is true, otherwise replicate it to every bucket.

    ``count`` names the column holding the number of buckets.
    """
    hash_bucket = F.array(F.pmod(F.xxhash64("set_id"), count))
    all_buckets = F.sequence(F.lit(0), F.col(count) - 1)
    return F.explode(F.when(assign_once, hash_bucket).otherwise(all_buckets))


def _prune_candidates(
    members: DataFrame, full_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Keep members that could still match, based on how many shingles they share with any other member.

    That count gives an upper bound on the size of a matching set. The smaller set of a matching pair must be
    within its own bound (flagged ``tight``), and the larger set's bound must cover the size of a ``tight`` set.
    """
    member_sets = full_sets.join(
        broadcast_if_small(members.select("set_id").distinct()), "set_id"
    )
    shingles = member_sets.select("set_id", F.explode("hashes").alias("shingle"))
    shared_shingles = shingles.groupBy("shingle").count().filter(F.col("count") > 1)
    shared_counts = (
        skew_join(shingles, shared_shingles, "shingle", "semi")
        .groupBy("set_id")
        .count()
    )

    label = F.when(F.col("stray"), F.col("label")).otherwise(F.col("leader"))
    max_match_size = F.floor(
        F.col("count") * (100 + config.percent) / config.percent
    ) - F.col("n_shingles")
    candidates = skew_join(
        members.withColumn("label", label).distinct(), shared_counts, "set_id"
    )
    candidates = candidates.withColumn("tight", max_match_size >= F.col("n_shingles"))
    min_sizes = (
        candidates.filter("tight")
        .groupBy("leader")
        .agg(F.min("n_shingles").alias("smallest"))
    )
    return skew_join(
        candidates,
        min_sizes,
        "leader",
        "semi",
        condition=max_match_size >= F.col("smallest"),
    )


def _build_outlier_tiles(members: DataFrame, block_sets: int) -> DataFrame:
    """Build a tile for each pair of a ``batch`` of outliers (the probes) and a ``block`` of target members.

    ``series`` 1 compares ``tight`` outliers with all members; series 0 compares other outliers with ``tight`` members.
    """
    keys = ["leader", "series"]
    tight_flag = F.col("tight").cast("int")
    probes = members.filter("stray").withColumns(
        {"series": tight_flag, "probe": F.lit(True)}
    )
    targets = members.withColumn(
        "series", F.explode(F.sequence(1 - tight_flag, F.lit(1)))
    ).withColumn("probe", F.lit(False))
    batch_counts = probes.groupBy(*keys).agg(_block_count(block_sets).alias("batches"))
    tile_counts = (
        targets.groupBy(*keys)
        .agg(_block_count(block_sets).alias("blocks"))
        .join(batch_counts, keys)
    )
    return (
        skew_join(probes.unionByName(targets), tile_counts, keys)
        .withColumn("batch", _assign_or_replicate("batches", F.col("probe")))
        .withColumn("block", _assign_or_replicate("blocks", ~F.col("probe")))
        .select(*keys, "batch", "block", "set_id", "label", "probe")
    )


def near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 2, percent: int = 80
) -> DataFrame:
    """Return each document's near-duplicate group (using word bigrams by default) and whether it is kept."""
    return group_near_duplicates(
        read_documents(spark, data_dir), SimilarityConfig(shingle_words, percent)
    )
