"""Pack tokenised documents into as few fixed-length training sequences as possible.

Only documents longer than a sequence are split. Pieces that do not fill a sequence are sorted by
length and assigned round-robin to regions of bounded size, so each region mirrors the length
distribution of the corpus. Each region is bin-packed by an island-model genetic algorithm: islands
evolve in parallel, and between epochs a shuffle migrates each island's best packing to the next
island in the ring.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
)
from courselake.llm.corpus import (
    nest_columns,
    read_documents,
    unnest_columns,
    sanitise_text,
)
from courselake.llm.encoding import BYTE_TOKENIZER, broadcast_document_encoder
from courselake.llm.genetic import Island
from courselake.llm.tasks import prepare_session, sliced_udf
from courselake.operators.joins import broadcast_if_small, spread
from courselake.operators.latest import get_first_per_key
from courselake.operators.ranking import with_global_row_number
from courselake.sources.scratch import stored

SEQUENCE_TOKENS = 2048

_INDIVIDUAL_SCHEMA = "region long, island long, lengths array<int>, bins array<int>, n_bins long, unevenness long"


@dataclass(frozen=True)
class EvolutionConfig:
    """Genetic algorithm settings. ``region_pieces`` bounds task memory; each region may waste part of one sequence."""

    region_pieces: int = 8192
    islands: int = 3
    population: int = 4
    epochs: int = 3
    generations: int = 40
    seed: int = 0


def split_into_pieces(
    documents: DataFrame,
    *,
    tokenizer: str = BYTE_TOKENIZER,
    capacity: int = SEQUENCE_TOKENS,
    end_id: int = 0,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and split it into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` (little-endian unsigned 32-bit
    integers). The first piece of a long document holds the remainder, so all others are full. A NULL
    or empty text yields only the end id. Rows with a NULL or duplicate id are processed too, and
    other columns are ignored.
    """
    encoder = broadcast_document_encoder(documents.sparkSession, tokenizer)

    def tokenise_and_split(texts: pa.Array) -> pa.ListArray:
        ids, offsets = encoder.get().encode(texts, end_id)
        piece_offsets = lengths_to_offsets(-(-np.diff(offsets) // capacity))
        text_idx = parent_indices(piece_offsets)
        pieces_after = piece_offsets[text_idx + 1] - 1 - np.arange(len(text_idx))
        bounds = np.append(0, offsets[text_idx + 1] - capacity * pieces_after)
        columns = [
            bounds[:-1] - offsets[text_idx],
            np.diff(bounds),
            to_binary_array(ids, bounds),
        ]
        return to_list_array(
            pa.StructArray.from_arrays(columns, ["start", "length", "ids"]),
            piece_offsets,
        )

    pieces = sliced_udf(
        tokenise_and_split, "array<struct<start: long, length: long, ids: binary>>"
    )(sanitise_text())
    exploded = documents.select(
        "doc_id", F.posexplode_outer(pieces).alias("piece", "cut")
    )
    return exploded.select("doc_id", "piece", "cut.*")


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    config: EvolutionConfig = EvolutionConfig(),
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in that sequence, leaving no gaps.

    Requires ``doc_id``, ``piece`` and ``length``. The search uses only the lengths; other columns are
    materialised once and joined back. Duplicate rows are placed separately, and the result is
    deterministic. A length that is NULL or outside 1 to ``capacity`` gets NULL in both output columns.
    Empty input yields no sequences. Existing ``sequence_id`` and ``offset`` columns are replaced.
    """
    prepare_session(pieces.sparkSession)
    keyed = stored(
        nest_columns(
            pieces,
            length=F.col("length"),
            draw=F.xxhash64(F.lit(config.seed), "doc_id", "piece"),
            item=F.monotonically_increasing_id(),
        )
    )
    valid_pieces = keyed.drop("row").filter(F.col("length").between(1, capacity))
    ranked = with_global_row_number(valid_pieces, ["length", "draw", "item"], "rank")
    partial_pieces = ranked.filter(F.col("length") < capacity)
    n_regions = max(-(-partial_pieces.count() // config.region_pieces), 1)

    members = F.sort_array(
        F.collect_list(F.struct("rank", F.col("length").cast("int").alias("length")))
    )
    regions = partial_pieces.groupBy((F.col("rank") % n_regions).alias("region")).agg(
        members["length"].alias("lengths")
    )
    best_packings = _solve_regions(regions, capacity, config).select(
        "region", F.posexplode("bins").alias("member", "bin")
    )
    # Sequence ids cannot collide: bins are numbered like a region's members and never outnumber them, and full pieces rank last.
    assignments = best_packings.select(
        (F.col("member").cast("long") * n_regions + F.col("region")).alias("rank"),
        (F.col("bin").cast("long") * n_regions + F.col("region")).alias("sequence_id"),
    )
    assigned = ranked.join(assignments, "rank", "left").withColumn(
        "sequence_id", F.coalesce("sequence_id", "rank")
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("rank"))
    )
    placements = stored(
        assigned.select(
            "item", "sequence_id", (end_offset - F.col("length")).alias("offset")
        )
    )
    return unnest_columns(
        keyed.join(broadcast_if_small(placements), "item", "left"),
        "sequence_id",
        "offset",
    )


def _solve_regions(
    regions: DataFrame, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Run the genetic algorithm and return the best packing for each region."""
    islands = F.explode(F.sequence(F.lit(0), F.lit(config.islands - 1)))
    individuals = regions.withColumn("island", islands)
    for epoch in range(config.epochs):
        individuals = _run_epoch(individuals, epoch, capacity, config)
    return get_first_per_key(
        individuals.drop("lengths"),
        ["region"],
        ["n_bins", F.desc("unevenness"), "bins"],
    )


def _run_epoch(
    individuals: DataFrame, epoch: int, capacity: int, config: EvolutionConfig
) -> DataFrame:
    """Evolve each island's population for one epoch and copy its best individual to the next island."""

    def evolve_island(group: pa.Table) -> pa.Table:
        region_id = group["region"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values.to_numpy()
        # Seed the RNG per island and sort the input so that a retried task produces the same packings.
        island = Island(
            lengths,
            capacity,
            np.random.default_rng([config.seed, region_id, island_id, epoch]),
        )
        if epoch:
            bin_assignments = sorted(
                (bins.values.to_numpy() for bins in group["bins"]),
                key=np.ndarray.tobytes,
            )
            population = list(map(island.packing, bin_assignments))
        else:
            population = island.found(config.population)
        population = island.evolve(population, config.population, config.generations)
        packings = [*population, population[0]]
        return pa.table(
            {
                "region": [region_id] * len(packings),
                "island": [island_id] * len(population)
                + [(island_id + 1) % config.islands],
                "lengths": pa.array([lengths] * len(packings), pa.list_(pa.int32())),
                "bins": pa.array(
                    [packing.bins.astype(np.int32) for packing in packings],
                    pa.list_(pa.int32()),
                ),
                "n_bins": [len(packing.fills) for packing in packings],
                "unevenness": [packing.fitness[1] for packing in packings],
            }
        )

    return (
        spread(individuals, "region", "island")
        .groupBy("region", "island")
        .applyInArrow(evolve_island, _INDIVIDUAL_SCHEMA)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence: its ``ids``, plus its pieces' ``doc_ids`` and ``offsets`` for attention masks."""
    sorted_pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, piece: F.concat(acc, piece))
    sequences = grouped.select("sequence_id", ids, "pieces.doc_id", "pieces.offset")
    return sequences.toDF("sequence_id", "ids", "doc_ids", "offsets")


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer: str = BYTE_TOKENIZER
) -> DataFrame:
    """Pack all documents into 2,048-token sequences and return each piece's position and a checksum of its ids."""
    pieces = split_into_pieces(read_documents(spark, data_dir), tokenizer=tokenizer)
    return pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))
