"""Exact top-k search by integer inner product, on a bit-sliced index.

The index is a table of blocks, each holding the bit slices of a few thousand quantised vectors. Index
blocks and query batches are assigned to the rows and columns of a grid. Each tile holds about the same
number of bytes from both sides, which minimises replication. A task buffers a tile's queries, streams
its index blocks, and emits each block's top k rows per query. Neither side is broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.arrays import flatten_lists
from courselake.llm.bitslices import (
    WORD_DTYPE,
    pack_bitmaps,
    to_bit_slices,
    select_top_k_rows,
    decode_values_at,
    weighted_sums,
)
from courselake.llm.corpus import read_embeddings
from courselake.llm.tasks import prepare_session
from courselake.operators.joins import spread, union_all
from courselake.operators.latest import get_top_n_per_key
from courselake.operators.ranking import with_global_row_number
from courselake.sources.scratch import stored

SCALE = 256
QUERIES_PER_BLOCK = 512
COMPONENTS_PER_BLOCK = 1 << 20
# Maximum bytes per side in a tile. Small inputs use smaller tiles so that every task gets one.
TILE_BYTES = 32 << 20

_BLOCK_COLUMNS = ("ids", "minimum", "slices")
_INT64_LIMITS = np.iinfo(np.int64)
# Queries are scored in chunks of up to this many words per slice, so that a slice fits in the CPU cache.
_WORDS_PER_SLICE = 4096


def quantise_vectors(vectors: DataFrame, scale: int = SCALE) -> DataFrame:
    """Return ``vec_id`` and ``weights``, the floor of ``scale`` times each component of ``embedding``.

    Rows with a NULL id, a NULL vector, or a NULL or non-finite component are dropped. A weight that
    does not fit in 64 bits raises an error.
    """

    def quantise_component(component: Column) -> Column:
        scaled = component.cast("double") * scale
        error_message = F.format_string(
            "A component of vector %d does not fit in 64 bits; lower the scale",
            "vec_id",
        )
        return F.when(F.abs(scaled) < 2.0**63, F.floor(scaled)).otherwise(
            F.raise_error(error_message)
        )

    is_finite = F.forall(
        "embedding", lambda component: F.abs(component.cast("double")) < math.inf
    )
    valid_df = vectors.select(F.col("vec_id").cast("long"), "embedding").filter(
        F.col("vec_id").isNotNull() & is_finite
    )
    return valid_df.select(
        "vec_id", F.transform("embedding", quantise_component).alias("weights")
    )


def build_index(
    vectors: DataFrame,
    scale: int = SCALE,
    *,
    block_components: int = COMPONENTS_PER_BLOCK,
) -> DataFrame:
    """Build a bit-sliced index with one row per block of vectors.

    Each row holds the block's sorted ``ids``, the ``minimum`` of each dimension, and the bit ``slices``
    of the weights minus that minimum. Blocks are built within each partition, without a shuffle. The
    index can be saved and searched later.
    """
    prepare_session(vectors.sparkSession)

    def encode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_components):
            matrix = _to_matrix(block["weights"])
            minimum = matrix.min(axis=0)
            encoded = to_bit_slices((matrix - minimum).view(WORD_DTYPE).T).tobytes()
            yield pa.record_batch(
                {
                    "ids": [block["vec_id"].to_numpy()],
                    "minimum": [minimum],
                    "slices": [encoded],
                }
            )

    return quantise_vectors(vectors, scale).mapInArrow(
        encode_blocks, "ids array<long>, minimum array<long>, slices binary"
    )


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    scale: int = SCALE,
    *,
    block_queries: int = QUERIES_PER_BLOCK,
) -> DataFrame:
    """Return up to ``k`` top matches per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Queries have the same schema as the indexed vectors and are filtered the same way; see
    ``quantise_vectors``. Rows with the query's own id are excluded, and ties go to the smaller id.
    Shorter vectors are zero-padded. Duplicate rows count as separate candidates and separate
    queries. If either input is empty, the result is empty. Other columns are ignored. Ranking is
    exact at any magnitude, but a returned score that does not fit in 64 bits raises an error.
    """
    prepare_session(index.sparkSession)
    numbered = with_global_row_number(
        quantise_vectors(queries, scale), ["vec_id"], "number"
    )
    grouped = numbered.groupBy(F.floor(F.col("number") / block_queries).alias("batch"))
    batches = grouped.agg(
        F.collect_list(F.struct("number", "vec_id", "weights")).alias("queries")
    )

    def search_tiles(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in record_batches for row in zip(*batch.columns))
        for _, tile in groupby(rows, lambda row: row[0].as_py()):
            query_batches = []
            for _, batch, *block in tile:
                if batch.is_valid:
                    query_batches.append(batch)
                else:
                    yield from (
                        pa.concat_batches(list(_search_block(*block, q, k)))
                        for q in query_batches
                    )

    query_bytes = numbered.agg(F.sum(8 * (F.size("weights") + 2))).first()[0] or 1
    tiles = _tiles(index, batches, query_bytes, -(-numbered.count() // block_queries))
    candidates = tiles.mapInArrow(
        search_tiles,
        "number long, query_id long, vec_id long, score long, overflow long",
    )
    top_k = get_top_n_per_key(
        candidates,
        ["number"],
        [F.desc("overflow"), F.desc("score"), "vec_id"],
        k,
        "rank",
    )
    error_message = F.format_string(
        "The score of vector %d for query %d does not fit in 64 bits",
        "vec_id",
        "query_id",
    )
    score = F.when(F.col("overflow") == 0, F.col("score")).otherwise(
        F.raise_error(error_message)
    )
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


def _tiles(
    index: DataFrame, batches: DataFrame, query_bytes: int, batch_count: int
) -> DataFrame:
    """Replicate and partition both inputs by ``tile``, sorting each tile's query batches before its index blocks."""
    # Number blocks consecutively, offset by partition id, so that even a few blocks are distributed evenly.
    block_number = F.spark_partition_id() + F.monotonically_increasing_id() % (1 << 33)
    block_bytes = F.length("slices") + 8 * F.size("ids")
    blocks = stored(
        index.select(
            *_BLOCK_COLUMNS, block_number.alias("number"), block_bytes.alias("size")
        )
    )
    block_count, index_bytes = blocks.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    num_partitions = int(index.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bytes_per_side = min(
        math.isqrt(index_bytes * query_bytes // num_partitions) + 1, TILE_BYTES
    )
    num_cols = max(min(-(-query_bytes // bytes_per_side), batch_count), 1)
    num_rows = max(min(-(-index_bytes // bytes_per_side), block_count), 1)

    grid_row = F.col("number") % num_rows
    grid_col = F.col("batch") % num_cols
    row_tiles = F.sequence(grid_row * num_cols, grid_row * num_cols + (num_cols - 1))
    col_tiles = F.sequence(grid_col, F.lit(num_rows * num_cols - 1), F.lit(num_cols))
    replicated = [
        blocks.withColumn("tile", F.explode(row_tiles)),
        batches.withColumn("tile", F.explode(col_tiles)),
    ]
    tiles = spread(
        union_all(replicated).select("tile", "queries", *_BLOCK_COLUMNS), "tile"
    )
    return tiles.sortWithinPartitions("tile", F.isnull("queries"))


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], block_components: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of about ``block_components`` vector components, each sorted by id."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        block_size = max(
            block_components
            // max(int(rows["weights"].value_lengths().to_numpy().max()), 1),
            1,
        )
        blocks = [
            rows[start : start + block_size]
            for start in range(0, rows.num_rows, block_size)
        ]
        yield from (block.sort_by("vec_id") for block in blocks[:-1])
        pending = blocks[-1:]
    yield from (block.sort_by("vec_id") for block in pending)


def _to_matrix(vectors: pa.ListArray, width: int | None = None) -> np.ndarray:
    """Stack vectors as matrix rows, truncated or zero-padded to ``width`` (by default, the maximum length)."""
    values, offsets = flatten_lists(vectors)
    lengths = np.diff(offsets)
    matrix = np.zeros((len(lengths), max(lengths.max(), width or 1)), np.int64)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def _search_block(
    ids: pa.ListScalar,
    minimum: pa.ListScalar,
    slices: pa.BinaryScalar,
    queries: pa.ListScalar,
    k: int,
) -> Iterator[pa.RecordBatch]:
    ids = ids.values.to_numpy()
    minimum = minimum.values.to_numpy()
    bit_slices = np.frombuffer(slices.as_buffer(), WORD_DTYPE).reshape(
        -1, len(minimum), -(-len(ids) // 64)
    )
    chunk_size = max(_WORDS_PER_SLICE // bit_slices.shape[-1], 1)
    magnitude_bounds = np.abs(minimum) + 2.0 ** len(bit_slices)
    for start in range(0, len(queries), chunk_size):
        query_numbers, query_ids, vectors = queries.values[
            start : start + chunk_size
        ].flatten()
        weights = _to_matrix(vectors, len(minimum))
        dtype = (
            np.int64
            if (np.abs(weights) * magnitude_bounds).sum(axis=1).max() < 2.0**62
            else object
        )
        sums, constants = weighted_sums(bit_slices, weights, dtype)
        query_idx, rows = select_top_k_rows(
            sums, pack_bitmaps(ids != query_ids.to_numpy()[:, None]), k
        )
        scores = (
            decode_values_at(sums, query_idx, rows, dtype)
            + (constants + weights.astype(dtype) @ minimum)[query_idx]
        )
        clipped_scores = scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max)
        pairs = {
            "number": query_numbers.take(query_idx),
            "query_id": query_ids.take(query_idx),
            "vec_id": ids[rows],
        }
        overflow = np.sign(scores - clipped_scores).astype(np.int64)
        yield pa.record_batch(
            {**pairs, "score": clipped_scores.astype(np.int64), "overflow": overflow}
        )


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 5, query_every: int = 50
) -> DataFrame:
    """Search all embeddings for the top ``k`` matches of each one whose id is divisible by ``query_every``."""
    vectors = read_embeddings(spark, data_dir)
    return search(
        build_index(vectors), vectors.filter(F.col("vec_id") % query_every == 0), k
    )
