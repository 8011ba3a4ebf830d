"""Pack phrase counts into blocks, with many counts per row.

Most candidate phrases occur only once or twice, so a shard has nearly as many phrases as words, and
Spark's per-row overhead would dominate with one row each. A block holds the counts for one ``lang``
and one hash ``bucket`` in three flat columns. Spark shuffles the blocks, and a task aggregates each bucket.

A task partitions its counts into at most ``FAN_OUT`` buckets; otherwise blocks would shrink as the corpus
grows. If more buckets are needed, each additional shuffle aggregates its input and splits it again.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courselake.llm.arrays import to_binary_array, flatten_strings, to_list_array
from courselake.llm.hashing import mix64, hash_strings

FAN_OUT = 256
BLOCK_SCHEMA = (
    "bucket long, lang string, phrases string, last_steps binary, counts binary"
)
COUNTS_SCHEMA = pa.schema(
    [("phrase", pa.string()), ("last_step", pa.int16()), ("count", pa.int64())]
)

# Buffered counts are aggregated once their number exceeds both this threshold and the number of running totals.
_UNSUMMED_COUNTS = 1 << 20


def pack_counts(counts: pa.RecordBatch, offsets: np.ndarray) -> list[pa.Array]:
    """Build the last three columns of the blocks delimited by ``offsets``. Phrases must not contain line feeds."""
    phrases, *numeric_columns = counts.columns
    joined = pc.binary_join(to_list_array(phrases, offsets), "\n")
    return [
        joined,
        *[to_binary_array(column.to_numpy(), offsets) for column in numeric_columns],
    ]


def run_offsets(addresses: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of equal values in a sorted, non-negative array."""
    return np.flatnonzero(np.diff(addresses, prepend=-1, append=-2))


def split_buckets(blocks: DataFrame, parts: int) -> DataFrame:
    """Split each bucket into at least ``parts`` sub-buckets. No task aggregates more than one part's share."""
    while parts > 1:
        fan_out = min(parts, FAN_OUT)
        blocks = _split(blocks, parts, fan_out)
        parts = -(-parts // fan_out)
    return blocks


def _split(blocks: DataFrame, n_salts: int, fan_out: int) -> DataFrame:
    def split_group(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        (bucket, lang, _), totals = key, sum_block_counts(batches)
        # Mix in the number of salts so that each shuffle uses a different hash function.
        sub_buckets = (
            mix64(hash_strings(totals["phrase"]) + n_salts) % fan_out
        ).astype(np.int64)
        order = np.argsort(sub_buckets)
        offsets = run_offsets(sub_buckets[order])
        buckets = bucket.as_py() * fan_out + sub_buckets[order[offsets[:-1]]]
        yield pa.record_batch(
            [
                buckets,
                pa.repeat(lang, len(buckets)),
                *pack_counts(totals.take(order), offsets),
            ],
            column_names,
        )

    column_names = blocks.columns
    salted = blocks.withColumn(
        "share", F.pmod(F.xxhash64("phrases", "counts"), F.lit(n_salts))
    )
    return salted.groupBy("bucket", "lang", "share").applyInArrow(
        split_group, BLOCK_SCHEMA
    )


def sum_block_counts(blocks: Iterable[pa.RecordBatch]) -> pa.RecordBatch:
    """Sum the counts per phrase. Blocks must be non-empty. Memory scales with the number of distinct phrases."""
    totals = pa.RecordBatch.from_pylist([], COUNTS_SCHEMA)
    buffer = []
    n_buffered = 0
    for batch in blocks:
        last_steps, counts = (
            flatten_strings(batch[name])[0] for name in ("last_steps", "counts")
        )
        phrases = pc.split_pattern(batch["phrases"], "\n").values
        buffer.append(
            pa.record_batch(
                [phrases, last_steps.view(np.int16), counts.view(np.int64)],
                schema=COUNTS_SCHEMA,
            )
        )
        if (n_buffered := n_buffered + len(phrases)) > max(
            _UNSUMMED_COUNTS, len(totals)
        ):
            totals = _aggregate_by_phrase([totals, *buffer])
            buffer = []
            n_buffered = 0
    return _aggregate_by_phrase([totals, *buffer]) if buffer else totals


def _aggregate_by_phrase(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    counts = pa.concat_batches(parts)
    encoded = counts["phrase"].dictionary_encode()
    codes = encoded.indices.to_numpy()
    n_distinct = len(encoded.dictionary)
    last_steps = np.zeros(n_distinct, np.int16)
    totals = np.zeros(n_distinct, np.int64)
    last_steps[codes] = counts["last_step"].to_numpy()
    np.add.at(totals, codes, counts["count"].to_numpy())
    return pa.record_batch(
        [encoded.dictionary, last_steps, totals], schema=COUNTS_SCHEMA
    )
