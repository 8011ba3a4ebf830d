"""Exact substring deduplication: remove every repeated passage from a corpus using super-k-mer partitioning.

1. Split each text into super-k-mers (runs of windows that share a minimiser) and count the minimisers.
   A run whose minimiser occurs only once contains only unique windows, so it is not shuffled to a bucket.
2. Shuffle every other run to its minimiser's bucket as one packed string. Identical windows land in the
   same bucket, where sorting their words gives exact counts. Hashes are used only for partitioning.
3. Salt frequent minimisers across several buckets. Each bucket emits its distinct windows for a second
   sort, so boilerplate and large groups of duplicates are spread over many tasks.
4. Join the repeated ranges back to their documents and remove them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courselake.llm.arrays import (
    EncodedWords,
    to_binary_array,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
    parent_indices,
    split_words,
    segment_sums,
)
from courselake.llm.corpus import (
    nest_columns,
    read_documents,
    unnest_columns,
    sanitise_text,
)
from courselake.llm.superkmers import (
    WordBounds,
    WindowConfig,
    coverage_mask,
    runs,
    find_word_bounds,
)
from courselake.llm.tasks import Columns, map_slices, map_sorted_groups, sliced_udf
from courselake.operators.joins import skew_join
from courselake.sources.scratch import scratch_space, stored

# Target occurrences of a minimiser per bucket. Its bucket count is capped at the square root of its occurrences.
BUCKET_SIZE = 512

_WINDOWS_PER_BATCH = 8192
# ``version`` distinguishes different texts that share an id.
_DOCUMENT_KEY = ("doc_id", "version")
_DOCUMENT_SCHEMA = "doc_id long, version long"


def remove_repeated_passages(
    documents: DataFrame,
    config: WindowConfig = WindowConfig(),
    *,
    bucket_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Remove from each row's ``text`` all words covered by a window that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. Every occurrence is removed, including
    the first, and repeats within one text also count. A passage is removed with its trailing whitespace;
    the remaining text keeps its formatting. Adds ``n_words`` (the input word count), ``n_removed``, and
    the ``removed`` word ranges (zero-based, end-exclusive).

    A NULL text stays NULL and has no words. NULL, empty and short texts have no windows. Long texts are
    never truncated. Duplicate rows are all returned and count as repeats of each other. NULL is a valid
    ``doc_id``. Other columns pass through unless an added column overwrites them. Empty input gives
    empty output. ``bucket_size`` affects task size only, not the result.
    """
    rows = nest_columns(
        documents,
        doc_id=F.col("doc_id").cast("long"),
        version=F.xxhash64("text"),
        text=F.col("text"),
    )
    texts = rows.drop("row")
    candidates = _join_by_document(
        texts, _find_shared_super_kmers(texts, config, bucket_size), "inner"
    )
    repeats = _find_repeated_ranges(_pack_ranges(candidates), config)
    ranges = repeats.groupBy(*_DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "end")).alias("ranges")
    )

    result_schema = "text string, n_words long, n_removed long, removed array<struct<start: long, end: long>>"
    result = sliced_udf(_cut_passages, result_schema)(
        F.struct(sanitise_text(), F.coalesce("ranges", F.array()))
    )
    df = (
        _join_by_document(rows, ranges, "left")
        .withColumns({"absent": F.isnull("text"), "cut": result})
        .drop("text")
    )
    df = df.select("*", "cut.*").withColumn(
        "text", F.when(~F.col("absent"), F.col("text"))
    )
    return unnest_columns(df, "doc_id", "text", "n_words", "n_removed", "removed")


def _join_by_document(rows: DataFrame, ranges: DataFrame, how: str) -> DataFrame:
    """Join ``ranges`` to ``rows`` on the document key, using a null-safe sort-merge join.

    Both call sites require the same partitioning, so texts with no other columns are shuffled only once.
    """
    right = ranges.withColumnsRenamed(
        {"doc_id": "own_id", "version": "own_version"}
    ).hint("merge")
    join_condition = F.col("doc_id").eqNullSafe(F.col("own_id")) & F.col(
        "version"
    ).eqNullSafe(F.col("own_version"))
    return rows.join(right, join_condition, how).drop("own_id", "own_version")


def _find_shared_super_kmers(
    texts: DataFrame, config: WindowConfig, bucket_size: int
) -> DataFrame:
    """Return each document's word ``ranges`` whose minimiser occurs more than once.

    Each range has its ``bucket`` and a ``has_siblings`` flag, set if the minimiser is salted across several buckets.
    """

    def find_super_kmers(
        texts: pa.Array, doc_ids: pa.Array, versions: pa.Array
    ) -> Iterator[Columns]:
        text_idx, start, end, minimiser, occurrences = config.super_kmers(texts)
        yield doc_ids.take(text_idx), versions.take(
            text_idx
        ), start, end, minimiser.view(np.int64), occurrences

    schema = f"{_DOCUMENT_SCHEMA}, start int, end int, minimiser long, sightings int"
    frequency = F.sum("sightings")
    num_buckets = F.col("buckets")
    bucket = F.xxhash64(
        "minimiser", F.pmod(F.xxhash64(*_DOCUMENT_KEY, "start"), num_buckets)
    )
    span = F.struct(
        "start", "end", bucket.alias("bucket"), (num_buckets > 1).alias("has_siblings")
    )
    with scratch_space(texts.sparkSession) as materialise:
        super_kmers = materialise(
            map_slices(
                texts.select(sanitise_text(), *_DOCUMENT_KEY), find_super_kmers, schema
            )
        )
        required_buckets = F.when(
            frequency > 1, F.ceil(F.least(frequency / bucket_size, F.sqrt(frequency)))
        )
        shared = materialise(
            super_kmers.groupBy("minimiser")
            .agg(required_buckets.alias("buckets"))
            .dropna()
        )
        ranges = (
            skew_join(super_kmers, shared, "minimiser")
            .groupBy(*_DOCUMENT_KEY)
            .agg(F.collect_set(span).alias("ranges"))
        )
        return stored(ranges)


def _pack_ranges(candidates: DataFrame) -> DataFrame:
    def pack_super_kmers(
        texts: pa.Array, doc_ids: pa.Array, versions: pa.Array, ranges: pa.ListArray
    ) -> Iterator[Columns]:
        bounds = find_word_bounds(texts)
        text_idx, first, end = _to_global_word_ranges(ranges, bounds)
        data = bounds.data.tobytes()
        byte_ranges = zip(bounds.starts[first].tolist(), bounds.ends[end - 1].tolist())
        packed = pa.array(
            [data[byte_start:byte_end] for byte_start, byte_end in byte_ranges],
            pa.string(),
        )
        start, _, bucket, is_salted = ranges.flatten().flatten()
        yield bucket, is_salted, doc_ids.take(text_idx), versions.take(
            text_idx
        ), start, packed

    schema = f"bucket long, has_siblings boolean, {_DOCUMENT_SCHEMA}, start int, packed string"
    return map_slices(
        candidates.select(sanitise_text(), *_DOCUMENT_KEY, "ranges"),
        pack_super_kmers,
        schema,
    )


def _find_repeated_ranges(packed: DataFrame, config: WindowConfig) -> DataFrame:
    """Return word ranges that together cover exactly the repeated windows."""

    def count_windows(
        _: pa.Array,
        is_salted: pa.Array,
        doc_ids: pa.Array,
        versions: pa.Array,
        starts: pa.Array,
        packed: pa.Array,
    ) -> Iterator[Columns]:
        encoded, starts = packed.dictionary_encode(), starts.to_numpy()
        _, first_row, counts = np.unique(
            encoded.indices.to_numpy(), return_index=True, return_counts=True
        )
        words = split_words(encoded.dictionary)
        positions, string_idx = config.starts(words)
        ranks = config.ranks(words)[positions]
        local_positions = positions - words.offsets[string_idx]

        def to_ranges(
            row: np.ndarray,
            window: np.ndarray,
            count: np.ndarray | int,
            window_text: pa.Array,
        ) -> Columns:
            start = starts[row] + local_positions[window]
            return (
                doc_ids.take(row),
                versions.take(row),
                start,
                start + count - 1 + config.words,
                window_text,
            )

        window_offsets = lengths_to_offsets(np.bincount(string_idx))
        first, end = runs(
            np.bincount(ranks, counts[string_idx])[ranks] > 1, window_offsets
        )
        runs_by_string = to_list_array(
            np.arange(len(first)), np.searchsorted(first, window_offsets)
        )
        run, run_offsets = flatten_lists(runs_by_string.take(encoded.indices))
        yield to_ranges(
            parent_indices(run_offsets),
            first[run],
            (end - first)[run],
            pa.nulls(len(run), pa.string()),
        )

        unresolved = np.flatnonzero(
            is_salted.to_numpy(zero_copy_only=False)[first_row][string_idx]
        )
        unresolved = unresolved[np.unique(ranks[unresolved], return_index=True)[1]]
        for batch in np.split(
            unresolved, range(_WINDOWS_PER_BATCH, len(unresolved), _WINDOWS_PER_BATCH)
        ):
            yield to_ranges(
                first_row[string_idx[batch]],
                batch,
                1,
                _decode_windows(words, positions[batch], config.words),
            )

    counted = map_sorted_groups(
        packed,
        count_windows,
        f"{_DOCUMENT_SCHEMA}, start int, end int, undecided string",
    )
    is_resolved = F.col("undecided").isNull()
    window_spec = Window.partitionBy(
        "undecided", F.when(is_resolved, F.xxhash64(*_DOCUMENT_KEY))
    )
    return counted.withColumn("copies", F.count("*").over(window_spec)).filter(
        is_resolved | (F.col("copies") > 1)
    )


def _decode_windows(words: EncodedWords, starts: np.ndarray, length: int) -> pa.Array:
    codes = words.codes[starts[:, None] + np.arange(length)]
    return pc.binary_join(
        to_list_array(
            words.vocabulary.take(codes.ravel()), length * np.arange(len(starts) + 1)
        ),
        " ",
    )


def _to_global_word_ranges(
    ranges: pa.ListArray, bounds: WordBounds
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each range's text index, and its start and end positions in the flattened word array."""
    text_idx = parent_indices(ranges.offsets.to_numpy())
    flat_ranges = ranges.flatten()
    return text_idx, *(
        bounds.offsets[text_idx] + flat_ranges.field(name).to_numpy()
        for name in ("start", "end")
    )


def _cut_passages(rows: pa.StructArray) -> pa.StructArray:
    texts, ranges = rows.flatten()
    bounds = find_word_bounds(texts)
    is_removed = coverage_mask(
        *_to_global_word_ranges(ranges, bounds)[1:], len(bounds.starts)
    )
    start, end = runs(is_removed, bounds.offsets)
    passage_offsets = np.searchsorted(start, bounds.offsets)
    row = parent_indices(passage_offsets)
    passages = pa.StructArray.from_arrays(
        [start - bounds.offsets[row], end - bounds.offsets[row]], ["start", "end"]
    )

    byte_starts = bounds.starts[start]
    byte_ends = np.minimum(
        np.append(bounds.starts, len(bounds.data))[end], bounds.text_offsets[row + 1]
    )
    cleaned_bytes = np.concatenate(
        np.split(bounds.data, np.column_stack([byte_starts, byte_ends]).ravel())[::2]
    )
    cleaned_offsets = (
        bounds.text_offsets
        - lengths_to_offsets(byte_ends - byte_starts)[passage_offsets]
    )
    columns = {
        "text": to_binary_array(cleaned_bytes, cleaned_offsets).view(pa.string()),
        "n_words": np.diff(bounds.offsets),
        "n_removed": segment_sums(end - start, passage_offsets),
        "removed": to_list_array(passages, passage_offsets),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def repeated_passage_report(
    spark: SparkSession, data_dir: str, window_words: int = 35
) -> DataFrame:
    """Report each document's total and removed word counts, and a SHA-256 digest of its remaining words.

    A NULL text is treated as empty.
    """
    config = WindowConfig(window_words, min(window_words, WindowConfig.minimiser_words))
    cleaned = remove_repeated_passages(
        read_documents(spark, data_dir).select("doc_id", "text"), config
    )
    normalised_text = F.trim(
        F.regexp_replace(
            F.coalesce("text", F.lit("")), r"[\t-\r][\t-\r ]*+| [\t-\r ]++", " "
        )
    )
    return cleaned.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )
