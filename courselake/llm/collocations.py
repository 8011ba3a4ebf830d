"""Frequent phrase mining with dynamic itemset counting (Brin et al., 1997), and collocation scoring.

The corpus is partitioned into a few shards, which are scanned round-robin. Words are counted from the
first step. A longer phrase becomes a candidate once the running counts of both its subphrases reach the
threshold, so one scan counts several lengths. Its count is final after one pass over every shard, and it
is kept in the result if frequent. Phrases with an infrequent subphrase are never materialised or shuffled.

Running counts are stored in a hash-bucketed table, shuffled together with each shard's counts and written
after each step. Scan tasks only receive the ``PhraseSchedule``, whose size is bounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from itertools import count, takewhile

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.arrays import to_list_array, lengths_to_offsets
from courselake.llm.corpus import read_documents, sanitise_text
from courselake.llm.phrase_blocks import (
    BLOCK_SCHEMA,
    FAN_OUT,
    pack_counts,
    split_buckets,
    sum_block_counts,
)
from courselake.llm.phrase_scan import PhraseSchedule, count_phrases, phrase_slots
from courselake.llm.tasks import Columns, map_slices
from courselake.operators.joins import skew_join, union_all
from courselake.operators.latest import get_top_n_per_key
from courselake.sources.scratch import scratch_space, stored

UNLABELLED = "und"
SHARDS = 4
# Bytes of text per schedule slot; each slot uses one byte per phrase length. Once the slot limit is reached,
# pruning becomes less effective, but the counts stay exact.
BYTES_PER_SLOT = 64
MAX_SLOTS = 1 << 26
# Maximum bytes of text per count bucket, which limits a bucket to a few million phrases.
BYTES_PER_BUCKET = 8 << 20
SCORE_SCALE = 1_000_000

_PHRASE = ["lang", "phrase"]
_COUNTS_PER_BLOCK = 256
_SLOTS_PER_BITMAP = 32_768
_RANKINGS_PER_TASK = 32
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def frequent_phrases(
    documents: DataFrame,
    min_count: int = 10,
    max_words: int = 3,
    *,
    shards: int = SHARDS,
    max_slots: int = MAX_SLOTS,
) -> DataFrame:
    """Return exact per-language counts of phrases of up to ``max_words`` words occurring at least ``min_count`` times.

    ASCII letters are lower-cased. Phrases are delimited by ``.,;:!?`` and line breaks, and words by spaces and
    tabs. Overlapping occurrences are all counted. The empty phrase holds the language's total word count.

    A NULL ``lang`` is treated as ``und`` and a NULL ``text`` as empty. Texts are never truncated, and duplicate
    rows are each counted. Other columns are ignored. Empty input yields no phrases. ``shards``
    and ``max_slots`` affect performance but not the result.
    """
    spark = documents.sparkSession
    texts = documents.select(
        sanitise_text().alias("text"),
        sanitise_text(F.coalesce("lang", F.lit(UNLABELLED))).alias("lang"),
        F.octet_length("text").alias("size"),
        F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(shards)).alias(
            "shard"
        ),
    )
    with scratch_space(spark) as materialise, _eager_shuffle_cleanup(
        spark
    ), ExitStack() as counts_cleanup:
        texts = materialise(texts, "shard")
        total_bytes = texts.agg(F.sum("size")).first()[0] or 0
        schedule = PhraseSchedule(
            shards, max_words, min(total_bytes // BYTES_PER_SLOT + 1024, max_slots)
        )
        num_splits = total_bytes // (FAN_OUT * BYTES_PER_BUCKET) + 1
        active_counts, final_counts = [], []
        for step in takewhile(schedule.lengths_at, count()):
            # Delete the previous step's counts as soon as this step's are written.
            with counts_cleanup.pop_all(), _scan_shard(
                texts, schedule, step
            ) as new_counts:
                materialise_step = counts_cleanup.enter_context(scratch_space(spark))
                counts = materialise_step(
                    _running_counts(
                        union_all(
                            [split_buckets(new_counts, num_splits), *active_counts]
                        ),
                        step,
                        min_count,
                    )
                )
            active_counts = [counts.drop("frequent").filter(F.length("counts") > 0)]
            frequent = counts.select("lang", F.inline("frequent"))
            _record_frequent_phrases(frequent, schedule, step)
            if step >= shards - 1:
                final_counts.append(
                    materialise(frequent.filter(F.col("last_step") == step))
                )
        return stored(
            union_all(final_counts).select(*_PHRASE, "count").hint("rebalance")
        )


@contextmanager
def _scan_shard(
    texts: DataFrame, schedule: PhraseSchedule, step: int
) -> Iterator[DataFrame]:
    """Yield the phrase count blocks for this step's shard. The broadcast schedule is destroyed on context exit."""
    broadcast_schedule = texts.sparkSession.sparkContext.broadcast(schedule)

    def scan_shard(texts: pa.Array, langs: pa.Array) -> Iterator[Columns]:
        return count_phrases(texts, langs, broadcast_schedule.value, step)

    shard = texts.filter(F.col("shard") == step % schedule.shards)
    try:
        yield map_slices(shard.select("text", "lang"), scan_shard, BLOCK_SCHEMA)
    finally:
        broadcast_schedule.destroy()


def _running_counts(blocks: DataFrame, step: int, min_count: int) -> DataFrame:
    """Aggregate blocks into running totals for active phrases, listing those reaching ``min_count`` in ``frequent``."""

    def sum_bucket(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        totals = sum_block_counts(batches)
        block_offsets = np.append(
            np.arange(0, len(totals), _COUNTS_PER_BLOCK), len(totals)
        )
        is_active = totals["last_step"].to_numpy() > step
        is_frequent = totals["count"].to_numpy() >= min_count
        columns = [
            *[pa.repeat(key_value, len(block_offsets) - 1) for key_value in key],
            *pack_counts(
                totals.filter(is_active), lengths_to_offsets(is_active)[block_offsets]
            ),
            to_list_array(
                totals.filter(is_frequent).to_struct_array(),
                lengths_to_offsets(is_frequent)[block_offsets],
            ),
        ]
        yield pa.record_batch(columns, column_names)

    column_names = [*blocks.columns, "frequent"]
    schema = f"{BLOCK_SCHEMA}, frequent array<struct<phrase: string, last_step: short, count: long>>"
    return blocks.groupBy("bucket", "lang").applyInArrow(sum_bucket, schema)


def _record_frequent_phrases(
    phrases: DataFrame, schedule: PhraseSchedule, step: int
) -> None:
    """Record the phrases' slots in the schedule. Bitmaps cap the collected data at an eighth of the schedule's size."""
    if min(schedule.lengths_at(step)) == schedule.max_words:
        return
    num_slots = schedule.slots

    def find_slots(phrases: pa.Array, langs: pa.Array) -> Iterator[Columns]:
        return phrase_slots(phrases, langs, num_slots)

    extensible = phrases.filter(
        (F.col("phrase") != "") & (_phrase_length() < schedule.max_words)
    )
    slots = map_slices(
        extensible.select("phrase", "lang"), find_slots, "length int, slot long"
    )
    bit_position = F.col("slot") % _SLOTS_PER_BITMAP
    bitmaps = slots.groupBy("length", F.col("slot") - bit_position).agg(
        F.bitmap_construct_agg(bit_position)
    )
    for length, first_slot, bitmap in bitmaps.collect():
        bits = np.unpackbits(np.frombuffer(bitmap, np.uint8), bitorder="little")
        schedule.record(length, first_slot + np.flatnonzero(bits), step)


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete each step's shuffle files once its output is written, rather than at garbage collection."""
    previous = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous)


def _phrase_length() -> Column:
    return F.size(F.split("phrase", " "))


def score_collocations(phrases: DataFrame, subsumption_percent: int = 50) -> DataFrame:
    """Score multi-word phrases from ``frequent_phrases``, excluding those subsumed by a longer phrase.

    ``a`` is the phrase count, ``l`` and ``r`` the counts of its left and right parts, and ``n`` the total word count.
    ``score`` is the minimum of a * a / (l * r) over all split points (the first on ties), in millionths, rounded
    down in exact arithmetic. A phrase is subsumed if a superphrase accounts for at least ``subsumption_percent``
    of its occurrences. If any does, so does one that is a single word longer, so only those are checked.
    """
    phrase, length = F.col("phrase"), _phrase_length()

    def alias_counts(phrase_col: str, count_col: str) -> DataFrame:
        return phrases.select(
            "lang", phrase.alias(phrase_col), F.col("count").alias(count_col)
        )

    def first_words(num_words: Column) -> Column:
        return F.call_function("substring_index", phrase, F.lit(" "), num_words)

    def last_words(num_words: Column) -> Column:
        return first_words(-num_words)

    subphrase = F.explode(
        F.array(first_words(length - 1), last_words(length - 1))
    ).alias("phrase")
    superphrase_counts = phrases.filter(length > 2).select("lang", subphrase, "count")
    superphrase_counts = superphrase_counts.groupBy(*_PHRASE).agg(
        F.max("count").alias("most")
    )
    is_subsumed = 100 * F.col("most") >= subsumption_percent * F.col("a")
    candidates = skew_join(
        alias_counts("phrase", "a").filter(length > 1),
        superphrase_counts,
        _PHRASE,
        "anti",
        condition=is_subsumed,
    )

    splits = candidates.withColumn("cut", F.explode(F.sequence(F.lit(1), length - 1)))
    splits = splits.withColumns(
        {"head": first_words(F.col("cut")), "rest": last_words(length - F.col("cut"))}
    )
    for phrase_col, count_col in (("head", "l"), ("rest", "r")):
        splits = skew_join(
            splits, alias_counts(phrase_col, count_col), ["lang", phrase_col]
        )
    score = F.expr(
        f"{SCORE_SCALE} * a::decimal(19) * a div (l::decimal(19) * r)"
    ).alias("score")
    min_splits = splits.groupBy(*_PHRASE, "a").agg(
        F.min(F.struct(score, "cut", "l", "r")).alias("weakest")
    )
    scored = skew_join(
        min_splits,
        alias_counts("phrase", "n").filter(phrase == "").drop("phrase"),
        "lang",
    )
    return scored.select(*_PHRASE, "a", "weakest.l", "weakest.r", "n", "weakest.score")


def top_phrases_per_language(scored: DataFrame, limit: int) -> DataFrame:
    """Return each language's top ``limit`` phrases with their ``rank``: by score, then count, then ascending bytes.

    Phrases may be skewed towards one language, so a salted, multi-stage top-N spreads the ranking across tasks.
    """
    order = [F.desc("score"), F.desc("a"), "phrase"]
    num_salts = int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    while num_salts > 1:
        salted = scored.withColumn(
            "heat", F.pmod(F.xxhash64("phrase"), F.lit(num_salts))
        )
        scored = get_top_n_per_key(salted, ["lang", "heat"], order, limit, "rank").drop(
            "heat", "rank"
        )
        num_salts = -(-num_salts // _RANKINGS_PER_TASK)
    ranked = get_top_n_per_key(scored, ["lang"], order, limit, "rank")
    return ranked.select(
        "lang", F.col("rank").cast("long"), *scored.drop("lang").columns
    )


def top_collocations(
    spark: SparkSession,
    data_dir: str,
    min_count: int = 10,
    max_words: int = 3,
    limit: int = 2000,
) -> DataFrame:
    """Return each language's top collocations: the phrases whose parts are most strongly associated."""
    phrases = frequent_phrases(read_documents(spark, data_dir), min_count, max_words)
    return top_phrases_per_language(score_collocations(phrases), limit)
