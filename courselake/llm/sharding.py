"""Build training shards that preserve the corpus's source mixture, using proportional stratified interleaving.

The rows of each source are shuffled by a seeded hash, and row r of n gets the fractional rank
(r + phase) / n. Sorting by that rank distributes every source evenly across the corpus, so any contiguous
range, such as a shard or a batch within one, contains each source in proportion. Each source has its own
random phase in [0, 1); with a shared phase, sources of equal size would cluster at the same few positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.corpus import nest_columns, read_documents, unnest_columns
from courselake.operators.joins import skew_join
from courselake.operators.latest import get_first_per_key
from courselake.operators.ranking import with_global_row_number
from courselake.sources.scratch import scratch_space

SHARDS = 16


def assign_shards(
    df: DataFrame,
    shards: int = SHARDS,
    *,
    key: str = "doc_id",
    stratum: str = "source",
    seed: int = 0,
) -> DataFrame:
    """Assign each row a ``shard`` and a consecutive ``slot`` within it. Shard sizes differ by at most one row.

    Both rankings use range-partitioned sorts, so a dominant source is spread over many tasks.
    The sorts shuffle every column, so pass a narrow DataFrame or use ``write_shards``.

    NULL is a valid stratum and key. Duplicate rows each get a slot, and rows that share a key are
    ordered by a content hash. With fewer rows than shards, some shards are empty, and empty input
    gives empty output. Existing ``shard`` and ``slot`` columns are overwritten.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    keyed = nest_columns(
        df,
        stratum=F.col(stratum),
        draw=F.xxhash64(F.lit(seed), key),
        content=_content_hash(),
        copy=F.monotonically_increasing_id(),
    )
    with scratch_space(df.sparkSession) as materialise:
        keyed = materialise(keyed)
        row_count = max(keyed.count(), 1)
        shuffled = with_global_row_number(
            keyed, ["stratum", "draw", "content", "copy"], "rank"
        )
        strata = materialise(
            shuffled.groupBy("stratum").agg(
                F.min("rank").alias("first"), F.count("*").alias("size")
            )
        )
        phase = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "stratum"), 11) / 2.0**53
        fractional_rank = (F.col("rank") - F.col("first") + phase) / F.col("size")
        ranked = skew_join(shuffled, strata, "stratum", nulls_match=True)
        ranked = ranked.select(
            "row", fractional_rank.alias("fraction"), "draw", "stratum"
        )
        interleaved = with_global_row_number(
            ranked, ["fraction", "draw", "stratum"], "position"
        )
    sharded = interleaved.withColumn(
        "shard", F.expr(f"int(position * {shards} div {row_count})")
    )
    shard_start = F.expr(f"(bigint(shard) * {row_count} + {shards - 1}) div {shards}")
    return unnest_columns(
        sharded.withColumn("slot", F.col("position") - shard_start), "shard", "slot"
    )


def write_shards(
    df: DataFrame,
    path: str,
    shards: int = SHARDS,
    *,
    key: str = "doc_id",
    stratum: str = "source",
    seed: int = 0,
) -> None:
    """Write full rows to ``path/shard=N``. Reading a shard's files in name order gives its rows in slot order.

    Only the key columns are shuffled for ranking. A large shard is written by many tasks.
    """
    join_keys = ["key", "stratum", "content"]
    keyed = nest_columns(
        df, key=F.col(key), stratum=F.col(stratum), content=_content_hash()
    )
    assignments = assign_shards(
        keyed.select(*join_keys), shards, key="key", stratum="stratum", seed=seed
    )
    sharded = skew_join(
        assignments,
        get_first_per_key(keyed, join_keys, ["content"]),
        join_keys,
        nulls_match=True,
    )
    unnest_columns(sharded, "shard", "slot").orderBy("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def _content_hash() -> Column:
    """Hash the row serialised as text, since Spark cannot hash maps.

    JSON distinguishes NULL from "null", and the string cast preserves microseconds.
    """
    return F.xxhash64(F.to_json(F.struct("*")), F.struct("*").cast("string"))


def document_shards(
    spark: SparkSession, data_dir: str, shards: int = SHARDS, seed: int = 0
) -> DataFrame:
    """Return each document's shard, slot, size (text bytes plus a separator) and checksum.

    Shards are balanced by row count. Changing the number of shards reassigns all rows, so
    ``grown_shard`` is always NULL. A NULL text is treated as empty.
    """
    text_bytes = F.coalesce("text", F.lit("")).cast("binary")
    summaries = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        (F.length(text_bytes).cast("long") + 1).alias("size"),
        F.crc32(text_bytes).alias("text_crc32"),
    )
    return assign_shards(summaries, shards, seed=seed).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
