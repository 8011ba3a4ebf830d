"""Joins for skewed keys, and the multi-way outer join used to build the wide course table."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Keep the broadcast hash table under 200 MB for rows of a few fixed-width columns, or IDs of one or two integers.
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_IDS = 2_000_000
# Memory-constrained sessions can set this to lower both limits.
BROADCAST_LIMIT_CONF_KEY = "spark.courselake.maxBroadcastRows"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with NULL."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def spread(rows: DataFrame, *keys: str, at_most: int | None = None) -> DataFrame:
    """Hash-partition rows into a fixed number of partitions, for small inputs that are expensive to process.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce these into a few tasks. The
    count is twice ``spark.sql.shuffle.partitions`` because Spark skips a repartition that is already satisfied.
    """
    num_partitions = 2 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(min(num_partitions, at_most or num_partitions), *keys)


def explode_range(
    rows: DataFrame, start: Column, end: Column, output_col: str, block_size: int = 4096
) -> DataFrame:
    """Return one row per integer from ``start`` to ``end`` inclusive. Long ranges are split across tasks in blocks."""
    blocks = rows.withColumn(
        output_col, F.explode(F.sequence(start, end, F.lit(block_size)))
    )
    block_values = F.sequence(
        output_col, F.least(end, F.col(output_col) + block_size - 1)
    )
    return spread(blocks, *blocks.columns).withColumn(
        output_col, F.explode(block_values)
    )


def get_broadcast_limit(spark: SparkSession, at_most: int) -> int:
    """Return the lower of ``at_most`` and the session's configured broadcast row limit."""
    return min(at_most, int(spark.conf.get(BROADCAST_LIMIT_CONF_KEY, str(at_most))))


def broadcast_if_small(keys: DataFrame, at_most: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Count a narrow DataFrame and add a broadcast hint if it is within the limit. Otherwise return it unchanged."""
    return (
        F.broadcast(keys)
        if keys.count() <= get_broadcast_limit(keys.sparkSession, at_most)
        else keys
    )


def skew_join(
    rows: DataFrame,
    other: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    nulls_match: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Run an equi-join that lets hot keys in ``rows`` be split across tasks.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly from
    a shuffle and nothing downstream relies on the join's partitioning. That fails in the most common
    case, where ``other`` was just aggregated to one row per key and keeps that partitioning. Adding
    the key's hash to the join keys forces a new shuffle on both sides, so the split always applies.
    No broadcast hint is added: Spark broadcasts ``other`` only if it considers it small enough.

    ``how`` is inner, left, semi or anti. The two sides must not share column names other than the join keys.
    """
    join_keys = [on] if isinstance(on, str) else list(on)
    left_types = dict(rows.dtypes)
    right_types = dict(other.dtypes)
    if any(left_types[key] != right_types[key] for key in join_keys):
        raise TypeError(
            f"Equal values of different types hash differently; cast {join_keys} to the same types"
        )
    key_hash = F.xxhash64(*join_keys)
    right_aliases = {key: f"_other_{key}" for key in (*join_keys, "_key_hash")}
    left = rows.withColumn("_key_hash", key_hash)
    right = other.withColumn("_key_hash", key_hash).withColumnsRenamed(right_aliases)
    join_conditions = [
        (
            F.col(left_key).eqNullSafe(F.col(right_key))
            if nulls_match
            else F.col(left_key) == F.col(right_key)
        )
        for left_key, right_key in right_aliases.items()
    ]
    if condition is not None:
        join_conditions.append(condition)
    return left.join(right, join_conditions, how).drop(
        "_key_hash", *right_aliases.values()
    )


def null_safe_semi_join(rows: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join ``rows`` to ``keys`` on all columns of ``keys``, treating NULLs as equal."""
    return skew_join(rows, keys.distinct(), keys.columns, "semi", nulls_match=True)


def star_outer_join(
    base_source: str, sources: Mapping[str, DataFrame], key: str
) -> DataFrame:
    """Full-outer-join every source to the one named by ``base_source``. Each must have one row per key.

    The result has the key and one struct column per source, NULL where that source has no matching
    row. Sources join only to the base source, never to each other: a key that is NULL or missing from
    the base source produces a separate row for each source that contains it.

    Chained full outer joins would reshuffle increasingly wide rows once per source. Unioning the
    sources and grouping by key shuffles each row at most once.
    """
    unioned = union_all(
        df.select(
            key,
            F.struct(*[column for column in df.columns if column != key]).alias(name),
        )
        for name, df in sources.items()
    )
    grouped = unioned.groupBy(key).agg(
        *[F.any_value(name, True).alias(name) for name in sources]
    )
    matches_base = F.col(base_source).isNotNull() & F.col(key).isNotNull()
    present_sources = F.array_compact(
        F.array(*[F.when(F.col(name).isNotNull(), name) for name in sources])
    )
    output_sources = F.when(matches_base, F.array(F.lit("*"))).otherwise(
        present_sources
    )
    return grouped.withColumn("_owner", F.explode(output_sources)).select(
        key,
        *[
            F.when(F.col("_owner").isin("*", name), F.col(name)).alias(name)
            for name in sources
        ],
    )
