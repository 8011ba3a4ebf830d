"""Top-N selection per key, and deduplication and upserts for compacting append-only logs."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courselake.schemas import ACCESSED_AT, Table

MERGE_ACTIONS = ("inserted", "updated", "refreshed", "kept")

# Sorting this many log rows takes about 100 MB.
ROWS_PER_RANGE = 250_000
# During hot key detection, a key large enough to fill a range partition is sampled about this many times.
_SAMPLES_PER_RANGE = 100


def get_top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    count: int,
    rank_col: str,
) -> DataFrame:
    """Return the first ``count`` rows per key, numbered from 1 in ``rank_col``.

    Spark applies the rank limit on both sides of the shuffle, so each map task emits at most
    ``count`` rows per key and a hot key does not cause skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= count)


def get_first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key. NULL is treated as a regular key value."""
    return get_top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def get_latest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the full row with the latest timestamp for each key.

    All rows in a load share one timestamp, so ties are common. They are broken by the remaining columns
    from left to right (ascending, NULLs first), which makes the result independent of row order.
    """
    tiebreakers = [
        column for column in df.columns if column not in (*keys, ACCESSED_AT)
    ]
    if not tiebreakers and ACCESSED_AT not in keys:
        return (
            df.groupBy(*keys)
            .agg(F.max(ACCESSED_AT).alias(ACCESSED_AT))
            .select(*df.columns)
        )
    return get_first_per_key(df, keys, [F.desc(ACCESSED_AT), *tiebreakers])


def latest_first_sort_key(*tiebreakers: str) -> Column:
    """Build a struct whose minimum within a group identifies the row ``get_latest_per_key`` would keep."""
    return F.struct((-F.unix_micros(ACCESSED_AT)).alias("_age"), *tiebreakers)


def current_rows(
    log: DataFrame, table: Table, columns: Sequence[str] | None = None
) -> DataFrame:
    """Return the log's latest row per key, projected to ``columns`` (all columns by default)."""
    columns = columns or table.columns
    return get_latest_per_key(
        _prune_tiebreaker_columns(log, table, columns), table.key
    ).select(*columns)


def upsert_rows(
    existing: DataFrame | None,
    load: DataFrame,
    table: Table,
    num_partitions: int | None = None,
) -> DataFrame:
    """Upsert ``load`` into the optional ``existing`` rows, which must be unique per key.

    ``count_loaded`` is the number of rows in ``load`` with that key. ``merge_action`` is NULL if that is 0;
    otherwise it is "inserted", "kept", "refreshed" (only the timestamp changed) or "updated". Rows are
    aggregated map-side first, unless ``num_partitions`` is set, in which case they are range-partitioned
    by key before any aggregation.
    """
    sort_key = latest_first_sort_key(*table.value_columns)
    is_loaded = F.col("is_loaded")
    old = F.col("old")
    new = F.col("new")

    def aggregate_latest(candidate: Column) -> Column:
        """Take the minimum sort key. Structs need a sort aggregate; timestamps alone can use a hash aggregate."""
        if table.value_columns:
            return F.min(candidate)
        min_age = F.min(candidate["_age"])
        return F.when(min_age.isNotNull(), F.struct(min_age.alias("_age")))

    combined = load.withColumn("is_loaded", F.lit(True))
    aggregations = [aggregate_latest(sort_key).alias("new")]
    action = F.lit("inserted")
    if existing is not None:
        combined = combined.unionByName(existing.withColumn("is_loaded", F.lit(False)))
        aggregations.append(aggregate_latest(F.when(~is_loaded, sort_key)).alias("old"))
        action = (
            F.when(F.col("count_loaded") == 0, None)
            .when(old.isNull(), "inserted")
            .when(new == old, "kept")
            .when(new == old.withField("_age", new["_age"]), "refreshed")
            .otherwise("updated")
        )
    if num_partitions:
        combined = combined.repartitionByRange(num_partitions, *table.sort_key)
    merged = combined.groupBy(*table.sort_key).agg(
        *aggregations, F.count_if(is_loaded).alias("count_loaded")
    )
    merged = merged.select(
        "*",
        "new.*",
        F.timestamp_micros(-new["_age"]).alias(ACCESSED_AT),
        action.alias("merge_action"),
    )
    return merged.select(*table.columns, "count_loaded", "merge_action")


def upsert_by_key_range(
    existing: DataFrame | None, load: DataFrame, table: Table
) -> DataFrame:
    """Run ``upsert_rows`` on large inputs with bounded memory per task.

    An input split of well-compressed files holds millions of rows, and sorting them before the shuffle
    removes few duplicates, so only range partitions of bounded size are sorted. Hot keys, detected by
    sampling, are still aggregated map-side. Sampling affects how a row is processed, never the result.
    """
    key_hash = F.xxhash64(*table.key)
    combined = load if existing is None else load.unionByName(existing)
    num_partitions = max(
        math.ceil(combined.count() / ROWS_PER_RANGE),
        load.sparkSession.sparkContext.defaultParallelism,
    )
    sampled_keys = combined.select(key_hash.alias("key")).sample(
        min(_SAMPLES_PER_RANGE / ROWS_PER_RANGE, 1.0), seed=0
    )
    hot_keys = [
        row.key
        for row in sampled_keys.groupBy("key")
        .count()
        .filter(F.col("count") >= _SAMPLES_PER_RANGE / 2)
        .collect()
    ]
    if not hot_keys:
        return upsert_rows(existing, load, table, num_partitions)

    def upsert_where(condition: Column, num_partitions: int | None = None) -> DataFrame:
        return upsert_rows(
            None if existing is None else existing.filter(condition),
            load.filter(condition),
            table,
            num_partitions,
        )

    return upsert_where(~key_hash.isin(hot_keys), num_partitions).unionByName(
        upsert_where(key_hash.isin(hot_keys))
    )


def get_snapshots(log: DataFrame, table: Table, columns: Sequence[str]) -> DataFrame:
    """Return one snapshot per record and load, with the key, the given columns and the timestamp."""
    deduplicated = get_latest_per_key(
        _prune_tiebreaker_columns(log, table, columns), [*table.key, ACCESSED_AT]
    )
    return deduplicated.select(*table.key, *columns, ACCESSED_AT)


def get_latest_per_period(
    log: DataFrame, table: Table, columns: Sequence[str], period: Column
) -> DataFrame:
    """Like ``get_snapshots``, but keep only each record's latest per ``period``, an expression over the timestamp."""
    with_period = _prune_tiebreaker_columns(log, table, columns).withColumn(
        "period", period
    )
    return get_latest_per_key(with_period, [*table.key, "period"]).select(
        *table.key, "period", *columns, ACCESSED_AT
    )


def _prune_tiebreaker_columns(
    log: DataFrame, table: Table, requested_columns: Sequence[str]
) -> DataFrame:
    """Drop the tiebreaker columns after the last requested column, since they cannot affect the requested values."""
    value_columns = table.value_columns
    prefix_length = max(
        (
            value_columns.index(column) + 1
            for column in requested_columns
            if column in value_columns
        ),
        default=0,
    )
    return log.select(*table.key, *value_columns[:prefix_length], ACCESSED_AT)
