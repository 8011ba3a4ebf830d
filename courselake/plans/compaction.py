"""Compaction of append-only logs to their latest row per key."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from courselake.functions.dates import load_timestamp
from courselake.operators.bloom import bloom_split_by_keys
from courselake.operators.joins import union_all
from courselake.operators.latest import MERGE_ACTIONS, upsert_by_key_range, upsert_rows
from courselake.parallel import map_concurrently
from courselake.schemas import RAW_TABLES, TRAINERS, Table
from courselake.sources.buckets import (
    get_bucket_count,
    set_bucket_count,
    prune_buckets,
    stage_bucketed,
)
from courselake.sources.catalogue import Catalogue
from courselake.sources.ledger import FileDiscovery
from courselake.sources.upkeep import compact_recent_segments
from courselake.sources.warehouse import Change, Contents, MissingTableError, Warehouse

log = logging.getLogger(__name__)

AUDIT_TABLE = "audit.compactions"
ADOPTIONS_TABLE = "audit.adoptions"

# A load is small if its key hashes (about 100 MB at most) can be broadcast, and if it leaves enough
# of the table untouched to justify a second scan.
SMALL_LOAD_ROWS = 2_000_000
SMALL_LOAD_RATIO = 0.1
# A load up to this fraction of a large table leaves enough rows untouched to justify a Bloom filter on its keys.
BLOOM_LOAD_RATIO = 0.5


class CompactionError(RuntimeError):
    """Raised when some tables fail to compact. Those tables are unchanged, and all others have been compacted."""

    def __init__(self, failures: Mapping[str, Exception], audit_table: str):
        super().__init__(
            f"Could not compact {', '.join(sorted(failures))}; see {audit_table}"
        )
        self.failures = dict(failures)


class CompactionStats(NamedTuple):
    """Metrics for one compaction: new rows merged, keys per merge action, and the table's final row count."""

    count_new_rows: int = 0
    count_inserted: int = 0
    count_updated: int = 0
    count_refreshed: int = 0
    count_kept: int = 0
    rows_after: int = 0


def stage_compaction(
    warehouse: Warehouse, table: Table, contents: Contents
) -> tuple[Change | None, CompactionStats]:
    """Stage the latest row per key, unless the contents are already compacted with the warehouse's bucket layout.

    For a bucketed table, only the buckets affected by the appended rows are read and rewritten. Metrics are
    observed in the write tasks, so they need no extra job, and each task counts once even if an executor is lost.
    """
    spark, bucket_key = warehouse.spark, table.key[0]
    base = (
        contents.base if contents.compact_base else Contents(table.schema, base_rows=0)
    )
    base_count = base.read(spark).count() if base.base_rows is None else base.base_rows
    layout_matches = contents.buckets == get_bucket_count(warehouse)
    if not contents.segments or (contents.compact and layout_matches):
        return None, CompactionStats(rows_after=base_count)

    load = Contents(table.schema, contents.segments[contents.compact_base :]).read(
        spark
    )
    affected_buckets, unaffected_buckets = (
        prune_buckets(base, load, bucket_key) if layout_matches else (base, ())
    )
    existing, load_count = (
        (affected_buckets.read(spark), load.count()) if base_count else (None, None)
    )
    if base_count and load_count <= min(SMALL_LOAD_ROWS, SMALL_LOAD_RATIO * base_count):
        merged = upsert_small_load(existing, load, table)
    elif not (table.value_columns and contents.is_large(spark)):
        merged = upsert_rows(existing, load, table)
    elif base_count and load_count <= BLOOM_LOAD_RATIO * base_count:
        candidate_rows, unmatched_rows = bloom_split_by_keys(
            existing, load.select(*table.key)
        )
        merged = union_all(
            [upsert_by_key_range(candidate_rows, load, table), unmatched_rows]
        )
    else:
        merged = upsert_by_key_range(existing, load, table)

    observation = Observation()
    new_row_count = F.zeroifnull(F.sum("count_loaded")).alias("count_new_rows")
    action_counts = [
        F.count_if(F.col("merge_action") == action).alias(f"count_{action}")
        for action in MERGE_ACTIONS
    ]

    def observe_metrics(df: DataFrame) -> DataFrame:
        return df.observe(observation, new_row_count, *action_counts).drop(
            "count_loaded", "merge_action"
        )

    written = stage_bucketed(
        warehouse,
        table.full_name,
        merged,
        bucket_key,
        unaffected_buckets,
        observe_metrics,
    )
    counts = observation.get
    stats = CompactionStats(**counts, rows_after=base_count + counts["count_inserted"])
    compacted = replace(written, schema=table.schema, base_rows=stats.rows_after)
    return Change(table.full_name, compacted, contents.segments, is_rewrite=True), stats


def upsert_small_load(base: DataFrame, load: DataFrame, table: Table) -> DataFrame:
    """Upsert at most ``SMALL_LOAD_ROWS`` new rows into a compacted table using ``upsert_rows``.

    The load's key hashes are broadcast, so unmatched rows pass through without a shuffle.
    A hash collision is harmless: the row just goes through the merge unnecessarily.
    """
    load_key_hashes = F.broadcast(
        load.select(F.xxhash64(*table.key).alias("_loaded")).distinct()
    )
    join_condition = F.xxhash64(*table.key) == F.col("_loaded")
    upserted = upsert_rows(
        base.join(load_key_hashes, join_condition, "semi"), load, table
    )
    return union_all([upserted, base.join(load_key_hashes, join_condition, "anti")])


def compact_table(warehouse: Warehouse, table: Table) -> DataFrame:
    """Compact a log to its latest row per key, if needed, and return the resulting table."""
    _compact(warehouse, table)
    return warehouse.read(table.full_name)


def compact_tables(warehouse: Warehouse, tables: Sequence[Table]) -> DataFrame:
    """Compact logs concurrently and append their before and after row counts to the audit table.

    A table that fails keeps its previous version and does not stop the others. Its error is recorded in
    the audit table, and ``CompactionError`` is raised once all tables have finished.
    """
    stats_df, failures = _compact_concurrently(
        warehouse.spark, lambda table: _compact(warehouse, table), tables
    )
    rows_before = (
        F.col("rows_after") - F.col("count_inserted") + F.col("count_new_rows")
    ).alias("rows_before")
    audit_entries = stats_df.select(
        "table_name",
        rows_before,
        "rows_after",
        "error_message",
        load_timestamp().alias("compacted_at"),
    )
    report = warehouse.append(AUDIT_TABLE, audit_entries)
    if failures:
        raise CompactionError(failures, AUDIT_TABLE) from next(iter(failures.values()))
    return report.select("table_name", "rows_before", "rows_after")


def create_compacted_copy(
    source: Catalogue, tables: Sequence[Table], buckets: int
) -> Catalogue:
    """Compact and bucket the given logs in a temporary warehouse, to test a layout without modifying the source."""
    warehouse = Warehouse(source.spark)
    set_bucket_count(warehouse, buckets)
    source.seed(warehouse, filter(source.exists, tables))
    compact_tables(warehouse, tables)
    return Catalogue(source.spark, warehouse.root)


def _compact(warehouse: Warehouse, table: Table) -> CompactionStats:
    change, stats = stage_compaction(
        warehouse, table, warehouse.contents(table.full_name)
    )
    if change:
        warehouse.commit([change])
    return stats


def _compact_concurrently(
    spark: SparkSession,
    compact_fn: Callable[[Table], CompactionStats],
    tables: Sequence[Table],
) -> tuple[DataFrame, dict[str, Exception]]:
    """Compact tables concurrently, returning a row of stats or ``error_message`` per table, and the errors by table."""
    failures: dict[str, Exception] = {}

    def try_compact(table: Table) -> Column:
        try:
            counts, error_message = compact_fn(table)._asdict(), None
            log.info("Compacted %s: %s", table.name, counts)
        except Exception as error:
            log.error("Could not compact %s: %s", table.name, error)
            failures[table.name], counts, error_message = (
                error,
                dict.fromkeys(CompactionStats._fields, "NULL"),
                str(error),
            )
        return F.struct(
            F.lit(table.name).alias("table_name"),
            *[F.expr(f"bigint({count}) AS {name}") for name, count in counts.items()],
            F.lit(error_message).cast("string").alias("error_message"),
        )

    return (
        spark.tvf.inline(F.array(*map_concurrently(spark, try_compact, tables))),
        failures,
    )


def compact_raw_tables(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Compact all nine logs and report their row counts before and after.

    Returns one row per log, including empty logs. ``rows_after`` is the number of distinct keys. A log
    missing from both ``data_dir`` and the warehouse is reported as a failure for that table.
    """
    source = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    set_bucket_count(warehouse, buckets)
    source.seed(warehouse, filter(source.exists, RAW_TABLES))
    return compact_tables(warehouse, RAW_TABLES)


def compact_trainers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compact the trainer log, which is the largest, and return the resulting table."""
    source = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    source.seed(warehouse, filter(source.exists, [TRAINERS]))
    return compact_table(warehouse, TRAINERS)


def adopt_new_files(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    buckets: int | None = None,
) -> DataFrame:
    """Incrementally merge unprocessed log files into the nine raw tables, exactly once, and report merge statistics.

    Returns one row per table and run so far: the rows ingested, the number of keys inserted, updated,
    refreshed (only the timestamp changed) or kept, and the table's row count. The tables, the file ledger and
    this report are committed atomically, so an interrupted run has no effect. If a log is missing or
    unreadable, its table is left unchanged, its files are retried on the next run, and ``CompactionError``
    is raised after the other tables are committed.
    """
    source = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    if source.root == warehouse.root:
        raise ValueError("A warehouse cannot take in its own files")
    set_bucket_count(warehouse, buckets)
    source_logs = {
        table.full_name: source.contents(table)
        for table in RAW_TABLES
        if source.exists(table)
    }
    discovery = FileDiscovery(warehouse, source_logs)
    existing_tables = warehouse.tables()
    staged = {}

    def ingest_table(table: Table) -> CompactionStats:
        if table.full_name not in source_logs:
            raise MissingTableError(f"{table.name} is missing in {source.root}")
        ingestion = discovery.adoption(table.full_name)
        updated_contents = ingestion.applied_to(
            existing_tables.get(table.full_name, Contents(table.schema))
        )
        compaction, stats = stage_compaction(warehouse, table, updated_contents)
        staged[table.full_name] = [ingestion, compaction] if compaction else [ingestion]
        return stats

    stats_df, failures = _compact_concurrently(spark, ingest_table, RAW_TABLES)
    audit_entries = stats_df.withColumns(
        {"run_number": F.lit(discovery.run_number), "adopted_at": load_timestamp()}
    )
    changes = [change for table_changes in staged.values() for change in table_changes]
    discovery.commit(
        [*changes, warehouse.stage(ADOPTIONS_TABLE, audit_entries)], staged
    )
    compact_recent_segments(warehouse, [ADOPTIONS_TABLE], discovery.run_number)
    if failures:
        raise CompactionError(failures, ADOPTIONS_TABLE) from next(
            iter(failures.values())
        )
    return warehouse.read(ADOPTIONS_TABLE).select(
        "table_name", "run_number", *CompactionStats._fields
    )
