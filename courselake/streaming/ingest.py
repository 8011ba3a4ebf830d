"""Streaming upserts of landed responses into the raw tables.

Each micro-batch appends its latest row per key to each table. ``Catalogue.current`` merges these on
read, and a table is compacted only once enough appends have accumulated, so a small batch stays cheap
regardless of table size. Late-arriving rows need no special handling, as the latest timestamp takes
precedence. Redelivered responses are deduplicated before parsing, using the IDs in Spark's state store.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from courselake.normalise.details import detail_tables
from courselake.normalise.listings import listing_tables
from courselake.normalise.responses import (
    parse_documents,
    parse_pages,
    persist_parsed_responses,
    get_rejected_responses,
    without_copies,
)
from courselake.operators.latest import current_rows
from courselake.parallel import map_concurrently
from courselake.plans.compaction import compact_table
from courselake.plans.rejects import REJECTS_TABLE, filter_new_rejects
from courselake.schemas import (
    COURSES,
    DETAIL_RESPONSES,
    DETAIL_TABLES,
    LISTING_PAGES,
    LISTING_TABLES,
    TRAINERS,
    Table,
)
from courselake.sources.catalogue import FILES_PER_BATCH, SourceStream, Catalogue
from courselake.sources.warehouse import Change, Contents, Warehouse
from courselake.streaming.runner import run_stream


def merge_responses(
    name: str,
    source: SourceStream,
    parse: Callable[[DataFrame], DataFrame],
    flatten: Callable[[DataFrame], Mapping[Table, DataFrame]],
    tables: Sequence[Table],
    warehouse: Warehouse,
    interval: str | None,
) -> None:
    """Upsert a stream of responses into ``tables``, routing invalid responses to the rejects table.

    Deduplication uses no watermark, so late responses are not dropped as expired. A warehouse source
    delivers each commit exactly once, so it is only deduplicated within each micro-batch.
    """

    def stage_batch(batch_df: DataFrame) -> list[Change]:
        responses_df = source.rows_of(*source.tables, batch_df)
        with persist_parsed_responses(
            parse(responses_df if source.carries_rows else without_copies(responses_df))
        ) as parsed_df:
            dfs_by_table = {
                table.full_name: current_rows(df, table)
                for table, df in flatten(parsed_df).items()
            }
            dfs_by_table[REJECTS_TABLE] = filter_new_rejects(
                get_rejected_responses(parsed_df), warehouse
            )
            return warehouse.stage_all(dfs_by_table, compact=True)

    reducers = {table.full_name: partial(current_rows, table=table) for table in tables}
    stream_df = without_copies(source.stream) if source.carries_rows else source.stream
    run_stream(name, stream_df, warehouse, stage_batch, reducers, interval)


def stream_ingest_listings(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert pages into the stored listing tables without waiting for their crawl to finish; return the courses."""
    catalogue = Catalogue(spark, data_dir)
    warehouse = Warehouse(spark, warehouse_dir)
    seeded_tables = catalogue.seed(warehouse, LISTING_TABLES)
    map_concurrently(spark, partial(compact_table, warehouse), seeded_tables)
    source = catalogue.stream([LISTING_PAGES], files_per_batch)
    merge_responses(
        "listings",
        source,
        parse_pages,
        listing_tables,
        LISTING_TABLES,
        warehouse,
        interval,
    )
    return Catalogue(spark, warehouse.root).current(COURSES)


def stream_ingest_details(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    *,
    files_per_batch: int = FILES_PER_BATCH,
    interval: str | None = None,
) -> DataFrame:
    """Upsert documents into the warehouse's five detail tables, created empty if missing; return the trainers."""
    warehouse = Warehouse(spark, warehouse_dir)
    missing_tables = [
        table for table in DETAIL_TABLES if not warehouse.exists(table.full_name)
    ]
    warehouse.commit(
        Change(table.full_name, Contents(table.schema)) for table in missing_tables
    )
    source = Catalogue(spark, data_dir).stream([DETAIL_RESPONSES], files_per_batch)
    merge_responses(
        "details",
        source,
        parse_documents,
        detail_tables,
        DETAIL_TABLES,
        warehouse,
        interval,
    )
    return Catalogue(spark, warehouse.root).current(TRAINERS)
