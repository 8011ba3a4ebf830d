"""Incremental loads of logs that gain files between runs process each file exactly once."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from courselake.plans import ingest
from courselake.plans.compaction import compact_trainers
from courselake.plans.incremental import incremental_venue_refresh, upsert_course_runs
from courselake.plans.ingest import ingest_details, ingest_listings
from courselake.plans.pruning import prune_detail_responses
from courselake.schemas import (
    COURSE_RUNS,
    COURSES,
    DETAIL_RESPONSES,
    DETAIL_TABLES,
    LISTING_PAGES,
    LISTING_TABLES,
    REF,
    TRAINERS,
)
from courselake.streaming.ingest import stream_ingest_listings
from tests.payloads import document, group, page
from tests.support import add_parquet_file, at, rows_of, spark_work

INCREMENTAL_JOB_TABLES = {
    compact_trainers: [TRAINERS],
    prune_detail_responses: [DETAIL_RESPONSES],
    ingest_listings: LISTING_TABLES,
    ingest_details: [DETAIL_RESPONSES, COURSES, *DETAIL_TABLES],
    upsert_course_runs: [COURSE_RUNS],
    incremental_venue_refresh: [COURSE_RUNS],
    stream_ingest_listings: LISTING_TABLES,
}
CHANGE_COUNT_COLUMNS = (
    "count_new_rows",
    "count_inserted",
    "count_updated",
    "count_refreshed",
    "count_kept",
    "rows_after",
)


def get_change_counts(report_df, table) -> list[tuple]:
    return rows_of(
        report_df.filter(f"table_name = '{table.name}'"),
        "run_number",
        *CHANGE_COUNT_COLUMNS,
    )


def spy_on_parser(
    monkeypatch, parser_name: str, key_column: str
) -> list[tuple[list, int]]:
    """Patch a parser to record each call's response keys and the number of rows read to fetch the bodies."""
    original_parser = getattr(ingest, parser_name)
    calls = []

    def parser_spy(responses_df):
        with spark_work(responses_df.sparkSession) as metrics:
            keys = [value for (value,) in rows_of(responses_df, key_column)]
        calls.append((keys, metrics["read"]))
        return original_parser(responses_df)

    monkeypatch.setattr(ingest, parser_name, parser_spy)
    return calls


def test_incremental_listing_load_reads_only_files_of_changed_crawls(
    spark, catalogue, warehouse_dir, monkeypatch
):
    data_dir = catalogue(
        listing_pages=[page(group("A"), offset=24 * i) for i in range(500)]
    )
    add_parquet_file(data_dir, LISTING_PAGES, [page(group("B"), crawl=2)])
    ingest_listings(spark, data_dir, warehouse_dir)
    parser_calls = spy_on_parser(monkeypatch, "parse_pages", "crawl_id")
    add_parquet_file(data_dir, LISTING_PAGES, [page(group("C"), crawl=2, offset=24)])
    assert rows_of(ingest_listings(spark, data_dir, warehouse_dir), REF) == [
        ("A",),
        ("B",),
        ("C",),
    ]
    ((crawl_ids, rows_read),) = parser_calls
    assert crawl_ids == [2, 2] and rows_read < 10
