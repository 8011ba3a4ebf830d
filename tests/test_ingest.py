from __future__ import annotations

import pytest
from courselake.plans.compaction import CompactionError, compact_raw_tables
from courselake.plans.ingest import ingest_details, ingest_listings
from courselake.schemas import (
    REF,
)
from courselake.streaming.ingest import stream_ingest_details
from tests.payloads import document, group, page
from tests.support import at, rows_of, write_catalogue


def test_start_row_skips_earlier_pages_and_their_failures(spark, tmp_path):
    pages = [
        page(group("A"), offset=0),
        page(offset=24, status=503),
        page(group("B"), offset=48),
    ]
    result_df = ingest_listings(
        spark, write_catalogue(tmp_path, listing_pages=pages), start_row=50
    )
    assert rows_of(result_df, REF) == [("B",)]


def test_batch_ingest_merges_stored_logs_into_tables_created_by_stream(
    spark, catalogue, warehouse_dir
):
    data_dir = catalogue(
        courses=[{REF: "C1"}],
        course_details=[{REF: "stored"}],
        detail_responses=[document("C1"), document("unlisted")],
    )
    stream_ingest_details(spark, data_dir, warehouse_dir)
    assert rows_of(ingest_details(spark, data_dir, warehouse_dir), REF) == [
        ("C1",),
        ("stored",),
        ("unlisted",),
    ]


def test_compaction_reports_invalid_input_path_and_succeeds_on_rerun(
    spark, catalogue, tmp_path, warehouse_dir
):
    with pytest.raises(CompactionError) as exc_info:
        compact_raw_tables(spark, str(tmp_path / "mistyped"), warehouse_dir)
    assert len(exc_info.value.failures) == 9
    assert ("courses", 2, 1) in rows_of(
        compact_raw_tables(spark, catalogue(courses=[{REF: "C1"}] * 2), warehouse_dir)
    )
