"""Tests for interrupted crawls and crawls with many batches. Endpoints are stub functions."""

from __future__ import annotations

import json
import os
import time
from collections import Counter
from pathlib import Path

import pytest
from courselake.plans.extract import extract_listings
from courselake.schemas import LISTING_PAGES, REF
from courselake.sources.pages import PageReader
from tests.payloads import document, group, page
from tests.support import add_parquet_file, at, rows_of


@pytest.fixture
def calls(tmp_path) -> Path:
    """Create a directory where a stub endpoint writes one marker file per request."""
    (tmp_path / "calls").mkdir()
    return tmp_path / "calls"


def count_requests(calls_dir: Path) -> Counter:
    return Counter(int(marker.stem) for marker in calls_dir.iterdir())


def numbered_keys(spark, count: int):
    return spark.range(count).selectExpr("format_string('%04d', id) AS request_key")


def test_batch_size_doubles_up_to_limit_and_offsets_resume_after_replay():
    reader = PageReader({"next_page": "0", "first_wave": "2", "largest_wave": "5"})
    assert [reader.latestOffset()["page"] for _ in range(5)] == [2, 4, 8, 13, 18]
    restarted_reader = PageReader(
        {"next_page": "4", "first_wave": "2", "largest_wave": "5"}
    )
    restarted_reader.partitions({"page": 4}, {"page": 8})
    assert (restarted_reader.initialOffset(), restarted_reader.latestOffset()) == (
        {"page": 4},
        {"page": 13},
    )


def test_rerun_processes_only_new_crawls_and_refetch_reprocesses_all(
    spark, catalogue, warehouse_dir
):
    data_dir = catalogue(listing_pages=[page(group("A"), day=1)])

    def run_extract(**options) -> list[tuple]:
        return rows_of(
            extract_listings(spark, data_dir, warehouse_dir, **options),
            "crawl_id",
            REF,
            "loaded_at",
        )

    run_extract()
    add_parquet_file(
        data_dir,
        LISTING_PAGES,
        [page(group("B"), crawl=2, day=2), page(group("C"), crawl=1, day=3)],
    )
    assert run_extract() == [(1, "A", at(1)), (2, "B", at(2))]
    assert run_extract(refetch=True) == [(1, "C", at(3)), (2, "B", at(2))]
