from __future__ import annotations

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courselake.plans import refresh
from courselake.plans.refresh import InputCheckError, refresh_catalogue
from courselake.schemas import (
    ADDRESSES,
    COURSES,
    DETAIL_RESPONSES,
    LISTING_PAGES,
    REF,
    TITLE,
)
from tests.payloads import document, group, page
from tests.support import add_parquet_file, rows_of


@pytest.fixture
def first_landing(tmp_path) -> str:
    """Create the input directory for an initial refresh, with responses and addresses but no logs."""
    run = {"courseRunId": "R1", "linkCourseRunTrainer": [{"trainer": {"uuid": "t"}}]}
    add_parquet_file(
        tmp_path / "in",
        LISTING_PAGES,
        [page(group("C1", Course_Title="First", Course_Funding="Free"))],
    )
    add_parquet_file(
        tmp_path / "in",
        DETAIL_RESPONSES,
        [document("C1", {"courseObjective": "Learn", "courseRuns": [run]})],
    )
    add_parquet_file(tmp_path / "in", ADDRESSES, [])
    return str(tmp_path / "in")


def test_check_only_counts_input_rows_without_writing(
    spark, first_landing, warehouse_dir
):
    assert rows_of(
        refresh_catalogue(spark, first_landing, warehouse_dir, check_only=True)
    ) == [
        ("landing", "detail_responses", 1),
        ("landing", "listing_pages", 1),
        ("lookup", "addresses", 0),
    ]
    assert not Path(warehouse_dir).exists()


def test_all_input_validation_errors_are_reported_before_writing(
    spark, first_landing, warehouse_dir
):
    pq.write_table(
        pa.table({TITLE: ["No key"]}), Path(first_landing) / f"{COURSES.name}.parquet"
    )
    with pytest.raises(
        InputCheckError,
        match=f"courses lacks _accessed_at, {REF};.*trainers is missing",
    ):
        refresh_catalogue(spark, first_landing, warehouse_dir)
    with pytest.raises(ValueError, match="stage"):
        refresh_catalogue(spark, first_landing, warehouse_dir, stage="load")
    assert not Path(warehouse_dir).exists()
