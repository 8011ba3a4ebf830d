from __future__ import annotations

import random
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from courselake.schemas import (
    COURSES,
    DETAIL_RESPONSES,
    FEE,
    LISTING_PAGES,
    REF,
    ACCESSED_AT,
    UEN,
)
from courselake.sources.scratch import shared_folder
from courselake.steps.loading import streamed_table_sizes
from courselake.streaming import runner
from courselake.streaming.crawls import (
    stream_fetch_health,
    stream_listing_detail_lag,
    stream_retry_sessions,
)
from courselake.streaming.ingest import stream_ingest_details, stream_ingest_listings
from courselake.streaming.live import look_up
from courselake.streaming.market import (
    stream_fee_changes,
    stream_new_runs,
    stream_provider_scorecard,
)
from tests.payloads import document
from tests.support import (
    add_parquet_file,
    at,
    rows_of,
    spark_work,
    write_catalogue,
)

STREAMS = {
    stream_ingest_listings: [LISTING_PAGES],
    stream_ingest_details: [DETAIL_RESPONSES],
    stream_fetch_health: [LISTING_PAGES, DETAIL_RESPONSES],
    stream_retry_sessions: [DETAIL_RESPONSES],
    stream_listing_detail_lag: [LISTING_PAGES, DETAIL_RESPONSES],
    stream_provider_scorecard: [COURSES],
    stream_fee_changes: [COURSES],
    stream_new_runs: [DETAIL_RESPONSES],
}


@pytest.fixture
def no_folding(monkeypatch):
    """Disable compaction so each batch keeps its own segment, as when a table is much larger than its batches."""
    monkeypatch.setattr(runner, "FOLD_SHARE", float("inf"))


@pytest.mark.usefixtures("no_folding")
def test_scorecard_removes_provider_with_no_remaining_courses(
    spark, tmp_path, warehouse_dir
):
    def update_scorecard(*snapshots):
        rows = [
            {REF: ref, ACCESSED_AT: at(day), UEN: uen, FEE: fee}
            for ref, day, uen, fee in snapshots
        ]
        add_parquet_file(tmp_path / "in", COURSES, rows)
        return rows_of(
            stream_provider_scorecard(spark, str(tmp_path / "in"), warehouse_dir),
            UEN,
            "average_course_fees_sgd",
        )

    assert update_scorecard(("A", 1, None, "1e30"), ("B", 1, "U2", "0.1")) == [
        (None, 1e30),
        ("U2", 0.1),
    ]
    assert update_scorecard(("A", 2, "U2", "1e30")) == [("U2", 5e29)]
    assert update_scorecard(("A", 3, "U3", "7"), ("B", 0, "late", "9")) == [
        ("U2", 0.1),
        ("U3", 7.0),
    ]


def test_late_arriving_attempt_merges_two_sessions(spark, tmp_path, warehouse_dir):
    def update_sessions(*attempts):
        rows = [
            {**document("C1", status=status), ACCESSED_AT: at(seconds=second)}
            for second, status in attempts
        ]
        add_parquet_file(tmp_path / "in", DETAIL_RESPONSES, rows)
        return rows_of(
            stream_retry_sessions(spark, str(tmp_path / "in"), warehouse_dir),
            "session_start",
            "outcome",
        )

    assert update_sessions((0, 503), (1200, 200)) == [
        (at(), "failed"),
        (at(seconds=1200), "clean"),
    ]
    assert update_sessions((600, 503), (1800.5, 200)) == [
        (at(), "mixed"),
        (at(seconds=1800.5), "clean"),
    ]


def test_running_stream_processes_new_files(spark, tmp_path, warehouse_dir):
    def publish_snapshot(day, fee):
        add_parquet_file(
            tmp_path / "draft", COURSES, [{REF: "A", ACCESSED_AT: at(day), FEE: fee}]
        )
        [staged_file] = (tmp_path / "draft").rglob("part-*")
        staged_file.rename(
            tmp_path / "in" / f"{COURSES.name}.parquet" / f"day-{day}.parquet"
        )

    data_dir = write_catalogue(tmp_path / "in")
    with ThreadPoolExecutor(max_workers=1) as pool:
        future = pool.submit(
            stream_fee_changes,
            spark,
            data_dir,
            warehouse_dir,
            interval="100 milliseconds",
        )
        while not spark.streams.active and not future.done():
            time.sleep(0.05)
        [query] = spark.streams.active
        try:
            for day, fee in [(1, "100"), (2, "110")]:
                publish_snapshot(day, fee)
                query.processAllAvailable()
        finally:
            query.stop()
    assert rows_of(future.result(), "old_fee", "new_fee") == [(100.0, 110.0)]


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    Path(tmp_path, f"{COURSES.name}.parquet").mkdir()
    result_df = stream_fee_changes(spark, str(tmp_path))
    assert (
        result_df.columns == [REF, "changed_at", "old_fee", "new_fee", "change_ratio"]
        and result_df.isEmpty()
    )


@pytest.mark.usefixtures("no_folding")
def test_table_sizes_are_independent_of_batch_size(spark, catalogue):
    data_dir = catalogue(detail_responses=[document("C1", day=1)])
    add_parquet_file(data_dir, DETAIL_RESPONSES, [document("C1", day=2)])
    for batch_size in (1, 2):
        assert ("raw", "course_details", 1) in rows_of(
            streamed_table_sizes(spark, data_dir, files_per_batch=batch_size)
        )


def test_batches_clean_up_scratch_directories(spark, catalogue, warehouse_dir):
    data_dir = catalogue()
    for day in range(3):
        add_parquet_file(
            data_dir, COURSES, [{REF: "A", ACCESSED_AT: at(day), UEN: f"U{day}"}]
        )
    # The first call initializes the session's checkpoint directory.
    shared_folder(spark)
    scratch_dir = Path(shared_folder(spark).removeprefix("file:"), "courselake")
    paths_before = set(scratch_dir.glob("*"))
    assert rows_of(
        stream_provider_scorecard(spark, data_dir, warehouse_dir, files_per_batch=1),
        UEN,
    ) == [("U2",)]
    assert scratch_dir.is_dir() and set(scratch_dir.glob("*")) == paths_before


@pytest.mark.usefixtures("no_folding")
@pytest.mark.parametrize("job", [stream_fee_changes, stream_provider_scorecard])
def test_rows_read_per_batch_do_not_grow_with_history(
    spark, tmp_path, warehouse_dir, job
):
    def measure_rows_read(course_ids: range, *days: int) -> int:
        rows = [
            {REF: f"C{i}", UEN: "U", FEE: f"{100 + day}", ACCESSED_AT: at(day)}
            for i in course_ids
            for day in days
        ]
        add_parquet_file(tmp_path / "in", COURSES, rows)
        with spark_work(spark) as metrics:
            job(spark, str(tmp_path / "in"), warehouse_dir)
        return metrics["read"]

    measure_rows_read(range(1000), 1, 2)
    baseline_rows_read = measure_rows_read(range(500), 3)
    measure_rows_read(range(1000, 10_000), 1, 2)
    assert measure_rows_read(range(500, 1000), 3) < 1.05 * baseline_rows_read
