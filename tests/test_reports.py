"""Tests for reports that cannot be compared exactly against SQL, and for the options of other reports."""

from __future__ import annotations

from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from courselake.crosscheck import load_sql
from courselake.reports.roles import alternative_courses
from courselake.reports.search import course_keyword_search
from courselake.reports.sketches import (
    MONITORED_COLUMNS,
    approx_dominant_values,
    approx_trainer_reach,
    find_dominant_values,
)
from courselake.reports.supply import next_bookable_run
from courselake.schemas import (
    REF,
    REGISTRATION_END,
    REGISTRATION_START,
    RUN,
    RUN_START,
    TRAINER,
    TRAINERS,
)
from tests.support import read_input_rows, rows_of, run_sql, write_catalogue


@pytest.fixture(params=["messy_dir", "sample_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def assert_heavy_hitters(
    reported_rows: list[tuple], exact_counts: Counter, total_rows: int
) -> None:
    estimates = {(column, value): count for column, value, count, _ in reported_rows}
    assert {row[3] for row in reported_rows} == {total_rows}
    assert {
        key for key, count in exact_counts.items() if count >= 0.005 * total_rows
    } <= set(estimates)
    for key, estimate in estimates.items():
        assert (
            exact_counts[key] >= 0.004 * total_rows
            and abs(estimate - exact_counts[key]) <= 0.001 * total_rows
        )


def test_trainer_reach_is_within_five_percent_at_every_grain(spark, data_dir):
    exact_counts = {
        row[:3]: row[3]
        for row in rows_of(
            run_sql(data_dir, load_sql("reports", "exact_trainer_reach"))
        )
    }
    estimates = {
        row[:3]: row[3] for row in rows_of(approx_trainer_reach(spark, data_dir))
    }
    assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_incremental_load_updates_trainer_reach_without_double_counting(
    spark, tmp_path, warehouse_dir
):
    for load_name, trainer_ids in [
        ("first", range(30_000)),
        ("second", range(20_000, 50_000)),
    ]:
        data_dir = write_catalogue(
            tmp_path / load_name,
            course_runs=[{RUN: load_name, RUN_START: "2025-02-01"}],
            trainers=[
                {RUN: load_name, TRAINER: f"t-{trainer_id}"}
                for trainer_id in trainer_ids
            ],
        )
        reach_rows = rows_of(
            approx_trainer_reach(spark, data_dir, warehouse_dir), "approx_trainers"
        )
        assert [estimate for (estimate,) in reach_rows] == pytest.approx(
            [trainer_ids.stop] * 4, rel=0.05
        )


def test_dominant_values_finds_heavy_hitters_in_trainers_table(spark, data_dir):
    rows = read_input_rows(data_dir, TRAINERS)
    exact_counts = Counter(
        (column, row[column]) for row in rows for column in MONITORED_COLUMNS
    )
    assert_heavy_hitters(
        rows_of(approx_dominant_values(spark, data_dir)), exact_counts, len(rows)
    )


def test_dominant_values_stay_accurate_when_cardinality_exceeds_sketch_capacity(spark):
    total_rows, bucket = 1_000_000, F.col("id") % 1000
    value = (
        F.when(bucket < 333, None)
        .when(bucket < 338, "")
        .when(bucket < 341, "minor")
        .otherwise(F.col("id").cast("string"))
    )
    rows = rows_of(
        find_dominant_values(
            spark.range(0, total_rows, 1, 6).select(value.alias("v")), ["v"]
        )
    )
    assert_heavy_hitters(
        rows,
        Counter({("v", None): 333_000, ("v", ""): 5_000, ("v", "minor"): 3_000}),
        total_rows,
    )


def test_alternative_courses_are_valid_unique_and_complete_up_to_limit(spark, data_dir):
    valid_rows = set(
        rows_of(run_sql(data_dir, load_sql("reports", "all_alternative_courses")))
    )
    actual_rows = rows_of(alternative_courses(spark, data_dir))
    assert len(actual_rows) == len(set(actual_rows)) and set(actual_rows) <= valid_rows
    valid_counts = Counter(course for course, _, _ in valid_rows)
    assert Counter(course for course, _, _ in actual_rows) == {
        course: min(5, count) for course, count in valid_counts.items()
    }


def test_search_matches_keyword_at_end_of_long_text(spark, tmp_path):
    details = [
        {REF: "long", "course_content": "filler " * 100_000 + "<b>NEEDLE</b>"},
        {REF: "void"},
    ]
    result_df = course_keyword_search(
        spark,
        write_catalogue(tmp_path, course_details=details),
        queries=["Needle, needle", "?"],
    )
    assert rows_of(result_df, "query_text", "search_rank", REF) == [
        ("Needle, needle", 1, "long")
    ]


def test_run_is_bookable_on_first_and_last_day_of_registration(spark, tmp_path):
    run = {
        REF: "C1",
        RUN: "R1",
        REGISTRATION_START: "20250110",
        REGISTRATION_END: "20250112",
        RUN_START: "20250112",
    }
    data_dir = write_catalogue(tmp_path, courses=[{REF: "C1"}], course_runs=[run])
    bookable_counts = [
        next_bookable_run(spark, data_dir, as_of=date(2025, 1, day)).count()
        for day in (9, 10, 12, 13)
    ]
    assert bookable_counts == [0, 1, 1, 0]
