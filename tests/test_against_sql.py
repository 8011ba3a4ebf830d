"""Compare every job that has a SQL equivalent against its reference query."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from inspect import signature

import pytest

from courselake.crosscheck import get_expected_sql
from courselake.jobs import discover_jobs
from tests.support import assert_matches_sql, at

JOBS = discover_jobs()
JOBS_WITH_SQL = [name for name, job in JOBS.items() if get_expected_sql(job)]
END_TO_END_JOBS = [
    name for name in JOBS_WITH_SQL if ".steps." not in JOBS[name].__module__
]
# These jobs raise an error when there are no courses.
JOBS_REQUIRING_COURSES = {
    "extract_details",
    "fetch_course_details",
    "incremental_model_refresh",
    "ingest_details",
    "refresh_catalogue",
}
# Job arguments that the reference queries assume.
ARGUMENTS = {
    **{
        name: {"as_of": date(2025, 6, 30)}
        for name in JOBS_WITH_SQL
        if "as_of" in signature(JOBS[name]).parameters
    },
    **dict.fromkeys(
        ["resume_detail_ingest", "remaining_worklist"],
        {"resume_key": "CRS-202100000000"},
    ),
    **dict.fromkeys(
        ["appended_modes", "crawl_stamps"], {"loaded_at": at(days=180, seconds=0.5)}
    ),
}
CASES = [
    *[("messy", name) for name in JOBS_WITH_SQL],
    *[("sample", name) for name in END_TO_END_JOBS],
    *[
        ("empty", name)
        for name in END_TO_END_JOBS
        if name not in JOBS_REQUIRING_COURSES
    ],
]


@pytest.fixture(scope="module")
def comparisons(request, spark, messy_dir, sample_dir, empty_dir):
    """Yield a future per selected case. Cases run concurrently because query planning dominates on small inputs."""
    data_dirs = {"messy": messy_dir, "sample": sample_dir, "empty": empty_dir}
    session = spark.newSession()
    # A large UTC offset exposes any date or month that depends on the session time zone.
    session.conf.set("spark.sql.session.timeZone", "Pacific/Chatham")

    def run_comparison(dataset: str, job_name: str) -> None:
        result_df = JOBS[job_name](
            session, data_dirs[dataset], **ARGUMENTS.get(job_name, {})
        )
        assert_matches_sql(
            result_df, data_dirs[dataset], get_expected_sql(JOBS[job_name])
        )

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_comparison, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "wrong",
    [
        "SELECT 1::BIGINT AS id",
        "SELECT 0 AS id",
        "SELECT 0::BIGINT AS other",
        "SELECT 0::BIGINT AS id FROM range(2)",
    ],
)
def test_comparison_detects_value_type_column_name_and_row_count_mismatches(
    spark, empty_dir, wrong
):
    assert_matches_sql(spark.range(1), empty_dir, "SELECT 0::BIGINT AS id")
    with pytest.raises(AssertionError):
        assert_matches_sql(spark.range(1), empty_dir, wrong)
