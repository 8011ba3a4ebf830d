"""Tests for the reports, using small inputs and hand-computed expected results."""

from __future__ import annotations

from datetime import date, timedelta

from courselake.reports import history
from courselake.reports.market import area_market_concentration, top_courses_per_area
from courselake.reports.places import course_map_grid, geocode_worklist
from courselake.reports.roles import job_role_supply, related_job_roles
from courselake.reports.sketches import (
    approx_registration_quantiles,
    approx_trainer_reach,
)
from courselake.reports.supply import monthly_run_supply
from courselake.reports.workforce import trainer_age_profile, trainer_cohort_retention
from courselake.schemas import (
    AREA,
    ATTENDEES,
    COURSE_RUNS,
    COURSES,
    FEE,
    ID_NUMBER,
    INTAKE,
    POSTAL_CODE,
    PROVIDER_NAME,
    RATING,
    REF,
    REGISTRATION_END,
    REGISTRATION_START,
    RESPONDENTS,
    ROLE,
    RUN,
    RUN_START,
    ACCESSED_AT,
    TITLE,
    TRAINER,
    UEN,
)
from courselake.steps.courses import course_provider_pairs
from courselake.steps.loading import detail_worklist, remaining_worklist
from tests.payloads import group, page
from tests.support import add_parquet_file, assert_same_rows, at, records, rows_of

JANUARY = date(2025, 1, 1)
FEBRUARY = date(2025, 2, 1)
LOOKUP = records(
    ("postal_code", "latitutde", "longitude"),
    ("012345", 1.305, 103.805),
    ("012345", 1.9, 103.9),
    ("777777", None, 103.0),
)


def make_area_rows(area: str, *references: str) -> list[dict]:
    return [{REF: reference, AREA: area} for reference in references]


def test_reverting_to_previous_fee_creates_new_version(spark, catalogue):
    fees = [("C1", fee, at(day)) for day, fee in enumerate(["10", "10.0", "20", "10"])]
    result_df = history.course_change_history(
        spark, catalogue(courses=records((REF, FEE, ACCESSED_AT), *fees))
    )
    assert rows_of(
        result_df,
        "version_number",
        "course_fees_sgd",
        "valid_from",
        "valid_to",
        "count_snapshots",
    ) == [
        (1, 10.0, at(0), at(2), 2),
        (2, 20.0, at(2), at(3), 1),
        (3, 10.0, at(3), None, 1),
    ]


def test_month_end_history_forward_fills_course_until_provider_changes(
    spark, catalogue
):
    rows = [("C1", "U1", "10", "1", "4", at(0)), ("C2", "U1", "30", "3", "", at(0))]
    rows += [("C2", "U2", "50", "0", "5", at(31))]
    data_dir = catalogue(
        courses=records((REF, UEN, FEE, RESPONDENTS, RATING, ACCESSED_AT), *rows)
    )
    assert rows_of(history.provider_month_end_history(spark, data_dir)) == [
        (JANUARY, "U1", 2, 20.0, 1.0),
        (FEBRUARY, "U1", 1, 10.0, 4.0),
        (FEBRUARY, "U2", 1, 50.0, None),
    ]


def test_fee_at_opening_uses_latest_snapshot_as_of_end_of_day(spark, catalogue):
    opening_dates = ["20241231", "20250101", "20250102", "TBA"]
    data_dir = catalogue(
        courses=records(
            (REF, FEE, ACCESSED_AT),
            ("C1", "10", at(0.9)),
            ("C1", "nan", at(1)),
            ("C1", "30", at(5)),
        ),
        course_runs=[
            {RUN: f"R{i}", REF: "C1", REGISTRATION_START: day}
            for i, day in enumerate(opening_dates)
        ],
    )
    result_df = history.run_fee_at_registration(spark, data_dir)
    assert rows_of(result_df, RUN, "fee_seen_at", "fee_at_opening", "current_fee") == [
        ("R0", None, None, 30.0),
        ("R1", at(0.9), 10.0, 30.0),
        ("R2", at(1), None, 30.0),
    ]


def test_listing_delta_classifies_each_change_type(spark, catalogue):
    listing_defaults = {**dict.fromkeys(COURSES.value_columns, ""), "course_uuid": "g"}
    existing_rows = [
        {REF: "unchanged"},
        {REF: "changed", TITLE: None},
        {REF: "stale", ACCESSED_AT: at(10)},
        {REF: "unseen"},
    ]
    new_page = page(*map(group, ["unchanged", "changed", "stale", "new"]), day=10)
    result_df = history.listing_delta(
        spark,
        catalogue(
            courses=[listing_defaults | row for row in existing_rows],
            listing_pages=[new_page],
        ),
    )
    assert rows_of(result_df) == [
        ("changed", "changed", [TITLE], at(10), at(0)),
        ("new", "new", [], at(10), None),
        ("stale", "stale", [], at(10), at(10)),
        ("unchanged", "unchanged", [], at(10), at(0)),
        ("unseen", "unseen", [], None, at(0)),
    ]


def test_attendance_growth_sums_only_positive_deltas(spark, catalogue):
    counts = [(0, "10"), (1, "12"), (1, "15"), (2, "None"), (31, "9"), (32, "11")]
    snapshots = [("C1", count, at(day)) for day, count in counts]
    result_df = history.attendance_growth(
        spark,
        catalogue(course_details=records((REF, ATTENDEES, ACCESSED_AT), *snapshots)),
    )
    assert rows_of(result_df) == [(None, JANUARY, 1, 5, 0), (None, FEBRUARY, 1, 2, 1)]


def test_run_reschedules_ignores_date_format_changes(spark, catalogue):
    versions = [
        ("20250201", None),
        ("2025-02-01", None),
        ("20250101", None),
        ("TBA", ""),
    ]
    runs = records(
        (RUN, ACCESSED_AT, RUN_START, POSTAL_CODE),
        *[("R1", at(day), *row) for day, row in enumerate(versions)],
    )
    assert rows_of(history.run_reschedules(spark, catalogue(course_runs=runs))) == [
        ("R1", at(2), None, FEBRUARY, JANUARY, -31, False),
        ("R1", at(3), None, JANUARY, None, None, True),
    ]


def test_top_courses_require_minimum_respondents_and_valid_rating(spark, catalogue):
    rows = [
        ("A", "4", "10"),
        ("B", "4", "10"),
        ("C", "4", "11"),
        ("D", "5", "10"),
        ("E", "5", "9"),
        ("F", "6", "99"),
    ]
    data_dir = catalogue(
        courses=records((REF, RATING, RESPONDENTS), *rows),
        training_areas=make_area_rows("1", *"ABCDEF"),
    )
    assert rows_of(top_courses_per_area(spark, data_dir), "area_rank", REF) == [
        (1, "D"),
        (2, "C"),
        (3, "A"),
        (4, "B"),
    ]


def test_market_concentration_computes_shares_for_providers_with_attendees(
    spark, catalogue
):
    attendees = dict(zip("ABCDEFG", ["30", "30", "10", "10", "10", "10", "0"]))
    data_dir = catalogue(
        courses=[{REF: reference, UEN: f"U-{reference}"} for reference in attendees],
        course_details=records((REF, ATTENDEES), *attendees.items()),
        training_areas=make_area_rows("1", *attendees),
    )
    assert_same_rows(
        rows_of(area_market_concentration(spark, data_dir)),
        [("1", 6, 100, "U-A", 0.3, 0.9, 0.22)],
    )


def test_geocode_worklist_lists_unresolved_postal_codes_with_suggested_fix(
    spark, catalogue
):
    runs = [
        ("R1", "C1", "12345"),
        ("R2", "C1", "12345"),
        ("R3", "", "777777"),
        ("R4", "C1", "012345"),
        ("R5", "", ""),
    ]
    result_df = geocode_worklist(
        spark,
        catalogue(
            course_runs=records((RUN, REF, POSTAL_CODE), *runs), addresses=LOOKUP
        ),
    )
    assert rows_of(result_df) == [
        ("12345", "not_in_lookup", 2, 1, "012345"),
        ("777777", "no_coordinates", 1, 0, None),
    ]


def test_map_grid_counts_each_run_once_despite_duplicate_lookup_keys(spark, catalogue):
    runs = [
        ("R1", "C1", "012345"),
        ("R2", "C2", "012345"),
        ("R3", "C3", "012345"),
        ("R4", "C1", "777777"),
    ]
    data_dir = catalogue(
        course_runs=records((RUN, REF, POSTAL_CODE), *runs),
        courses=records((REF, UEN), ("C1", "U1"), ("C2", "U1"), ("C3", "")),
        training_areas=[*make_area_rows("9", "C1"), *make_area_rows("10", "C2")],
        addresses=LOOKUP,
    )
    assert rows_of(course_map_grid(spark, data_dir)) == [(130, 10380, 3, 3, 1, "10")]


def test_as_of_date_for_upcoming_runs_defaults_to_today(spark, catalogue):
    start_dates = [date.today() + timedelta(days) for days in (-2, 2)]
    data_dir = catalogue(
        courses=records(
            (REF, UEN, FEE), ("C1", "U1", "10"), ("C2", "U1", "25"), ("C3", "", "free")
        ),
        job_roles=[
            {REF: reference, ROLE: "Baker"}
            for reference in ("C1", "C1", "C2", "C3", "unlisted")
        ],
        course_runs=[
            {RUN: str(start), REF: "C1", RUN_START: str(start)} for start in start_dates
        ],
    )
    assert rows_of(job_role_supply(spark, data_dir)) == [("Baker", 3, 1, 17.5, 1)]
    assert rows_of(job_role_supply(spark, data_dir, as_of=start_dates[0])) == [
        ("Baker", 3, 1, 17.5, 2)
    ]


def test_related_roles_with_identical_courses_rank_each_other_first(spark, catalogue):
    roles_by_course = {"C1": "abc", "C2": "abc", "C3": "cd", "C4": "d"}
    roles = [
        {REF: reference, ROLE: role}
        for reference, names in roles_by_course.items()
        for role in names
    ]
    assert_same_rows(
        rows_of(related_job_roles(spark, catalogue(job_roles=roles))),
        [
            *[("a", 1, "b", 2, 2.0), ("a", 2, "c", 2, 4 / 3), ("b", 1, "a", 2, 2.0)],
            *[
                ("b", 2, "c", 2, 4 / 3),
                ("c", 1, "a", 2, 4 / 3),
                ("c", 2, "b", 2, 4 / 3),
            ],
        ],
    )


def test_registration_quantiles_match_uniform_distribution(spark, catalogue):
    runs = [
        (f"R{days}", "20250101", str(JANUARY + timedelta(days)))
        for days in range(1, 101)
    ]
    data_dir = catalogue(
        course_runs=records((RUN, REGISTRATION_START, REGISTRATION_END), *runs)
    )
    assert rows_of(approx_registration_quantiles(spark, data_dir)) == [
        (None, "registration_days", 100, 50, 90, 99)
    ]


def test_monthly_supply_lookback_uses_calendar_months(spark, catalogue):
    intakes = [
        ("20240105", "0"),
        ("20241130", "5"),
        ("20250101", "20"),
        ("20250131", "-3"),
    ]
    runs = records(
        (RUN, REF, RUN_START, INTAKE),
        *[(start, "C1", start, seats) for start, seats in intakes],
    )
    assert rows_of(
        monthly_run_supply(
            spark, catalogue(course_runs=runs, courses=[{REF: "C1", UEN: "U1"}])
        )
    ) == [
        (None, date(2024, 1, 1), 1, 0, 1, 0, None, 1),
        (None, date(2024, 11, 1), 1, 5, 1, 0, None, 1),
        (None, JANUARY, 2, 20, 1, 1, 1.0, 3),
    ]


def test_age_bands_are_derived_from_identity_numbers(spark, catalogue):
    # These identity numbers are synthetic test data.
    id_numbers = ["S9500000X", "S9600000X", "S1200000X", "T9900000X"]
    trainers = [
        {TRAINER: id_number, ID_NUMBER: id_number, REF: "C1"}
        for id_number in id_numbers
    ]
    result_df = trainer_age_profile(
        spark,
        catalogue(trainers=trainers, training_areas=make_area_rows("1", "C1")),
        as_of=JANUARY,
    )
    assert rows_of(result_df) == [
        ("1", band, 1, 0.25)
        for band in ("30 to 39", "50 and over", "under 30", "unknown")
    ]


def test_cohort_retention_counts_trainer_returning_after_inactive_quarter(
    spark, catalogue
):
    data_dir = catalogue(
        course_runs=records(
            (RUN, RUN_START), ("R1", "20250105"), ("R2", "20250331"), ("R3", "20250701")
        ),
        trainers=records(
            (TRAINER, RUN),
            ("a", "R1"),
            ("a", "R2"),
            ("a", "R3"),
            ("b", "R2"),
            ("", "R3"),
        ),
    )
    assert rows_of(trainer_cohort_retention(spark, data_dir)) == [
        (JANUARY, 0, 2, 2, 1.0),
        (JANUARY, 2, 1, 2, 0.5),
    ]


def test_trainer_reach_drops_old_quarter_when_run_is_rescheduled(
    spark, catalogue, warehouse_dir
):
    data_dir = catalogue(
        course_runs=[{RUN: "R1", RUN_START: "20241101"}],
        trainers=[{RUN: "R1", TRAINER: "a"}],
    )
    approx_trainer_reach(spark, data_dir, warehouse_dir)
    add_parquet_file(
        data_dir, COURSE_RUNS, [{RUN: "R1", RUN_START: "20250201", ACCESSED_AT: at(1)}]
    )
    assert rows_of(
        approx_trainer_reach(spark, data_dir, warehouse_dir), "grain", "quarter_start"
    ) == [
        *[("all", None), ("area", None)],
        *[("area_quarter", JANUARY), ("quarter", JANUARY)],
    ]


def test_worklist_is_sorted_and_complete_without_resume_key(
    spark, catalogue, many_partitions
):
    keys = ["", "10", "9", "A", "CRS-1", "a", "é"]
    data_dir = catalogue(courses=[{REF: key} for key in [None, *keys[::-1], "9"]])
    assert [
        row.request_key for row in detail_worklist(spark, data_dir).collect()
    ] == keys
    assert rows_of(remaining_worklist(spark, data_dir)) == [(key,) for key in keys]


def test_course_provider_pairs_excludes_former_providers(spark, catalogue):
    rows = [
        ("C1", "U1", "Old", at(0)),
        ("C1", "U2", "New", at(1)),
        ("C2", "U2", None, at(1)),
    ]
    data_dir = catalogue(courses=records((REF, UEN, PROVIDER_NAME, ACCESSED_AT), *rows))
    assert rows_of(course_provider_pairs(spark, data_dir)) == [("C1", "U2", "New")]
