from __future__ import annotations

import hashlib
from datetime import date

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courselake.models import courses, locations, providers, runs, trainers
from courselake.schemas import (
    ADDRESS,
    AREA,
    AREA_TEXT,
    ID_NUMBER,
    LANGUAGE,
    MODE,
    RATING,
    REF,
    RESPONDENTS,
    ROLE,
    RUN,
    ACCESSED_AT,
    TRAINER,
    TRAINER_NAME,
    UEN,
)
from courselake.sources.catalogue import Catalogue
from tests.support import at, rows_of, write_catalogue


def test_timestamp_ties_are_broken_by_smallest_string(spark, tmp_path):
    data_dir = write_catalogue(
        tmp_path,
        courses=[{REF: "C1"}],
        training_areas=[
            {REF: "C1", AREA: "9"},
            {REF: "C1", AREA: "10"},
            {REF: "C1", AREA: "1", ACCESSED_AT: at(-1)},
        ],
        mode_of_trainings=[
            {REF: "C1", MODE: "Part Time"},
            {REF: "C1", MODE: "Full Time"},
        ],
        course_languages=[{REF: "C1", LANGUAGE: None}],
    )
    result_df = courses.model_courses(spark, data_dir)
    assert rows_of(
        result_df,
        AREA,
        MODE,
        "languages_of_instruction",
        "count_languages",
        "job_roles",
    ) == [("10", "Full Time", [], 0, None)]


def test_unlisted_reference_produces_one_unmatched_row_per_source(spark, tmp_path):
    data_dir = write_catalogue(
        tmp_path,
        courses=[{REF: "C1"}],
        course_details=[{REF: "C9"}],
        course_languages=[{REF: "C9", LANGUAGE: "Malay"}],
        job_roles=[{REF: "C9", ROLE: "Baker"}],
    )
    assert rows_of(
        courses.model_courses(spark, data_dir),
        REF,
        "languages_of_instruction",
        "job_roles",
    ) == [
        (None, None, ["Baker"]),
        (None, ["Malay"], None),
        ("C1", None, None),
        ("C9", None, None),
    ]


def test_weighted_rating_includes_respondents_of_unrated_courses(spark, tmp_path):
    ratings = [
        ("U1", "10", "4"),
        ("U1", "30", "5"),
        ("U1", "10", None),
        ("U2", "0", "0"),
    ]
    rows = [
        {REF: f"C{i}", UEN: uen, RESPONDENTS: count, RATING: rating}
        for i, (uen, count, rating) in enumerate(ratings)
    ]
    result_df = providers.model_providers(
        spark, write_catalogue(tmp_path, courses=rows)
    )
    assert rows_of(result_df, UEN, "average_rating_out_of_5", "count_attendees") == [
        ("U1", 3.8, None),
        ("U2", None, None),
    ]


def test_roster_lists_null_trainer_as_empty_string_but_does_not_count_it(
    spark, tmp_path
):
    rosters = {"R1": ["a", None], "R2": ["a", "", None], "R3": []}
    data_dir = write_catalogue(
        tmp_path,
        course_runs=[{RUN: run} for run in rosters],
        trainers=[
            {RUN: run, TRAINER: uuid}
            for run, uuids in rosters.items()
            for uuid in uuids
        ],
    )
    assert rows_of(
        runs.model_course_runs(spark, data_dir),
        RUN,
        "trainer_uuids",
        "count_trainers_with_info",
    ) == [
        ("R1", ["", "a"], 1),
        ("R2", ["", "a"], 2),
        ("R3", None, 0),
    ]


def test_venue_keys_can_collide_and_lookup_join_can_fan_out(spark, tmp_path):
    addresses = [
        ["1", "Road", "1", "23", "Hub", "01", "A"],
        ["1", "Road", "12", "3", "Hub", "01", "A"],
        [""] * 7,
        [None] * 7,
    ]
    data_dir = write_catalogue(
        tmp_path,
        course_runs=[
            {RUN: f"R{i}", **dict(zip(ADDRESS, address))}
            for i, address in enumerate(addresses)
        ],
        addresses=[
            {"postal_code": "01", "road_name": "ROAD", "latitutde": 1.0},
            {"postal_code": "01", "latitutde": 2.0},
        ],
    )
    shared_key = hashlib.md5(b"1Road123Hub01A").hexdigest()
    blank_key = hashlib.md5(b"").hexdigest()
    result_df = locations.model_locations(spark, data_dir)
    assert rows_of(
        result_df, "address_floor", "address_street", "address_room_uuid", "latitude"
    ) == [
        ("", "", blank_key, None),
        ("1", "ROAD", shared_key, 1.0),
        ("1", "Road", shared_key, 2.0),
        ("12", "ROAD", shared_key, 1.0),
        ("12", "Road", shared_key, 2.0),
    ]


def test_every_run_venue_key_exists_in_venue_table(spark, messy_dir):
    catalogue = Catalogue(spark, messy_dir)
    referenced_keys, venue_keys = (
        set(rows_of(model.build(catalogue), "address_room_uuid"))
        for model in (runs, locations)
    )
    assert referenced_keys - {(None,)} == venue_keys


@pytest.mark.parametrize("spelling", ["latitude", "latitutde"])
def test_address_lookup_accepts_both_latitude_spellings(spark, tmp_path, spelling):
    pq.write_table(
        pa.table({"postal_code": ["01"], spelling: [1.5], "longitude": [2.5]}),
        tmp_path / "addresses.parquet",
    )
    assert rows_of(
        Catalogue(spark, str(tmp_path)).addresses(), "latitude", "longitude"
    ) == [(1.5, 2.5)]


def test_trainer_profile_uses_latest_identity_and_most_frequent_area(spark, tmp_path):
    trainer_courses = {
        "tied": ["N1", "N2", "A1", "A2", "B1", "B2"],
        "mostly unknown": ["N1", "N2", "N3", "A1", "A2"],
    }
    # The names and identity numbers are synthetic test data.
    rows = [
        {TRAINER: uuid, REF: ref, RUN: ref, TRAINER_NAME: "Old"}
        for uuid, refs in trainer_courses.items()
        for ref in refs
    ]
    rows.append(
        {
            TRAINER: "tied",
            REF: "A1",
            RUN: "A1",
            ID_NUMBER: "S80XXXXXX",
            ACCESSED_AT: at(1),
        }
    )
    areas = [
        {REF: ref, AREA: area}
        for ref, area in [("A1", "1"), ("A2", "1"), ("B1", "2"), ("B2", "2")]
    ]
    data_dir = write_catalogue(tmp_path, trainers=rows, training_areas=areas)

    unknown, tied = (
        trainers.model_trainers(spark, data_dir, as_of=date(2030, 1, 1))
        .orderBy(TRAINER)
        .collect()
    )
    assert (tied.primary_area_of_training_id, tied.trainer_name, tied.age) == (
        "1",
        None,
        "50",
    )
    assert (unknown.primary_area_of_training_id, unknown.count_areas_of_training) == (
        None,
        1,
    )
    assert [
        (area[AREA], area[AREA_TEXT], area[2]) for area in unknown.areas_of_training
    ] == [(None, None, 3), ("1", None, 2)]
    assert (unknown.training_partners, unknown.count_training_partners) == (
        [(None, None)],
        0,
    )
