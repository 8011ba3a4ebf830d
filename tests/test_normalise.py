from __future__ import annotations

import random

from courselake.normalise import details, listings
from courselake.normalise.responses import parse_documents, parse_pages
from courselake.schemas import (
    AREA,
    AREA_TEXT,
    DETAIL_RESPONSES,
    LANGUAGE,
    LISTING_PAGES,
    MODE,
    REF,
    ROLE,
    RUN,
    TAG,
)
from tests.payloads import document, group, page
from tests.support import arrow_table, rows_of, write_catalogue


def pages(spark, *rows):
    return parse_pages(spark.createDataFrame(arrow_table(LISTING_PAGES, rows)))


def documents(spark, *rows):
    return parse_documents(spark.createDataFrame(arrow_table(DETAIL_RESPONSES, rows)))


def test_invalid_response_gets_first_matching_rejection_reason(spark):
    # The bodies are deliberately malformed for the test.
    invalid_bodies = [
        None,
        "",
        " ",
        "<html>",
        '{"data": {',
        "{'data': 1}",
        '{"data": NaN}',
        '{"data": 1,}',
    ]
    invalid_bodies += [
        '{"data": {"a": 1, "a": 1}}',
        '{"data": 1} <html>',
        '{"data": 1}, 2',
        '{"data": 1}]',
        '{"data": 1}, 0]',
    ]
    cases = [
        (None, '{"data": 1}', "no_response"),
        (429, "<html>", "bad_status"),
        *[(200, body, "invalid_json") for body in invalid_bodies],
        *[
            (200, body, "missing_payload")
            for body in ["{}", "null", "7", '[{"data": 1}]', '{"Data": 1}']
        ],
        *[
            (200, body, None)
            for body in ['{"data": null}', ' {"data": []}\n', '{"data": {}}']
        ],
    ]
    parsed_df = documents(
        spark, *[document("C1", status=status, body=body) for status, body, _ in cases]
    )
    assert set(rows_of(parsed_df.select("status", "body", "reason"))) == set(cases)


def test_page_requires_groups_array_but_allows_it_to_be_empty(spark):
    wrong_type_body = '{"grouped": {"GroupID": {"groups": {}}}}'
    parsed_df = pages(
        spark,
        page(offset=0),
        page(None, 7, offset=24),
        page(offset=48, body=wrong_type_body),
    )
    assert rows_of(parsed_df.select("page_offset", "reason", "count_groups")) == [
        (0, None, 0),
        (24, None, 2),
        (48, "missing_payload", None),
    ]


def test_flatten_courses_reads_first_document_per_group_and_defaults_to_blank(spark):
    two_doc_group = {
        "groupValue": "a",
        "doclist": {
            "docs": [{"Course_Ref_No": "C1", "UEN": None}, {"Course_Ref_No": "C2"}]
        },
    }
    parsed_df = pages(
        spark,
        page(
            two_doc_group,
            {"groupValue": "b"},
            {"groupValue": "c", "doclist": {"docs": []}},
            None,
        ),
    )
    assert rows_of(
        listings.flatten_courses(parsed_df),
        "group_index",
        "course_uuid",
        REF,
        "training_partner_uen",
    ) == [
        (0, "a", "C1", None),
        (1, "b", "", ""),
        (2, "c", "", ""),
        (3, "", "", ""),
    ]


def test_listing_flattening_zips_areas_trims_languages_and_preserves_tags(spark):
    valid_group = group(
        "C1",
        Area_of_Training=["1", 2, "3"],
        Area_of_Training_text=["a", None],
        Medium_of_Instruction_text=["\tEnglish ", " ", None],
        Tags_text_FeaturedInitiatives=[" Digital"],
        Tags_text_SFInitiatives=[" Digital", None],
    )
    wrong_type_group = group(
        "C2",
        Area_of_Training=["1"],
        Area_of_Training_text=None,
        Medium_of_Instruction_text="English",
    )
    parsed_df = pages(spark, page(valid_group, wrong_type_group))
    assert rows_of(listings.flatten_areas(parsed_df), AREA, AREA_TEXT) == [
        ("1", "a"),
        ("2", None),
    ]
    assert rows_of(
        listings.flatten_languages(parsed_df), "language_index", LANGUAGE
    ) == [(0, "English"), (1, ""), (2, None)]
    assert rows_of(
        listings.flatten_tags(parsed_df), "tag_source", "tag_index", TAG
    ) == [
        ("featured", 0, " Digital"),
        ("programme", 0, " Digital"),
        ("programme", 1, None),
    ]


def test_distinguishes_missing_null_and_populated_fields(spark):
    parsed_df = documents(
        spark,
        document(
            "C1", {"courseRuns": [{}, {"room": None}, {"room": "A", "Room": "B"}]}
        ),
    )
    assert rows_of(details.flatten_runs(parsed_df), "run_index", "address_room") == [
        (0, ""),
        (1, None),
        (2, "A"),
    ]


def test_malformed_values_are_defaulted_or_dropped_per_nesting_level(spark):
    run = {
        "courseRunId": 1,
        "linkCourseRunTrainer": [None, {"trainer": None}, {"trainer": {"uuid": "t"}}],
    }
    fields = {
        "modeOfTrainings": [None, 7, {"description": None}],
        "courseRuns": [7, run],
        "qualificationAttained": "x",
    }
    parsed_df = documents(
        spark, document("C1", fields), document("C2", body='{"data": null}')
    )
    assert rows_of(details.flatten_modes(parsed_df), "mode_index", MODE) == [
        (0, ""),
        (1, ""),
        (2, None),
    ]
    assert rows_of(details.flatten_runs(parsed_df), "run_index", RUN) == [(1, "1")]
    assert rows_of(
        details.flatten_trainers(parsed_df), "link_index", REF, RUN, "trainer_uuid"
    ) == [
        (1, "C1", "1", ""),
        (2, "C1", "1", "t"),
    ]
    assert rows_of(
        details.flatten_details(parsed_df), REF, "qualification_attained_id"
    ) == [("", ""), ("C1", "")]


def test_job_roles_are_parsed_only_from_strings(spark):
    parsed_df = documents(
        spark,
        *[
            document("C1", {"relevantJobRoles": roles})
            for roles in ["A, ,B,,A", ["C"], 7, None]
        ],
    )
    assert rows_of(details.flatten_roles(parsed_df), "role_index", ROLE) == [
        (0, "A"),
        (1, "B"),
        (2, "A"),
    ]


def test_json_round_trip_preserves_rows(spark):
    rng = random.Random(1)

    def random_text() -> str | None:
        characters = rng.choices('aé数😀"\\/{}[],: \t\n\x00.0E', k=rng.randrange(6))
        return rng.choice([None, "".join(characters), "".join(characters)])

    def to_payload(row: dict, field_mapping: dict[str, str]) -> dict:
        return {
            field: row[column]
            for column, field in field_mapping.items()
            if row[column] != "" or random_text()
        }

    rows = [
        {
            column: random_text()
            for column in (*details.RUN_MEMBERS, *details.TRAINER_MEMBERS)
        }
        for _ in range(200)
    ]
    links = [[{"trainer": to_payload(row, details.TRAINER_MEMBERS)}] for row in rows]
    runs = [
        {**to_payload(row, details.RUN_MEMBERS), "linkCourseRunTrainer": link}
        for row, link in zip(rows, links)
    ]
    parsed_df = documents(spark, document("C1", {"courseRuns": runs}))
    result_df = details.flatten_runs(parsed_df).join(
        details.flatten_trainers(parsed_df).drop(RUN), "run_index"
    )
    assert result_df.orderBy("run_index").select(*rows[0]).toArrow().to_pylist() == rows


def test_redelivered_response_is_deduplicated_and_long_text_is_not_truncated(
    spark, tmp_path
):
    content = "All work and no play. " * 50_000
    response = document("C1", {"courseContent": content})
    data_dir = write_catalogue(tmp_path, detail_responses=[response, response])
    assert rows_of(details.detail_courses(spark, data_dir), "course_content") == [
        (content,)
    ]
