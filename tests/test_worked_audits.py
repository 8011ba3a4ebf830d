"""Tests for the data quality audits, using small inputs and hand-computed expected results."""

from __future__ import annotations

from datetime import date
from hashlib import md5

from courselake.quality.crawls import crawl_coverage, misdirected_documents
from courselake.quality.fields import payload_schema_drift, typed_field_audit
from courselake.quality.keys import (
    address_key_collisions,
    orphan_key_audit,
    snapshot_conflicts,
    stale_child_rows,
)
from courselake.quality.names import provider_name_variants
from courselake.schemas import (
    ADDRESS,
    INTAKE,
    LANGUAGE,
    PROVIDER_NAME,
    REF,
    ROLE,
    RUN,
    RUN_START,
    ACCESSED_AT,
    TITLE,
    TRAINER,
    UEN,
)
from tests.payloads import document, document_body, group, page
from tests.support import at, records, rows_of


def test_typed_field_audit_counts_null_empty_valid_and_invalid_values(spark, catalogue):
    values = [
        (None, "20250102"),
        ("", "2025-02-30"),
        ("12.0", "2025-01-02T09"),
        ("4.5", "TBA"),
        (" ", None),
    ]
    audit_df = typed_field_audit(
        spark, catalogue(course_runs=records((INTAKE, RUN_START), *values))
    )
    assert [row for row in rows_of(audit_df) if row[1] in (INTAKE, RUN_START)] == [
        ("course_runs", INTAKE, date(2025, 1, 1), 5, 1, 1, 1, 2),
        ("course_runs", RUN_START, date(2025, 1, 1), 5, 1, 0, 2, 2),
    ]


def test_schema_drift_reports_one_row_per_field_and_type(spark, catalogue):
    old_response = document(
        "C1", day=1, body='{"data": {"courseRuns": [{"size": 5}, {"size": 6}, 7]}}'
    )
    new_response = document(
        "C1", day=2, body='{"data": {"courseRuns": [{"size": "5"}]}}'
    )
    assert rows_of(
        payload_schema_drift(
            spark,
            catalogue(detail_responses=[old_response, old_response, new_response]),
        )
    ) == [
        ("detail_course", "courseRuns", "array", 2, at(1), at(2)),
        ("run", "size", "number", 2, at(1), at(1)),
        ("run", "size", "string", 1, at(2), at(2)),
    ]


def test_blank_foreign_keys_are_not_orphans(spark, catalogue):
    data_dir = catalogue(
        courses=[{REF: "C1"}],
        job_roles=records(
            (REF, ROLE),
            ("C1", "a"),
            ("C1", "a"),
            ("c1", "a"),
            ("c1", "b"),
            ("", "a"),
            (None, "a"),
        ),
        trainers=records((REF, RUN, TRAINER), ("C1", "gone", "t")),
    )
    audit_rows = rows_of(orphan_key_audit(spark, data_dir))
    assert len(audit_rows) == 9 and [row for row in audit_rows if row[2]] == [
        ("job_roles", "courses", 5, 2, 2, 1),
        ("trainers", "course_runs", 1, 0, 1, 1),
        ("trainers", "courses", 1, 0, 0, 0),
    ]


def test_child_row_is_stale_when_missing_from_newer_parent_snapshot(spark, catalogue):
    languages = [
        ("C1", "Malay", at(1)),
        ("C1", "English", at(1)),
        ("C1", "English", at(2)),
        ("C2", "Tamil", at(0)),
    ]
    data_dir = catalogue(
        courses=[{REF: "C1", ACCESSED_AT: at(2)}],
        course_languages=records((REF, LANGUAGE, ACCESSED_AT), *languages),
    )
    assert rows_of(stale_child_rows(spark, data_dir)) == [
        ("course_languages", "C1", "Malay", at(1), at(2))
    ]


def test_snapshot_conflicts_reports_only_differing_rows_at_latest_timestamp(
    spark, catalogue
):
    rows = [
        ("C1", "", at(2)),
        ("C1", None, at(2)),
        ("C1", "", at(2)),
        ("C2", "A", at(1)),
        *[("C2", "B", at(2))] * 2,
    ]
    conflicts_df = snapshot_conflicts(
        spark,
        catalogue(
            courses=records((REF, TITLE, ACCESSED_AT), *rows, ("C2", "C", at(1)))
        ),
    )
    assert rows_of(conflicts_df) == [("courses", "C1", at(2), 2, [TITLE])]


def test_address_keys_collide_when_concatenated_fields_match(spark, catalogue):
    address_a, address_b, incomplete_address = [
        ("", "", *floor_unit, "", "", "")
        for floor_unit in [("1", "23"), ("12", "3"), ("123", None)]
    ]
    runs = records(
        (RUN, *ADDRESS),
        ("R1", *address_a),
        ("R2", *address_a),
        ("R3", *address_b),
        ("R4", *incomplete_address),
    )
    address_key = md5(b"123").hexdigest()
    collisions_df = address_key_collisions(spark, catalogue(course_runs=runs))
    assert rows_of(collisions_df) == [
        (address_key, *address_a, 2, 2),
        (address_key, *address_b, 2, 1),
    ]


def test_canonical_provider_name_is_most_frequent_among_current_courses(
    spark, catalogue
):
    names = [
        ("C1", "Old Co", at(1)),
        ("C1", "New Co", at(2)),
        ("C2", "New Co", at(3)),
        ("C3", " NEW  co", at(1)),
    ]
    courses = records(
        (UEN, REF, PROVIDER_NAME, ACCESSED_AT), *[("U1", *row) for row in names]
    )
    assert rows_of(provider_name_variants(spark, catalogue(courses=courses))) == [
        ("U1", " NEW  co", "New Co", "spelling", 1, at(1)),
        ("U1", "New Co", "New Co", "canonical", 2, at(3)),
        ("U1", "Old Co", "New Co", "other_name", 1, at(1)),
    ]


def test_crawl_coverage_reports_counts_before_and_after_cutoff(spark, catalogue):
    pages = [
        page(group("A"), group("B")),
        page(group("C"), offset=48),
        page(offset=72, status=503),
    ]
    pages += [page(group("D"), offset=96), page(group("A"), crawl=2), pages[0]]
    assert rows_of(crawl_coverage(spark, catalogue(listing_pages=pages))) == [
        (1, 72, "bad_status", 4, 1, 3, 1),
        (2, None, None, 1, 0, 1, 0),
    ]


def test_documents_with_mismatched_course_reference_are_reported(spark, catalogue):
    responses = [
        document("C1", body=document_body(payload_ref))
        for payload_ref in ("C1", "C2", "C9", None)
    ]
    result_df = misdirected_documents(
        spark, catalogue(courses=[{REF: "C1"}, {REF: "C2"}], detail_responses=responses)
    )
    assert rows_of(result_df, REF, "filed_under") == [
        (None, "blank"),
        ("C2", "other_course"),
        ("C9", "unknown_course"),
    ]
