from __future__ import annotations

from datetime import date

import pytest

from courselake.cli import build_parser, main
from courselake.jobs import discover_jobs
from tests.payloads import document_body, group, page_body
from tests.support import rows_of


def test_help_lists_every_job(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(discover_jobs()) <= set(capsys.readouterr().out.split())


def test_keyword_arguments_become_typed_options():
    options = build_parser().parse_args(
        [
            "refresh_catalogue",
            "in",
            "--check-only",
            "--start-row",
            "50",
            "--as-of",
            "2030-01-02",
        ]
    )
    assert (options.data_dir, options.check_only, options.start_row, options.as_of) == (
        "in",
        True,
        50,
        date(2030, 1, 2),
    )
    assert (options.stage, options.warehouse_dir) == ("all", None)


def test_missing_inputs_print_error_and_return_nonzero_exit_code(
    spark, tmp_path, capsys
):
    assert main(["refresh_catalogue", str(tmp_path)], spark) == 1
    assert "listing_pages is missing" in capsys.readouterr().err


def test_crawls_ingests_and_queries_local_mirror(spark, tmp_path, warehouse_dir):
    # The mirror's pages and documents are synthetic.
    (tmp_path / "page-0.json").write_text(
        page_body(group("C1", UEN="U1"), group("C2", UEN="U1"))
    )
    for offset in range(24, 32 * 24, 24):
        (tmp_path / f"page-{offset}.json").write_text(page_body())
    for key, attendees in [("C1", 5), ("C2", 7)]:
        (tmp_path / f"{key}.json").write_text(
            document_body(key, courseAttendeeCount=attendees)
        )

    in_place_args = [warehouse_dir, "--warehouse-dir", warehouse_dir]
    query = "SELECT training_partner_uen, count_attendees FROM model_training_providers"
    for command in [
        [
            "crawl_listing_endpoint",
            warehouse_dir,
            f"file://{tmp_path}/page-{{page_offset}}.json",
        ],
        ["ingest_listings", *in_place_args],
        [
            "crawl_detail_endpoint",
            warehouse_dir,
            f"file://{tmp_path}/{{request_key}}.json",
        ],
        ["stream_ingest_details", *in_place_args],
        ["model_providers", *in_place_args],
        ["sql", warehouse_dir, query, "--output", str(tmp_path / "answer")],
    ]:
        assert main(command, spark) == 0
    assert rows_of(spark.read.parquet(str(tmp_path / "answer"))) == [("U1", 12)]
