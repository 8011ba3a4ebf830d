"""Tests for releases, the change feed and pruning."""

from __future__ import annotations

import json
from datetime import date

import pytest
from courselake.plans.changes import diff_records
from courselake.plans.export import read_release, write_release
from tests.payloads import page
from tests.support import assert_same_rows, create_df, rows_of

AS_OF = date(2025, 6, 30)


def test_release_preserves_edge_case_values_and_reports_column_stats(spark, tmp_path):
    rows = [
        ('é😀"\r\n\\', ["a", ""], 0.1),
        ("", [], None),
        ("", ["a", ""], 1e300),
        (None, None, None),
    ]
    edge_cases_df = create_df(
        spark, "text string, items array<string>, amount double", rows
    )
    tables = {"odd": edge_cases_df, "void": create_df(spark, "n long", [])}
    assert rows_of(write_release(spark, tables, str(tmp_path))) == [
        ("odd", "amount", 4, 2, None, None),
        ("odd", "items", 4, 1, 2, 4),
        ("odd", "text", 4, 1, 2, 6),
        ("void", "n", 0, 0, 0, None),
    ]
    assert_same_rows(rows_of(read_release(spark, str(tmp_path))["odd"]), rows)


def test_diff_compares_averages_with_tolerance_and_other_columns_exactly(spark):
    schema = "key string, name string, average double"
    before = [
        (None, None, 1.0),
        ("", "same", 1.0),
        ("gone", "x", 1.0),
        ("rated", "x", None),
        ("moved", "x", 1.0),
    ]
    after = [
        (None, "", 1.0),
        ("", "same", 1 + 1e-12),
        ("new", "x", 1.0),
        ("rated", "x", 0.0),
        ("moved", "y", 1.001),
    ]
    changes_df = diff_records(
        create_df(spark, schema, before),
        create_df(spark, schema, after),
        ["key"],
        ["average"],
    )
    assert rows_of(changes_df, "key", "change_kind", "changed_columns") == [
        (None, "updated", ["name"]),
        ("gone", "deleted", []),
        ("moved", "updated", ["average", "name"]),
        ("new", "inserted", []),
        ("rated", "updated", ["average"]),
    ]
