"""The change feed compares whole rows only where their digests differ."""

from __future__ import annotations

from courselake.plans import changes
from courselake.sources.scratch import stored
from tests.support import create_df, rows_of


def test_prefilter_drops_unchanged_records_without_losing_changes(spark):
    schema = "key string, name string, tags array<string>"
    unchanged = [(f"K{i}", "same", ["a"]) for i in range(2000)]
    before_df = create_df(
        spark,
        schema,
        [
            *unchanged,
            (None, None, []),
            ("", "x", None),
            ("gone", "x", []),
            ("tag", "x", [None]),
        ],
    )
    after_df = create_df(
        spark,
        schema,
        [
            *unchanged,
            (None, "", []),
            ("", "x", []),
            ("new", "x", []),
            ("tag", "x", [""]),
        ],
    )
    candidate_dfs = changes._prefilter_changed_records(
        before_df, after_df, ["key"], stored
    )
    assert all(df.count() < 20 for df in candidate_dfs)
    actual = rows_of(changes.diff_records(*candidate_dfs, ["key"]))
    assert len(actual) == 5 and actual == rows_of(
        changes.diff_records(before_df, after_df, ["key"])
    )
