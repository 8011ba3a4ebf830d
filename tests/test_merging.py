"""All upsert strategies produce the same rows and merge statistics."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from courselake.operators import latest
from courselake.operators.latest import upsert_by_key_range, upsert_rows
from courselake.schemas import COURSES, JOB_ROLES, REF, ACCESSED_AT, TITLE, TRAINERS
from courselake.sources.catalogue import Catalogue
from tests.support import arrow_table, at, physical_plan, rows_of


@pytest.mark.parametrize("table", [COURSES, JOB_ROLES], ids=lambda table: table.name)
def test_upsert_sorts_only_tables_with_value_columns(spark, table):
    def create_timestamped_df(*rows):
        return spark.createDataFrame(
            arrow_table(table, [{REF: key, ACCESSED_AT: at(day)} for key, day in rows])
        )

    target_df = create_timestamped_df(
        (None, 2), ("late", 2), ("same", 2), ("unseen", 2)
    )
    source_df = create_timestamped_df(
        (None, 3), ("late", 1), ("same", 2), ("new", 1), ("new", 4)
    )
    merged_df = upsert_rows(target_df, source_df, table)
    plan = physical_plan(merged_df)
    assert ("Sort" in plan) == bool(table.value_columns)
    assert re.search(r"Exchange.*partial_min", plan, re.DOTALL)
    assert rows_of(merged_df, REF, ACCESSED_AT, "count_loaded", "merge_action") == [
        (None, at(3), 1, "refreshed"),
        ("late", at(2), 1, "kept"),
        ("new", at(4), 2, "inserted"),
        ("same", at(2), 1, "kept"),
        ("unseen", at(2), 0, None),
    ]


@pytest.mark.parametrize("table", [COURSES, TRAINERS], ids=lambda table: table.name)
def test_range_upsert_matches_upsert_rows_without_sorting_before_shuffle(
    spark, messy_dir, table
):
    initial_df, source_df = (
        Catalogue(spark, messy_dir).read(table).randomSplit([0.5, 0.5], seed=1)
    )
    target_df = (
        upsert_rows(None, initial_df, table).select(*table.columns).localCheckpoint()
    )
    source_df = source_df.localCheckpoint()
    merged_df = upsert_by_key_range(target_df, source_df, table)
    _, before_shuffle = physical_plan(merged_df).split("Exchange")
    assert "Sort" not in before_shuffle
    assert rows_of(merged_df) == rows_of(upsert_rows(target_df, source_df, table))


def test_range_upsert_bounds_partition_size_and_aggregates_hot_key_map_side(
    spark, monkeypatch
):
    monkeypatch.setattr(latest, "ROWS_PER_RANGE", 100)
    rows = [{REF: f"C{i}" if i % 3 else None, TITLE: str(i)} for i in range(3000)]
    source_df = spark.createDataFrame(arrow_table(COURSES, rows))
    merged_df = upsert_by_key_range(None, source_df, COURSES)
    assert re.search(
        r"Exchange hashpartitioning.*partial_min", physical_plan(merged_df), re.DOTALL
    )
    assert max(rows_of(merged_df.groupBy(F.spark_partition_id()).count(), "count")) < (
        150,
    )
    assert rows_of(merged_df) == rows_of(upsert_rows(None, source_df, COURSES))
