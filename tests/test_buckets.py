"""Tests for hash-bucketed tables and compaction cost."""

from __future__ import annotations

from pathlib import Path

import pytest

from courselake.crosscheck import get_expected_sql
from courselake.models import courses
from courselake.plans.compaction import compact_raw_tables
from courselake.schemas import REF
from courselake.sources.catalogue import Catalogue
from tests.support import assert_matches_sql, at, physical_plan, rows_of, spark_work


def test_bucketed_course_model_avoids_shuffle_and_keeps_null_key_rows(
    spark, messy_dir, warehouse_dir
):
    report_df = compact_raw_tables(spark, messy_dir, warehouse_dir, buckets=5)
    assert_matches_sql(report_df, messy_dir, get_expected_sql(compact_raw_tables))
    files_before = set(Path(warehouse_dir, "raw").rglob("*.parquet"))
    with Catalogue(spark, warehouse_dir).bucketed(courses.SOURCE_TABLES) as catalogue:
        plan = physical_plan(courses.build(catalogue))
    assert "Exchange" not in plan and plan.count("Bucketed: true") == 7

    with spark_work(spark) as metrics:
        model_df = courses.model_courses(spark, warehouse_dir)
    assert metrics["shuffled"] == 0 and model_df.filter(f"{REF} IS NULL").count() > 1
    assert_matches_sql(model_df, messy_dir, get_expected_sql(courses.model_courses))
    assert set(Path(warehouse_dir, "raw").rglob("*.parquet")) == files_before
    assert all(table.isTemporary for table in spark.catalog.listTables())


def test_empty_tables_can_be_bucketed_and_joined(spark, empty_dir, warehouse_dir):
    assert set(
        rows_of(
            compact_raw_tables(spark, empty_dir, warehouse_dir, buckets=2), "rows_after"
        )
    ) == {(0,)}
    assert courses.model_courses(spark, warehouse_dir).isEmpty()
