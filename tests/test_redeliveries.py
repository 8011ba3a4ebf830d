"""Redelivered responses are deduplicated early and cheaply in both batch and streaming ingestion."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from courselake.crosscheck import get_expected_sql
from courselake.operators import bloom
from courselake.operators.bloom import bloom_split, bloom_join
from courselake.operators.joins import BROADCAST_LIMIT_CONF_KEY
from courselake.plans.ingest import ingest_details, ingest_listings
from courselake.schemas import COURSE_DETAILS, DETAIL_RESPONSES, REF
from courselake.sources.catalogue import Catalogue
from courselake.streaming import ingest, runner
from tests.payloads import document
from tests.support import (
    add_parquet_file,
    assert_matches_sql,
    fail_on_call,
    create_df,
    rows_of,
)


@pytest.fixture
def nothing_is_few(configure):
    configure(
        {BROADCAST_LIMIT_CONF_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )


def count_shuffled_rows(column: str, plan) -> int:
    children = [plan.children().apply(i) for i in range(plan.children().size())]
    shuffles_column = (
        plan.nodeName() == "Exchange" and column in plan.schema().fieldNames()
    )
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value() if shuffles_column else 0
    )
    return records_written + sum(
        count_shuffled_rows(column, child) for child in children
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = bloom_split(
        spark.range(100_000), spark.range(0, 100_000, 20), "id", 5000
    )
    assert (
        candidates_df.filter("id % 20 = 0").count() == 5000
        and candidates_df.count() < 5300
    )
    assert candidates_df.count() + unmatched_df.count() == 100_000


@pytest.mark.parametrize("how", ["inner", "left"])
def test_bloom_join_is_exact_with_saturated_filter(
    spark, nothing_is_few, monkeypatch, how
):
    monkeypatch.setattr(bloom, "MAX_BLOCKS", 1)
    left_df = create_df(
        spark,
        "key string, value int",
        [(None, -1), *[(str(i % 300), i) for i in range(600)]],
    )
    right_df = create_df(
        spark,
        "key string, note int",
        [(None, 0), *[(str(i), i) for i in range(0, 400, 3)]],
    )
    joined_df = bloom_join(left_df, right_df, "key", how)
    assert rows_of(joined_df) == rows_of(left_df.join(right_df, "key", how))


def test_bodies_are_shuffled_only_for_candidate_duplicates(
    spark, catalogue, nothing_is_few, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    responses = [document(f"C{i}") for i in range(3000)]
    deduplicated_df = Catalogue(
        spark, catalogue(detail_responses=[*responses, *responses[:50]])
    ).responses(DETAIL_RESPONSES)
    assert sorted(row.body for row in deduplicated_df.collect()) == sorted(
        row["body"] for row in responses
    )
    assert (
        100
        <= count_shuffled_rows(
            "body", deduplicated_df._jdf.queryExecution().executedPlan()
        )
        < 120
    )


@pytest.mark.parametrize("job", [ingest_listings, ingest_details])
def test_ingest_is_idempotent_with_broadcasts_disabled(
    spark, messy_dir, warehouse_dir, nothing_is_few, job
):
    for _ in range(2):
        assert_matches_sql(
            job(spark, messy_dir, warehouse_dir), messy_dir, get_expected_sql(job)
        )


def test_stream_parses_each_response_once_including_late_arrivals(
    spark, tmp_path, warehouse_dir, monkeypatch
):
    original_parser = ingest.parse_documents
    parsed_keys = []

    def parser_spy(responses_df):
        parsed_keys.append(
            responses_df.agg(F.sort_array(F.collect_list("request_key"))).first()[0]
        )
        return original_parser(responses_df)

    def write_and_ingest(*responses):
        add_parquet_file(tmp_path / "in", DETAIL_RESPONSES, responses)
        ingest.stream_ingest_details(spark, str(tmp_path / "in"), warehouse_dir)

    monkeypatch.setattr(ingest, "parse_documents", parser_spy)
    first = document("first", day=500)
    second = document("second", day=900)
    late = document("late", day=-900)
    write_and_ingest(first, first)
    # Fail after the second batch is committed but before Spark checkpoints it, forcing a replay.
    fail_on_call(monkeypatch, runner, "fold_if_due")
    with pytest.raises(Exception, match="made to fail"):
        write_and_ingest(first, second)
    write_and_ingest(first, second, late)
    assert parsed_keys == [["first"], ["second"], ["late"]]
    assert rows_of(Catalogue(spark, warehouse_dir).current(COURSE_DETAILS, REF)) == [
        ("first",),
        ("late",),
        ("second",),
    ]
