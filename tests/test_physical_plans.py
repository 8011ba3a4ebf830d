"""Check the Spark physical plan properties that keep jobs fast at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from courselake.models import courses, runs
from courselake.normalise.details import detail_trainers
from courselake.normalise.listings import listing_areas
from courselake.operators.joins import skew_join, spread
from courselake.operators.latest import get_first_per_key
from courselake.schemas import REF, RUN, RUN_START, ACCESSED_AT, TRAINER, TRAINERS
from courselake.sources.catalogue import Catalogue
from tests.support import create_df, physical_plan, rows_of


def test_compaction_drops_old_rows_before_its_only_shuffle(spark, messy_dir):
    plan = physical_plan(Catalogue(spark, messy_dir).current(TRAINERS))
    _, before_shuffle = plan.split("Exchange")
    assert re.search(r"WindowGroupLimit .* 1, Partial", before_shuffle)


def test_scan_prunes_columns_and_pushes_down_filters(spark, messy_dir, configure):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    plan = physical_plan(Catalogue(spark, messy_dir).runs(RUN_START))
    assert re.findall(r"(\w+):", re.search(r"ReadSchema: struct<(.*)>", plan)[1]) == [
        REF,
        RUN,
        RUN_START,
        ACCESSED_AT,
    ]
    assert f"PushedFilters: [IsNotNull({RUN}), Not(EqualTo({RUN},))]" in plan


@pytest.mark.parametrize(
    ("job", "member"), [(listing_areas, "doclist"), (detail_trainers, "courseRuns")]
)
def test_body_is_parsed_once_and_payload_is_decoded_once(spark, messy_dir, job, member):
    plan = physical_plan(job(spark, messy_dir))
    assert plan.count("parseJson") == 1
    assert (
        sum(
            member in call
            for call in re.findall(r"try_variant_get\(document.*?Some\(", plan)
        )
        == 1
    )


def test_wide_course_table_shuffles_each_source_once(spark, messy_dir):
    plan = physical_plan(courses.build(Catalogue(spark, messy_dir)))
    assert plan.count("Exchange") == plan.count("FileScan") == 7
    assert "Join" not in plan


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_skew_join_splits_skewed_partition_but_plain_join_does_not(
    spark, configure, how
):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 1100)
    skewed_df = spark.range(0, 60_000, 1, 8).select(
        key.alias("key"), F.md5(F.col("id").cast("string")).alias("payload")
    )
    lookup_df = get_first_per_key(
        spark.range(2000).select((F.col("id") % 1000).alias("key"), "id"),
        ["key"],
        ["id"],
    )

    def has_skew_split(joined_df):
        result_df = joined_df.groupBy("key", "payload").count().agg(F.max("count"))
        result_df.collect()
        return "skew=true" in physical_plan(result_df)

    assert has_skew_split(skew_join(skewed_df, lookup_df, "key", how))
    assert not has_skew_split(skewed_df.join(lookup_df, "key", how))


def test_spread_prevents_partition_coalescing_after_small_aggregation(spark):
    partition_ids_df = spread(
        spark.range(1000).groupBy((F.col("id") % 500).alias("key")).count(), "key"
    ).select(F.spark_partition_id())
    assert partition_ids_df.distinct().count() == 16


@pytest.mark.parametrize("job", [listing_areas, detail_trainers])
def test_redeliveries_are_deduplicated_without_shuffling_bodies(
    spark, messy_dir, job, many_partitions, configure
):
    configure({"spark.sql.maxMetadataStringLength": "1000"})
    body_plan, broadcast_plan = physical_plan(job(spark, messy_dir)).split(
        "BroadcastExchange"
    )
    assert "Exchange" not in body_plan and "body" not in broadcast_plan
    assert "EqualTo(status,200)" in body_plan


def test_build_rosters_uses_single_shuffle(spark):
    links = [
        ("R1", "b"),
        ("R1", "a"),
        ("R1", "b"),
        ("R2", None),
        ("R3", None),
        ("R3", ""),
        (None, "a"),
    ]
    rosters_df = runs.build_rosters(
        create_df(spark, f"{RUN} string, {TRAINER} string", links)
    )
    assert physical_plan(rosters_df).count("Exchange hashpartitioning") == 1
    assert rows_of(rosters_df) == [
        (None, ["a"], 1),
        ("R1", ["a", "b"], 2),
        ("R2", [""], 0),
        ("R3", [""], 1),
    ]
