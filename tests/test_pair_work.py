"""Pairwise jobs remain correct with multiple hot keys and scale linearly rather than quadratically."""

from __future__ import annotations

import random
from unittest.mock import Mock

from pyspark.sql import functions as F

from courselake.operators import graphs, similarity
from courselake.operators.itemsets import explode_suffixes
from courselake.operators.joins import explode_range
from courselake.reports import roles
from courselake.schemas import REF, ROLE
from tests.support import create_df, rows_of, spark_work


def spy_on_row_counts(monkeypatch, module: object, function_name: str) -> list[int]:
    """Patch a function to record the row count of each DataFrame it returns."""
    original_function = getattr(module, function_name)
    row_counts = []

    def record_row_count(*args):
        row_counts.append((result_df := original_function(*args)).count())
        return result_df

    monkeypatch.setattr(module, function_name, Mock(side_effect=record_row_count))
    return row_counts


def test_courses_with_many_roles_generate_few_intermediate_pairs(spark, monkeypatch):
    pair_counts = spy_on_row_counts(monkeypatch, roles, "shared_group_counts")
    roles_by_course = {"A": range(3000), "B": range(2000), "C": range(1000, 3000)}
    rows = [
        (course, f"{role:04}")
        for course, role_ids in roles_by_course.items()
        for role in role_ids
    ]
    associations = rows_of(
        roles.rank_role_associations(
            create_df(spark, f"{REF} string, {ROLE} string", rows), 2
        )
    )
    assert pair_counts == [3] and len(associations) == 6000
    assert [row for row in associations if row[0] in ("0001", "1500", "2999")] == [
        *[("0001", 1, "0000", 2, 1.5), ("0001", 2, "0002", 2, 1.5)],
        *[("1500", 1, "1000", 3, 1.0), ("1500", 2, "1001", 3, 1.0)],
        *[("2999", 1, "2000", 2, 1.5), ("2999", 2, "2001", 2, 1.5)],
    ]


def test_pagerank_avoids_pairwise_expansion_of_large_teams(spark, monkeypatch):
    row_counts = spy_on_row_counts(monkeypatch, graphs, "crowd_encounters")
    rng = random.Random(0)
    member_ids = range(3000)
    teams = [
        set(rng.sample(member_ids, size))
        for size in [2000, 1900, 1800, *[5] * 1500, *[2] * 500]
    ]
    df = create_df(
        spark,
        "team int, member int",
        [(i, member) for i, team in enumerate(teams) for member in team],
    )
    ranked_df = graphs.team_pagerank(
        df, "team", "member", iterations=1, damping=0.85, largest_team=3
    )
    neighbourhoods = {
        member: set().union(*[team for team in teams if member in team])
        for member in member_ids
    }
    assert rows_of(ranked_df, "member", "neighbours") == [
        (member, len(ids) - 1) for member, ids in neighbourhoods.items() if ids
    ]
    assert row_counts[0] < 5 * sum(map(len, teams))


def test_candidate_count_scales_roughly_linearly_for_items_with_many_tokens(
    spark, monkeypatch
):
    candidate_counts = spy_on_row_counts(monkeypatch, similarity, "candidates")
    rng = random.Random(0)
    for item_count in (1000, 2000):
        rows = [
            (item, item % 50, sorted(rng.sample(range(300), 12)))
            for item in range(item_count)
        ]
        similarity.find_similar_items(
            create_df(spark, "item int, owner int, tokens array<int>", rows), 5
        )
    assert candidate_counts[1] < 2.5 * candidate_counts[0]


def test_candidates_are_filtered_before_shuffle(spark, monkeypatch, many_partitions):
    candidate_counts = spy_on_row_counts(monkeypatch, similarity, "candidates")
    rng = random.Random(0)
    rows = [
        (item, item, sorted(rng.sample(range(60), 2 + item % 2))) for item in range(600)
    ]
    matches_df = similarity.find_similar_items(
        create_df(spark, "item int, owner int, tokens array<int>", rows), 20
    )
    with spark_work(spark) as metrics:
        assert rows_of(matches_df)
    assert metrics["shuffled"] < candidate_counts[0]


def test_explode_range_distributes_long_range_across_partitions(spark):
    ranges_df = create_df(spark, "first long, last long", [(5, 100_004), (7, 7)])
    exploded_df = explode_range(ranges_df, F.col("first"), F.col("last"), "value")
    summary_df = exploded_df.groupBy("first").agg(
        F.min("value"), F.max("value"), F.count_distinct("value"), F.count("*")
    )
    assert rows_of(summary_df) == [(5, 5, 100_004, 100_000, 100_000), (7, 7, 7, 1, 1)]
    assert exploded_df.select(F.spark_partition_id()).distinct().count() > 8


def test_explode_suffixes_distributes_large_basket_across_partitions(spark):
    baskets = [
        ([], list(range(2000)), 1),
        ([1], [2, 3], 2),
        ([1], [2], 3),
        ([1], [], 4),
    ]
    suffixes_df = explode_suffixes(
        create_df(spark, "prefix array<int>, tail array<int>, weight int", baskets)
    )
    summaries = rows_of(
        suffixes_df.select(
            "weight", "prefix", F.col("tail")[0], F.size("tail"), F.spark_partition_id()
        )
    )
    large_basket_rows = [(1, [item], item + 1, 1999 - item) for item in range(1999)]
    assert [row[:-1] for row in summaries] == [*large_basket_rows, (2, [1, 2], 3, 1)]
    assert len({partition_id for *_, partition_id in summaries}) > 8
