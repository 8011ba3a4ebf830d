"""Test the generic operators against brute-force Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from courselake.operators.intervals import (
    build_concurrency_segments,
    with_overlap_counts,
)
from courselake.operators.itemsets import find_frequent_itemsets
from courselake.operators.joins import skew_join, star_outer_join
from courselake.operators.latest import current_rows
from courselake.operators.pairs import shared_group_counts
from courselake.operators.ranking import compute_exact_quantiles, with_global_row_number
from courselake.operators.sequences import with_previous_row, with_running_aggregates
from courselake.operators.similarity import find_similar_items
from courselake.schemas import COURSE_RUNS, REF, RUN, RUN_END, ACCESSED_AT, TRAINERS
from courselake.sources.catalogue import Catalogue
from tests.support import assert_same_rows, at, create_df, sort_rows, rows_of

pytestmark = pytest.mark.usefixtures("many_partitions")


def test_compaction_ignores_row_order_and_is_idempotent(spark, messy_dir):
    log_df = Catalogue(spark, messy_dir).read(TRAINERS)
    compacted_df = current_rows(log_df, TRAINERS)
    assert rows_of(
        current_rows(log_df.union(log_df).repartition(5), TRAINERS)
    ) == rows_of(compacted_df)
    assert rows_of(current_rows(compacted_df, TRAINERS)) == rows_of(compacted_df)
    assert set(rows_of(compacted_df)) < set(rows_of(log_df))
    assert set(rows_of(compacted_df, *TRAINERS.key)) == set(
        rows_of(log_df, *TRAINERS.key)
    )


def test_column_pruning_does_not_change_current_rows(spark, messy_dir):
    log_df = Catalogue(spark, messy_dir).read(COURSE_RUNS)
    columns = [RUN, RUN_END, REF]
    assert rows_of(current_rows(log_df, COURSE_RUNS, columns)) == rows_of(
        current_rows(log_df, COURSE_RUNS), *columns
    )


def test_skew_join_matches_null_keys_only_when_enabled(spark):
    left_df = create_df(spark, "key string, a int", [("k", 1), (None, 2), ("", 3)])
    right_df = create_df(spark, "key string, b int", [("k", 10), (None, 20)])
    assert rows_of(skew_join(left_df, right_df, "key", "left")) == [
        (None, 2, None),
        ("", 3, None),
        ("k", 1, 10),
    ]
    assert rows_of(skew_join(left_df, right_df, "key", "anti", nulls_match=True)) == [
        ("", 3)
    ]
    with pytest.raises(TypeError):
        skew_join(left_df, spark.range(1).toDF("a"), "a")


def test_star_join_matches_chained_full_outer_joins(spark):
    keys = {
        "hub": ["a", "b", None],
        "one": ["a", "x", None],
        "two": ["b", "x", None, ""],
    }
    sources = {
        name: create_df(
            spark,
            "key string, value string",
            [(key, f"{name} {key}") for key in keys[name]],
        )
        for name in keys
    }
    expected_df = sources["hub"].toDF("hub_key", "hub")
    for name in ("one", "two"):
        expected_df = expected_df.join(
            sources[name].toDF(f"{name}_key", name),
            F.col("hub_key") == F.col(f"{name}_key"),
            "full",
        )
    joined_df = star_outer_join("hub", sources, "key").select(
        *[F.col(f"{name}.value").alias(name) for name in keys]
    )
    assert rows_of(joined_df) == rows_of(expected_df, *keys)


@pytest.mark.parametrize("count", [0, 1, 1000])
def test_rows_are_numbered_without_gaps(spark, count):
    numbered_df = with_global_row_number(
        spark.range(count).repartition(7), [F.desc("id")], "position"
    )
    assert rows_of(numbered_df) == [
        (value, count - 1 - value) for value in range(count)
    ]


def test_quantiles_are_exact_for_skewed_groups_and_values(spark):
    rng = random.Random(1)
    groups = {
        "hot": [rng.choice([5.0, rng.gauss(0, 9)]) for _ in range(999)],
        None: [1.0, 2.0],
        "one": [3.0],
    }
    pairs = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ] + [("void", None)]
    df = create_df(
        spark,
        "name string, value double, id int",
        [(*pair, index) for index, pair in enumerate(pairs)],
    )
    probabilities = {"low": 0.0, "third": 1 / 3, "median": 0.5, "high": 1.0}
    assert_same_rows(
        rows_of(
            compute_exact_quantiles(df, ["name"], "value", probabilities, row_id="id")
        ),
        [
            (
                name,
                len(values),
                *np.quantile(values, [*probabilities.values()]).tolist(),
            )
            for name, values in groups.items()
        ],
    )


def test_previous_row_and_running_aggregates_cross_hour_boundaries(spark):
    rng = random.Random(2)
    seconds = {
        "hot": sorted(rng.sample(range(-9000, 30000), 300)),
        None: [0, 3599, 3600, 90000],
        "one": [7],
    }
    values = {
        key: [rng.choice([None, 1, 2, 7]) for _ in times]
        for key, times in seconds.items()
    }
    rows = [
        (key, at(seconds=time), value)
        for key in seconds
        for time, value in zip(seconds[key], values[key])
    ]
    events_df = create_df(
        spark, f"key string, {ACCESSED_AT} timestamp, value long", rows
    )

    def drop_nulls(items):
        return [item for item in items if item is not None]

    previous_rows = [
        {"value": series[i - 1]} if i else None
        for series in values.values()
        for i in range(len(series))
    ]
    running_aggregates = [
        (
            sum(drop_nulls(series[:i])) or None,
            max(drop_nulls(series[i + 1 :]), default=None),
        )
        for series in values.values()
        for i in range(len(series))
    ]
    assert rows_of(with_previous_row(events_df, ["key"], ["value"])) == sort_rows(
        (*row, prev) for row, prev in zip(rows, previous_rows)
    )
    aggregated_df = with_running_aggregates(
        events_df,
        ["key"],
        before={"sum": (F.sum, F.col("value"))},
        after={"max": (F.max, F.col("value"))},
    )
    assert rows_of(aggregated_df) == sort_rows(
        (*row, *aggregates) for row, aggregates in zip(rows, running_aggregates)
    )


def test_sweep_line_concurrency_and_overlap_counts_match_brute_force(spark):
    rng = random.Random(3)
    starts = [date(2025, 1, 1) + timedelta(rng.randrange(90)) for _ in range(60)]
    intervals = [
        (rng.choice("aab"), start, start + timedelta(rng.randrange(4)))
        for start in starts
    ]
    df = create_df(spark, "key string, start date, end date", intervals)

    daily_concurrency = Counter(
        (key, start + timedelta(day))
        for key, start, end in intervals
        for day in range((end - start).days + 1)
    )
    segments = build_concurrency_segments(df, ["key"], "start", "end").collect()
    assert {
        (s.key, s.day + timedelta(day)): s.load
        for s in segments
        for day in range(s.days)
        if s.load
    } == daily_concurrency

    overlaps = [
        (*a, sum(a[0] == b[0] and a[1] <= b[2] and b[1] <= a[2] for b in intervals) - 1)
        for a in intervals
    ]
    assert rows_of(
        with_overlap_counts(df, ["key"], "start", "end", "others")
    ) == sort_rows(overlaps)


@pytest.mark.parametrize("tile_size", [1, 4, 256])
def test_shared_group_counts_are_independent_of_tile_size(spark, tile_size):
    rng = random.Random(4)
    groups = [
        range(40),
        [1, 2, 3],
        [1, 2, 3],
        [9],
        *[rng.sample(range(45), 5) for _ in range(30)],
    ]
    df = create_df(
        spark,
        "team int, member int",
        [(team, member) for team, members in enumerate(groups) for member in members],
    )
    expected = Counter(
        pair for members in groups for pair in combinations(sorted(members), 2)
    )
    assert rows_of(shared_group_counts(df, "team", "member", tile_size)) == sorted(
        (*pair, count) for pair, count in expected.items()
    )


def test_finds_frequent_itemsets_with_very_large_basket(spark):
    rng = random.Random(5)
    small_baskets = [sorted(rng.sample(range(8), rng.randint(1, 6))) for _ in range(25)]
    baskets = [
        *small_baskets,
        range(600),
        *[[item] for item in range(600) for _ in range(3)],
    ]
    df = create_df(
        spark,
        "basket int, item int",
        [(basket, item) for basket, items in enumerate(baskets) for item in items],
    )
    counts = Counter(
        subset
        for items in small_baskets
        for size in range(2, 7)
        for subset in combinations(items, size)
    )
    expected = [
        (list(subset), count + 1) for subset, count in counts.items() if count + 1 >= 4
    ]
    assert max(len(subset) for subset, _ in expected) >= 4
    assert rows_of(find_frequent_itemsets(df, "basket", "item", 4)) == sorted(expected)


def test_similarity_search_returns_all_true_matches_up_to_limit(spark):
    rng = random.Random(6)
    token_sets = [rng.sample(range(16), rng.randint(1, 7)) for _ in range(150)]
    token_sets += [[0, 1]] * 80 + [
        range(100, 130),
        range(110, 140),
        range(111, 142),
        range(100, 115),
    ]
    owners = [rng.choice("aaaaaaabc") for _ in token_sets[:-4]] + list("abcd")
    items = {
        item: (owner, set(tokens))
        for item, (owner, tokens) in enumerate(zip(owners, token_sets))
    }
    expected_matches = {
        item: {
            other_item: len(tokens & other_tokens) / len(tokens | other_tokens)
            for other_item, (other_owner, other_tokens) in items.items()
            if other_owner != owner
            and 2 * len(tokens & other_tokens) >= len(tokens | other_tokens)
        }
        for item, (owner, tokens) in items.items()
    }

    rows = [(item, owner, sorted(tokens)) for item, (owner, tokens) in items.items()]
    actual_matches = defaultdict(list)
    for item, match, jaccard in rows_of(
        find_similar_items(
            create_df(spark, "item int, owner string, tokens array<int>", rows), 5
        )
    ):
        assert jaccard == expected_matches[item][match]
        actual_matches[item].append(match)
    for item, matches in expected_matches.items():
        assert (
            len(actual_matches[item])
            == len(set(actual_matches[item]))
            == min(5, len(matches))
        )
