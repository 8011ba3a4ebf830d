from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from courselake.llm import search as search_module
from courselake.llm.bitslices import (
    pack_bitmaps,
    to_bit_slices,
    select_top_k_rows,
    decode_values_at,
    weighted_sums,
)
from courselake.llm.search import build_index, nearest_embeddings, search
from tests.llm.corpora import assert_job_matches_sql, with_clashing_columns
from tests.support import create_df, sort_rows, rows_of

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def brute_force(rows: list[tuple], queries: list[tuple], k: int) -> list[tuple]:
    def quantized_dot_product(left: list[float], right: list[float]) -> int:
        return sum(
            math.floor(256 * x) * math.floor(256 * y) for x, y in zip(left, right)
        )

    neighbors = []
    for query_id, query in queries:
        ranked = sorted(
            (-quantized_dot_product(query, vector), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        neighbors += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        ]
    return sort_rows(neighbors)


@pytest.mark.parametrize("largest", [0, 1, 200, 10**8])
@pytest.mark.parametrize("count", [1, 64, 131])
def test_bitmap_arithmetic_matches_matrix_product(largest, count):
    rng = np.random.default_rng(count)
    values = rng.integers(0, largest + 1, (9, count))
    weights = rng.integers(-largest, largest + 1, (6, 9))
    products = weights @ values
    sums, constants = weighted_sums(to_bit_slices(values), weights)
    queries, rows = select_top_k_rows(
        sums, pack_bitmaps(np.ones(products.shape, bool)), 5
    )
    assert (
        decode_values_at(sums, queries, rows) + constants[queries]
    ).tolist() == products[queries, rows].tolist()
    for query, scores in enumerate(products):
        assert sorted(rows[queries == query]) == sorted(
            np.argsort(-scores, kind="stable")[:5]
        )


def test_matches_sql_on_sample_data(spark, sample_dir):
    assert_job_matches_sql(spark, nearest_embeddings, sample_dir, "embeddings")


def test_multi_block_search_handles_ties_and_edge_case_vectors(spark, many_partitions):
    rng = np.random.default_rng(0)
    vectors = [
        *rng.normal(0, 0.3, (200, 6)).tolist(),
        *[[1.0] * 6] * 100,
        [],
        [0.0] * 6,
        [2.0],
        [-1.0] * 9,
        [-5e6, 1],
    ]
    valid_rows = [
        *zip(rng.permutation(len(vectors)).tolist(), vectors),
        (1000, [3.0, 1.0]),
        (1000, [3.0, 1.0]),
    ]
    invalid_rows = [
        (None, [9.0]),
        *enumerate([None, [9.0, None], [math.nan], [math.inf], [-math.inf]], 2000),
    ]
    df = with_clashing_columns(
        create_df(spark, VECTORS_SCHEMA, [*valid_rows, *invalid_rows])
    ).repartition(3)
    result_df = search(build_index(df, block_components=400), df, 4, block_queries=70)
    assert rows_of(result_df) == brute_force(valid_rows, valid_rows, 4)


@pytest.mark.parametrize(("indexed", "asking"), [(2, 2), (1, 1), (0, 2), (2, 0)])
def test_handles_fewer_candidates_than_k(spark, indexed, asking):
    rows = [(1, [0.5]), (2, [-0.25])]
    result_df = search(
        build_index(create_df(spark, VECTORS_SCHEMA, rows[:indexed])),
        create_df(spark, VECTORS_SCHEMA, rows[:asking]),
        5,
    )
    assert rows_of(result_df) == brute_force(rows[:indexed], rows[:asking], 5)


def test_large_vectors_are_ranked_when_scores_do_not_overflow(spark):
    vectors = [[1e7, 0], [2.0, 0], [1.0, 1e16], [3e13, -3e16], [-3e16, 3e16], [0.5, 0]]
    rows = list(enumerate(vectors))
    queries = [(100, [1.0, 0])]
    result_df = search(
        build_index(create_df(spark, VECTORS_SCHEMA, rows), block_components=6),
        create_df(spark, VECTORS_SCHEMA, queries),
        4,
    )
    assert rows_of(result_df) == brute_force(rows, queries, 4)
    assert [row[2] for row in rows_of(result_df)] == [3, 0, 1, 2]


@pytest.mark.parametrize(
    ("component", "complaint"),
    [(1e300, "component of vector 2"), (1e15, "score of vector 2")],
)
def test_overflow_raises_instead_of_dropping_row(spark, component, complaint):
    df = create_df(spark, VECTORS_SCHEMA, [(1, [1.0]), (2, [component])])
    with pytest.raises(Exception, match=complaint):
        search(build_index(df), df.filter("vec_id = 1"), 1).collect()


def test_block_replica_is_reused_across_query_batches(spark, monkeypatch):
    original_tiles = search_module._tiles
    replica_counts = Counter()

    def tiles_spy(*args):
        tiles_df = original_tiles(*args)
        replica_counts.update(
            rows_of(tiles_df.selectExpr("queries[0].number", "ids[0]"))
        )
        return tiles_df

    monkeypatch.setattr(search_module, "_tiles", tiles_spy)
    rows = list(enumerate(np.random.default_rng(0).normal(0, 0.3, (400, 4)).tolist()))
    df = create_df(spark, VECTORS_SCHEMA, rows)
    result_df = search(build_index(df, block_components=80), df, 2, block_queries=10)
    assert rows_of(result_df) == brute_force(rows, rows, 2)
    assert len(replica_counts) >= 60 and max(replica_counts.values()) <= 4
