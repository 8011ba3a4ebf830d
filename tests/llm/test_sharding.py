from __future__ import annotations

import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
import xxhash

from courselake.llm.sharding import assign_shards, document_shards, write_shards
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    write_table,
    with_clashing_columns,
)
from tests.support import physical_plan, rows_of

MIXTURE = {"hot": 700, "middling": 210, "rare": 17, None: 76}


@pytest.fixture
def mixed(spark):
    sources = [source for source, count in MIXTURE.items() for _ in range(count)]
    return documents(
        spark,
        [
            (doc_id, f"text {doc_id}", "en", source)
            for doc_id, source in enumerate(sources)
        ],
    )


def assert_balanced_and_contiguous(
    assignments: list[tuple[int, int]], n_shards: int
) -> None:
    sizes = [
        sum(shard == shard_id for shard, _ in assignments)
        for shard_id in range(n_shards)
    ]
    assert max(sizes) - min(sizes) <= 1
    assert assignments == [
        (shard, slot) for shard, size in enumerate(sizes) for slot in range(size)
    ]


def test_each_shard_preserves_source_distribution(mixed, many_partitions):
    sharded_table = assign_shards(mixed, 7).toArrow()
    assert_balanced_and_contiguous(rows_of(sharded_table, "shard", "slot"), 7)
    counts = Counter(rows_of(sharded_table, "shard", "source"))
    assert all(
        abs(counts[shard, source] - total / 7) < 2
        for shard in range(7)
        for source, total in MIXTURE.items()
    )


def reference_interleaving(
    sources: list[str], n_shards: int
) -> list[tuple[int, int, int]]:
    def hash_with_seed(value: bytes) -> bytes:
        """Reproduce Spark's xxhash64 of the integer seed 0 followed by the value."""
        return xxhash.xxh64_digest(value, xxhash.xxh64_intdigest(bytes(4), 42))

    rows_by_source, sort_keys = {}, []
    for doc_id, source in enumerate(sources):
        doc_hash = int.from_bytes(
            hash_with_seed(doc_id.to_bytes(8, "little")), signed=True
        )
        rows_by_source.setdefault(source, []).append((doc_hash, doc_id))
    for source, rows in rows_by_source.items():
        phase = (int.from_bytes(hash_with_seed(source.encode())) >> 11) / 2**53
        sort_keys += [
            ((rank + phase) / len(rows), *row) for rank, row in enumerate(sorted(rows))
        ]
    shards = [[] for _ in range(n_shards)]
    for position, (*_, doc_id) in enumerate(sorted(sort_keys)):
        shards[position * n_shards // len(sort_keys)].append(doc_id)
    return sorted(
        (doc_id, shard, slot)
        for shard, doc_ids in enumerate(shards)
        for slot, doc_id in enumerate(doc_ids)
    )


@pytest.mark.parametrize(
    "sizes",
    [[1600] + [1] * 1600, [1600 // rank for rank in range(1, 1601)]],
    ids=["one", "zipf"],
)
def test_many_small_sources_are_evenly_distributed_and_match_reference(
    spark, many_partitions, sizes
):
    sources = [f"host{i}" for i, size in enumerate(sizes) for _ in range(size)]
    df = documents(
        spark, [(doc_id, "", None, source) for doc_id, source in enumerate(sources)]
    )
    assignments = rows_of(assign_shards(df), "doc_id", "shard", "slot")
    assert assignments == reference_interleaving(sources, 16)
    largest_source_counts = Counter(shard for _, shard, _ in assignments[:1600])
    assert all(85 <= largest_source_counts[shard] <= 115 for shard in range(16))


def test_order_depends_on_seed_not_partitioning(mixed):
    baseline = rows_of(assign_shards(mixed))
    assert rows_of(assign_shards(mixed.repartition(5))) == baseline
    assert rows_of(assign_shards(mixed, seed=1)) != baseline


def test_assigns_slots_to_edge_case_rows_without_python_udfs(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (1, ""),
        (1, "other"),
        (None, "no id"),
        (None, "no id"),
    ]
    result_df = document_shards(spark, write_table(documents(spark, rows), tmp_path))
    assert "Python" not in physical_plan(result_df)
    assert_balanced_and_contiguous(rows_of(result_df, "shard", "slot"), 16)
    contents = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    assert Counter(
        rows_of(result_df, "doc_id", "size", "text_crc32", "law", "grown_shard")
    ) == Counter(
        (doc_id, len(content) + 1, zlib.crc32(content), "rows", None)
        for doc_id, content in contents
    )


@pytest.mark.parametrize("count", [0, 3])
def test_handles_fewer_rows_than_shards_and_column_name_collisions(spark, count):
    df = with_clashing_columns(
        documents(spark, [(doc_id, "text") for doc_id in range(count)])
    )
    sharded_df = assign_shards(df.selectExpr("*", "map('a', 1) AS labels"), 5)
    assert sorted(sharded_df.columns) == sorted([*df.columns, "labels"])
    assert_balanced_and_contiguous(rows_of(sharded_df, "shard", "slot"), 5)
    assert rows_of(sharded_df, "rank", "row", "a.b") == [("extra",) * 3] * count


def test_written_shards_contain_full_rows_in_slot_order(
    mixed, many_partitions, tmp_path
):
    df = mixed.union(mixed.filter("doc_id < 5"))
    write_shards(df, str(tmp_path / "shards"), 3)
    written_rows = []
    for shard in range(3):
        files = sorted((tmp_path / "shards" / f"shard={shard}").glob("*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert [row["slot"] for row in shard_rows] == list(range(336))
        written_rows += [(row["doc_id"], row["text"]) for row in shard_rows]
    assert sorted(written_rows) == rows_of(df, "doc_id", "text")
