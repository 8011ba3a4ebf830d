from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pytest

from courselake.llm import minhash
from courselake.llm.corpus import read_documents
from courselake.llm.minhash import (
    drop_near_duplicates,
    group_near_duplicates,
    near_duplicate_groups,
)
from courselake.llm.sketches import SimilarityConfig, build_shingle_sets
from courselake.operators.joins import BROADCAST_LIMIT_CONF_KEY
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    documents,
    generate_text,
    load_sample_texts,
    to_string_array,
    with_clashing_columns,
)
from tests.support import sort_rows, rows_of


def shingles(text: str | None, size: int) -> set[tuple[bytes, ...]]:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return {
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    }


def brute_force(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingle_sets = [shingles(text, shingle_size) for text in texts]
    groups = np.arange(len(texts))
    for i, j in combinations(range(len(texts)), 2):
        if (
            overlap := len(shingle_sets[i] & shingle_sets[j])
        ) and 100 * overlap >= 80 * len(shingle_sets[i] | shingle_sets[j]):
            groups[groups == max(groups[i], groups[j])] = min(groups[i], groups[j])
    return [
        (doc_id, len(shingle_sets[doc_id]), group, doc_id == group)
        for doc_id, group in enumerate(groups.tolist())
    ]


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def numbered_words(start: int, end: int) -> str:
    return " ".join(f"w{i}" for i in range(start, end))


@pytest.mark.parametrize("size", [1, 2, 5])
def test_sets_have_one_hash_per_distinct_shingle(size):
    shingle_sets = build_shingle_sets(to_string_array(EDGE_CASE_TEXTS), size)
    assert [len(hashes) for hashes in shingle_sets] == [
        len(shingles(text, size)) for text in EDGE_CASE_TEXTS
    ]


def test_rejects_sketch_too_small_for_threshold():
    assert SimilarityConfig(percent=100).least_overlap == 64
    with pytest.raises(ValueError):
        SimilarityConfig(percent=10, sketch_size=8)


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_job_matches_sql(spark, near_duplicate_groups, sample_dir, "documents")


def test_sample_deduplication_matches_brute_force_without_broadcast(
    spark, sample_dir, configure
):
    configure(
        {BROADCAST_LIMIT_CONF_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )
    ids, texts = zip(*sorted(load_sample_texts(sample_dir).items()))
    expected = [(ids[i],) for i, *_, is_kept in brute_force(list(texts), 5) if is_kept]
    assert len(expected) < len(ids)
    assert (
        rows_of(drop_near_duplicates(read_documents(spark, sample_dir)), "doc_id")
        == expected
    )


def test_blocking_preserves_links_in_large_irregular_cluster(spark, many_partitions):
    rng = random.Random(1)
    base = generate_text("base", 120)
    boilerplate = generate_text("banner", 14)
    variants = [apply_random_edits(base, rng.randrange(10), rng) for _ in range(150)]
    derived_variants = [
        apply_random_edits(text, rng.randrange(1, 8), rng) for text in variants[:100]
    ]
    mostly_boilerplate = [
        f"{boilerplate} {generate_text(seed, seed % 5)}" for seed in range(60)
    ]
    chain = [numbered_words(8 * step, 8 * step + 100) for step in range(25)]
    long_text = generate_text("long", 40_000)
    texts = [
        *variants,
        *derived_variants,
        *mostly_boilerplate,
        *chain,
        *[base] * 80,
        long_text,
        apply_random_edits(long_text, 900, rng),
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "X", "É", "é"]
    rng.shuffle(texts)
    groups_df = group_near_duplicates(
        documents(spark, enumerate(texts)),
        SimilarityConfig(shingle_words=2),
        block_sets=16,
    )
    assert rows_of(groups_df) == brute_force(texts, 2)


def test_links_pairs_at_similarity_threshold_but_not_below(spark):
    texts = []
    for pair in range(200):
        start, size = 10_000 * pair, 5 * (pair + 1)
        texts += [
            numbered_words(start, start + size),
            numbered_words(start, start + size * 4 // 5 - pair % 2),
        ]
    groups_df = group_near_duplicates(
        documents(spark, enumerate(texts)), SimilarityConfig(shingle_words=1)
    )
    assert rows_of(groups_df.filter("not kept"), "doc_id", "component_id") == [
        (i + 1, i) for i in range(0, 400, 4)
    ]


@pytest.mark.parametrize(
    ("own_words", "groups"),
    [(1, 2), (35, 3001)],
    ids=["near copies", "pages of one template"],
)
def test_scales_linearly_on_skewed_input(spark, monkeypatch, own_words, groups):
    original_map_groups = minhash.map_groups
    input_row_counts = []

    def map_groups_spy(df, *args):
        input_row_counts.append(df.count())
        return original_map_groups(df, *args)

    monkeypatch.setattr(minhash, "map_groups", map_groups_spy)
    texts = [
        f"{generate_text('base', 200)} {numbered_words(100 * page, 100 * page + own_words)}"
        for page in range(3000)
    ]
    docs_df = documents(spark, enumerate([*texts, generate_text("base", 160)]))
    assert (
        group_near_duplicates(docs_df, block_sets=32).filter("kept").count() == groups
    )
    assert sum(input_row_counts) < 5 * len(texts)


@pytest.mark.parametrize("broadcast_rows", ["0", "1000"])
def test_handles_duplicate_and_null_ids(
    spark, configure, many_partitions, broadcast_rows
):
    configure({BROADCAST_LIMIT_CONF_KEY: broadcast_rows})
    text_a = generate_text(1, 50)
    text_b = generate_text(2, 50)
    rows = [
        (7, text_a),
        (7, text_a),
        (None, text_a),
        (7, text_b),
        (3, text_b),
        (None, generate_text(3, 50)),
        (9, None),
        (9, None),
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    assert rows_of(
        group_near_duplicates(docs_df), "doc_id", "component_id", "kept"
    ) == sort_rows(
        [
            *[(7, 7, True), (9, 9, True)] * 2,
            (None, 7, False),
            (7, 3, False),
            (3, 3, True),
            (None, None, True),
        ]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert rows_of(deduplicated_df, "doc_id", "text") == [
        (None, generate_text(3, 50)),
        (3, text_b),
        (7, text_a),
        (9, None),
    ]


def test_empty_table_has_no_groups(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
