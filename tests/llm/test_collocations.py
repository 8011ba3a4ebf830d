from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from courselake.llm import collocations, phrase_blocks
from courselake.llm.collocations import (
    top_phrases_per_language,
    frequent_phrases,
    score_collocations,
    top_collocations,
)
from courselake.sources.scratch import stored
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    documents,
    generate_text,
    write_table,
    with_clashing_columns,
)
from tests.support import create_df, sort_rows, rows_of

PHRASES_SCHEMA = "lang string, phrase string, count long"


def reference_counts(
    rows: list[tuple], min_count: int, max_words: int
) -> dict[tuple[str, str], int]:
    counts = Counter()
    for _, text, lang in rows:
        lang = "und" if lang is None else lang
        for clause in re.split(
            r"[.,;:!?\x0A-\x0D]", (text or "").encode().lower().decode()
        ):
            words = re.findall(r"[^\x20\x09]+", clause)
            counts[lang, ""] += len(words)
            for length in range(1, max_words + 1):
                counts.update(
                    (lang, " ".join(words[i : i + length]))
                    for i in range(len(words) - length + 1)
                )
    return {phrase: count for phrase, count in counts.items() if count >= min_count}


def reference_ranking(counts: dict[tuple[str, str], int], limit: int) -> list[tuple]:
    scored = {}
    for (lang, phrase), count in counts.items():
        words = phrase.split(" ")
        superphrase_counts = [
            n
            for (other_lang, other), n in counts.items()
            if other_lang == lang and f" {phrase} " in f" {other} "
        ]
        if len(words) > 1 and sum(2 * n >= count for n in superphrase_counts) == 1:
            splits = [
                (" ".join(words[:k]), " ".join(words[k:])) for k in range(1, len(words))
            ]
            split_counts = [
                (counts[lang, prefix], counts[lang, suffix])
                for prefix, suffix in splits
            ]
            score, _, left, right = min(
                (10**6 * count * count // (x * y), k, x, y)
                for k, (x, y) in enumerate(split_counts)
            )
            scored.setdefault(lang, []).append(
                (phrase, count, left, right, counts[lang, ""], score)
            )
    ranked = {
        lang: sorted(rows, key=lambda row: (-row[5], -row[1], row[0].encode()))
        for lang, rows in scored.items()
    }
    return sort_rows(
        (lang, rank, *row)
        for lang, rows in ranked.items()
        for rank, row in enumerate(rows[:limit], 1)
    )


def as_counts(phrases_df) -> dict[tuple[str, str], int]:
    rows = rows_of(phrases_df)
    assert len({row[:2] for row in rows}) == len(rows)
    return {(lang, phrase): count for lang, phrase, count in rows}


def test_sample_matches_reference_sql(spark, sample_dir):
    assert_job_matches_sql(spark, top_collocations, sample_dir, "documents")


@pytest.mark.parametrize(
    ("max_words", "shards", "max_slots"), [(3, 3, 1 << 20), (4, 2, 40), (3, 1, 1)]
)
def test_counts_are_exact_despite_slot_collisions(spark, max_words, shards, max_slots):
    rng = random.Random(shards)
    fragments = [
        "a ",
        "A\t",
        "É ",
        "é ",
        "～ ",
        "😀 ",
        "new york ",
        "b\x00",
        ". ",
        "\v",
        *[f"w{n} " for n in range(40)],
    ]
    weights = [1 / rank for rank in range(1, len(fragments) + 1)]
    texts = [
        "".join(rng.choices(fragments, weights, k=rng.randrange(80)))
        for _ in range(150)
    ]
    rows = [
        (None, text, rng.choice(["en", "", "und", None]))
        for text in [*texts, *texts[:9], *EDGE_CASE_TEXTS]
    ]
    docs_df = with_clashing_columns(documents(spark, rows))
    phrases_df = frequent_phrases(
        docs_df, 4, max_words, shards=shards, max_slots=max_slots
    )
    assert as_counts(phrases_df) == (expected := reference_counts(rows, 4, max_words))
    assert rows_of(
        top_phrases_per_language(score_collocations(phrases_df), 50)
    ) == reference_ranking(expected, 50)


def test_interleaves_phrase_lengths_and_prunes_phrases_with_rare_words(
    spark, monkeypatch
):
    original_running_counts = collocations._running_counts
    lengths = []
    counted_phrases = set()

    def running_counts_spy(blocks_df, *args):
        phrases = {
            phrase
            for (block,) in rows_of(blocks_df, "phrases")
            for phrase in block.split("\n")
        }
        lengths.append({len(phrase.split()) for phrase in phrases})
        counted_phrases.update(phrase for phrase in phrases if " " in phrase)
        return original_running_counts(blocks_df, *args)

    monkeypatch.setattr(collocations, "_running_counts", running_counts_spy)
    rows = [(doc_id, f"rare{doc_id} in new york", "en") for doc_id in range(200)]
    assert as_counts(frequent_phrases(documents(spark, rows))) == reference_counts(
        rows, 10, 3
    )
    assert lengths == [{0, 1}, {0, 1, 2}, {0, 1, 2, 3}, {0, 1, 2, 3}, {2, 3}, {3}]
    assert counted_phrases == {"in new", "new york", "in new york"}


def test_sums_bucket_counts_incrementally(monkeypatch):
    monkeypatch.setattr(phrase_blocks, "_UNSUMMED_COUNTS", 4)
    counts = pa.record_batch(
        [["", "a b", "é"], [1, 2, 3], [2**53 + 1, 1, 5]],
        schema=phrase_blocks.COUNTS_SCHEMA,
    )
    blocks = pa.record_batch(
        phrase_blocks.pack_counts(counts, np.array([0, 1, 3])),
        ["phrases", "last_steps", "counts"],
    )
    sums = pa.Table.from_batches([phrase_blocks.sum_block_counts([blocks] * 7)])
    assert rows_of(sums) == [("", 1, 7 * 2**53 + 7), ("a b", 2, 7), ("é", 3, 35)]


def test_splitting_buckets_over_multiple_shuffles_preserves_counts(spark, monkeypatch):
    rows = [(doc_id, generate_text(doc_id, 100), "en") for doc_id in range(30)]
    original_running_counts = collocations._running_counts
    bucket_sizes = Counter()

    def running_counts_spy(blocks_df, *args):
        counts_df = stored(original_running_counts(blocks_df, *args))
        bucket_sizes.update(
            rows_of(counts_df.selectExpr("bucket", "explode(frequent)"), "bucket")
        )
        return counts_df

    monkeypatch.setattr(collocations, "_running_counts", running_counts_spy)
    monkeypatch.setattr(collocations, "BYTES_PER_BUCKET", 20)
    monkeypatch.setattr(phrase_blocks, "FAN_OUT", 2)
    assert as_counts(
        frequent_phrases(documents(spark, rows), 1, 1, shards=2)
    ) == reference_counts(rows, 1, 1)
    assert 512 < len(bucket_sizes) <= 1024


def test_very_long_text_is_not_truncated(spark):
    rows = [(1, f"{generate_text(0, 400_000)}{' the very end' * 10}", "en")]
    assert as_counts(
        frequent_phrases(documents(spark, rows), shards=2)
    ) == reference_counts(rows, 10, 3)


def test_scores_are_exact_beyond_64_bits_and_ties_use_first_split(spark):
    large_count = 10**15
    counts = {
        "": 9 * large_count,
        "a": large_count,
        "b": large_count + 1,
        "a b": large_count,
        "x": 20,
        "y": 50,
        "z": 40,
    }
    counts |= {"x y": 20, "y z": 40, "x y z": 10}
    scored_df = score_collocations(
        create_df(spark, PHRASES_SCHEMA, [("en", *entry) for entry in counts.items()])
    )
    assert rows_of(scored_df, "phrase", "l", "r", "score") == [
        ("a b", large_count, large_count + 1, 999_999),
        ("x y z", 20, 40, 125_000),
        ("y z", 50, 40, 800_000),
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too rare")]])
def test_corpus_without_frequent_phrases_has_no_collocations(spark, tmp_path, rows):
    assert (
        top_collocations(spark, write_table(documents(spark, rows), tmp_path)).count()
        == 0
    )
