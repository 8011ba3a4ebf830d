from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courselake.llm import substrings
from courselake.llm.substrings import remove_repeated_passages, repeated_passage_report
from courselake.llm.superkmers import WindowConfig
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_job_matches_sql,
    documents,
    generate_text,
    write_table,
    to_string_array,
    with_clashing_columns,
)
from tests.support import sort_rows, physical_plan, rows_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def sliding_windows(words: list[str], window_size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + window_size])
        for start in range(len(words) - window_size + 1)
    ]


def brute_force(rows: list[tuple], window_size: int) -> list[tuple]:
    tokenized_docs = [(doc_id, WORD.findall(text or "")) for doc_id, text in rows]
    counts = Counter(
        window
        for _, words in tokenized_docs
        for window in sliding_windows(words, window_size)
    )
    results = []
    for doc_id, words in tokenized_docs:
        starts = [
            start
            for start, window in enumerate(sliding_windows(words, window_size))
            if counts[window] > 1
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(window_size)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append(
            (
                doc_id,
                len(words),
                len(removed_positions),
                remaining_words,
                sorted(removed_positions),
            )
        )
    return sort_rows(results)


def outcome(cleaned) -> list[tuple]:
    return sort_rows(
        (
            *id_and_counts,
            WORD.findall(text or ""),
            [position for passage in removed for position in range(*passage.values())],
        )
        for *id_and_counts, text, removed in rows_of(
            cleaned, "doc_id", "n_words", "n_removed", "text", "removed"
        )
    )


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("ab ", max_size=80), min_size=1, max_size=4),
    st.integers(1, 6),
    st.integers(1, 6),
)
def test_super_kmers_cover_each_window_once_with_consistent_minimiser(
    texts, window_size, minimiser_words
):
    super_kmers = WindowConfig(
        window_size, min(window_size, minimiser_words)
    ).super_kmers(to_string_array(texts))
    minimisers = {}
    covered_windows = []
    minimiser_counts = Counter()
    for text_index, start, end, minimiser, occurrences in zip(
        *map(np.ndarray.tolist, super_kmers)
    ):
        minimiser_counts[minimiser] += occurrences
        for window in sliding_windows(
            texts[text_index].split()[start:end], window_size
        ):
            assert minimisers.setdefault(window, minimiser) == minimiser
            covered_windows.append(window)
    assert covered_windows == [
        window
        for text in texts
        for window in sliding_windows(text.split(), window_size)
    ]
    assert all(
        minimiser_counts[minimisers[window]] > 1
        for window, count in Counter(covered_windows).items()
        if count > 1
    )


def test_super_kmers_span_many_windows_on_average():
    super_kmers = WindowConfig().super_kmers(
        to_string_array([generate_text(0, 20_000)])
    )
    assert 13 < (20_000 - 34) / len(super_kmers.text) < 16


def test_matches_sql_on_sample_data(spark, sample_dir):
    assert_job_matches_sql(spark, repeated_passage_report, sample_dir, "documents")


@pytest.mark.parametrize(
    ("windows", "bucket_size"),
    [(WindowConfig(7, 3), 512), (WindowConfig(7, 1), 2), (WindowConfig(1, 1), 4)],
)
def test_matches_brute_force_with_small_vocabulary_and_split_buckets(
    spark, many_partitions, windows, bucket_size
):
    rng = random.Random(0)

    def make_random_text() -> str:
        words = rng.choices(["a", "A", "é", "b\x00"], k=rng.randrange(60))
        return "".join(word + rng.choice([" ", " ", "\n", " \t\r"]) for word in words)

    rows = [
        *enumerate(make_random_text() for _ in range(200)),
        *enumerate(EDGE_CASE_TEXTS, 1000),
        (2000, "a " * 500),
    ]
    cleaned_df = remove_repeated_passages(
        documents(spark, rows).repartition(3), windows, bucket_size=bucket_size
    )
    assert outcome(cleaned_df) == brute_force(rows, windows.words)


def test_removes_duplicate_passages_and_preserves_remaining_whitespace(spark):
    passage = generate_text("passage", 35)
    short_passage = generate_text("short", 34)
    cases = {
        1: (f" Before\n\n{passage}\n after.\t", " Before\n\nafter.\t"),
        2: (passage.replace(" ", "\n"), ""),
        3: (f"one {short_passage} two {short_passage}  three",) * 2,
        4: (passage.upper(),) * 2,
        5: (f"{generate_text(5, 50)} between {generate_text(5, 50)}", "between "),
        6: (None, None),
    }
    cleaned_df = remove_repeated_passages(
        documents(spark, [(doc_id, text) for doc_id, (text, _) in cases.items()])
    )
    assert rows_of(cleaned_df, "doc_id", "text") == [
        (doc_id, expected) for doc_id, (_, expected) in cases.items()
    ]


def test_handles_edge_case_rows_long_texts_and_extra_columns(spark):
    long_text = generate_text("long", 400_000)
    rows = (
        [(None, text) for text in EDGE_CASE_TEXTS]
        + [(1, generate_text(1, 40))] * 2
        + [(1, generate_text(2, 40)), (None, generate_text(3, 40))]
    )
    rows += [(2, long_text), (None, long_text[-400:])]
    df = with_clashing_columns(documents(spark, rows)).withColumns(
        dict.fromkeys(["version", "ranges"], F.lit(7))
    )
    cleaned_table = remove_repeated_passages(df).toArrow()
    assert outcome(cleaned_table) == brute_force(rows, 35)
    assert set(rows_of(cleaned_table, "row", "a.b", "version", "ranges")) == {
        ("extra", "extra", 7, 7)
    }


def test_report_hashes_remaining_words_of_edge_case_texts(spark, tmp_path):
    rows = list(enumerate(EDGE_CASE_TEXTS))
    expected = [
        (*row[:3], hashlib.sha256(" ".join(row[3]).encode()).hexdigest())
        for row in brute_force(rows, 35)
    ]
    assert (
        rows_of(
            repeated_passage_report(
                spark, write_table(documents(spark, rows), tmp_path)
            )
        )
        == expected
    )


def test_large_duplicate_group_is_split_across_buckets(spark):
    duplicates_df = documents(
        spark, [(doc_id, generate_text(0, 35)) for doc_id in range(3000)]
    ).withColumn("version", F.lit(0))
    ranges_df = substrings._find_shared_super_kmers(
        duplicates_df, WindowConfig(), 100
    ).select(F.inline("ranges"))
    bucket_sizes = Counter(rows_of(ranges_df, "bucket"))
    assert len(bucket_sizes) == 30 and max(bucket_sizes.values()) < 150


def test_both_joins_reuse_text_shuffle(spark, tmp_path):
    report_df = repeated_passage_report(
        spark,
        write_table(documents(spark, enumerate([generate_text(0, 40)] * 2)), tmp_path),
    )
    assert [row.n_removed for row in report_df.collect()] == [40, 40]
    assert re.search(r"ReusedExchange .*text#", physical_plan(report_df))


@pytest.mark.parametrize("rows", [[], [(1, None)], [(1, generate_text(1, 100))]])
def test_handles_input_without_duplicates(spark, rows):
    assert outcome(remove_repeated_passages(documents(spark, rows))) == brute_force(
        rows, 35
    )
