from __future__ import annotations

import hashlib
import json
import random
from functools import cache

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courselake.llm.arrays import lengths_to_offsets
from courselake.llm.bpe import BytePairCodec, BytePairVocabulary, bpe_round_trip
from courselake.llm.chunks import read_tokenizer_file
from courselake.llm.merges import MergeTable
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    generate_text,
    load_sample_texts,
    write_table,
    to_string_array,
    with_clashing_columns,
)
from tests.support import create_df, sort_rows, rows_of

TOKENIZERS = ("word_bpe_49k.json", "byte_bpe_50k.json")
FRAGMENTS = st.sampled_from(
    [*" \n\t.,'saeÉ1\u00a0\u0301\u2003", "'ll", "the", "<|endoftext|>"]
) | st.text(max_size=3)


@cache
def both_tokenizers(name: str):
    return BytePairVocabulary(read_tokenizer_file(name)), load_reference_tokenizer(name)


def naive_merge(word: list[int], merges: list[tuple[int, int, int]]) -> list[int]:
    for left, right, merged in merges:
        i = 0
        while i < len(word):
            word = (
                [*word[:i], merged, *word[i + 2 :]]
                if word[i : i + 2] == [left, right]
                else word
            )
            i += 1
    return word


@pytest.mark.parametrize("seed", range(30))
def test_verify_accepts_correct_candidates_and_rejects_incorrect_ones(seed):
    rng, pairs = random.Random(seed), {}
    while len(pairs) < 14:
        pairs.setdefault(
            tuple(rng.randrange(rng.randint(2, 2 + len(pairs))) for _ in "lr"),
            2 + len(pairs),
        )
    merges = [(*pair, merged) for pair, merged in pairs.items()]
    words = [rng.choices([0, 0, 1], k=rng.randint(1, 14)) for _ in range(200)]
    expected = [naive_merge(word, merges) for word in words]

    table = MergeTable(merges, 16)
    symbols = np.concatenate(words)
    offsets = lengths_to_offsets(list(map(len, words)))
    candidates, candidate_offsets = table.speculate(symbols, offsets)
    is_correct = [
        ids.tolist() == tokens
        for ids, tokens in zip(np.split(candidates, candidate_offsets[1:-1]), expected)
    ]
    assert table.verify(candidates, candidate_offsets).tolist() == is_correct
    assert table.encode(symbols, offsets).to_pylist() == expected


@pytest.mark.parametrize("name", TOKENIZERS)
@settings(deadline=None, database=None, max_examples=200)
@given(st.lists(st.lists(FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=5))
def test_encode_and_decode_match_reference_tokenizer(name, texts):
    vocabulary, reference = both_tokenizers(name)
    ids = vocabulary.encode(to_string_array(texts))
    assert ids.to_pylist() == [reference_token_ids(reference, text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == reference.decode_batch(
        ids.to_pylist(), skip_special_tokens=False
    )


def test_report_digests_match_reference_tokenizer(spark, sample_dir, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        "xy" * 50_000,
        *load_sample_texts(sample_dir).values(),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    reference = load_reference_tokenizer(TOKENIZERS[0])
    expected = []
    for doc_id, text in rows:
        ids = reference_token_ids(reference, text)
        outputs = (
            " ".join(map(str, ids)),
            reference.decode(ids, skip_special_tokens=False),
        )
        expected.append(
            (
                doc_id,
                len(ids),
                *[hashlib.sha256(output.encode()).hexdigest() for output in outputs],
            )
        )
    data_dir = write_table(with_clashing_columns(documents(spark, rows)), tmp_path)
    assert rows_of(bpe_round_trip(spark, data_dir)) == sort_rows(expected)


def test_lossless_vocabulary_round_trips_text(spark):
    codec = BytePairCodec(spark, TOKENIZERS[1])
    for texts in (EDGE_CASE_TEXTS, ()):
        decoded_df = documents(spark, enumerate(texts)).select(
            "doc_id", codec.decode(codec.encode("text"))
        )
        assert rows_of(decoded_df) == [
            (doc_id, text or "") for doc_id, text in enumerate(texts)
        ]


def test_decode_skips_invalid_token_ids(spark):
    ids_df = create_df(
        spark,
        "ids array<int>",
        [(None,), ([],), ([64, None, -1, 10**6, 65],), ([127],)],
    )
    decoded_df = ids_df.select(BytePairCodec(spark, TOKENIZERS[1]).decode("ids"))
    assert rows_of(decoded_df) == [("",), ("",), ("ab",), ("\ufffd",)]


def test_rejects_unsupported_settings():
    definition = json.loads(read_tokenizer_file(TOKENIZERS[1]))
    definition["pre_tokenizer"]["add_prefix_space"] = True
    with pytest.raises(ValueError):
        BytePairVocabulary(json.dumps(definition).encode())
    with pytest.raises(ValueError):
        MergeTable([(0, 2, 3), (0, 1, 2)], 4)


def test_supports_two_tokenizers_in_one_query(spark):
    columns = [
        BytePairCodec(spark, name).encode("text").alias(name[:4]) for name in TOKENIZERS
    ]
    expected = tuple(
        reference_token_ids(load_reference_tokenizer(name), "Side by side")
        for name in TOKENIZERS
    )
    assert rows_of(documents(spark, [(1, "Side by side")]).select(columns)) == [
        expected
    ]


@pytest.mark.parametrize("copies", [0, 2])
def test_report_has_one_row_per_input_row(spark, tmp_path, copies):
    report_df = bpe_round_trip(
        spark, write_table(documents(spark, [(1, "a cat")] * copies), tmp_path)
    )
    assert rows_of(report_df, "doc_id", "n_tokens") == [(1, 2)] * copies
