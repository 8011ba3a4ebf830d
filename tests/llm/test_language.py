from __future__ import annotations

import math
import zlib
from functools import partial

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from courselake.llm.corpus import read_documents
from courselake.llm.language import (
    PASSAGE_BYTES,
    SuffixAutomaton,
    document_languages,
    drop_unidentified,
    identify_languages,
    train_language_model,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    write_table,
    with_clashing_columns,
)
from tests.support import rows_of

SYLLABLES = {
    "latin": "ka lo mi ne ru sa",
    "kin": "ak ol im en ur as",
    "greek": "κα λο μι νε ρυ σα",
}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for doc_id in range(20)
    ]
    invalid_rows = [
        (1, None, "silent"),
        (1, "", "silent"),
        (2, "123", "silent"),
        (3, "no label", None),
    ]
    return train_language_model(documents(spark, [*rows, *invalid_rows]))


def naive_phrases(reference: bytes, text: bytes) -> int:
    count = 0
    while text:
        match_length = max(
            length for length in range(len(text) + 1) if text[:length] in reference
        )
        count, text = count + 1, text[max(match_length, 1) :]
    return count


@settings(deadline=None, database=None)
@given(st.text("abé ", min_size=1, max_size=60), st.text("abcé ", max_size=60))
def test_suffix_automaton_matches_naive_substring_search(reference, text):
    column = np.frombuffer(text.encode() + bytes(3), np.uint8)[:, None]
    phrase_counts = SuffixAutomaton.of(reference.encode()).count_phrases(column)
    assert phrase_counts.tolist() == [naive_phrases(reference.encode(), text.encode())]


def test_classifies_held_out_documents_without_label_leakage(
    spark, sample_dir, tmp_path
):
    docs_df = read_documents(spark, sample_dir)
    predictions = rows_of(document_languages(spark, sample_dir))
    labels = dict(rows_of(docs_df, "doc_id", "lang"))
    assert [row[:2] for row in predictions] == [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 4 == 2) for doc_id in labels
    ]
    held_out = {
        doc_id: lang for doc_id, is_held_out, lang, _ in predictions if is_held_out
    }
    assert sum(
        lang == labels[doc_id] for doc_id, lang in held_out.items()
    ) >= 0.98 * len(held_out)

    mislabelled_df = docs_df.withColumn(
        "lang",
        F.when(F.col("doc_id").isin(*held_out), "wrong").otherwise(F.col("lang")),
    )
    assert (
        rows_of(
            document_languages(
                spark, write_table(mislabelled_df.repartition(3), tmp_path)
            )
        )
        == predictions
    )


def test_prediction_uses_full_text_not_just_prefix(spark, model):
    text = f"{generate_text(1, 3000, SYLLABLES['kin'])} {generate_text(2, 60_000, SYLLABLES['latin'])}"
    docs_df = documents(
        spark, [(1, text), (2, generate_text(3, 20, SYLLABLES["greek"]).upper())]
    )
    assert rows_of(identify_languages(docs_df, model), "doc_id", "lang_pred") == [
        (1, "latin"),
        (2, "greek"),
    ]


def test_counts_every_occurrence_of_repeated_line(spark, model):
    text = (
        generate_text(1, 60, SYLLABLES["latin"])
        + f"\n{generate_text(2, 5, SYLLABLES['kin'])}" * 100
    )
    docs_df = documents(spark, [(1, text), (2, text.replace("\n", " "))])
    with_newlines, with_spaces = rows_of(
        identify_languages(docs_df, model), "lang_pred", "score"
    )
    assert with_newlines == with_spaces and with_newlines[0] == "kin"


@pytest.mark.parametrize("passages", [20, 100])
def test_single_long_text_fills_training_sample(spark, passages):
    model = train_language_model(
        documents(spark, [(1, generate_text(0, 100_000), "only")]),
        sample_passages=passages,
    )
    assert model["only"].reference_length == pytest.approx(
        passages * PASSAGE_BYTES, rel=0.01
    )


def test_predictions_match_naive_cross_parsing(spark):
    lengths = {"latin": 30, "kin": 12, "greek": 18}
    references = {
        lang: generate_text(lang, lengths[lang], syllables).encode()
        for lang, syllables in SYLLABLES.items()
    }
    assert max(map(len, references.values())) <= PASSAGE_BYTES

    def estimate_bits(lang: str, text: bytes) -> float:
        passages = [
            text[start : start + PASSAGE_BYTES]
            for start in range(0, len(text), PASSAGE_BYTES)
        ]
        phrase_count = sum(
            naive_phrases(references[lang], passage) for passage in passages
        )
        return phrase_count * math.log2(len(references[lang]) * PASSAGE_BYTES)

    texts = [
        generate_text(seed, 1 + seed % 150, " ".join(SYLLABLES.values()))
        for seed in range(300)
    ]
    expected = [
        min(sorted(references), key=partial(estimate_bits, text=text.encode()))
        for text in texts
    ]
    model = train_language_model(
        documents(
            spark, [(0, text.decode(), lang) for lang, text in references.items()]
        )
    )
    predictions_df = identify_languages(documents(spark, enumerate(texts)), model)
    assert rows_of(predictions_df, "doc_id", "lang_pred") == list(
        enumerate(expected)
    ) and set(expected) == set(references)


def test_edge_case_texts_are_undetermined_iff_they_have_no_letters(spark, model):
    assert set(model) == set(SYLLABLES)
    docs_df = with_clashing_columns(
        documents(
            spark, [(None, text) for text in [*EDGE_CASE_TEXTS, "12 + 3", "😀 ½"] * 2]
        )
    )
    predictions = rows_of(
        identify_languages(docs_df, model), "text", "lang_pred", "score", "prediction"
    )
    assert len(predictions) == docs_df.count()
    for text, lang, score, extra in predictions:
        assert (
            (lang in model and 0 <= score <= 1)
            if any(map(str.isalpha, text or ""))
            else (lang, score) == ("und", 0)
        )
        assert extra == "extra"


def test_drops_unknown_scripts_and_texts_without_letters(spark, model):
    docs_df = documents(
        spark,
        enumerate(
            [generate_text(99, 30, SYLLABLES["kin"]), "漢字とかな" * 400, "4711", None]
        ),
    )
    assert rows_of(drop_unidentified(docs_df, model), "doc_id") == [(0,)]
    assert rows_of(drop_unidentified(docs_df, {}), "doc_id") == [(0,), (1,)]


def test_breaks_ties_by_smallest_label(spark):
    docs_df = documents(
        spark, [(1, generate_text(0, 20), "b"), (2, generate_text(0, 20), "a")]
    )
    predictions_df = identify_languages(docs_df, train_language_model(docs_df))
    assert (
        rows_of(predictions_df, "lang_pred", "score") == [("a", pytest.approx(0.5))] * 2
    )
    with pytest.raises(ValueError):
        train_language_model(docs_df, max_languages=1)


@pytest.mark.parametrize("rows", [[], [(1, "nothing is labelled")]])
def test_all_predictions_are_undetermined_without_labels(spark, tmp_path, rows):
    predictions_df = document_languages(
        spark, write_table(documents(spark, rows), tmp_path)
    )
    assert rows_of(predictions_df, "lang_pred", "score") == [("und", 0)] * len(rows)
