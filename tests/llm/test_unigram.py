from __future__ import annotations

import struct

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers.models import Unigram

from courselake.llm.chunks import read_tokenizer_file
from courselake.llm.unigram import PIECE_MODEL, UnigramCounter, unigram_token_counts
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    load_sample_texts,
    write_table,
    to_string_array,
    with_clashing_columns,
)
from tests.support import sort_rows, rows_of


def build_reference_model(scores: dict[str, float], byte_fallback: bool) -> Unigram:
    special_tokens = [
        ("\ue000", 0.0),
        *[(f"<0x{byte:02X}>", 0.0) for byte in range(256)],
    ]
    return Unigram([*special_tokens, *scores.items()], 0, byte_fallback)


def field(field_number: int, payload: bytes) -> bytes:
    """Encode a length-delimited protobuf field whose tag and length each fit in one byte."""
    return bytes([field_number << 3 | 2, len(payload)]) + payload


def build_serialized_model(scores: dict[str, float]) -> bytes:
    """Serialize a SentencePiece unigram model containing ``<unk>`` and the given pieces."""
    pieces = [
        field(1, piece.encode()) + b"\x15" + struct.pack("<f", score)
        for piece, score in scores.items()
    ]
    return b"".join(
        field(1, piece) for piece in [field(1, b"<unk>") + b"\x18\x02", *pieces]
    )


def as_unigram(model_proto: bytes) -> bytes:
    """Override a serialized SentencePiece model's type to unigram."""
    return model_proto + field(2, b"\x18\x01")


@pytest.mark.parametrize("byte_fallback", [False, True])
@settings(deadline=None, database=None, max_examples=400)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4),
        st.integers(-4, -1).map(float),
        min_size=1,
        max_size=25,
    ),
    st.lists(st.text("aabé▁漢", max_size=30), min_size=1, max_size=8),
)
def test_counts_match_tokenizers_with_tied_scores(byte_fallback, scores, texts):
    reference_model = build_reference_model(scores, byte_fallback)
    counts = UnigramCounter(scores, byte_fallback=byte_fallback, normalise=str).count(
        to_string_array(texts)
    )
    assert counts.to_pylist() == [len(reference_model.tokenize(text)) for text in texts]


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.dictionaries(
        st.text("abé▁", min_size=1, max_size=4),
        st.sampled_from([-0.1, -0.3, -4e4, -1e7]),
        min_size=1,
    ),
    st.lists(st.text("aabé 漢", max_size=60), min_size=1, max_size=8),
)
def test_single_precision_counts_match_sentencepiece_rounding(scores, texts):
    reference_model = SentencePieceProcessor(model_proto=build_serialized_model(scores))
    counts = UnigramCounter.from_sentencepiece(
        build_serialized_model(scores), single_precision=True
    ).count(to_string_array(texts))
    assert counts.to_pylist() == [len(reference_model.encode(text)) for text in texts]


def test_tie_break_prefers_longest_last_piece_over_fewest_pieces():
    scores = {"a": -1.0, "b": -1.0, "c": -9.0, "d": -1.0, "cd": -1.0, "abc": -2.0}
    assert UnigramCounter(scores, byte_fallback=False, normalise=str).count(
        to_string_array(["abcd"])
    ).to_pylist() == [3]


def test_full_document_counts_match_tokenizers(spark, sample_dir, tmp_path):
    processor = SentencePieceProcessor(model_proto=read_tokenizer_file(PIECE_MODEL))
    first_normal_id = processor.piece_to_id("<0xFF>") + 1
    reference_model = build_reference_model(
        {
            processor.id_to_piece(i): processor.get_score(i)
            for i in range(first_normal_id, len(processor))
        },
        True,
    )
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        *load_sample_texts(sample_dir).values(),
    ]
    rows = [*enumerate(texts), (None, "twice"), (None, "twice")]
    counts_df = unigram_token_counts(
        spark, write_table(with_clashing_columns(documents(spark, rows)), tmp_path)
    )
    assert rows_of(counts_df, "doc_id", "n_tokens") == sort_rows(
        (
            doc_id,
            len(reference_model.tokenize(f" {text}".replace(" ", "▁"))) if text else 0,
        )
        for doc_id, text in rows
    )


def test_full_document_counts_match_sentencepiece(spark, sample_dir, tmp_path):
    reference_model = SentencePieceProcessor(
        model_proto=as_unigram(read_tokenizer_file(PIECE_MODEL))
    )
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(0, 20_000),
                *load_sample_texts(sample_dir).values(),
            ]
        )
    )
    counts_df = unigram_token_counts(
        spark,
        write_table(documents(spark, rows).repartition(8), tmp_path),
        single_precision=True,
    )
    assert rows_of(counts_df, "doc_id", "n_tokens") == [
        (doc_id, len(reference_model.encode(text or ""))) for doc_id, text in rows
    ]


def test_empty_table_returns_no_counts(spark, tmp_path):
    assert (
        unigram_token_counts(spark, write_table(documents(spark, []), tmp_path)).count()
        == 0
    )
