from __future__ import annotations

import json
import zlib
from functools import cache

import numpy as np
import pyarrow.compute as pc
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from courselake.llm.chunks import ChunkCache, between_words, read_tokenizer_file
from courselake.llm.encoding import BYTE_TOKENIZER, DocumentEncoder
from courselake.llm.token_files import (
    read_token_files,
    token_file_index,
    write_token_files,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    load_sample_texts,
    to_string_array,
    with_clashing_columns,
)
from tests.support import sort_rows, rows_of

FRAGMENTS = st.sampled_from(
    [*"  \n\t.,'saeÉ1\u00a0\u0085\u2003", "'ll", "the", "<|endoftext|>"]
) | st.text(max_size=3)


@cache
def both_encoders(name: str):
    return DocumentEncoder(read_tokenizer_file(name)), load_reference_tokenizer(name)


@pytest.mark.parametrize("name", [BYTE_TOKENIZER, "word_bpe_49k.json"])
@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.lists(FRAGMENTS, max_size=25).map("".join), min_size=1, max_size=5))
def test_chunked_encoding_matches_full_text_encoding(name, texts):
    encoder, reference_tokenizer = both_encoders(name)
    ids, offsets = encoder.encode(to_string_array(texts), 2)
    expected = [[*reference_token_ids(reference_tokenizer, text), 2] for text in texts]
    assert [part.tolist() for part in np.split(ids, offsets[1:-1])] == expected


def test_cache_computes_only_new_or_evicted_chunks():
    computed_batches = []

    def upper_spy(chunks):
        computed_batches.append(chunks.to_pylist())
        return pc.utf8_upper(chunks)

    chunk_cache = ChunkCache(between_words, upper_spy, capacity=9)
    for text in (" aa bb aa", " cc aa", " dd", " aa bb"):
        assert (
            "".join(chunk_cache(to_string_array([text]))[0].to_pylist()) == text.upper()
        )
    assert computed_batches[1:] == [[" aa", " bb"], [" cc"], [" dd"], [" bb"]]


def test_parts_are_contiguous_and_ordered_by_doc_id(
    spark, sample_dir, many_partitions, tmp_path
):
    reference_tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    output_dir = tmp_path / "token files"
    token_ids_by_doc = {
        doc_id: [*reference_token_ids(reference_tokenizer, text), 2]
        for doc_id, text in sorted(load_sample_texts(sample_dir).items())
    }
    starts = np.cumsum([0, *map(len, token_ids_by_doc.values())]).tolist()
    assert rows_of(token_file_index(spark, sample_dir, str(output_dir))) == [
        (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4")))
        for (doc_id, ids), start in zip(token_ids_by_doc.items(), starts)
    ]

    manifest = json.loads((output_dir / "manifest.json").read_text())
    assert manifest["token_type"] == "<u2" and len(manifest["parts"]) > 1
    for part in manifest["parts"]:
        tokens = np.memmap(output_dir / f"{part['name']}.tokens", "<u2", "r")
        offsets = np.memmap(output_dir / f"{part['name']}.offsets", "<u8", "r")
        assert (
            tokens[offsets[1] : offsets[2]].tolist()
            == list(token_ids_by_doc.values())[part["documents_before"] + 1]
        )


def test_edge_case_rows_and_32_bit_token_ids_round_trip(spark, tmp_path):
    reference_tokenizer = load_reference_tokenizer(BYTE_TOKENIZER)
    end_id = 70_000
    rows = [
        (None, "no id"),
        *enumerate([*EDGE_CASE_TEXTS, " a" * 1_100_000]),
        (-5, "twice"),
        (-5, "twice"),
        (-5, "other"),
    ]
    df = with_clashing_columns(documents(spark, rows))
    write_token_files(df, str(tmp_path), tokenizer=BYTE_TOKENIZER, end_id=end_id)
    actual = rows_of(read_token_files(spark, str(tmp_path)), "start", "doc_id", "ids")
    assert [doc_id for _, doc_id, _ in actual] == [
        -5,
        -5,
        -5,
        *range(len(EDGE_CASE_TEXTS) + 1),
        None,
    ]
    assert sort_rows(row[1:] for row in actual) == sort_rows(
        (
            doc_id,
            np.array(
                [*reference_token_ids(reference_tokenizer, text), end_id], "<u4"
            ).tobytes(),
        )
        for doc_id, text in rows
    )


def test_manifest_is_source_of_truth_for_part_files(spark, tmp_path):
    df = documents(spark, [(1, "some text")])
    output_dir = str(tmp_path)
    # Simulate an orphaned file from a failed task attempt and, further down, a truncated file.
    (tmp_path / "00000000-lost.tokens").write_bytes(b"\x01")
    [part] = write_token_files(df, output_dir, tokenizer=BYTE_TOKENIZER, end_id=2)
    assert rows_of(read_token_files(spark, output_dir), "doc_id", "n_tokens") == [
        (1, 3)
    ]
    with pytest.raises(FileExistsError):
        write_token_files(df, output_dir, tokenizer=BYTE_TOKENIZER, end_id=2)
    (tmp_path / f"{part.name}.tokens").write_bytes(b"\x01\x00")
    with pytest.raises(Exception, match="size that the manifest states"):
        read_token_files(spark, output_dir).collect()


def test_empty_input_produces_no_parts(spark, tmp_path):
    assert (
        write_token_files(
            documents(spark, []), str(tmp_path), tokenizer=BYTE_TOKENIZER, end_id=2
        )
        == []
    )
    assert read_token_files(spark, str(tmp_path)).count() == 0


def test_write_fails_fast_on_spark_only_filesystem(spark, tmp_path):
    spark.sparkContext._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.tokens.link./shared", tmp_path.as_uri()
    )
    failing_df = documents(spark, [(1, "text")]).selectExpr(
        "doc_id", "raise_error('read')::string AS text"
    )
    with pytest.raises(ValueError, match="viewfs"):
        write_token_files(
            failing_df,
            "viewfs://tokens/shared/out",
            tokenizer="byte_bpe_50k.json",
            end_id=2,
        )
