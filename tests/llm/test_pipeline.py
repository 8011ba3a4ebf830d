from __future__ import annotations

from functools import partial
from pathlib import Path

import numpy as np
import pytest

import corpus_pipeline
from courselake.cli import main
from courselake.llm.__main__ import JOBS
from courselake.sources.scratch import shared_folder, stored
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    load_reference_tokenizer,
    generate_text,
    write_table,
    with_clashing_columns,
)
from tests.support import rows_of

STAGES = dict(corpus_pipeline.STAGES)


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    syllables = {
        "one": "ka lo mi ne ru sa te vo",
        "other": "ush ing ert and oth ill ays ock",
    }
    languages = enumerate(["one", "other"] * 20)
    rows = [
        (doc_id, generate_text(doc_id, 150, syllables[lang]), lang, "good.example")
        for doc_id, lang in languages
    ]
    clean_texts = {doc_id: text for doc_id, text, *_ in rows}
    # The email address is synthetic test data.
    rows += [
        (100, "12345 " * 50, None, "good.example"),
        (
            101,
            f"{generate_text(101, 10, syllables['one'])} " * 9,
            "one",
            "good.example",
        ),
        (102, clean_texts[3], "one", "good.example"),
        (103, f"{clean_texts[4]} kalo", "one", "good.example"),
        (
            104,
            f"{generate_text(104, 900, syllables['one'])} someone@mail.example",
            "one",
            "good.example",
        ),
    ]
    result_df = corpus_pipeline.run(
        spark, write_table(documents(spark, rows), tmp_path), str(tmp_path / "out")
    )

    remaining_ids_by_stage = dict(
        zip(STAGES, [[101, 102, 103, 104], [102, 103, 104], [104], [104]])
    )
    for name, remaining_ids in remaining_ids_by_stage.items():
        stage_df = spark.read.parquet(str(tmp_path / "out" / name))
        assert stage_df.dtypes == documents(spark, []).dtypes
        assert rows_of(stage_df, "doc_id") == [
            (doc_id,) for doc_id in [*clean_texts, *remaining_ids]
        ]

    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    token_ids_by_doc = {}
    for doc_id, _, ids in rows_of(result_df, "doc_id", "piece", "ids"):
        token_ids_by_doc.setdefault(doc_id, []).extend(
            np.frombuffer(ids, "<u4").tolist()
        )
    expected = clean_texts | {
        104: f"{generate_text(104, 900, syllables['one'])} [EMAIL]"
    }
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in token_ids_by_doc.items()
    } == expected


@pytest.mark.parametrize("name", STAGES)
def test_stage_handles_edge_case_rows_and_extra_columns(spark, name):
    rows = [
        *[(None, text) for text in EDGE_CASE_TEXTS],
        (1, generate_text(1, 30_000), "one"),
        *[(2, generate_text(2, 50), "one")] * 2,
    ]
    df = with_clashing_columns(documents(spark, rows))
    result_df = STAGES[name](spark, df, "")
    assert name == "packing" or result_df.dtypes == df.dtypes
    assert {(1,), (2,)} <= set(rows_of(result_df, "doc_id"))


def test_failed_run_resumes_and_rejects_changed_input(spark, tmp_path):
    started_stages = []

    def make_stage(name):
        def run_stage(spark, docs_df, sf_dir):
            started_stages.append(name)
            return stored(docs_df).filter(
                "raise_error('made to fail')::boolean"
                if started_stages == ["one", "two"]
                else "true"
            )

        return name, run_stage

    df = documents(spark, [(1, "text")])
    output_dir = str(tmp_path / "out")
    run = partial(
        corpus_pipeline.run,
        spark,
        write_table(df, tmp_path),
        output_dir,
        [make_stage("one"), make_stage("two"), make_stage("end")],
    )
    # The first call determines which shared directory the session uses.
    shared_folder(spark)
    scratch_dir = Path(shared_folder(spark).removeprefix("file:"), "courselake")
    initial_paths = set(scratch_dir.glob("*"))
    with pytest.raises(Exception, match="made to fail"):
        run()
    assert rows_of(run()) == rows_of(run()) == rows_of(df)
    assert (
        started_stages == ["one", "two", "two", "end"]
        and set(scratch_dir.glob("*")) == initial_paths
    )

    df.write.mode("append").parquet(str(tmp_path / "documents.parquet"))
    with pytest.raises(ValueError, match="other documents"):
        run()


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_table(documents(spark, []), tmp_path)).count()
        == 0
    )


def test_job_runs_from_cli(spark, tmp_path):
    data_dir = write_table(documents(spark, [(1, "one"), (2, "two")]), tmp_path)
    output_dir = str(tmp_path / "shards")
    assert (
        main(
            ["document_shards", data_dir, "--shards", "2", "--output", output_dir],
            spark,
            JOBS,
        )
        == 0
    )
    assert rows_of(spark.read.parquet(output_dir), "shard", "slot") == [(0, 0), (1, 0)]
