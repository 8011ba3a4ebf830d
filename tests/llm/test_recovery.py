"""Verify that operators that shuffle return the same rows with broadcast joins disabled and simulated executor loss."""

from __future__ import annotations

import pytest

import corpus_pipeline
from courselake.llm.collocations import top_collocations
from courselake.llm.minhash import near_duplicate_groups
from courselake.llm.packing import packed_pieces
from courselake.llm.quality import quality_verdicts
from courselake.llm.search import nearest_embeddings
from courselake.llm.sharding import document_shards
from courselake.llm.substrings import repeated_passage_report
from courselake.llm.token_files import token_file_index
from courselake.llm.trie import conversation_prefixes
from courselake.operators.joins import BROADCAST_LIMIT_CONF_KEY
from courselake.sources import scratch
from tests.llm.corpora import documents, generate_text, write_table
from tests.support import rows_of
from tests.test_recovery import simulate_executor_loss

JOBS = [
    near_duplicate_groups,
    packed_pieces,
    document_shards,
    token_file_index,
    nearest_embeddings,
    quality_verdicts,
    conversation_prefixes,
    top_collocations,
    repeated_passage_report,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    rows = [
        (doc_id, generate_text(doc_id % 7, 300 + doc_id), "en", f"source{doc_id % 3}")
        for doc_id in range(60)
    ]
    docs_df = documents(spark, rows)
    corpus_dir = tmp_path_factory.mktemp("corpus")
    write_table(
        docs_df.selectExpr(
            "doc_id AS vec_id", "array(sin(doc_id), cos(doc_id)) AS embedding"
        ),
        corpus_dir,
        "embeddings",
    )
    # These chat turns are synthetic test data.
    turns_df = docs_df.selectExpr(
        "doc_id % 21 AS conv_id",
        "doc_id AS turn",
        "lang AS role",
        "left(text, 9) AS text",
    )
    write_table(turns_df, corpus_dir, "conversations")
    return write_table(docs_df, corpus_dir)


@pytest.mark.parametrize("job", JOBS)
def test_job_recovers_from_shuffle_output_loss_before_each_write(
    spark, data_dir, monkeypatch, configure, job
):
    expected = rows_of(job(spark, data_dir))
    original_write = scratch._written
    configure(
        {BROADCAST_LIMIT_CONF_KEY: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    )

    def write_after_executor_loss(*args):
        simulate_executor_loss(spark)
        return original_write(*args)

    monkeypatch.setattr(scratch, "_written", write_after_executor_loss)
    result_df = job(spark, data_dir)
    simulate_executor_loss(spark)
    assert rows_of(result_df) == expected != []
