"""CLI entry point for the corpus jobs: ``python -m courselake.llm --help``."""

from __future__ import annotations

from courselake.cli import main
from courselake.llm.bpe import bpe_round_trip
from courselake.llm.collocations import top_collocations
from courselake.llm.language import document_languages
from courselake.llm.minhash import near_duplicate_groups
from courselake.llm.packing import packed_pieces
from courselake.llm.pii import personal_data_report
from courselake.llm.quality import quality_verdicts
from courselake.llm.search import nearest_embeddings
from courselake.llm.sharding import document_shards
from courselake.llm.substrings import repeated_passage_report
from courselake.llm.token_files import token_file_index
from courselake.llm.trie import conversation_prefixes
from courselake.llm.unigram import unigram_token_counts

JOBS = (
    document_languages,
    quality_verdicts,
    near_duplicate_groups,
    repeated_passage_report,
    personal_data_report,
    unigram_token_counts,
    bpe_round_trip,
    packed_pieces,
    token_file_index,
    document_shards,
    nearest_embeddings,
    top_collocations,
    conversation_prefixes,
)

if __name__ == "__main__":
    raise SystemExit(main(jobs=JOBS))
