"""Pipeline that turns raw documents into packed training sequences.

Each stage writes Parquet that the next stage reads, so executor loss recomputes at most part of one
stage, interrupted runs can resume, and intermediate outputs can be inspected. The first four stages
preserve all input columns, including extra columns with any name. Packing ignores the extra columns.

Empty input produces empty output, and texts are never truncated. NULLs in columns other than ``text``
do not cause a row to be dropped. Duplicate rows are processed identically, except that near-duplicate
removal keeps only one of them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import count

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.corpus import read_documents
from courselake.llm.language import (
    MAX_LANGUAGES,
    drop_unidentified,
    train_language_model,
)
from courselake.llm.minhash import drop_near_duplicates
from courselake.llm.packing import split_into_pieces, pack_pieces
from courselake.llm.pii import redact_documents
from courselake.llm.quality import drop_low_quality
from courselake.sources.files import HadoopPath, literal
from courselake.sources.scratch import unique_scratch_path, stored_temporarily

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    max_languages: int = MAX_LANGUAGES,
) -> DataFrame:
    """Drop texts that are NULL, contain no letters, or do not confidently match a labelled corpus language."""
    return drop_unidentified(
        docs, train_language_model(docs, max_languages=max_languages)
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that fail a quality rule (including NULL and empty texts) and all texts from mostly failing sources."""
    return drop_low_quality(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts at 80% five-word shingle similarity, keeping the row with the smallest id per cluster."""
    return drop_near_duplicates(docs)


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with placeholders. No rows are dropped, and NULL text stays NULL."""
    return redact_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per piece with its position and token ids. NULL or empty text yields only the EOS token."""
    packed_df = pack_pieces(split_into_pieces(docs))
    checksum = F.crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id", "piece", "start", "length", checksum, "sequence_id", "offset", "ids"
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_rules", keep_good_quality),
    ("near_dedup", keep_one_of_each),
    ("pii", redact_personal_data),
    ("packing", pack_sequences),
]


def run(
    spark: SparkSession,
    sf_dir: str,
    output_dir: str | None = None,
    stages: Sequence[tuple[str, Stage]] = STAGES,
) -> DataFrame:
    """Run the stages on the documents in ``sf_dir``, writing each result to ``<output_dir>/<name>``.

    When a stage completes, a ``<name>.done`` marker records its output directory and input fingerprint.
    Reruns skip completed stages and raise ``ValueError`` if the input has changed. Partial output from
    a crash is left in place, and retries write to ``<name>-2`` and so on. To customise stage parameters,
    pass ``stages`` with those arguments already bound.
    """
    base_dir = output_dir or unique_scratch_path(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in stages:
        marker = HadoopPath(spark, f"{base_dir}/{name}.done")
        input_fingerprint = _fingerprint_input_files(docs)
        if not marker.exists():
            candidate_dirs = (
                name if attempt == 1 else f"{name}-{attempt}" for attempt in count(1)
            )
            attempt_dir = next(
                path
                for path in candidate_dirs
                if not HadoopPath(spark, f"{base_dir}/{path}").exists()
            )
            with stored_temporarily(spark):
                stage(spark, docs, sf_dir).write.parquet(f"{base_dir}/{attempt_dir}")
            marker.create_text(f"{attempt_dir}\n{input_fingerprint}")
        stage_dir, saved_fingerprint = marker.read_text().splitlines()
        if saved_fingerprint != input_fingerprint:
            raise ValueError(
                f"{base_dir}/{stage_dir} was made from other documents; choose a new output folder"
            )
        docs = spark.read.parquet(literal(f"{base_dir}/{stage_dir}"))
    return docs


def _fingerprint_input_files(docs: DataFrame) -> str:
    """Hash the path, size and modification time of the input files without reading any data columns."""
    metadata = docs.metadataColumn("_metadata")
    file_hash = F.xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return str(
        docs.select(file_hash.alias("version"))
        .distinct()
        .agg(F.bit_xor("version"))
        .first()[0]
    )
