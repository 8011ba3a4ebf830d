"""Store a tokenised corpus as flat binary files that a training job can memory-map.

The directory contains one part per ``doc_id`` range, plus a manifest:

    <part>.tokens    concatenated token ids, as little-endian uint16 or uint32
    <part>.offsets   each document's start offset plus the final end offset, as little-endian uint64
    <part>.arrow     each document's ``doc_id``, as an Arrow file
    manifest.json    the token dtype, and the ordered parts with their global document and token offsets

Each task attempt writes to a unique file name. The manifest is written last and lists only
successful attempts, so a lost executor leaves orphaned files at worst.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from itertools import chain
from typing import NamedTuple
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.arrays import to_binary_array
from courselake.llm.chunks import read_tokenizer_file
from courselake.llm.corpus import read_documents, sanitise_text
from courselake.llm.encoding import (
    BYTE_TOKENIZER,
    ID_TYPE,
    DocumentEncoder,
    broadcast_document_encoder,
)
from courselake.llm.tasks import prepare_session, slices
from courselake.sources.files import HadoopPath
from courselake.sources.scratch import unique_scratch_path

MANIFEST = "manifest.json"
OFFSET_TYPE = np.dtype("<u8")

# File system schemes supported by both Spark and pyarrow.
_SCHEMES = ("file", "hdfs", "s3", "s3a", "gs", "abfs", "abfss")
_DOC_IDS = pa.schema([("doc_id", pa.int64())])
_TOKENS_PER_BATCH = 1 << 20


class Part(NamedTuple):
    name: str
    documents: int
    tokens: int
    documents_before: int
    tokens_before: int


def write_token_files(
    documents_df: DataFrame, directory: str, *, tokenizer: str, end_id: int
) -> list[Part]:
    """Encode each ``text``, append ``end_id``, and write the ids to a shared directory in ``doc_id`` order.

    NULL or empty text encodes to just ``end_id``. Rows with duplicate ids are all written, ordered by
    text hash, and NULL ids sort last. Empty input produces a manifest with no parts. Other columns
    are ignored. Fails before doing any work if the directory already has a manifest, or if its file
    system is not supported by pyarrow, which writes the files.
    """
    spark = documents_df.sparkSession
    uri = HadoopPath(spark, directory).uri()
    manifest_path = HadoopPath(spark, f"{directory}/{MANIFEST}")
    if uri.partition(":")[0] not in _SCHEMES:
        raise ValueError(
            f"Token files cannot be written to {uri}; use one of {', '.join(_SCHEMES)}"
        )
    if manifest_path.exists():
        raise FileExistsError(manifest_path.uri())
    prepare_session(spark)
    encoder = broadcast_document_encoder(spark, tokenizer)
    max_token_id = max(
        DocumentEncoder(read_tokenizer_file(tokenizer)).largest_id, end_id
    )
    token_type = "<u2" if max_token_id < 1 << 16 else "<u4"

    def write_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is not None:
            name = f"{TaskContext.get().partitionId():08d}-{uuid4().hex}"
            counts = _write_part(
                chain([first_batch], batches),
                uri,
                name,
                encoder.get(),
                end_id,
                token_type,
            )
            yield pa.record_batch(
                [[value] for value in (name, *counts)], names=Part._fields[:3]
            )

    texts_df = documents_df.select(
        F.col("doc_id").cast("long"), sanitise_text().alias("text")
    )
    sorted_df = texts_df.orderBy(F.asc_nulls_last("doc_id"), F.xxhash64("text"))
    parts, documents_before, tokens_before = [], 0, 0
    for part_stats in sorted(
        sorted_df.mapInArrow(
            write_part, "name string, documents long, tokens long"
        ).collect()
    ):
        parts.append(Part(*part_stats, documents_before, tokens_before))
        documents_before += part_stats.documents
        tokens_before += part_stats.tokens
    manifest = {
        "token_type": token_type,
        "end_id": end_id,
        "parts": [part._asdict() for part in parts],
    }
    manifest_path.create_text(json.dumps(manifest))
    return parts


def read_token_files(spark: SparkSession, directory: str) -> DataFrame:
    """Return each document's ``doc_id``, global ``start`` offset, ``n_tokens``, and ``ids`` as 32-bit integers.

    Each part is read by one task. Files on a mounted file system are memory-mapped; files in a
    remote store use range reads.
    """
    prepare_session(spark)
    manifest = json.loads(HadoopPath(spark, f"{directory}/{MANIFEST}").read_text())
    uri = HadoopPath(spark, directory).uri()
    token_type = np.dtype(manifest["token_type"])
    broadcast_parts = spark.sparkContext.broadcast(
        [Part(**part) for part in manifest["parts"]]
    )

    def read_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part_index in batch["id"].to_pylist():
                yield from _read_part(
                    uri, broadcast_parts.value[part_index], token_type
                )

    n_parts = len(manifest["parts"])
    part_indices_df = spark.range(n_parts, numPartitions=max(n_parts, 1))
    return part_indices_df.mapInArrow(
        read_parts, "doc_id long, start long, n_tokens long, ids binary"
    )


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    if uri.startswith("file:"):
        return fs.LocalFileSystem(use_mmap=True), uri.removeprefix("file:")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_part(
    batches: Iterator[pa.RecordBatch],
    uri: str,
    name: str,
    encoder: DocumentEncoder,
    end_id: int,
    token_type: str,
) -> tuple[int, int]:
    filesystem, directory = _file_system(uri)
    filesystem.create_dir(directory)
    n_documents = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{directory}/{name}.tokens") as token_file,
        filesystem.open_output_stream(f"{directory}/{name}.offsets") as offset_file,
        filesystem.open_output_stream(f"{directory}/{name}.arrow") as id_file,
        pa.ipc.new_file(id_file, _DOC_IDS) as id_writer,
    ):
        offset_file.write(np.zeros(1, OFFSET_TYPE))
        for batch in batches:
            id_writer.write_batch(pa.record_batch([batch["doc_id"]], schema=_DOC_IDS))
            n_documents += batch.num_rows
            for texts in slices(batch["text"]):
                ids, offsets = encoder.encode(texts, end_id)
                token_file.write(ids.astype(token_type))
                offset_file.write((n_tokens + offsets[1:]).astype(OFFSET_TYPE))
                n_tokens += len(ids)
    return n_documents, n_tokens


def _read_part(uri: str, part: Part, token_type: np.dtype) -> Iterator[pa.RecordBatch]:
    filesystem, directory = _file_system(uri)
    with (
        filesystem.open_input_file(f"{directory}/{part.name}.tokens") as token_file,
        filesystem.open_input_file(f"{directory}/{part.name}.offsets") as offset_file,
        filesystem.open_input_file(f"{directory}/{part.name}.arrow") as id_file,
    ):
        offsets = np.frombuffer(offset_file.read_buffer(), OFFSET_TYPE).astype(np.int64)
        if (
            token_file.size() != part.tokens * token_type.itemsize
            or len(offsets) != part.documents + 1
        ):
            raise OSError(
                f"Part {part.name} does not have the size that the manifest states"
            )
        doc_ids = pa.ipc.open_file(id_file).read_all()["doc_id"].combine_chunks()
        batch_starts = np.flatnonzero(
            np.diff(offsets[1:] // _TOKENS_PER_BATCH, prepend=-1)
        ).tolist()
        for start, end in zip(batch_starts, [*batch_starts[1:], part.documents]):
            bounds = offsets[start : end + 1]
            ids = np.frombuffer(
                token_file.read_buffer((bounds[-1] - bounds[0]) * token_type.itemsize),
                token_type,
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[start:end],
                    "start": part.tokens_before + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": to_binary_array(ids.astype(ID_TYPE), bounds - bounds[0]),
                }
            )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = BYTE_TOKENIZER,
    end_id: int = 2,
) -> DataFrame:
    """Write the corpus as token files, then read back each document's offset, token count and checksum."""
    directory = output_dir or unique_scratch_path(spark, "tokens")
    write_token_files(
        read_documents(spark, data_dir), directory, tokenizer=tokenizer, end_id=end_id
    )
    return read_token_files(spark, directory).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )
