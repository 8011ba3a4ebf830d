"""Document encoding with the ``tokenizers`` library, for the operators that pack and store token ids."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from courselake.llm.arrays import (
    to_binary_array,
    flatten_strings,
    flatten_lists,
    to_list_array,
    lengths_to_offsets,
)
from courselake.llm.chunks import ChunkCache, between_words, read_tokenizer_file
from courselake.llm.tasks import WorkerModel

BYTE_TOKENIZER = "byte_bpe_50k.json"

# Storage dtype of token ids in binary columns.
ID_TYPE = np.dtype("<u4")

_CHUNKS_PER_CALL = 128


class DocumentEncoder:
    """Encodes texts as ``tokenizers`` does with ``add_special_tokens=False``, without truncation or padding.

    Plain byte-level tokenizers use the chunk cache, which is several times faster.
    """

    def __init__(self, tokenizer_json: bytes):
        self._tokenizer = Tokenizer.from_buffer(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.largest_id = max(vocabulary.values())
        self._token_bytes = np.zeros(self.largest_id + 1, np.int32)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        is_cacheable = _is_plain_byte_level(json.loads(tokenizer_json))
        self._cache = (
            ChunkCache(between_words, self._encode_chunks) if is_cacheable else None
        )

    def encode(self, texts: pa.Array, eos_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``eos_id`` appended to each text, and the per-text offsets."""
        if self._cache:
            chunk_ids, chunk_offsets = self._cache(texts)
            ids, offsets = flatten_lists(chunk_ids)
            offsets = offsets[chunk_offsets]
        else:
            ids, offsets = flatten_lists(self._encode_whole(texts))
        return np.insert(ids, offsets[1:], eos_id).astype(
            ID_TYPE, copy=False
        ), offsets + np.arange(len(offsets))

    def _encode_whole(self, texts: pa.Array) -> pa.ListArray:
        # Encode one text per call: the library would parallelise a larger batch across cores allocated to other tasks.
        encode = self._tokenizer.encode_batch_fast
        ids = [
            encode([text], add_special_tokens=False)[0].ids
            for text in texts.to_pylist()
        ]
        return pa.array(ids, pa.list_(pa.uint32()))

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        """Encode chunks, concatenating adjacent ones into one call where the tokenizer would split them anyway."""
        data, offsets = flatten_strings(chunks)
        is_batch_start = ~np.append(between_words(data), False)[offsets]
        is_batch_start[::_CHUNKS_PER_CALL] = True
        ids, _ = flatten_lists(
            self._encode_whole(
                to_binary_array(data, offsets[is_batch_start]).cast(pa.string())
            )
        )
        return to_list_array(
            ids, np.searchsorted(lengths_to_offsets(self._token_bytes[ids]), offsets)
        )


def broadcast_document_encoder(
    spark: SparkSession, tokenizer: str
) -> WorkerModel[DocumentEncoder]:
    return WorkerModel(spark, DocumentEncoder, read_tokenizer_file(tokenizer))


def are_added_tokens_chunk_safe(config: dict) -> bool:
    """Return whether every added token fits within one chunk and matches regardless of the surrounding text."""
    return not any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or set(token["content"]) & set(" \n.,")
        for token in config["added_tokens"]
    )


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer uses the standard split pattern and maps each token character to one input byte."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(
            model.get(name)
            for name in ("continuing_subword_prefix", "end_of_word_suffix", "dropout")
        )
        and sum(len(token) == 1 for token in model["vocab"]) >= 256
        and are_added_tokens_chunk_safe(config)
        and all(token["content"].isascii() for token in config["added_tokens"])
    )
