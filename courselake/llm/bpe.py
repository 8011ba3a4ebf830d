"""Byte-level BPE encoding and decoding, with token ids identical to those of the ``tokenizers`` library.

The library is used only to load the file's normaliser and pre-tokenizer, so that both implementations
agree on every Unicode character. Merges are applied by ``merges.MergeTable``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from courselake.llm.arrays import flatten_lists, to_list_array, lengths_to_offsets
from courselake.llm.chunks import ChunkCache, between_words, read_tokenizer_file
from courselake.llm.corpus import read_documents, sanitise_text
from courselake.llm.encoding import are_added_tokens_chunk_safe
from courselake.llm.merges import MergeTable
from courselake.llm.tasks import WorkerModel, sliced_udf

WORD_TOKENIZER = "word_bpe_49k.json"

_IDS_PER_SLICE = 1 << 20

# Byte-level vocabularies map printable bytes to themselves and the rest to consecutive code points from U+0100.
_PRINTABLE = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_BYTE_OF = {byte: byte for byte in _PRINTABLE} | dict(
    enumerate(sorted(set(range(256)) - set(_PRINTABLE)), 256)
)

# Covers every kind of chunk boundary. Must pre-tokenise identically whether concatenated or chunk by chunk.
_PROBE_CHUNKS = (
    "It's",
    " here",
    ",",
    "  isn't",
    " it",
    ".",
    "\n\n12",
    " é",
    " \t(end)",
    "\n",
)


class BytePairCodec:
    """Column functions for one tokenizer file. All are scalar, so the row count and other columns are unaffected."""

    def __init__(self, spark: SparkSession, tokenizer: str = WORD_TOKENIZER):
        self._vocabulary = WorkerModel(
            spark, BytePairVocabulary, read_tokenizer_file(tokenizer)
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text to token ids without adding special tokens, truncating or padding. NULL yields an empty array."""
        vocabulary = self._vocabulary

        def encode_texts(texts: pa.Array) -> pa.ListArray:
            return vocabulary.get().encode(texts)

        return sliced_udf(encode_texts, "array<int>")(sanitise_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode ids, keeping special tokens and skipping NULL or unknown ids. A NULL array yields an empty string."""
        vocabulary = self._vocabulary

        def decode_ids(ids: pa.ListArray) -> pa.StringArray:
            return vocabulary.get().decode(ids)

        return sliced_udf(decode_ids, "string", _IDS_PER_SLICE)(
            F.coalesce(ids, F.array())
        )

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the token ``ids`` and ``decoded`` text, using one Python UDF call instead of two."""
        vocabulary = self._vocabulary

        def encode_and_decode(texts: pa.Array) -> pa.StructArray:
            ids = vocabulary.get().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, vocabulary.get().decode(ids)], ["ids", "decoded"]
            )

        return sliced_udf(encode_and_decode, "ids array<int>, decoded string")(
            sanitise_text(text)
        )


class BytePairVocabulary:
    """Worker-side representation of a tokenizer file. Rejects unsupported configurations."""

    def __init__(self, tokenizer_json: bytes):
        config = json.loads(tokenizer_json)
        model = config["model"]
        tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {"type": "BPE", "vocab": {}, "merges": []}})
        )
        self._normaliser = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._decoder = (config["decoder"] or {}).get("type")
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._check_supported(config)

        vocab = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        id_to_token = {
            token_id: token for token, token_id in (vocab | self._added).items()
        }
        self._tokens = pa.array(
            map(id_to_token.get, range(max(id_to_token) + 1)), pa.string()
        )
        self._inner_symbols, self._last_symbols = np.zeros(
            (2, max(_BYTE_OF) + 1), np.int64
        )
        for code_point in _BYTE_OF:
            self._inner_symbols[code_point] = vocab[chr(code_point)]
            self._last_symbols[code_point] = vocab[chr(code_point) + suffix]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        merges = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self.merges = MergeTable(merges, len(self._tokens))
        self._cache = ChunkCache(between_words, self._encode_chunks)

    def _check_supported(self, config: dict) -> None:
        model = config["model"]
        if not (
            model["type"] == "BPE"
            and not any(
                model.get(name)
                for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
            )
            and "ByteLevel" in json.dumps(config["pre_tokenizer"])
            and self._decoder in (None, "ByteLevel")
            and are_added_tokens_chunk_safe(config)
            and not (
                self._normaliser
                and any(token["normalized"] for token in config["added_tokens"])
            )
            and list(self._words("".join(_PROBE_CHUNKS)))
            == [word for chunk in _PROBE_CHUNKS for word in self._words(chunk)]
        ):
            raise ValueError(
                "Only byte-level BPE tokenizers that split words at white space are supported"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        chunk_ids, chunk_offsets = self._cache(texts)
        ids, offsets = flatten_lists(chunk_ids)
        return to_list_array(ids, offsets[chunk_offsets])

    def _words(self, chunk: str) -> Iterator[str | int]:
        """Pre-tokenise a chunk, yielding words in the byte-level alphabet and the ids of any added tokens."""
        for index, part in enumerate(self._added_pattern.split(chunk)):
            if index % 2:
                yield self._added[part]
            else:
                normalised = (
                    self._normaliser.normalize_str(part) if self._normaliser else part
                )
                yield from (
                    word for word, _ in self._splitter.pre_tokenize_str(normalised)
                )

    def _encode_chunks(self, chunks: pa.StringArray) -> pa.ListArray:
        word_to_code: dict[str | int, int] = {}
        chunk_codes = [
            [
                word_to_code.setdefault(word, len(word_to_code))
                for word in self._words(chunk)
            ]
            for chunk in chunks.to_pylist()
        ]
        # Treat each added token as a single-symbol word whose symbol is its token id.
        added_ids = {
            code: word for word, code in word_to_code.items() if isinstance(word, int)
        }
        words = [word if isinstance(word, str) else "!" for word in word_to_code]
        offsets = lengths_to_offsets(np.fromiter(map(len, words), np.int64))
        code_points = np.frombuffer("".join(words).encode("utf-16-le"), "<u2")
        symbols = self._inner_symbols[code_points]
        symbols[offsets[1:] - 1] = self._last_symbols[code_points[offsets[1:] - 1]]
        symbols[offsets[list(added_ids)]] = list(added_ids.values())

        codes, code_offsets = flatten_lists(pa.array(chunk_codes, pa.list_(pa.int32())))
        ids, id_offsets = flatten_lists(
            self.merges.encode(symbols, offsets).take(codes)
        )
        return to_list_array(ids, id_offsets[code_offsets])

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode token ids to text. If no decoder is configured, join the raw vocabulary tokens with spaces."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        offsets = ids.offsets.to_numpy()
        has_token = self._tokens.is_valid().to_numpy(zero_copy_only=False)
        in_vocab = (
            (flat_ids >= 0)
            & (flat_ids < len(has_token))
            & has_token.take(flat_ids, mode="clip")
        )
        flat_ids = flat_ids[in_vocab]
        offsets = lengths_to_offsets(in_vocab)[offsets - offsets[0]]
        if self._decoder is None:
            return pc.binary_join(
                to_list_array(self._tokens.take(flat_ids), offsets), " "
            )
        byte_strings = pc.binary_join(
            to_list_array(self._token_bytes.take(flat_ids), offsets), b""
        )
        return pa.array(
            [raw.decode(errors="replace") for raw in byte_strings.to_pylist()],
            pa.string(),
        )

    @cached_property
    def _token_bytes(self) -> pa.BinaryArray:
        def token_to_bytes(token: str) -> bytes:
            is_byte_level = all(ord(char) in _BYTE_OF for char in token)
            return (
                token.translate(_BYTE_OF).encode("latin-1")
                if is_byte_level
                else token.encode()
            )

        return pa.array(
            map(token_to_bytes, self._tokens.fill_null("").to_pylist()), pa.binary()
        )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer: str = WORD_TOKENIZER
) -> DataFrame:
    """Encode and decode each document, returning its token count and SHA-256 digests of the ids and decoded text.

    Emits one row per input row, so duplicates are kept and empty input stays empty. Other columns are ignored.
    """
    round_trip = BytePairCodec(spark, tokenizer).round_trip("text")
    results = (
        read_documents(spark, data_dir)
        .select("doc_id", round_trip.alias("coded"))
        .select("doc_id", "coded.*")
    )
    return results.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
