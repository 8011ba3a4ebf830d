"""Count unigram tokens without materialising them.

Aho-Corasick finds every vocabulary piece in a text, ordered by end position. The Viterbi pass then
tracks only the best score and its token count at each position, so no lattice or backtracking is
needed. The rules match the ``tokenizers`` unigram model:

- ties are broken in favour of the path whose last piece starts earliest;
- a character that is not itself a piece is unknown, and scores 10 below the lowest-scoring piece;
- unknown characters count as one token per UTF-8 byte with byte fallback, otherwise one per consecutive run.

The ``sentencepiece`` library uses the same rules, but accumulates its score in single precision.
Ties then depend on all preceding text, so its counts cannot be computed per word and summed.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import partial

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from sentencepiece import SentencePieceProcessor

from courselake.llm.arrays import segment_sums
from courselake.llm.chunks import ChunkCache, read_tokenizer_file
from courselake.llm.corpus import read_documents, sanitise_text
from courselake.llm.tasks import WorkerModel, sliced_udf

PIECE_MODEL = "piece_bpe_32k.model"
SPACE_MARK = "▁"
UNKNOWN_PENALTY = 10.0
# Above this magnitude, ``sentencepiece`` 0.2.3 recentres its running score on 0 to regain precision.
MAX_RUNNING_SCORE = 100_000

# (end index, (piece length, score)). Length 0 marks an unknown character.
Match = tuple[int, tuple[int, float]]


class UnigramCounter:
    """Counts the tokens in each text's best segmentation, after ``normalise`` has added the space markers."""

    def __init__(
        self,
        scores: Mapping[str, float],
        *,
        byte_fallback: bool,
        normalise: Callable[[str], str],
        single_precision: bool = False,
    ):
        score_type = np.float32 if single_precision else float
        scores = {
            piece.replace(SPACE_MARK, " "): score_type(score)
            for piece, score in scores.items()
        }
        self._byte_fallback = byte_fallback
        self._normalise = normalise
        self._single_precision = single_precision
        self._unknown_score = min(scores.values()) - UNKNOWN_PENALTY
        self._characters = frozenset(piece for piece in scores if len(piece) == 1)
        self._pieces = ahocorasick.Automaton()
        for piece, score in scores.items():
            self._pieces.add_word(piece, (len(piece), score))
        self._pieces.make_automaton()
        # Words can be counted independently only if every segmentation splits at word boundaries.
        can_split_words = " " in self._characters and not any(
            re.search("[^ ] ", piece) for piece in scores
        )
        self._cache = ChunkCache(
            (
                _split_before_spaces
                if can_split_words and not single_precision
                else _no_splits
            ),
            self._count_chunks,
        )

    @classmethod
    def from_sentencepiece(
        cls, model_proto: bytes, single_precision: bool = False
    ) -> UnigramCounter:
        """Build a counter from a serialised SentencePiece model's non-special pieces, scores and normaliser."""
        model = SentencePieceProcessor(model_proto=model_proto)
        ids = range(model.get_piece_size())
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        normal_ids = [
            piece_id
            for piece_id in ids
            if not any(check(piece_id) for check in special_checks)
        ]
        scores = {
            model.id_to_piece(piece_id): model.get_score(piece_id)
            for piece_id in normal_ids
        }
        has_byte_pieces = any(map(model.is_byte, ids))
        return cls(
            scores,
            byte_fallback=has_byte_pieces,
            normalise=model.normalize,
            single_precision=single_precision,
        )

    def count(self, texts: pa.Array) -> pa.Int64Array:
        normalised = pa.array(map(self._normalise, texts.to_pylist()), pa.string())
        counts, offsets = self._cache(pc.replace_substring(normalised, SPACE_MARK, " "))
        return pa.array(segment_sums(counts.to_numpy(), offsets))

    def _count_chunks(self, chunks: pa.StringArray) -> pa.Int32Array:
        return pa.array(map(self._viterbi, chunks.to_pylist()), pa.int32())

    def _viterbi(self, chunk: str) -> int:
        # Matches with the same end arrive longest first, so keeping the first best match implements the tie-break.
        matches = self._pieces.iter(chunk)
        if not self._characters.issuperset(chunk):
            unknown_matches = [
                (i, (0, self._unknown_score))
                for i, char in enumerate(chunk)
                if char not in self._characters
            ]
            matches = sorted([*matches, *unknown_matches], key=lambda match: match[0])
        # Index i covers the prefix up to and including character i. Index -1 is the empty prefix.
        best_scores = [-math.inf] * len(chunk) + [0.0]
        counts = [0] * (len(chunk) + 1)
        unknown_ends = set()
        if self._single_precision:
            matches = _iter_matches_with_recentring(matches, best_scores)
        for end, (length, score) in matches:
            prev_end = end - (length or 1)
            if best_scores[prev_end] + score > best_scores[end]:
                best_scores[end] = best_scores[prev_end] + score
                if length:
                    counts[end] = counts[prev_end] + 1
                else:
                    unknown_char = chunk[end].replace(" ", SPACE_MARK)
                    increment = (
                        len(unknown_char.encode())
                        if self._byte_fallback
                        else prev_end not in unknown_ends
                    )
                    counts[end] = counts[prev_end] + increment
                    unknown_ends.add(end)
        return counts[len(chunk) - 1]


def _iter_matches_with_recentring(
    matches: Iterable[Match], best_scores: list[float]
) -> Iterator[Match]:
    """Yield matches by start position, recentring active scores in place when the running score grows too large."""
    frontier = 0
    for end, (length, score) in sorted(
        matches, key=lambda match: match[0] - (match[1][0] or 1)
    ):
        prev_end = end - (length or 1)
        if abs(shift := best_scores[prev_end]) > MAX_RUNNING_SCORE:
            best_scores[prev_end:frontier] = [
                running_score - shift
                for running_score in best_scores[prev_end:frontier]
            ]
        frontier = max(frontier, end + 1)
        yield end, (length, score)


def _split_before_spaces(data: np.ndarray) -> np.ndarray:
    split_mask = data == ord(" ")
    split_mask[1:] &= data[:-1] != ord(" ")
    return split_mask


def _no_splits(data: np.ndarray) -> np.ndarray:
    return np.zeros(len(data), bool)


def count_tokens(
    spark: SparkSession,
    text: Column | str,
    tokenizer: str = PIECE_MODEL,
    *,
    single_precision: bool = False,
) -> Column:
    """Return the token count of the full text, using the pieces and scores of a SentencePiece model file.

    For a unigram model the count matches ``tokenizers``. With ``single_precision`` it matches
    ``sentencepiece``, but is slower because per-word counts cannot be cached. Other model types are
    treated as unigram vocabularies, so the result is not their native count. NULL or empty text returns 0.
    Values are counted independently, so duplicate rows, other columns and empty tables are unaffected.
    """
    counter_factory = partial(
        UnigramCounter.from_sentencepiece, single_precision=single_precision
    )
    counter = WorkerModel(spark, counter_factory, read_tokenizer_file(tokenizer))

    def count_pieces(texts: pa.Array) -> pa.Int64Array:
        return counter.get().count(texts)

    return sliced_udf(count_pieces, "long")(sanitise_text(text))


def unigram_token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = PIECE_MODEL,
    *,
    single_precision: bool = False,
) -> DataFrame:
    """Return each document's unigram token count, with its source and language for aggregating token budgets."""
    n_tokens = count_tokens(spark, "text", tokenizer, single_precision=single_precision)
    return read_documents(spark, data_dir).select(
        "doc_id", n_tokens.alias("n_tokens"), "source", "lang"
    )
