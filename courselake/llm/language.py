"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is split greedily into the longest phrases that occur in a language's reference text. The closer
the language, the longer the phrases and the fewer are needed. A suffix automaton of the reference
finds each longest match with one transition per byte, vectorised across thousands of passages.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from courselake.llm.arrays import flatten_strings, lengths_to_offsets, segment_sums
from courselake.llm.corpus import (
    nest_columns,
    let,
    read_documents,
    unnest_columns,
    sanitise_text,
)
from courselake.llm.tasks import sliced_udf

UNDETERMINED = "und"
MIN_SCORE = 0.65

# Maximum number of training passages per language. At this size an automaton takes about 2 MB.
SAMPLE_PASSAGES = 320
MAX_LANGUAGES = 200

# Texts are sampled and parsed in passages of this many bytes. Phrases never cross a passage boundary.
PASSAGE_BYTES = 256
# Approximate phrase length, in bytes, that any text matches by chance.
CHANCE_PHRASE_LENGTH = 2

_LETTER = r"\p{L}"
_PADDING, _SPACE = 0, ord(" ")
_LETTER_OR_SPACE = np.array(
    [byte if byte >= 0x80 or chr(byte).isalpha() else _SPACE for byte in range(256)],
    np.uint8,
)


@dataclass(frozen=True)
class SuffixAutomaton:
    """Edge list of the minimal automaton that matches every substring of a reference text, starting from state 0."""

    sources: np.ndarray
    symbols: np.ndarray
    targets: np.ndarray
    reference_length: int

    @classmethod
    def of(cls, reference: bytes) -> SuffixAutomaton:
        """Build the automaton using the online algorithm of Blumer et al. (1985)."""
        edges: list[dict[int, int]] = [{}]
        suffix_links, depths, last = [-1], [0], 0
        for symbol in reference:
            state, last = last, len(edges)
            edges.append({})
            suffix_links.append(0)
            depths.append(depths[state] + 1)
            while state >= 0 and symbol not in edges[state]:
                edges[state][symbol] = last
                state = suffix_links[state]
            if state < 0:
                continue
            suffix_links[last] = target = edges[state][symbol]
            if depths[target] > depths[state] + 1:
                clone = len(edges)
                edges.append(dict(edges[target]))
                suffix_links.append(suffix_links[target])
                depths.append(depths[state] + 1)
                suffix_links[last] = suffix_links[target] = clone
                while state >= 0 and edges[state][symbol] == target:
                    edges[state][symbol] = clone
                    state = suffix_links[state]
        edge_list = [
            (source, *edge)
            for source, outgoing in enumerate(edges)
            for edge in outgoing.items()
        ]
        sources, symbols, targets = np.array(edge_list, np.int32).reshape(-1, 3).T
        return cls(
            sources.copy(), symbols.astype(np.uint8), targets.copy(), len(reference)
        )

    @property
    def phrase_bits(self) -> float:
        """Bits needed to encode a phrase's position and length. Corrects the bias towards longer references."""
        return math.log2(self.reference_length * PASSAGE_BYTES)

    def count_phrases(self, passages: np.ndarray) -> np.ndarray:
        """Count the phrases in each column of bytes. A byte missing from the reference counts as one phrase."""
        alphabet = np.flatnonzero(np.bincount(self.symbols))
        width = len(alphabet) + 2
        byte_to_column = np.ones(256, np.int32)
        byte_to_column[_PADDING], byte_to_column[alphabet] = 0, np.arange(2, width)

        # A transition table entry is twice the next state's row offset, plus 1 if the byte starts a phrase.
        from_root = self.sources == 0
        transitions = 2 * width * self.targets
        restart = np.ones(width, np.int32)
        restart[0], restart[byte_to_column[self.symbols[from_root]]] = (
            0,
            transitions[from_root] + 1,
        )
        table = np.tile(restart, self.targets.max() + 1)
        table[self.sources * width + byte_to_column[self.symbols]] = (
            transitions + from_root
        )

        entries, phrase_counts = np.zeros((2, passages.shape[1]), np.int32)
        for symbols in passages:
            entries = table.take((entries >> 1) + byte_to_column.take(symbols))
            phrase_counts += entries & 1
        return phrase_counts


LanguageModel = Mapping[str, SuffixAutomaton]


def train_language_model(
    labelled: DataFrame,
    *,
    sample_passages: int = SAMPLE_PASSAGES,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Build one automaton per ``lang`` from at most ``sample_passages`` passages sampled across its texts.

    Passages are hashed into that many buckets, and each bucket keeps the one with the smallest hash.
    Sampling is therefore distributed and unaffected by row order or duplicates. Unlabelled rows and
    passages without a letter are ignored; empty input gives an empty model. Raises ``ValueError`` if
    there are more than ``max_languages`` labels.
    """

    def split_into_passages(content: Column) -> Column:
        starts = F.sequence(F.lit(1), F.length(content), F.lit(PASSAGE_BYTES))
        return F.transform(
            starts,
            lambda start: F.substring(content, start, PASSAGE_BYTES).cast("string"),
        )

    passages = (
        labelled.filter(F.col("lang").isNotNull() & (F.col("text") != ""))
        .select(
            "lang",
            F.explode(let(F.col("text").cast("binary"), split_into_passages)).alias(
                "passage"
            ),
        )
        .filter(F.col("passage").rlike(_LETTER))
    )
    passage_hash = F.xxhash64("passage")
    bucket = F.pmod(passage_hash, F.lit(sample_passages))
    sample = passages.groupBy(bucket, "lang").agg(
        F.min_by("passage", passage_hash).alias("passage")
    )
    reference = sanitise_text(F.array_join(F.sort_array(F.collect_set("passage")), " "))
    references = (
        sample.groupBy("lang").agg(reference).orderBy("lang").take(max_languages + 1)
    )
    if len(references) > max_languages:
        raise ValueError(f"The labels name more than {max_languages} languages")
    return {
        lang: SuffixAutomaton.of(_normalise_texts(pa.array([text]))[0].tobytes())
        for lang, text in references
    }


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the language with the lowest parsing cost for the full ``text``, and a ``score`` in [0, 1].

    The score is a softmax over negated phrase counts: each phrase saved over another language
    multiplies the odds by e. It includes a chance baseline, so gibberish and unknown scripts score
    near 0. Ties go to the smallest label. A text that is NULL or has no letter gets ``und`` with
    score 0, as does every text if the model is empty. Rows are classified independently, and repeated
    lines are not deduplicated. Empty input gives empty output. Existing ``lang_pred`` and ``score``
    columns are replaced.
    """
    predicted = nest_columns(
        documents, prediction=_predict_language(documents.sparkSession, model)
    )
    return unnest_columns(predicted.select("row", "prediction.*"), "lang_pred", "score")


def drop_unidentified(
    documents: DataFrame, model: LanguageModel, min_score: float = MIN_SCORE
) -> DataFrame:
    """Keep rows whose language score exceeds ``min_score``. With an empty model, keep all rows containing a letter."""
    if not model:
        return documents.filter(F.col("text").rlike(_LETTER))
    return documents.filter(
        _predict_language(documents.sparkSession, model)["score"] > min_score
    )


def _predict_language(spark: SparkSession, model: LanguageModel) -> Column:
    broadcast_model = spark.sparkContext.broadcast(dict(sorted(model.items())))

    def predict_batch(texts: pa.Array) -> pa.StructArray:
        labels = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        if broadcast_model.value and has_letter.any():
            labels[has_letter], scores[has_letter] = _classify_texts(
                texts.filter(has_letter), broadcast_model.value
            )
        return pa.StructArray.from_arrays(
            [pa.array(labels, pa.string()), scores], ["lang_pred", "score"]
        )

    return sliced_udf(predict_batch, "lang_pred string, score double")(sanitise_text())


def _classify_texts(
    texts: pa.Array, model: LanguageModel
) -> tuple[np.ndarray, np.ndarray]:
    data, lengths = _normalise_texts(texts)
    passages, offsets = _split_passages(data, lengths)
    costs = np.array([[automaton.phrase_bits] for automaton in model.values()])
    phrase_counts = np.array(
        [
            segment_sums(automaton.count_phrases(passages), offsets)
            for automaton in model.values()
        ]
    )
    normalised = phrase_counts * costs / costs.mean()
    log_evidence = np.logaddexp.reduce(
        -np.vstack([normalised, lengths / CHANCE_PHRASE_LENGTH])
    )
    return np.array(list(model), object)[normalised.argmin(axis=0)], np.exp(
        -normalised.min(axis=0) - log_evidence
    )


def _normalise_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase non-empty texts and collapse runs of ASCII non-letters to one space. Return the bytes and lengths."""
    data, offsets = flatten_strings(pc.utf8_lower(texts))
    data = _LETTER_OR_SPACE[data]
    keep_mask = data != _SPACE
    keep_mask[1:] |= data[:-1] != _SPACE
    keep_mask[offsets[:-1]] = True
    return data[keep_mask], np.add.reduceat(keep_mask, offsets[:-1], dtype=np.int32)


def _split_passages(
    data: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into padded columns of ``PASSAGE_BYTES`` bytes. Return the matrix and each text's column offset."""
    offsets = lengths_to_offsets(-(-lengths // PASSAGE_BYTES))
    passage_lengths = np.full(offsets[-1], PASSAGE_BYTES)
    passage_lengths[offsets[1:] - 1] = (lengths - 1) % PASSAGE_BYTES + 1
    passages = np.full((len(passage_lengths), PASSAGE_BYTES), _PADDING, np.uint8)
    passages[np.arange(PASSAGE_BYTES) < passage_lengths[:, None]] = data
    return np.ascontiguousarray(passages.T), offsets


def document_languages(
    spark: SparkSession,
    data_dir: str,
    sample_passages: int = SAMPLE_PASSAGES,
    max_languages: int = MAX_LANGUAGES,
) -> DataFrame:
    """Predict every document's language. A quarter are ``held_out`` from training to measure accuracy."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4
    documents = read_documents(spark, data_dir).select(
        "doc_id", "text", "lang", fold.eqNullSafe(2).alias("held_out")
    )
    train_df = documents.filter(~F.col("held_out"))
    model = train_language_model(
        train_df, sample_passages=sample_passages, max_languages=max_languages
    )
    return identify_languages(documents.drop("lang"), model).drop("text")
