"""One step of dynamic itemset counting within a task: find the active candidate phrases and count them."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from courselake.llm.arrays import (
    EncodedWords,
    to_binary_array,
    flatten_strings,
    parent_indices,
    split_words,
)
from courselake.llm.hashing import hash_phrases, hash_strings, hash_words
from courselake.llm.phrase_blocks import (
    COUNTS_SCHEMA,
    FAN_OUT,
    pack_counts,
    run_offsets,
)
from courselake.llm.tasks import Columns

UNSCHEDULED = 255

_PIECE_DELIMITERS = b".,;:!?\n\v\f\r"
_BYTE_NORMALISATION_TABLE = np.frombuffer(
    bytes.maketrans(_PIECE_DELIMITERS, b"\n" * len(_PIECE_DELIMITERS)).lower(), np.uint8
)


@dataclass
class PhraseSchedule:
    """Schedules each phrase for counting in the ``shards`` steps after both its subphrases reach the threshold.

    There are too many phrases to broadcast, so each length has a fixed-size table, similar to a Bloom
    filter. A phrase hashes to two slots, and each slot stores the first step at which any of its phrases
    reached the threshold. Collisions may activate a phrase early or unnecessarily. Slots are write-once,
    however, so an active phrase is counted for exactly one cycle and no frequent phrase is missed.
    """

    shards: int
    max_words: int
    slots: int
    reached: dict[int, np.ndarray] = field(default_factory=dict)
    last_reached: dict[int, int] = field(default_factory=lambda: {0: -1})

    def __post_init__(self) -> None:
        if (
            min(self.shards, self.max_words, self.slots) < 1
            or self.shards * self.max_words > UNSCHEDULED
        ):
            raise ValueError(
                f"shards, max_words and slots must be positive, and shards * max_words at most {UNSCHEDULED}"
            )

    def record(self, length: int, slots: np.ndarray, step: int) -> None:
        """Record that the phrases hashing to ``slots`` reached the threshold at ``step``."""
        if length not in self.reached:
            self.reached[length] = np.full(self.slots, UNSCHEDULED, np.uint8)
        table = self.reached[length]
        if len(new_slots := slots[table[slots] == UNSCHEDULED]):
            table[new_slots], self.last_reached[length] = step, step

    def lengths_at(self, step: int) -> list[int]:
        """Return the phrase lengths with active candidates at ``step``. Single words start in the first step."""
        return sorted(
            length + 1
            for length, last_step in self.last_reached.items()
            if step <= last_step + self.shards
        )

    def last_steps(self, hashes: np.ndarray, length: int) -> np.ndarray:
        """Return the final counting step for the phrase starting at each position in the word ``hashes``."""
        if length == 1:
            return np.full(len(hashes), self.shards - 1, np.int16)
        steps_a, steps_b = (
            self.reached[length - 1].take(slots)
            for slots in _hash_to_slots(hashes, length - 1, self.slots)
        )
        reached_at = np.maximum(steps_a, steps_b)
        return (
            np.maximum(reached_at[:-1], reached_at[1:]).astype(np.int16) + self.shards
        )


def count_phrases(
    texts: pa.Array, langs: pa.Array, schedule: PhraseSchedule, step: int
) -> Iterator[Columns]:
    """Yield blocks of counts for the phrases active at ``step``. The empty phrase holds the total word count."""
    languages = langs.dictionary_encode()
    words, piece_idx, lang_idx, hashes = _split_and_hash_words(texts, languages)

    def build_blocks(
        block_keys: np.ndarray, *columns: np.ndarray | pa.Array
    ) -> Columns:
        """Build one block per key. ``block_keys`` must be sorted; each is ``language index * FAN_OUT + bucket``."""
        offsets = run_offsets(block_keys)
        block_lang_idx, buckets = np.divmod(block_keys[offsets[:-1]], FAN_OUT)
        packed_columns = pack_counts(
            pa.record_batch(list(columns), schema=COUNTS_SCHEMA), offsets
        )
        return buckets, languages.dictionary.take(block_lang_idx), *packed_columns

    for length in schedule.lengths_at(step):
        last_steps = schedule.last_steps(hashes, length)
        in_same_piece = piece_idx[: len(last_steps)] == piece_idx[length - 1 :]
        starts = np.flatnonzero(
            in_same_piece & (step <= last_steps) & (last_steps < step + schedule.shards)
        )
        phrase_ids = lang_idx[starts]
        for offset in range(length):
            phrase_ids, _ = pd.factorize(
                phrase_ids * len(words.vocabulary) + words.codes[starts + offset]
            )
        counts = np.bincount(phrase_ids)
        example_starts = np.empty_like(counts)
        example_starts[phrase_ids] = starts

        block_keys = lang_idx[example_starts] * FAN_OUT + (
            hash_phrases(hashes, length)[example_starts] % FAN_OUT
        ).view(np.int64)
        order = np.argsort(block_keys)
        word_columns = [
            words.vocabulary.take(words.codes[example_starts[order] + offset])
            for offset in range(length)
        ]
        phrases = pc.binary_join_element_wise(*word_columns, " ")
        yield build_blocks(
            block_keys[order], phrases, last_steps[example_starts[order]], counts[order]
        )
    if step < schedule.shards:
        totals = np.bincount(lang_idx)
        last_steps = np.full(len(totals), schedule.shards - 1)
        yield build_blocks(
            np.arange(len(totals)) * FAN_OUT,
            pa.repeat("", len(totals)),
            last_steps,
            totals,
        )


def phrase_slots(phrases: pa.Array, langs: pa.Array, n_slots: int) -> Iterator[Columns]:
    """Yield (length, slot) columns for both slots of each phrase, given in the ``count_phrases`` output format."""
    words, _, _, hashes = _split_and_hash_words(phrases, langs.dictionary_encode())
    lengths = np.diff(words.offsets)
    for length in np.unique(lengths).tolist():
        starts = words.offsets[:-1][lengths == length]
        yield from (
            (np.full(len(starts), length), slots[starts])
            for slots in _hash_to_slots(hashes, length, n_slots)
        )


def _split_and_hash_words(
    texts: pa.Array, languages: pa.DictionaryArray
) -> tuple[EncodedWords, np.ndarray, np.ndarray, np.ndarray]:
    """Split texts into pieces and return the words, each with its piece index, language index and per-language hash."""
    data, offsets = flatten_strings(texts)
    pieces = pc.split_pattern(
        to_binary_array(_BYTE_NORMALISATION_TABLE.take(data), offsets).view(
            pa.string()
        ),
        "\n",
    )
    words = split_words(pieces.values)
    lang_idx = languages.indices.to_numpy().astype(np.int64)[
        parent_indices(words.offsets[pieces.offsets.to_numpy()])
    ]
    return (
        words,
        parent_indices(words.offsets),
        lang_idx,
        hash_words(words) ^ hash_strings(languages.dictionary)[lang_idx],
    )


def _hash_to_slots(hashes: np.ndarray, length: int, n_slots: int) -> list[np.ndarray]:
    phrase_hashes = hash_phrases(hashes, length)
    return [
        (hash32 * n_slots >> 32).view(np.int64)
        for hash32 in (phrase_hashes >> 32, phrase_hashes & 0xFFFFFFFF)
    ]
