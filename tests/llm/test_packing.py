from __future__ import annotations

import zlib
from collections import Counter, defaultdict

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from courselake.llm.genetic import Island, fewest_bins
from courselake.llm.packing import (
    EvolutionConfig,
    _run_epoch,
    assemble_sequences,
    split_into_pieces,
    pack_pieces,
    packed_pieces,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_token_ids,
    load_reference_tokenizer,
    load_sample_texts,
    with_clashing_columns,
)
from tests.support import create_df, rows_of


def validate_and_count_sequences(packed, capacity: int) -> int:
    """Assert that every sequence is contiguous and within capacity, and return the sequence count."""
    end_offsets = {}
    for sequence_id, offset, length in rows_of(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == end_offsets.get(sequence_id, 0)
        end_offsets[sequence_id] = offset + length
    assert max(end_offsets.values()) <= capacity
    return len(end_offsets)


def generate_triplet_lengths(num_bins: int) -> np.ndarray:
    """Generate lengths that exactly fill ``num_bins`` bins of capacity 1,000, three per bin.

    Best-fit decreasing performs poorly on this input.
    """
    rng = np.random.default_rng(0)
    first = rng.integers(380, 490, num_bins)
    second = rng.integers(250, (1000 - first) // 2 + 1)
    return np.concatenate([first, second, 1000 - first - second])


def optimal_bin_count(lengths: list[int], free_space: tuple[int, ...] = ()) -> int:
    if not lengths:
        return len(free_space)
    options = {
        (*free_space[:i], space - lengths[0], *free_space[i + 1 :])
        for i, space in enumerate((*free_space, 20))
    }
    return min(
        optimal_bin_count(lengths[1:], option) for option in options if min(option) >= 0
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 20), min_size=1, max_size=8))
def test_packings_are_valid_and_lower_bound_holds(lengths):
    island = Island(np.array(lengths), 20, np.random.default_rng(0))
    for packing in island.evolve(island.found(3), 3, 30):
        assert packing.fills.tolist() == np.bincount(packing.bins, lengths).tolist()
        assert 0 < packing.fills.min() and packing.fills.max() <= 20
        assert (
            sum(lengths) / 20
            <= fewest_bins(np.array(lengths), 20)
            <= optimal_bin_count(lengths)
            <= len(packing.fills)
        )


def test_evolution_beats_best_fit_decreasing_regardless_of_partitioning(
    spark, many_partitions
):
    lengths = generate_triplet_lengths(120)
    pieces_df = create_df(
        spark,
        "doc_id long, piece int, length long",
        [(i, 0, int(length)) for i, length in enumerate(lengths)],
    )
    [greedy_packing] = Island(lengths, 1000, np.random.default_rng(0)).found(1)
    config = EvolutionConfig(region_pieces=180, generations=150)
    packed_df = pack_pieces(pieces_df, 1000, config)
    assert (
        validate_and_count_sequences(packed_df, 1000)
        <= 125
        < 132
        <= len(greedy_packing.fills)
    )
    assert rows_of(pack_pieces(pieces_df.repartition(3), 1000, config)) == rows_of(
        packed_df
    )


def test_each_island_receives_one_elite_from_previous_island(spark):
    rows = [(0, island, generate_triplet_lengths(30).tolist()) for island in range(3)]
    evolved_df = _run_epoch(
        create_df(spark, "region long, island long, lengths array<int>", rows),
        0,
        1000,
        EvolutionConfig(),
    )
    individuals = rows_of(evolved_df, "island", "bins")
    populations = [
        {tuple(bins) for island_id, bins in individuals if island_id == island}
        for island in range(3)
    ]
    assert [
        len(populations[island] & populations[island - 1]) for island in range(3)
    ] == [1, 1, 1]


def test_sample_pieces_match_reference_tokenizer_and_pack_efficiently(
    spark, sample_dir
):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    expected = []
    for doc_id, text in sorted(load_sample_texts(sample_dir).items()):
        ids = np.array([*reference_token_ids(tokenizer, text), 0], "<u4")
        end_offsets = list(range(len(ids), 0, -2048))[::-1]
        for piece, (start, end) in enumerate(zip([0, *end_offsets], end_offsets)):
            expected.append(
                (doc_id, piece, start, end - start, zlib.crc32(ids[start:end]))
            )
    packed = packed_pieces(spark, sample_dir).toArrow()
    assert (
        rows_of(packed, "doc_id", "piece", "start", "length", "ids_crc32") == expected
    )
    assert (
        validate_and_count_sequences(packed, 2048)
        <= 1.005 * sum(row[3] for row in expected) / 2048
    )


def test_edge_case_documents_round_trip_through_sequences(spark):
    tokenizer = load_reference_tokenizer("byte_bpe_50k.json")
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, " a" * 63, " a" * 64, " a" * 127]),
        (None, "no id"),
        (-1, "twice"),
        (-1, "twice"),
    ]
    pieces_df = split_into_pieces(
        with_clashing_columns(documents(spark, rows)), capacity=64
    )
    packed_df = pack_pieces(pieces_df, 64, EvolutionConfig(epochs=1))
    sequences = dict(rows_of(assemble_sequences(packed_df), "sequence_id", "ids"))
    assert validate_and_count_sequences(packed_df, 64) == len(sequences)
    tokens_by_doc = defaultdict(list)
    for doc_id, _, sequence_id, offset, length in rows_of(
        packed_df, "doc_id", "piece", "sequence_id", "offset", "length"
    ):
        tokens_by_doc[doc_id] += np.frombuffer(sequences[sequence_id], "<u4")[
            offset : offset + length
        ].tolist()
    assert tokens_by_doc == {
        doc_id: [*reference_token_ids(tokenizer, text), 0] * copies
        for (doc_id, text), copies in Counter(rows).items()
    }


def test_pieces_with_invalid_lengths_are_unassigned(spark):
    pieces_df = create_df(
        spark,
        "doc_id long, piece int, length long",
        [(1, 0, None), (2, 0, 0), (3, 0, 11), (4, 0, 10)],
    )
    packed_df = pack_pieces(
        with_clashing_columns(pieces_df), 10, EvolutionConfig(epochs=1)
    )
    assert rows_of(packed_df, "doc_id", "offset", "item") == [
        (doc_id, 0 if doc_id == 4 else None, "extra") for doc_id in (1, 2, 3, 4)
    ]


def test_empty_table_has_no_sequences(spark):
    assert (
        assemble_sequences(pack_pieces(split_into_pieces(documents(spark, [])))).count()
        == 0
    )
