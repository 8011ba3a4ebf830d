"""All chat turns in this module are synthetic test data."""

from __future__ import annotations

import hashlib
import random
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from courselake.llm import trie
from courselake.llm.perfect_hash import PerfectHash
from courselake.llm.trie import build_trie, conversation_prefixes, describe_trie
from courselake.sources.scratch import stored
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import create_df, sort_rows, rows_of

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    conv_ids_by_node = defaultdict(list)
    children = defaultdict(set)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            conv_ids_by_node[tuple(turns[:depth])].append(conv_id)
    for node in filter(None, conv_ids_by_node):
        children[node[:-1]].add(node)

    def describe_node(node: tuple) -> tuple:
        subtree = [path for path in conv_ids_by_node if path[: len(node)] == node]
        bytes_saved = sum(
            (len(conv_ids_by_node[path]) - 1) * len(path[-1][1].encode())
            for path in subtree
            if path
        )
        terminal_ids = ",".join(
            str(conv_id)
            for conv_id in conv_ids_by_node[node]
            if len(conversations[conv_id]) == len(node)
        )
        position = (
            conv_ids_by_node[node][0],
            len(node),
            conv_ids_by_node[node[:-1]][0] if node else None,
        )
        counts = (
            len(conv_ids_by_node[node]),
            len(children[node]),
            sum(not children[path] for path in subtree),
            bytes_saved,
        )
        return (*position, *counts, hashlib.sha256(terminal_ids.encode()).hexdigest())

    return sort_rows(map(describe_node, conv_ids_by_node))


def as_rows(conversations: dict[int, list[tuple]]) -> list[tuple]:
    return [
        (conv_id, 3 * i, *turn)
        for conv_id, turns in conversations.items()
        for i, turn in enumerate(turns)
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 5000])
def test_hash_is_minimal_perfect_and_rejects_unknown_keys(count):
    digests = [
        i.to_bytes(16, byte_order)
        for i in range(1, count + 1)
        for byte_order in ("little", "big")
    ]
    hash_table = PerfectHash(pa.array(digests * 2, pa.binary()))
    slots = hash_table.slots(pa.array(digests, pa.binary()))
    assert (
        sorted(slots) == list(range(len(digests)))
        and hash_table.digests.take(slots).to_pylist() == digests
    )
    for i in range(20):
        with pytest.raises(KeyError):
            hash_table.slots(pa.array([bytes([255 - i] * 16)]))


def test_matches_brute_force_on_sample_data(spark, sample_dir):
    conversations = defaultdict(list)
    for conv_id, _, *turn in rows_of(
        pq.read_table(f"{sample_dir}/conversations.parquet")
    ):
        conversations[conv_id].append(tuple(turn))
    assert rows_of(conversation_prefixes(spark, sample_dir)) == brute_force(
        conversations
    )


@pytest.mark.parametrize("shard_turns", [7, 100_000])
def test_highly_branched_trie_is_independent_of_shard_size(
    spark, many_partitions, shard_turns
):
    rng = random.Random(0)
    turns = [("user", "hi"), ("assistant", "hi"), ("user", "é😀"), ("use", "rhi")]
    conv_ids = rng.sample(range(-20_000, 20_000), 400)
    conversations = {
        conv_id: rng.choices(turns, [8, 2, 1, 1], k=rng.randrange(7))
        for conv_id in conv_ids
    }
    conversations[2**62] = [turns[0]] * 300
    conv_ids_df = create_df(
        spark, "conv_id long", [(conv_id,) for conv_id in conversations] * 2
    )
    prefix_trie = build_trie(
        create_df(spark, TURNS_SCHEMA, as_rows(conversations)).repartition(3),
        conv_ids_df,
        shard_turns=shard_turns,
    )
    assert rows_of(describe_trie(prefix_trie)) == brute_force(conversations)


def test_handles_nulls_ties_duplicates_long_texts_and_extra_columns(spark):
    long_text = generate_text(0, 300_000)
    rows = [
        *[
            (1, 5, "user", "last"),
            (1, None, None, None),
            (2, 0, "", ""),
            *[(2, 1, "user", "last")] * 2,
        ],
        *[
            (3, 0, "user", "tie a"),
            (3, 0, "user", "tie b"),
            (4, 7, "user", "tie b"),
            (4, 7, "user", "tie a"),
        ],
        *[
            (5, 0, "user", f"{long_text} a"),
            (6, 0, "user", f"{long_text} b"),
            (None, 0, "user", "nobody's"),
        ],
        *[(7, i, "user", text) for i, text in enumerate(EDGE_CASE_TEXTS)],
    ]
    tied_turns = [("user", "tie a"), ("user", "tie b")]
    last_turn = ("user", "last")
    expected = {
        1: [("", ""), last_turn],
        2: [("", ""), last_turn, last_turn],
        3: tied_turns,
        4: tied_turns,
    }
    expected |= {
        5: [rows[9][2:]],
        6: [rows[10][2:]],
        7: [("user", text or "") for text in EDGE_CASE_TEXTS],
    }
    assert rows_of(
        describe_trie(
            build_trie(with_clashing_columns(create_df(spark, TURNS_SCHEMA, rows)))
        )
    ) == brute_force(expected)


def test_shared_prefix_does_not_cause_shard_skew(spark):
    conversations = {
        conv_id: [("system", "Be brief."), ("user", str(conv_id % 3))]
        for conv_id in range(3000)
    }
    sharded_df = trie._assign_path_shards(
        trie._build_paths(create_df(spark, TURNS_SCHEMA, as_rows(conversations)), None),
        300,
        stored,
    )
    assert max(Counter(rows_of(sharded_df, "shard")).values()) < 3000 / 8


@pytest.mark.parametrize("turnless", [[], [4, 10]])
def test_trie_without_turns_has_at_most_a_root_node(spark, turnless):
    prefix_trie = build_trie(
        create_df(spark, TURNS_SCHEMA, []),
        create_df(spark, "conv_id long", [(conv_id,) for conv_id in turnless]),
    )
    assert rows_of(describe_trie(prefix_trie)) == brute_force(
        dict.fromkeys(turnless, [])
    )
