"""The trie of conversation openings against one built from whole conversations (all turns are made up)."""

import random
import re
from collections import defaultdict
from hashlib import sha256

import numpy as np
import pytest

from stormcell.llm.conversation_trie import SlotTable, conversation_trie, describe_trie, id_list_digests

SCHEMA = "conv_id long, turn int, role string, text string, high string, depth long"  # two columns clash with names used inside
COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def expected(conversations):
    members, children = defaultdict(list), defaultdict(set)
    for c in sorted(conversations):
        turns = conversations[c]
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append((c, d == len(turns)))
            if d:
                children[tuple(turns[:d - 1])].add(tuple(turns[:d]))
    rows, sums = set(), {}
    for node in sorted(members, key=len, reverse=True):
        own = (len(members[node]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
        below = [sums[c] for c in children[node]]
        sums[node] = sum(s[0] for s in below) or 1, own + sum(s[1] for s in below)
        ends = ",".join(str(c) for c, last in members[node] if last)
        rows.add((members[node][0][0], len(node), members[node[:-1]][0][0] if node else None, len(members[node]), len(children[node]),
                  *sums[node], sha256(ends.encode()).hexdigest()))
    return rows


def made_up(count, longest, seed):
    draw = random.Random(seed)
    said = [("user", "hello there"), ("assistant", "hello there"), ("user", ""), ("user", "a\tb  c\n")]
    return {c - 3: [draw.choice(said) for _ in range(draw.randint(0, longest))] for c in range(count)}


def frame(spark, conversations):
    # A null role or text is the same as an empty one.
    return spark.createDataFrame([(c, None if i == 0 else i, role, text or None, "x", 9) for c, turns in conversations.items() for i, (role, text) in enumerate(turns)], SCHEMA)


def test_trie_equals_one_of_whole_conversations(spark):
    conversations = made_up(60, 6, 1)
    ids = spark.createDataFrame([(c,) for c in (*conversations, -3)], "conv_id long")
    got = describe_trie(frame(spark, conversations), ids).select(COLUMNS).collect()
    assert len(got) == len(set(map(tuple, got)))
    assert set(map(tuple, got)) == expected(conversations)


@pytest.mark.parametrize("shard_turns,segment_turns", [(20, 3), (1000, 4)])
def test_long_conversations_are_summed_in_segments(spark, shard_turns, segment_turns):
    conversations = {c: t for c, t in made_up(30, 17, 2).items() if t}
    conversations[90] = conversations[91] = [("user", "on and on")] * 40
    nodes, ends = conversation_trie(frame(spark, conversations), None, shard_turns, segment_turns)
    got = {tuple(r)[2:] for r in nodes.collect()}
    assert got == {r[:-1] for r in expected(conversations)}
    assert ends.count() == len(conversations)


def test_equal_and_missing_turn_numbers_and_empty_tables(spark):
    rows = [(1, 2, "user", "b"), (1, 2, "user", "a"), (1, None, "user", "first"), (2, 0, "user", "first"), (2, 5, "user", "a"), (2, 5, "user", "b"), (None, 1, "user", "x")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert sorted(tuple(r)[2:6] for r in conversation_trie(turns)[0].collect()) == [(1, 0, None, 2), (1, 1, 1, 2), (1, 2, 1, 2), (1, 3, 1, 2)]
    assert describe_trie(turns.limit(0)).count() == 0


def test_ids_are_hashed_in_numeric_order_over_many_blocks(spark):
    ids = [*range(-5, 30), *range(65_530, 65_540), 10 ** 12]
    ends = spark.createDataFrame([(h, 0, i) for i in ids for h in (1, 2)], "high long, low long, conv_id long")
    assert {r.ends_sha256 for r in id_list_digests(ends).collect()} == {sha256(",".join(map(str, ids)).encode()).hexdigest()}


def test_slots_have_no_gaps_and_strangers_have_none():
    digests = np.random.default_rng(1).integers(0, 2 ** 63, (5000, 2)).astype(np.uint64)
    digests[1:5, 0] = digests[0, 0]
    table = SlotTable(digests)
    assert sorted(table.slots(digests)) == list(range(5000))
    assert (table.slots(digests + np.uint64(1)) == -1).all()
    assert len(SlotTable(digests[:0]).slots(digests[:0])) == 0
