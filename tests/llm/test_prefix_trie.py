"""The prefix trie of conversations against a plain dictionary of prefixes. All turns are made up."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from inboxlens.llm import jobs, prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members = defaultdict(list)
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for prefix in sorted(members, key=len, reverse=True):
        leaves[prefix] = leaves[prefix] or 1
        saved[prefix] += (len(members[prefix]) - 1) * (len(prefix[-1][1]) if prefix else 0)
        if prefix:
            children[prefix[:-1]] += 1
            leaves[prefix[:-1]] += leaves[prefix]
            saved[prefix[:-1]] += saved[prefix]
    ends = lambda p: ",".join(str(c) for c in sorted(members[p]) if len(conversations[c]) == len(p))
    return {(min(m), len(p), min(members[p[:-1]]) if p else None, len(m), children[p], leaves[p], saved[p],
             hashlib.sha256(ends(p).encode()).hexdigest()) for p, m in members.items()}


@pytest.mark.parametrize("turns_per_range", [40, 250_000])
def test_nodes_equal_a_dictionary_of_prefixes(spark, turns_per_range, monkeypatch):
    chance = random.Random(8)
    openings = [[("user", f"opening {i} {j}") for j in range(chance.randrange(1, 30))] for i in range(4)]
    talks = {c: openings[c % 4][:chance.randrange(31)] + [("assistant", chance.choice("abé"))] * chance.randrange(3) for c in range(150)}
    talks |= {c: openings[0] for c in range(150, 300)}  # a large group of copies
    rows = [(c, float(i), *turn) for c, turns in talks.items() for i, turn in enumerate(turns)]
    chance.shuffle(rows)
    sequences = prefix_trie.turn_sequences(spark.createDataFrame(rows, "conv_id long, turn double, role string, text string"))
    silent = spark.createDataFrame([(c, []) for c, turns in talks.items() if not turns], sequences.schema)
    monkeypatch.setattr(prefix_trie.prefix_trie, "__defaults__", (turns_per_range,))
    got = jobs.describe_prefixes(sequences.unionByName(silent)).select(COLUMNS).collect()
    assert {tuple(r) for r in got} == plain(talks) and len(got) == len(plain(talks))


def test_odd_turns_have_a_place(spark):
    rows = [(1, None, "user", "first"), (1, 0.0, None, None), (1, 0.0, "user", "b"), (1, 0.0, "user", "a"), (1, 0.0, "user", "a"),
            (2, None, "user", "first"), (2, 3.0, "", ""), (None, 0.0, "user", "nobody's")]
    got = jobs.describe_prefixes(prefix_trie.turn_sequences(
        spark.createDataFrame([(*r, "x") for r in rows], "conv_id long, turn double, role string, text string, node string")))
    talks = {1: [("user", "first"), ("", ""), ("user", "a"), ("user", "a"), ("user", "b")], 2: [("user", "first"), ("", "")]}
    assert {tuple(r) for r in got.select(COLUMNS).collect()} == plain(talks)


def test_no_conversations_have_no_nodes(spark):
    turns = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert jobs.describe_prefixes(prefix_trie.turn_sequences(turns)).count() == 0
