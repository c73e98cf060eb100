"""The conversation trie against a dictionary of all beginnings."""

import hashlib
import random
from collections import defaultdict

from netvigil.llm import conversation_trie

TURN = "conv_id long, turn long, role string, text string"


def all_beginnings(told):
    """The expected rows for ``told``: conversation number to its (role, text) turns."""
    members, longer = defaultdict(list), defaultdict(list)
    for conv, turns in told.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    for start in members:
        if start:
            longer[start[:-1]].append(start)
    leaves, saved = {}, {}
    for start in sorted(members, key=len, reverse=True):
        leaves[start] = sum(leaves[x] for x in longer[start]) or 1
        saved[start] = sum(saved[x] for x in longer[start]) + (len(members[start]) - 1) * (len(start[-1][1]) if start else 0)
    rows = []
    for start, convs in members.items():
        ends = ",".join(str(c) for c in sorted(convs) if len(told[c]) == len(start))
        parent = min(members[start[:-1]]) if start else None
        digest = hashlib.sha256(ends.encode()).hexdigest()
        rows.append((min(convs), len(start), parent, len(convs), len(longer[start]), leaves[start], saved[start], digest))
    return sorted(rows, key=repr)


def rows_of(trie):
    return sorted((tuple(row) for row in trie.collect()), key=repr)


def turns_of(spark, told):
    return spark.createDataFrame([(c, n, *turn) for c, turns in told.items() for n, turn in enumerate(turns)], TURN)


def test_made_up_conversations(spark, monkeypatch):
    """Made-up turns of two kinds, so that conversations share, leave and end anywhere; some are long, some have no turn."""
    monkeypatch.setattr(conversation_trie, "PIECE", 7)
    draw = random.Random(5)
    told = {}
    for conv in range(-20, 180):
        base = told.get(draw.randrange(-20, 180), [])
        own = [(draw.choice("ua"), draw.choice(["x", "yé", ""])) for _ in range(draw.choice([0, 1, 2, 5, 40]))]
        told[conv] = base[: draw.randrange(60)] + own
    named = spark.createDataFrame([(c,) for c in told], "conv_id long")
    assert rows_of(conversation_trie.conversation_trie(turns_of(spark, told), named)) == all_beginnings(told)


def test_odd_conversations(spark):
    """Made-up turns: nulls, repeated rows, rows of no conversation, and one conversation told by many."""
    rows = [(1, None, None, "a"), (1, 0, "user", None), (2, 5, "", "a"), (2, 7, "user", ""), (3, 1, "", "a"), (3, 1, "", "a"), (None, 1, "user", "b")]
    rows += [(c, 0, "user", "same") for c in range(10, 60)]
    turns = spark.createDataFrame(rows, TURN).selectExpr("*", "'x' AS key", "'x' AS depth", "'x' AS conv")
    told = {1: [("", "a"), ("user", "")], 2: [("", "a"), ("user", "")], 3: [("", "a"), ("", "a")]} | {c: [("user", "same")] for c in range(10, 60)}
    assert rows_of(conversation_trie.conversation_trie(turns)) == all_beginnings(told)
    assert conversation_trie.conversation_trie(turns.where("false")).count() == 0
