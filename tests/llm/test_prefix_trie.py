"""The trie against a dictionary of all prefixes. All chat turns are made up for the tests."""

from __future__ import annotations

import random
from hashlib import sha256

import numpy as np
from pyspark.sql import functions as F

from tablelens.llm import prefix_trie as trie


def brute(turns, ids):
    talks = {i: [] for i in ids}
    for conv, turn, role, text in turns:
        talks.setdefault(conv, []).append((turn is not None, turn or 0, role or "", text or ""))
    talks = {c: tuple(x[2:] for x in sorted(t)) for c, t in talks.items()}
    members = {}
    for conv, talk in talks.items():
        for d in range(len(talk) + 1):
            members.setdefault(talk[:d], []).append(conv)
    out = []
    for prefix, convs in members.items():
        below = [p for p in members if p[: len(prefix)] == prefix]
        children = [p for p in below if len(p) == len(prefix) + 1]
        leaves = [p for p in below if not any(q[: len(p)] == p and len(q) == len(p) + 1 for q in below)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p)
        ends = ",".join(str(c) for c in sorted(convs) if talks[c] == prefix)
        parent = min(members[prefix[:-1]]) if prefix else None
        out.append((min(convs), len(prefix), parent, len(convs), len(children), len(leaves), saved, sha256(ends.encode()).hexdigest()))
    return sorted(out)


def made_up_talks():
    rng = random.Random(6)
    turns = []
    for conv in rng.sample(range(-50, 10**9), 60):
        order = [None, *range(12)] if rng.random() < 0.2 else range(rng.randrange(1, 12))
        talk = rng.choice(["a", "b"])
        for turn in order:
            text = rng.choice([None, "", "é"]) if rng.random() < 0.2 else f"{talk}{turn}" if rng.random() < 0.9 else f"own {conv}"
            turns.append((conv, turn, rng.choice(["user", None]) if turn == 3 else "user", text))
    return turns


def result(df):
    return sorted(tuple(r) for r in df.collect())


def test_same_nodes_as_a_dictionary_of_prefixes(spark):
    turns = made_up_talks()
    ids = [10**10, 10**10 + 1]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(7).withColumn("depth", F.lit("x"))
    got = trie.prefix_trie(df, spark.createDataFrame([(i,) for i in [*ids, turns[0][0], None]], "conv_id long"))
    assert result(got) == brute(turns, ids)


def test_conversations_longer_than_a_piece(spark):
    same = [(c, t, "user", str(t % 7)) for c in (1, 2) for t in range(9000)]
    turns = [*same, *((3, t, "user", str(t % 7)) for t in range(5000)), *((4, t, "user", "x") for t in range(10))]
    got = {(r.conv_id, r.depth): r for r in trie.prefix_trie(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()}
    assert len(got) == 1 + 9000 + 10
    for depth in (1, 4095, 4096, 4097, 5000, 5001, 8192, 9000):
        r = got[1, depth]
        both, three = 9000 - depth + 1, max(5000 - depth + 1, 0)
        assert (r.n_convs, r.n_leaves, r.saved_tokens, r.n_children) == (2 + (depth <= 5000), 1, both + three, int(depth < 9000))
    assert (got[1, 0].n_convs, got[1, 0].n_leaves, got[1, 0].saved_tokens, got[1, 0].n_children) == (4, 2, 14000, 2)


def test_odd_tables(spark):
    schema = "conv_id long, turn long, role string, text string"
    assert result(trie.prefix_trie(spark.createDataFrame([], schema))) == []
    turns = [(7, None, None, None), (7, None, None, None), (None, 1, "user", "lost")]
    assert result(trie.prefix_trie(spark.createDataFrame(turns, schema))) == brute(turns[:2], [])


def test_slots_are_minimal_and_know_their_digests():
    rng = np.random.default_rng(1)
    digests = trie._digests(rng.integers(0, 50, 3000).astype(np.uint64), rng.integers(0, 2**63, 3000).astype(np.uint64))
    slots = trie.Slots(digests[:2000])
    assert sorted(slots.find(digests[:2000])) == list(range(2000))
    assert (slots.find(digests[2000:]) == -1).all()
