"""The tree of openings against a plain restatement; all conversations are made up."""

from __future__ import annotations

import hashlib
import random

import pytest

from statlake.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn long, role string, text string, path string"


def expected(conversations):
    """Every opening, by going through all conversations once per depth."""
    members = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            members.setdefault(tuple(turns[:d]), []).append(conv)
    rows = []
    for path, convs in members.items():
        below = [p for p in members if p[:len(path)] == path]
        inner = {p[:-1] for p in members if p}
        ends = ",".join(str(c) for c in sorted(convs) if len(conversations[c]) == len(path))
        rows.append((min(convs), len(path), min(members[path[:-1]]) if path else None, len(convs),
                     sum(len(p) == len(path) + 1 for p in below), sum(p not in inner for p in below),
                     sum((len(members[p]) - 1) * len(p[-1][1].encode()) for p in below if p),
                     hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(rows, key=str)


def check(spark, conversations, extra=()):
    rows = [(c, k, role, text, "x") for c, turns in conversations.items() for k, (role, text) in enumerate(turns)]
    random.Random(1).shuffle(rows)
    frame = spark.createDataFrame([*rows, *extra], SCHEMA).repartition(5)
    ids = spark.createDataFrame([(c,) for c in conversations], "conv_id long")
    assert sorted((tuple(r) for r in trie.prefix_trie(frame, ids).collect()), key=str) == expected(conversations)


@pytest.fixture()
def many_shards(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize("seed", [1, 2])
def test_openings_match_a_plain_count(spark, many_shards, seed):
    rng = random.Random(seed)
    said = [("user", "é"), ("assistant", "ok"), ("user", ""), ("", "ok"), ("user", "ok" * 50)]
    conversations = {c: [rng.choice(said[:rng.randint(1, 5)]) for _ in range(rng.randint(0, 6))] for c in range(-20, 130)}
    conversations |= {1000 + c: [said[0]] * 3 for c in range(90)}  # one conversation that a third of all repeat
    conversations[5000] = [("user", str(k % 3)) for k in range(400)]
    check(spark, conversations, [(None, 1, "user", "lost", "x")])


def test_few_conversations(spark):
    check(spark, {7: []})
    check(spark, {7: [("user", "a")], 9: [("user", "a")]})
    nothing = spark.createDataFrame([], SCHEMA)
    assert trie.prefix_trie(nothing).count() == 0


def test_nulls_and_repeated_rows(spark):
    rows = [(1, None, None, "a", "x"), (1, 2, "user", None, "x"), (1, 2, "user", None, "x"), (2, 1, "", "a", "x")]
    got = {(r.conv_id, r.depth): (r.n_convs, r.saved_tokens) for r in trie.prefix_trie(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {(1, 0): (2, 1), (1, 1): (2, 1), (1, 2): (1, 0), (1, 3): (1, 0)}
