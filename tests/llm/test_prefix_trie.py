"""The trie of conversations against a plain one. All conversations are made up for these tests."""

import hashlib
import random

from pyspark.sql import functions as F

from homeledger.llm import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string, key string"


def plain_trie(convs):
    nodes = {}
    for conv, turns in convs.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    children = {p: [q for q in nodes if len(q) == len(p) + 1 and q[:-1] == p] for p in nodes}

    def total(path, value):
        return value(path) + sum(total(q, value) for q in children[path])

    rows = set()
    for path, members in nodes.items():
        ends = sorted(c for c in members if len(convs[c]) == len(path))
        rows.add((min(members), len(path), min(nodes[path[:-1]]) if path else None, len(members), len(children[path]),
                  total(path, lambda p: int(not children[p])),
                  total(path, lambda p: (len(nodes[p]) - 1) * len(p[-1][1].encode()) if p else 0),
                  hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest()))
    return rows


def make(rng, n, length):
    convs = {}
    for c in range(n):
        source = convs[rng.randrange(c)] if c and rng.random() < 0.7 else []
        kept = source[:rng.randint(0, len(source))]
        convs[c] = kept + [(rng.choice(["user", "", "tool"]), rng.choice(["hé", "", "b", "c" * 9]))
                           for _ in range(rng.randint(0 if kept else 1, length))]
    return convs


def rows_of(convs):
    return [(c, None if d == 0 else d, r or None, t or None, "taken", "taken")
            for c, turns in convs.items() for d, (r, t) in enumerate(turns)]


def test_equals_a_plain_trie(spark):
    convs = make(random.Random(3), 150, 9)
    # One beginning that a third of all conversations share, whole copies, and one long conversation over many tasks.
    convs |= {1000 + i: [("user", "hot")] * 5 + convs[i] for i in range(60)} | {2000 + i: [("user", "same"), ("bot", "x")] for i in range(40)}
    convs[5000] = [("user", f"turn {i}") for i in range(400)]
    extra = [(None, 1, "user", "nobody's", "taken", "taken")]
    turns = spark.createDataFrame(rows_of(convs) + extra, SCHEMA).repartition(5)
    assert {tuple(r) for r in prefix_trie.build_trie(turns).collect()} == plain_trie(convs)


def test_conversations_without_turns_end_at_the_root(spark):
    convs = {1: [("user", "a")], 2: [], 3: []}
    hashed = prefix_trie.hash_turns(spark.createDataFrame(rows_of(convs), SCHEMA))
    members = spark.createDataFrame([(c,) for c in convs], "conv_id long")
    assert {tuple(r) for r in prefix_trie.trie_of(hashed, members).collect()} == plain_trie(convs)
    empty = spark.createDataFrame([], SCHEMA)
    assert prefix_trie.build_trie(empty).count() == 0
    only = prefix_trie.trie_of(prefix_trie.hash_turns(empty), members.filter(F.col("conv_id") == 2)).collect()
    assert {tuple(r) for r in only} == plain_trie({2: []})
