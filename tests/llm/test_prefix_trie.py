"""The prefix trie against a plain one, on made-up conversations."""

import hashlib
import random

from tariffline.llm.prefix_trie import prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_trie(conversations):
    """Rows of the trie of {conv_id: [(role, text), ...]}."""
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv)
    below, rows = {}, {}
    for node in sorted(members, key=len, reverse=True):
        own, children = members[node], below.get(node, [])
        ends = sorted(c for c in own if len(conversations[c]) == len(node))
        rows[node] = (min(own), len(node), min(members[node[:-1]]) if node else None, len(own), len(children),
                      sum(rows[c][5] for c in children) or 1,
                      sum(rows[c][6] for c in children) + (len(own) - 1) * (len(node[-1][1].encode()) if node else 0),
                      hashlib.sha256(",".join(map(str, ends)).encode()).hexdigest())
        if node:
            below.setdefault(node[:-1], []).append(node)
    return sorted(rows.values(), key=str)


def table(spark, conversations):
    return spark.createDataFrame([(c, i, r, t, "x") for c, turns in conversations.items() for i, (r, t) in enumerate(turns)], SCHEMA)


def found(trie):
    return sorted((tuple(r) for r in trie.collect()), key=str)


def test_trie_equals_a_plain_one(spark):
    # Made-up turns from a few texts, so that conversations branch at every depth up to 40;
    # a third are copies of one, and their ids lie far apart.
    rng = random.Random(2)
    turns = [("user", "hi"), ("assistant", "é" * 30), ("user", ""), ("", "hi"), ("u:ser", "x")]
    made = {}
    for i in range(240):
        start = made[rng.choice(list(made))] if made else []
        made[i * 9973] = start[:rng.randrange(len(start) + 1)] + [rng.choice(turns) for _ in range(rng.randrange(9))]
    for i in range(120):
        made[i * 9973 + 5] = made[9973 * 100]
    ids = spark.createDataFrame([(c,) for c in made] + [(None,)], "conv_id long")
    assert max(map(len, made.values())) > 16 and not all(made.values())
    assert found(prefix_trie(table(spark, made).repartition(5), ids)) == plain_trie(made)


def test_odd_turns(spark):
    rows = [(1, None, "user", "first"), (1, 3, None, None), (1, 3, None, None), (2, 0, "user", "first"), (2, 1, "", ""),
            (None, 0, "user", "first")]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    want = {1: [("user", "first"), ("", ""), ("", "")], 2: [("user", "first"), ("", "")]}
    assert found(prefix_trie(turns)) == plain_trie(want)


def test_no_conversations(spark):
    assert prefix_trie(table(spark, {1: [("user", "x")]}).limit(0)).count() == 0
