"""Conversation prefix tree against a plain tree of tuples."""

import hashlib
import random
from collections import defaultdict

from scrubkit.llm import conversation_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string, x int, n_convs int"


def plain_tree(talks):
    """``talks``: id to its (role, text) turns in order."""
    members, nodes = defaultdict(list), {}
    for i, turns in talks.items():
        for d in range(len(turns) + 1):
            members[turns[:d]].append(i)
    below = lambda node: [m for m in members if m[:len(node)] == node]
    for node, ids in members.items():
        sub = below(node)
        children = [m for m in sub if len(m) == len(node) + 1]
        leaves = [m for m in sub if not any(o[:-1] == m for o in sub if o)]
        ends = ",".join(map(str, sorted(i for i in ids if talks[i] == node)))
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in sub if m)
        nodes[min(ids), len(node)] = (min(members[node[:-1]]) if node else None, len(ids), len(children), len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest())
    return nodes


def check(spark, rows, others=()):
    talks = defaultdict(list)
    for i, turn, role, text in rows:
        if i is not None:
            talks[i].append((turn is not None, turn or 0, role or "", text or ""))
    talks = {i: tuple(t[2:] for t in sorted(v)) for i, v in talks.items()} | {i: () for i in others if i not in talks}
    got = conversation_tree.prefix_tree(spark.createDataFrame([(*r, "own", None, 3) for r in rows], SCHEMA).repartition(3),
                                        spark.createDataFrame([(i,) for i in others], "conv_id long") if others else None).collect()
    assert len(got) == len({r[:2] for r in got})
    assert {tuple(r[:2]): tuple(r[2:]) for r in got} == plain_tree(talks)


def test_tree_equals_a_plain_tree(spark):
    # made-up chat turns
    draw = random.Random(2)
    rows = []
    for i in range(160):
        for turn in range(draw.randint(1, 7)):
            rows.append((i * 900, turn, draw.choice(["user", "assistant"]) if turn > 1 else "user", draw.choice(["hé", "ok", "why"]) if turn else "hello"))
    rows += [(i, t, "user", f"same {t}") for i in range(100_000, 100_300) for t in range(4)]  # copies over several blocks of ids
    rows += [(7, None, None, None), (7, 0, "user", ""), (7, 0, "user", ""), (8, None, None, None), (9, 3, None, "é" * 3000), (None, 0, "user", "lost")]
    rows += [(11, t, "user", str(t)) for t in range(200)]
    check(spark, rows, others=[3, 7, 5])


def test_tree_of_few_conversations(spark):
    check(spark, [])
    check(spark, [], others=[4, 2])
    check(spark, [(1, 0, "user", "alone")])
    check(spark, [(1, 0, "user", "a"), (2, 0, "user", "a"), (2, 1, "user", "b"), (3, 0, "user", "a")])
