"""The tree of conversation beginnings against plain Python, on made-up chat
turns."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

from orderlens.llm.conversation_trie import outline_turns, prefix_trie
from orderlens.llm.tree_totals import subtree_totals

SCHEMA = "conv_id bigint, turn int, role string, text string, path int"


def expected(rows) -> list[tuple]:
    turns = defaultdict(list)
    for conv, turn, role, text, _ in rows:
        if conv is not None:
            turns[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = defaultdict(list), defaultdict(list)
    for conv in sorted(turns):
        path = tuple(t[2:] for t in sorted(turns[conv]))
        for depth in range(len(path) + 1):
            members[path[:depth]].append(conv)
        ends[path].append(conv)
    children, leaves, saved = defaultdict(int), defaultdict(int), defaultdict(int)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] += not children[node]
        saved[node] += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            for totals, value in ((children, 1), (leaves, leaves[node]), (saved, saved[node])):
                totals[node[:-1]] += value
    return sorted(
        (members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), children[n], leaves[n], saved[n],
         hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


def found(trie) -> list[tuple]:
    return sorted(tuple(-1 if v is None else v for v in row) for row in trie.collect())


def test_trie_equals_plain_python(spark):
    pick = random.Random(3)
    rows = []
    for conv in range(150):
        rows += [(conv, turn, "user" if turn % 2 == 0 else "assistant", pick.choice(["yes", "no", "né", ""]), 0)
                 for turn in range(pick.randrange(1, 7))]
    rows += [(2000 + k, turn, "user", "same", 0) for k in range(0, 3000, 1100) for turn in range(2)]
    # A long conversation, unnumbered and repeated turns, empty values, no id.
    rows += [(900, turn, "user", "on and on", 0) for turn in range(2500)]
    rows += [(901, None, "user", "b", 0), (901, 1, None, None, 0), (901, 1, "user", "a", 0), (901, 1, "user", "a", 0), (None, 0, "user", "x", 0)]
    turns = outline_turns(spark.createDataFrame(rows, SCHEMA))
    assert found(prefix_trie(turns)) == expected(rows)
    assert prefix_trie(turns.limit(0)).count() == 0


def test_conversations_without_turns_end_at_the_root(spark):
    turns = outline_turns(spark.createDataFrame([(3, 0, "user", "hi", 0)], SCHEMA))
    root, node = found(prefix_trie(turns, spark.createDataFrame([(3,), (1,), (2,)], "conv_id bigint")))
    assert root[:7] == (1, 0, -1, 3, 1, 1, 0) and root[7] == hashlib.sha256(b"1,2").hexdigest()
    assert node[:4] == (3, 1, 1, 1)


def test_totals_of_chains_that_change_paths(spark):
    # A spine whose nodes each lie on a path of their own, with a leaf at each, and a second root.
    spine = 6
    rows = [(k, k, k - 1 if k else None, k - 1 if k else None, 2 if k < spine - 1 else 1, 1000 + k, 1) for k in range(spine)]
    rows += [(100 + k, k + 1, k, k, 0, 1000 + k, 10) for k in range(spine)] + [(999, 0, None, None, 0, 5, 7)]
    tree = spark.createDataFrame(
        rows, "node int, depth int, parent int, parent_depth int, children int, path int, weight bigint")
    totals = {(r.node, r.depth): r.weight for r in subtree_totals(tree, ["weight"], stretch=8).collect()}
    assert len(totals) == len(rows) and totals[999, 0] == 7
    assert all(totals[k, k] == 11 * (spine - k) for k in range(spine))
