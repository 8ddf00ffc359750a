"""The trie of conversation prefixes against plain counting, with trees of any size.  All turns are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from kpiscope.llm.conversations import RadixNode, insert, ordered_turns, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def _plain(table: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    members, ends, children = defaultdict(list), defaultdict(list), defaultdict(set)
    for c in sorted(table):
        turns = tuple(table[c])
        for d in range(len(turns) + 1):
            members[turns[:d]].append(c)
            if d:
                children[turns[:d - 1]].add(turns[:d])
        ends[turns].append(c)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        words = len(node[-1][1].split()) if node else 0
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = (len(members[node]) - 1) * words + sum(saved[c] for c in children[node])
    return sorted((members[n][0], len(n), members[n[:-1]][0] if n else -1, len(members[n]), len(children[n]), leaves[n],
                   saved[n], hashlib.sha256(",".join(map(str, ends[n])).encode()).hexdigest()) for n in members)


@pytest.fixture(scope="module")
def table() -> dict[int, list[tuple[str, str]]]:
    rng = random.Random(3)
    said = [("user", "hello there"), ("user", ""), ("assistant", "yes"), ("assistant", "one two three"), ("", "4"), ("user", "hello")]
    table = {c: [said[min(rng.randrange(9), 5)] for _ in range(rng.randrange(1, 6))] for c in range(300)}
    # A third of all conversations are equal, and one is very long.
    table |= {c: said[:4] for c in range(300, 450)}
    return table | {450: said * 200}


@pytest.mark.parametrize("run_bytes", [1, 700, 1 << 20])
def test_trie_equals_plain_counts(spark, table, run_bytes):
    rows = [(c, i, role or None, text or None, "x") for c, turns in table.items() for i, (role, text) in enumerate(turns)]
    random.Random(4).shuffle(rows)
    turns = ordered_turns(spark.createDataFrame(rows, SCHEMA))
    empty = spark.createDataFrame([(900, []), (7000, [])], "conv_id long, turns array<string>")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        got = prefix_trie(turns.unionByName(empty), run_bytes).drop("turn").collect()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sorted(tuple(-1 if v is None else v for v in r) for r in got) == _plain(table | {900: [], 7000: []})


def test_null_turns_come_first_and_rows_without_a_conversation_are_left_out(spark):
    rows = [(1, 0, "user", "second", None), (1, None, "user", "first", None), (None, 0, "user", "lost", None)]
    got = ordered_turns(spark.createDataFrame(rows, SCHEMA)).collect()
    want = ordered_turns(spark.createDataFrame([(1, 1, "user", "first", None), (1, 2, "user", "second", None)], SCHEMA)).collect()
    assert got == want and len(got) == 1


def test_no_conversations(spark):
    assert prefix_trie(ordered_turns(spark.createDataFrame([], SCHEMA))).collect() == []


def test_radix_tree_keeps_all_keys_in_order_in_every_layout():
    rng = random.Random(5)
    keys = {bytes(rng.randrange(256) for _ in range(rng.randrange(0, 4))) for _ in range(3000)} | {b"abc" * 50, b"abc" * 49}
    root = RadixNode(b"")
    for i, key in enumerate(rng.sample(sorted(keys), len(keys))):
        insert(root, key, i)
    found, todo = [], [(b"", root)]
    while todo:
        path, node = todo.pop()
        path += node.path
        found += [path] * len(node.ends or [])
        todo += [(path + bytes([b]), child) for b, child in reversed(node.items())]
    assert found == sorted(keys)
