import random
from hashlib import sha256

import pytest

from racetables.llm import radix_tree
from racetables.llm.turn_trie import conversation_trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, node string"


def plain_trie(conversations):
    """``conversations``: the turns of each, by its id."""
    nodes, below = {}, {}
    for number, turns in conversations.items():
        for depth in range(len(turns) + 1):
            nodes.setdefault(turns[:depth], []).append(number)
    for node in nodes:
        if node:
            below.setdefault(node[:-1], []).append(node)
    leaves, saved = {}, {}
    for node in sorted(nodes, key=len, reverse=True):
        children = below.get(node, [])
        leaves[node] = sum(leaves[x] for x in children) or 1
        saved[node] = sum(saved[x] for x in children) + ((len(nodes[node]) - 1) * len(node[-1][1].encode()) if node else 0)
    return sorted(
        (min(m), len(n), str(min(nodes[n[:-1]]) if n else None), len(m), len(below.get(n, [])), leaves[n], saved[n], sha256(",".join(str(i) for i in sorted(m) if len(conversations[i]) == len(n)).encode()).hexdigest())
        for n, m in nodes.items()
    )


def test_trie_equals_a_plain_one(spark):
    chance = random.Random(4)
    # Made up for the test: few different turns, so that beginnings are shared, and one conversation held by many.
    said = [("user", "hi"), ("user", "é" * 40), ("assistant", ""), ("", "hi"), ("user", "x" * 3000)]
    conversations = {i: tuple(chance.choices(said, k=chance.randrange(7))) for i in range(300)}
    conversations |= {i: tuple(said * 5) for i in range(1000, 1200)} | {5000: tuple(said * 60), 5001: ()}
    rows = [(i, None if n == 0 else n, role or None, text or None, "clash", "clash") for i, turns in conversations.items() for n, (role, text) in enumerate(turns)]
    chance.shuffle(rows)
    rows.append((None, 0, "user", "nobody's", "", ""))
    turns = spark.createDataFrame(rows, SCHEMA)
    every = spark.createDataFrame([(i,) for i in [*conversations, None, 5]], "conv_id long")
    found = conversation_trie(turns, every).collect()
    assert sorted((r[0], r[1], str(r[2]), *r[3:]) for r in found) == plain_trie(conversations)


def test_odd_tables(spark):
    turns = spark.createDataFrame([(7, 1, "user", "a", "", ""), (7, 1, "user", "a", "", ""), (7, None, None, None, "", "")], SCHEMA)
    found = sorted(conversation_trie(turns).collect(), key=lambda r: r.depth)
    assert [(r.depth, r.n_convs, r.saved_bytes) for r in found] == [(0, 1, 0), (1, 1, 0), (2, 1, 0), (3, 1, 0)]
    assert conversation_trie(turns.where("conv_id < 0")).count() == 0


@pytest.mark.parametrize("spread", [3, 20, 60, 256])
def test_radix_tree_keeps_keys_in_order(spread):
    chance = random.Random(spread)
    keys = [bytes(chance.randrange(spread) for _ in range(chance.randrange(5))) for _ in range(2000)]
    tree = radix_tree.RadixTree()
    for row, key in enumerate(keys):
        tree.add(key, row)
    seen, at = [], []
    for node, above, length in tree.walk():
        at.append((at[above] if above >= 0 else b"") + node.label)
        assert length == len(at[-1]) and keys[node.any_row].startswith(at[-1])
        assert all(keys[row] == at[-1] for row in node.rows)
        seen += node.rows
    assert at == sorted(set(at)) and sorted(seen) == [*range(2000)]
