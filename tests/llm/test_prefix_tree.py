"""The tree of shared beginnings against a plain one of tuples."""

import hashlib
import random

import pytest

from eventmart.llm import prefix_tree

SCHEMA = "conv_id long, turn long, role string, text string, depth string"


def plain_tree(talks):
    """Every beginning of every conversation, with its members."""
    members = {}
    for i, said in talks.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(i)
    rows = set()
    for way, ids in members.items():
        below = [w for w in members if w[:len(way)] == way]
        leaves = [w for w in below if not any(
            len(v) == len(w) + 1 and v[:-1] == w for v in members)]
        saved = sum((len(members[w]) - 1) * len(w[-1][1].encode())
                    for w in below if w)
        ends = ",".join(str(i) for i in sorted(ids) if len(talks[i]) == len(way))
        rows.add((min(ids), len(way), min(members[way[:-1]]) if way else None,
                  len(ids), sum(len(w) == len(way) + 1 for w in below),
                  len(leaves), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("size", [1, 3, 8])
def test_tree_matches_a_plain_one(table, monkeypatch, size):
    monkeypatch.setattr(prefix_tree, "IDS", 3)
    rng = random.Random(size)
    talks = {i: [(rng.choice("ua"), rng.choice(["hé", "", "yes"]))
                 for _ in range(rng.randrange(6))] for i in range(40)}
    long = [("u", f"turn {k}") for k in range(30)]
    talks |= {50: long, 51: long, 52: long[:17], 53: long[:20] + [("a", "x")],
              54: [], 55: [("", "")]}
    rows = [(i, t, r or None, x or None, "d") for i, said in talks.items()
            for t, (r, x) in enumerate(said)]
    rows += [(None, 0, "u", "no id", "d")]
    ids = table([(i,) for i in talks], "conv_id long")
    found = prefix_tree.prefix_tree(table(rows, SCHEMA), ids, size).collect()
    assert len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_tree(talks)


def test_no_conversations_have_no_tree(table):
    assert prefix_tree.prefix_tree(table([], SCHEMA, files=1)).count() == 0


def test_repeated_turns_are_turns_of_their_own(table):
    rows = [(1, None, "u", "a", ""), (1, 0, "u", "b", ""), (1, 0, "u", "b", "")]
    found = prefix_tree.prefix_tree(table(rows, SCHEMA)).collect()
    assert sorted(r.depth for r in found) == [0, 1, 2, 3]
