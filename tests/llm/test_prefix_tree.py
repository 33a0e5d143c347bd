"""The prefix tree against all prefixes listed one by one, on turns made up for the tests."""

import hashlib
import random
import re

import pytest

from dispatchlake.llm.prefix_tree import prefix_tree

SCHEMA = "conv_id bigint, turn bigint, role string, text string, members string, depth int"


def all_prefixes(rows, ids):
    turns = {c: [] for c in ids}
    for c, turn, role, text, *_ in sorted(rows, key=lambda r: (r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        turns[c].append((role or "", text or ""))
    nodes = {}
    for c, path in turns.items():
        for d in range(len(path) + 1):
            nodes.setdefault(tuple(path[:d]), set()).add(c)
    least = lambda members: min((m for m in members if m is not None), default=None)
    words = lambda node: len(re.findall(r"[^\x20\x09-\x0D]+", node[-1][1])) if node else 0
    leaf = {p: not any(q[:-1] == p and q for q in nodes) for p in nodes}
    out = []
    for p, members in nodes.items():
        below = [q for q in nodes if q[: len(p)] == p]
        ends = sorted((c for c in members if len(turns[c]) == len(p)), key=lambda c: (c is not None, c or 0))
        digest = hashlib.sha256(",".join("" if c is None else str(c) for c in ends).encode()).hexdigest()
        out.append((least(members), len(p), least(nodes[p[:-1]]) if p else None, len(members), sum(q[:-1] == p for q in nodes if q),
                    sum(leaf[q] for q in below), sum((len(nodes[q]) - 1) * words(q) for q in below), digest))
    return sorted(map(str, out))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    turns = [("user", "Hello there."), ("assistant", "Good day to you,   too!"), ("user", ""), (None, None), ("", ""), ("user", "hello there.")]
    found = []
    for c in range(60):
        found += [(c, None if k == 0 and c % 7 == 0 else k, *rng.choice(turns[: 2 + 2 * (k > 1)]), "x", 1) for k in range(rng.randint(1, 6))]
    # Many copies of one conversation, a repeated row, and turns without a conversation.
    found += [(100 + c, k, *turns[k], "x", 1) for c in range(40) for k in range(3)]
    return found + [found[3], found[3], (None, 1, *turns[0], "x", 1), (200, 1, "user", "long " * 40_000, "x", 1)]


@pytest.mark.parametrize("shard_turns", [50_000, 20, 1])
def test_equals_listing_all_prefixes(spark, rows, shard_turns):
    empty = [300, 7, 301]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = prefix_tree(frame, spark.createDataFrame([(c,) for c in empty], "conv_id bigint"), shard_turns)
    ids = {r[0] for r in rows} | set(empty)
    assert sorted(str(tuple(r)) for r in found.collect()) == all_prefixes(rows, ids)


def test_no_conversations_and_only_empty_ones(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert prefix_tree(nothing).count() == 0
    (root,) = prefix_tree(nothing, spark.createDataFrame([(5,), (4,)], "conv_id bigint")).collect()
    assert tuple(root) == (4, 0, None, 2, 0, 1, 0, hashlib.sha256(b"4,5").hexdigest())
