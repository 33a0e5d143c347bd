"""Prefix tree of conversations: which first turns they share, and what sharing them saves.

Every distinct turn gets a number, and a conversation becomes the sequence of its turns'
numbers. Equal conversations fold into one sequence. The sequences are sorted into shards by
range, and each shard builds a ternary search tree: a node's equal branch leads to the next
turn, its lower and higher branches to other turns at the same place. Middle sequences go in
first, which keeps the branches short.

A prefix that runs over a shard's border has a node in each shard it touches. The first of
them counts it, so all totals can be summed up when those few nodes are merged.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.staging import staged
from dispatchlake.llm.turns import numbered_turns, ordered_digest

# Turns of distinct conversations in one shard, on average.
SHARD_TURNS = 50_000

NODE_SCHEMA = (
    "border string, parent_border string, conv_id bigint, depth bigint, parent_conv_id bigint, "
    "n_convs bigint, n_children bigint, n_leaves bigint, saved_tokens bigint, ends_sha256 string"
)


class TurnTree:
    """A ternary search tree over sequences of turn numbers. Node 0 is the root."""

    def __init__(self) -> None:
        self.turn, self.lower, self.higher, self.first = [-1], [0], [0], [0]
        # Of each prefix: its parent, length, words of its last turn, members and smallest member.
        self.parent, self.depth, self.words = [-1], [0], [0]
        self.members, self.smallest, self.ends = [0], [None], [None]

    def _child(self, node: int, turn: int, words: int) -> int:
        """The node of ``turn`` after ``node``, made if there is none."""
        branch, at, found = self.first, node, self.first[node]
        while found and self.turn[found] != turn:
            branch, at = (self.lower if turn < self.turn[found] else self.higher), found
            found = branch[at]
        if not found:
            found = branch[at] = len(self.turn)
            for column, value in (
                (self.turn, turn), (self.lower, 0), (self.higher, 0), (self.first, 0), (self.parent, node),
                (self.depth, self.depth[node] + 1), (self.words, words), (self.members, 0), (self.smallest, None), (self.ends, None),
            ):
                column.append(value)
        return found

    def add(self, turns: list[int], words: list[int], members: int, smallest: int | None, ends: str) -> None:
        node = 0
        for turn, n in zip(turns, words):
            node = self._child(node, turn, n)
        self.members[node], self.smallest[node], self.ends[node] = members, smallest, ends

    def path(self, turns: list[int]) -> list[int]:
        """The nodes along the first ``turns``, the root included."""
        nodes = [0]
        for turn in turns:
            nodes.append(self._child(nodes[-1], turn, 0))
        return nodes


def _median_first(size: int) -> Iterator[int]:
    """0 .. size - 1, the middle of each range before its halves."""
    ranges = [(0, size)]
    for low, high in ranges:
        if low < high:
            middle = (low + high) // 2
            yield middle
            ranges += [(low, middle), (middle + 1, high)]


def _least(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else min(a, b)


def shard_nodes(shard: pd.DataFrame, before: int, after: int) -> pd.DataFrame:
    """The nodes of one shard's sequences (turns, words, members, smallest, ends), in order.

    The first ``before`` turns of the first sequence also end the previous shard, and the first
    ``after`` of the last one begin the next. The nodes on these paths have a ``border`` name.
    """
    tree, turns = TurnTree(), [list(t) for t in shard["turns"]]
    words, smallest = list(shard["words"]), [None if pd.isna(s) else int(s) for s in shard["smallest"]]
    for k in _median_first(len(shard)):
        tree.add(turns[k], words[k], int(shard["members"].iloc[k]), smallest[k], shard["ends"].iloc[k])
    size = len(tree.turn)
    first, last = tree.path(turns[0][: max(before, 0)]), tree.path(turns[-1][: max(after, 0)])
    borders: dict[int, str] = {}
    for nodes in (first, last):
        name = hashlib.blake2b(b"", digest_size=16)
        for node in nodes:
            name.update(b"%d," % tree.turn[node])
            borders[node] = name.hexdigest()
    # What the previous shard has counted already, and the last sequence if the next shard goes on with it.
    counted = set(first) if before >= 0 else set()
    goes_on = last[-1] if after == len(turns[-1]) else None
    children, leaves, saved = [0] * size, [0] * size, [0] * size
    # Children have higher numbers than their parents, so this sees every node after its subtree.
    for node in range(size - 1, -1, -1):
        if not tree.first[node] and node != goes_on:
            leaves[node] = 1
        saved[node] += (tree.members[node] - (node not in counted)) * tree.words[node]
        up = tree.parent[node]
        if up >= 0:
            tree.members[up] += tree.members[node]
            tree.smallest[up] = _least(tree.smallest[up], tree.smallest[node])
            children[up] += node not in counted
            leaves[up] += leaves[node]
            saved[up] += saved[node]
    rows = [
        (borders.get(n), borders.get(up), tree.smallest[n], tree.depth[n], None if up < 0 or up in borders else tree.smallest[up],
         tree.members[n], children[n], leaves[n], saved[n], tree.ends[n])
        for n, up in enumerate(tree.parent)
    ]
    columns = [c.split()[0] for c in NODE_SCHEMA.split(", ")]
    return pd.DataFrame(rows, columns=columns).astype({"conv_id": "Int64", "parent_conv_id": "Int64"})


def _shared(a: list[int], b: list[int]) -> int:
    """How many first turns two sequences have in common."""
    return next((k for k, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))


def _sequences(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row per distinct conversation: turns and words (arrays, one item per turn), members,
    smallest (member) and ends, the digest of its members' ids."""
    numbered = numbered_turns(turns)
    # Two hashes of role and text name a turn, so texts are not shuffled to find equal ones.
    key = F.struct(F.xxhash64("role", "text").alias("a"), F.xxhash64(F.lit(1), "role", "text").alias("b"))
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    keyed = staged(numbered.select("conv_id", "position", key.alias("key"), words.alias("words")), "turn-keys")
    dictionary = staged(keyed.groupBy("key").agg(F.first("words").alias("words")).withColumn("number", F.monotonically_increasing_id()), "turn-numbers")
    encoded = keyed.drop("words").join(dictionary, "key")
    in_order = F.sort_array(F.collect_list(F.struct("position", "number", "words")))
    paths = encoded.groupBy("conv_id").agg(in_order.alias("path")).select("conv_id", F.col("path.number").alias("turns"), F.col("path.words").alias("words"))
    # Conversations without any turn are members of the root.
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    none = F.array()
    whole = ids.join(paths, ids.id.eqNullSafe(paths.conv_id), "left").select(
        "id", F.coalesce("turns", none.cast("array<bigint>")).alias("turns"), F.coalesce("words", none.cast("array<int>")).alias("words")
    )
    whole = staged(whole.withColumn("name", F.xxhash64("turns")), "conversation-paths")
    folded = whole.groupBy("name", "turns").agg(F.first("words").alias("words"), F.count(F.lit(1)).alias("members"), F.min("id").alias("smallest"))
    # The smallest member stands for its sequence; only sequences with the same hash share a name.
    folded = staged(folded.withColumn("sequence", F.monotonically_increasing_id()), "distinct-paths")
    members = whole.join(folded.select("name", "turns", "sequence"), ["name", "turns"])
    ends = ordered_digest(members.select("sequence", "id", F.coalesce(F.col("id").cast("string"), F.lit("")).alias("text")), "sequence", "id", "text", ",")
    return folded.join(ends, "sequence").select("turns", "words", "members", "smallest", F.col("digest").alias("ends"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns of the conversations in ``turns`` (conv_id,
    turn, role, text), the empty one included.

    - conv_id: smallest id of its members, the conversations that start with it
    - depth: number of turns
    - parent_conv_id: conv_id of the sequence without its last turn; null for the empty one
    - n_convs, n_children: members, and different next turns
    - n_leaves: sequences that start with it and have no next turn
    - saved_tokens: words that need not be stored again if the members of each sequence that
      starts with it share its last turn
    - ends_sha256: digest of the ids of the members that end with it, in ascending order

    ``conversations`` (conv_id) adds conversations without turns. A null role or text is empty,
    a null turn number comes first, and repeated rows are turns of their own. Rows without a
    conv_id are one conversation; its id is empty text in digests and passed over as a smallest
    id. Without conversations there are no rows. Other columns are ignored.
    """
    every = turns.select("conv_id") if conversations is None else turns.select("conv_id").unionByName(conversations.select("conv_id"))
    sequences = staged(_sequences(turns, every), "conversation-sequences")
    total = sequences.agg(F.sum(F.size("turns") + 1)).first()[0] or 0
    dealt = sequences.repartitionByRange(1 + total // shard_turns, "turns")
    shards = staged(dealt.withColumn("shard", F.spark_partition_id()), "tree-shards")
    # One row per shard: how far its first and last sequence agree with the neighbours.
    edges = shards.groupBy("shard").agg(F.min("turns").alias("first"), F.max("turns").alias("last")).orderBy("shard").toLocalIterator()
    borders, previous = {}, None
    for edge in edges:
        common = -1 if previous is None else _shared(previous.last, edge.first)
        borders[edge.shard] = [common, -1]
        if previous is not None:
            borders[previous.shard][1] = common
        previous = edge

    def build(shard: pd.DataFrame) -> pd.DataFrame:
        order = sorted(range(len(shard)), key=lambda k: tuple(shard["turns"].iloc[k]))
        return shard_nodes(shard.iloc[order], *borders[int(shard["shard"].iloc[0])])

    nodes = staged(shards.groupBy("shard").applyInPandas(build, NODE_SCHEMA), "tree-nodes")
    totals = [F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    merged = nodes.filter("border is not null").groupBy("border", "depth").agg(
        F.max("parent_border").alias("parent_border"), F.min("conv_id").alias("conv_id"), F.max("parent_conv_id").alias("parent_conv_id"),
        *totals, F.max("ends_sha256").alias("ends_sha256"),
    )
    merged = staged(merged, "border-nodes")
    every = nodes.filter("border is null").unionByName(merged)
    # Only nodes right below a border wait for its merged id.
    parents = merged.select(F.col("border").alias("parent_border"), F.col("conv_id").alias("merged_id"))
    below = every.filter("parent_border is not null").join(parents, "parent_border").withColumn("parent_conv_id", F.col("merged_id")).drop("merged_id")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return every.filter("parent_border is null").unionByName(below).select(*columns, F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"))
