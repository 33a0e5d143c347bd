"""Mix sources to target weights: packed token blocks drawn per output shard.

Every source's documents form one stream of words, cut into blocks of equal length. The
output is a sequence of slots, each filled with one block. How many slots of a shard each
source gets is a multinomial draw, conditioned on the sources' totals so that every target
is met. A source's slots run through a pseudorandom permutation of its block numbers, again
from the start when they are used up, and blocks are joined to slots by number.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from dispatchlake.llm.staging import staged

BLOCK_WORDS = 256
SHARD_SLOTS = 65_536
# Average number of documents in one part of the corpus when positions are summed up.
PART_DOCS = 2_000
SEED = 17
WEIGHTS, TOTAL_SHARE, MAX_REPEAT = (3, 1, 2), 1.5, 2.0
WORD = r"[^\x20\x09-\x0D]+"
# What parts words; other spaces, such as non-breaking ones, belong to them.
SPACE = " \t\n\v\f\r"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def mix_targets(sizes: Sequence[int], weights: Sequence[float], total_share: float, max_repeat: float) -> list[float]:
    """Words to take of each source: ``total_share`` of all words split by weight, where no
    source gives more than ``max_repeat`` times its size and the excess goes to the others."""
    targets = [0.0] * len(sizes)
    rest, open_ = total_share * sum(sizes), [i for i, size in enumerate(sizes) if size]
    while open_:
        unit = rest / sum(weights[i] for i in open_)
        full = [i for i in open_ if unit * weights[i] > max_repeat * sizes[i]]
        for i in full or open_:
            targets[i] = max_repeat * sizes[i] if full else unit * weights[i]
            rest -= targets[i]
        open_ = [i for i in open_ if i not in full] if full else []
    return targets


def permuted(index: np.ndarray, length: np.ndarray, seed: np.ndarray) -> np.ndarray:
    """Each index's place in a pseudorandom permutation of 0 .. length - 1.

    A keyed four-round Feistel network permutes the next larger even power of two; values
    beyond the length are sent through again until they fall inside.
    """
    half = np.maximum(1, np.ceil(np.log2(np.maximum(length, 2)) / 2)).astype(np.uint64)
    low = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.ones(len(index), dtype=bool)
    while todo.any():
        h, m, s = half[todo], low[todo], seed[todo].astype(np.uint64)
        left, right = out[todo] >> h, out[todo] & m
        for turn in range(1, 5):
            mixed = (right + s + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & m)
        out[todo] = (left << h) | right
        todo &= out >= length.astype(np.uint64)
    return out.astype(np.int64)


def source_plan(sized: DataFrame, weights: Sequence[float], total_share: float, max_repeat: float, block_words: int) -> DataFrame:
    """One row per source, by code point with null last: its size in words, its target, the
    length and number of its blocks, and how many slots it fills.

    ``weights`` repeat over the sources. The plan is made on the driver, from one row per source.
    """
    found = sized.groupBy("source").agg(F.sum("size").alias("size")).orderBy(F.col("source").asc_nulls_last()).collect()
    sizes = [r["size"] for r in found]
    targets = mix_targets(sizes, [weights[i % len(weights)] for i in range(len(sizes))], total_share, max_repeat)
    rows = []
    for i, (source, size, target) in enumerate(zip((r["source"] for r in found), sizes, targets)):
        length = ceil(size / ceil(size / block_words)) if size else 1
        blocks, passes = ceil(size / length), int(round(target) // size) if size else 0
        rest = round(target) - passes * size
        rows.append((i, source, size, float(target), length, blocks, passes, rest, passes * blocks + ceil(rest / length)))
    return sized.sparkSession.createDataFrame(
        rows,
        "source_no bigint, name string, source_size bigint, target double, block_length bigint, blocks bigint, passes bigint, rest bigint, slots bigint",
    )


def _drawn(left: np.ndarray, count: int, rng: np.random.Generator) -> np.ndarray:
    """How many of ``count`` slots each source gets, drawn without putting back from those that are left."""
    out, rest = np.zeros_like(left), int(left.sum())
    for i, own in enumerate(left.tolist()):
        others = rest - own
        if rest < 1_000_000_000:
            n = int(rng.hypergeometric(own, others, count)) if own and count else 0
        else:
            # So many slots that the draw has the shape of a normal distribution.
            share = own / rest
            n = round(rng.normal(count * share, np.sqrt(count * share * (1 - share) * (1 - count / rest))))
        out[i] = n = min(max(n, count - others, 0), own, count)
        count, rest = count - n, others
    return out


def shard_draws(slots: Sequence[int], shard_slots: int, seed: int, first: int = 0, last: int | None = None) -> list[tuple[int, int, int, int, int]]:
    """(shard, source_no, place in the shard, first of the source's slots, count) rows of the shards
    ``first`` to ``last``: for each a multinomial draw of source counts, such that all shards
    together use each source's slots exactly.

    The slots are dealt to one half of the shards and the other, and so on down to single
    shards, each time with a seed of its own. So any shards can be drawn without the others.
    """
    total = int(sum(slots))
    shards = ceil(total / shard_slots)
    last, rows = shards - 1 if last is None else last, []
    ranges = [(0, shards, np.array(slots, dtype=np.int64), np.zeros(len(slots), dtype=np.int64))] if shards else []
    while ranges:
        low, high, left, taken = ranges.pop()
        if low > last or high <= first:
            continue
        if high - low == 1:
            places = np.cumsum(left) - left
            rows += [(low, int(i), int(places[i]), int(taken[i]), int(left[i])) for i in np.flatnonzero(left)]
            continue
        middle = (low + high) // 2
        half = _drawn(left, (middle - low) * shard_slots, np.random.default_rng([seed, low, high]))
        ranges += [(middle, high, left - half, taken + half), (low, middle, half, taken)]
    return rows


def mix_slots(plan: DataFrame, shard_slots: int = SHARD_SLOTS, seed: int = SEED) -> DataFrame:
    """One row per output slot: shard, slot, source_no, block, and ``wanted``, the number of
    words that it takes of the block. Only a source's last slot takes less than a whole block.

    Each task draws for its own shards; the driver sees one row per source.
    """
    counts = [r["slots"] for r in plan.orderBy("source_no").select("slots").collect()]

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                rows = shard_draws(counts, shard_slots, seed, int(batch["id"].min()), int(batch["id"].max()))
                yield pd.DataFrame(rows, columns=["shard", "source_no", "place", "first", "count"])

    shards = plan.sparkSession.range(ceil(sum(counts) / shard_slots))
    draws = shards.mapInPandas(draw, "shard bigint, source_no bigint, place bigint, first bigint, count bigint")
    dealt = draws.repartition("shard", "source_no").select("*", F.explode(F.sequence(F.lit(0), F.col("count") - 1)).alias("i"))
    turn, index = F.floor((F.col("first") + F.col("i")) / F.col("blocks")), (F.col("first") + F.col("i")) % F.col("blocks")

    def places(index: pd.Series, length: pd.Series, key: pd.Series) -> pd.Series:
        return pd.Series(permuted(index.to_numpy(), length.to_numpy(), key.to_numpy()))

    block = F.pandas_udf(places, T.LongType())
    # The last block of a source may be short. It keeps its place at the end, so a pass that
    # stops early meets its target to the word.
    full = F.col("blocks") - 1
    key = F.lit(seed * 1_000_003) + F.col("source_no") * 1_009 + turn
    # Spark runs the function on the last places too, so they get an index inside the range.
    moved = block(F.when(index < full, index).otherwise(F.lit(0)), F.greatest(full, F.lit(1)), key)
    wanted = F.when(turn < F.col("passes"), F.col("block_length")).otherwise(
        F.least("block_length", F.col("rest") - index * F.col("block_length"))
    )
    # The plan has one row per source.
    slots = dealt.join(F.broadcast(plan), "source_no").select(
        "shard", (F.col("place") + F.col("i")).alias("slot"), "source_no", F.when(index == full, full).otherwise(moved).alias("block"), wanted.alias("wanted")
    )
    # Written, so that Spark knows how many there are and does not broadcast them.
    return staged(slots, "mix-slots")


def _positioned(sized: DataFrame, plan: DataFrame) -> DataFrame:
    """The documents that have words, with ``start``, their first word's place in the source's
    stream, and their source's row of the plan.

    The rows are dealt by hash into parts of bounded size. Each part of a source is summed in
    order of id, and one row per part puts the parts one after another, so a source that
    holds most documents is still spread over many tasks.
    """
    parts = 1 + sized.count() // PART_DOCS
    rows = sized.filter("size > 0").join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name"))).drop("name")
    dealt = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "size"), F.lit(parts)))
    by_id = Window.partitionBy("source_no", "part").orderBy("doc_id", "size", *(c for c in ("text",) if c in sized.columns))
    by_part = Window.partitionBy("source_no").orderBy("part")
    totals = dealt.groupBy("source_no", "part").agg(F.sum("size").alias("words"))
    offsets = staged(
        totals.select("source_no", "part", F.coalesce(F.sum("words").over(by_part.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("offset")),
        "part-offsets",
    )
    within = F.coalesce(F.sum("size").over(by_id.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return dealt.withColumn("within", within).join(offsets, ["source_no", "part"]).withColumn("start", F.col("offset") + F.col("within"))


def mix_counts(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeat: float = MAX_REPEAT,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """How much the mix takes of each document: doc_id, size, source_size, target (its
    source's, in words) and taken (words, repeats counted).

    A document without words, a null text among them, has size and taken zero. A null source
    is a source of its own. Repeated rows are counted and returned each. Reruns agree.
    """
    sized = staged(docs.select("doc_id", "source", word_count(F.col("text")).alias("size")), "sizes")
    plan = staged(source_plan(sized, weights, total_share, max_repeat, block_words), "mix-plan")
    placed = _positioned(sized, plan)
    end = F.col("start") + F.col("size")
    length = F.col("block_length")
    pieces = placed.select(
        "doc_id", "source_no", "start", "size", "source_size", "target", "block_length",
        F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((end - 1) / length))).alias("block"),
    )
    at = F.col("block") * length
    pieces = pieces.withColumns({"first": F.greatest("start", at) - at, "last": F.least(end, at + length) - at})
    uses = mix_slots(plan).select("source_no", "block", "wanted")
    words = F.greatest(F.lit(0), F.least(F.col("last"), F.coalesce("wanted", F.lit(0))) - F.col("first"))
    taken = (
        pieces.join(uses, ["source_no", "block"], "left")
        .groupBy("source_no", "start")
        .agg(F.first("doc_id").alias("doc_id"), F.first("size").alias("size"), F.first("source_size").alias("source_size"),
             F.first("target").alias("target"), F.sum(words).cast("bigint").alias("taken"))
        .drop("source_no", "start")
    )
    blank = sized.filter("size = 0").join(F.broadcast(plan), F.col("source").eqNullSafe(F.col("name")))
    return taken.unionByName(blank.select("doc_id", "size", "source_size", "target", F.lit(0).cast("bigint").alias("taken")))


def _cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Documents cut at the block borders of their source, white space kept as it is."""
    word = re.compile(WORD)
    for batch in batches:
        rows = []
        for r in batch.itertuples(index=False):
            at = [m.start() for m in word.finditer(r.text)] + [len(r.text)]
            edges = [0, *range(r.block_length - r.start % r.block_length, r.size, r.block_length), r.size]
            for a, b in zip(edges, edges[1:]):
                rows.append((r.source_no, (r.start + a) // r.block_length, r.start + a, r.doc_id, b - a, r.text[at[a] : at[b]].rstrip(SPACE)))
        yield pd.DataFrame(rows, columns=["source_no", "block", "start", "doc_id", "words", "text"]).astype({"doc_id": "Int64"})


def mixed_blocks(
    docs: DataFrame,
    weights: Sequence[float] = WEIGHTS,
    total_share: float = TOTAL_SHARE,
    max_repeat: float = MAX_REPEAT,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """The mixed corpus: one row per output slot with shard, slot, source, block, words, text
    and doc_ids, the documents that the text comes from, in order.

    Texts of different documents are set apart by an empty line. A block holds at most
    ``block_words`` words, which also bounds the documents gathered for it. Documents without
    words, null texts among them, are in no block.
    """
    sized = docs.select("doc_id", "source", "text", word_count(F.col("text")).alias("size"))
    sizes = staged(sized.drop("text"), "sizes")
    plan = staged(source_plan(sizes, weights, total_share, max_repeat, block_words), "mix-plan")
    placed = _positioned(sized, plan).select("source_no", "block_length", "start", "size", "doc_id", "text")
    pieces = placed.mapInPandas(_cut, "source_no bigint, block bigint, start bigint, doc_id bigint, words bigint, text string")
    gathered = pieces.groupBy("source_no", "block").agg(
        F.sort_array(F.collect_list(F.struct("start", "doc_id", "text"))).alias("parts"), F.sum("words").alias("words")
    )
    blocks = gathered.select("source_no", "block", "words", F.col("parts.doc_id").alias("doc_ids"), F.array_join("parts.text", "\n\n").alias("text"))
    head = F.call_function("regexp_extract", F.col("text"), F.concat(F.lit(r"^(?:[\x20\x09-\x0D]*+[^\x20\x09-\x0D]++){0,"), F.col("wanted").cast("string"), F.lit("}")), F.lit(0))
    cut = F.col("wanted") < F.col("words")
    return (
        mix_slots(plan)
        .join(blocks, ["source_no", "block"])
        .join(F.broadcast(plan.select("source_no", F.col("name").alias("source"))), "source_no")
        .select("shard", "slot", "source", "block", F.least("wanted", "words").alias("words"), "doc_ids", F.when(cut, head).otherwise(F.col("text")).alias("text"))
    )
