"""Benchmark decontamination by pigeonhole edit matching.

A benchmark item counts as leaked where a passage of a document equals it up to a number of
word edits, its budget. An item cut into one piece more than its budget has at least one
piece untouched in any such passage. An automaton finds the pieces in the documents, and
Myers' bit-parallel edit distance checks the words around each hit.
"""

from __future__ import annotations

from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.words import plain_words

SIMILARITY = 0.8
# Items of fewer words are not searched for: common phrases, such as an answer "yes", are in
# texts that never saw the benchmark. ``short_items`` lists them.
MIN_WORDS = 8
# Characters of benchmark text that one scan of the documents searches for.
BLOCK_CHARS = 8_000_000
MATCH_SCHEMA = "doc_id bigint, item_id bigint, edits int, first_word bigint, last_word bigint"


def best_match(item: list[str], words: list[str]) -> tuple[int, int]:
    """The fewest word edits between ``item`` and any passage of ``words``, and the passage's
    last word (the first such). Myers' algorithm: a column of the edit table in two integers."""
    equal: dict[str, int] = {}
    for i, w in enumerate(item):
        equal[w] = equal.get(w, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << len(item) - 1
    up, down, edits, best = full, 0, len(item), (len(item), -1)
    for at, w in enumerate(words):
        same = equal.get(w, 0)
        level = (((same & up) + up) ^ up) | same | down
        rise, fall = down | ~(level | up) & full, up & level
        edits += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & full, fall << 1 & full
        up, down = fall | ~(same | down | rise) & full, rise & (same | down)
        best = min(best, (edits, at))
    return best


class PassageFinder:
    """Finds the items of a benchmark, (id, text) each, in texts. Several items may share an id
    or have none. Items of fewer than ``min_words`` words are never found."""

    def __init__(self, items: list[tuple[int | None, str]], similarity: float = SIMILARITY, min_words: int = MIN_WORDS):
        long_enough = [(item_id, words) for item_id, text in items if len(words := plain_words(text)) >= max(1, min_words)]
        self.ids, self.items = [i for i, _ in long_enough], [words for _, words in long_enough]
        self.budgets = [int(len(words) * (1 - similarity) + 1e-9) for words in self.items]
        # Places in the items: (position of the item in the list, first word, end).
        pieces: dict[str, list[tuple[int, int, int]]] = {}
        for i, words in enumerate(self.items):
            count = self.budgets[i] + 1
            cuts = [len(words) * k // count for k in range(count + 1)]
            for a, b in zip(cuts, cuts[1:]):
                if a < b:
                    pieces.setdefault(f" {' '.join(words[a:b])} ", []).append((i, a, b))
        self.automaton = ahocorasick.Automaton()
        for piece, places in pieces.items():
            self.automaton.add_word(piece, places)
        if pieces:
            self.automaton.make_automaton()

    def find(self, text: str | None) -> list[tuple[int | None, int, int, int]]:
        """(item's id, edits, first word, last word) of the best passage of each leaked item."""
        words = plain_words(text)
        if not words or not len(self.automaton):
            return []
        windows: dict[int, list[list[int]]] = {}
        joined, counted, word = f" {' '.join(words)} ", 0, 0
        for end, places in self.automaton.iter(joined):
            word += joined.count(" ", counted, end)
            counted = end
            for item, a, b in places:
                # The piece ends at word - 1; the rest of the item lies around it, give or take the budget.
                slack = self.budgets[item]
                start, stop = max(0, word - b - slack), min(len(words), word - b + len(self.items[item]) + slack)
                known = windows.setdefault(item, [])
                if known and start <= known[-1][1]:
                    # A piece that repeats inside an item may put its start further left.
                    known[-1] = [min(start, known[-1][0]), max(stop, known[-1][1])]
                else:
                    known.append([start, stop])
        found = []
        for item, spans in windows.items():
            pattern = self.items[item]
            edits, last = min((e, start + at) for start, stop in spans for e, at in [best_match(pattern, words[start:stop])])
            if edits <= self.budgets[item]:
                reach = words[max(0, last + 1 - len(pattern) - edits) : last + 1]
                back = best_match(pattern[::-1], reach[::-1])[1]
                found.append((self.ids[item], edits, last - back, last))
        return found


def _item_blocks(benchmark: DataFrame, block_chars: int) -> Iterator[list[tuple[int | None, str]]]:
    """The items in blocks of bounded size, fetched from Spark one partition at a time."""
    block, size = [], 0
    for r in benchmark.filter(F.col("text").isNotNull()).select("item_id", "text").toLocalIterator():
        block.append((r["item_id"], r["text"]))
        size += len(r["text"])
        if size >= block_chars:
            yield block
            block, size = [], 0
    yield block


def short_items(benchmark: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """(item_id, text, n_words) of the benchmark items that are too short to be searched for; a
    null text has no words."""

    def count(texts: pd.Series) -> pd.Series:
        return pd.Series([len(plain_words(t)) for t in texts], dtype="int64")

    return benchmark.select("item_id", "text", F.pandas_udf(count, "bigint")("text").alias("n_words")).filter(F.col("n_words") < min_words)


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """One row per document and benchmark item found in it: doc_id, item_id, edits, first_word
    and last_word of the best passage, words counted from 0.

    Letter case and ASCII punctuation are ignored. ``similarity`` is the share of an item's
    words that may not be edited. Null and blank texts match nothing, and neither do items of
    fewer than ``MIN_WORDS`` words. Repeated items and rows are reported each, also items that
    share an item_id or have none. The documents are scanned once per ``block_chars`` of
    benchmark text.
    """

    def search(items: list[tuple[int | None, str]]):
        def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            finder = PassageFinder(items, similarity)
            for batch in batches:
                rows = [(d, *hit) for d, text in zip(batch["doc_id"], batch["text"]) for hit in finder.find(text)]
                yield pd.DataFrame(rows, columns=["doc_id", "item_id", "edits", "first_word", "last_word"]).astype({"doc_id": "Int64", "item_id": "Int64"})

        return docs.select("doc_id", "text").mapInPandas(scan, MATCH_SCHEMA)

    found = None
    for items in _item_blocks(benchmark, block_chars):
        found = search(items) if found is None else found.unionByName(search(items))
    return found


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """``docs`` without those that hold a benchmark item of ``MIN_WORDS`` or more words. Rows with a
    null or empty text stay; those without a doc_id are judged like any others."""

    def clean(items: list[tuple[int | None, str]]):
        def scan(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            finder = PassageFinder(items, similarity)
            for texts in batches:
                yield pd.Series([not finder.find(text) for text in texts], dtype=bool)

        return F.pandas_udf(scan, "boolean")

    kept = docs
    for items in _item_blocks(benchmark, BLOCK_CHARS):
        kept = kept.filter(clean(items)("text"))
    return kept
