"""Quality classifier: a generalised additive model with pairwise interactions.

Each text statistic has a lookup table of log-odds over its bins, and a few pairs of
statistics have two-way tables. Boosting learns them in turns: a very shallow tree on one
statistic, or one pair, fits what the others have left unexplained and is added to its table.
A text's score is a sum of table entries.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import combinations
from operator import eq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.staging import labelled_texts

# Labelled texts of each class that the tables are learned from.
FIT_ROWS = 4_000
FEATURES = (
    "log_words", "word_length", "distinct_share", "top_word_share", "same_next_share",
    "symbol_share", "upper_share", "digit_share", "exclaim_share", "sentence_share", "dup_line_share",
)
_UPPER, _DIGITS, _SYMBOLS = bytes(range(65, 91)), bytes(range(48, 58)), b"#*$%&|<>"


def text_features(text: str | None) -> list[float]:
    """The statistics named in FEATURES; all zero for a text without words."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.split()
    if not words:
        return [0.0] * len(FEATURES)
    n, size = len(words), len(raw)
    share = lambda drop: (size - len(raw.translate(None, drop))) / size
    lines = [line for line in raw.split(b"\n") if line.strip()]
    return [
        float(np.log1p(n)), sum(map(len, words)) / n, len(set(words)) / n, max(Counter(words).values()) / n, sum(map(eq, words, words[1:])) / n,
        share(_SYMBOLS), share(_UPPER), share(_DIGITS), share(b"!?"), (raw.count(b".") + raw.count(b",")) / n, 1 - len(set(lines)) / len(lines),
    ]


def _shallow_tree(slope: np.ndarray, curve: np.ndarray, least: float, leaves: int = 3) -> np.ndarray:
    """Leaf value for each bin: the bins, in order, are split where that explains most."""
    gain = lambda g, h: g * g / (h + 1.0)
    parts = [(0, len(slope))]
    while len(parts) < leaves:
        best = (1e-6, None, 0)
        for part in parts:
            g, h = np.cumsum(slope[slice(*part)]), np.cumsum(curve[slice(*part)])
            if len(g) < 2:
                continue
            better = gain(g[:-1], h[:-1]) + gain(g[-1] - g[:-1], h[-1] - h[:-1]) - gain(g[-1], h[-1])
            better[(h[:-1] < least) | (h[-1] - h[:-1] < least)] = 0
            k = int(better.argmax())
            best = max(best, (float(better[k]), part, part[0] + k + 1), key=lambda x: x[0])
        if best[1] is None:
            break
        parts.remove(best[1])
        parts += [(best[1][0], best[2]), (best[2], best[1][1])]
    leaf = np.zeros(len(slope))
    for a, b in parts:
        leaf[a:b] = slope[a:b].sum() / (curve[a:b].sum() + 1.0)
    return leaf


@dataclass
class AdditiveModel:
    """Bin edges and table of each statistic, tables of the chosen pairs, and the base log-odds."""

    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]
    base: float

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(self.edges)])

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of good quality for rows of statistics."""
        b = self.bins(x)
        odds = self.base + sum(t[b[:, f]] for f, t in enumerate(self.tables)) + sum(t[b[:, i], b[:, j]] for (i, j), t in self.pairs.items())
        return 1 / (1 + np.exp(-odds))


def fit_additive_model(x: np.ndarray, y: np.ndarray, bins: int = 24, turns: int = 150, rate: float = 0.15, pairs: int = 3) -> AdditiveModel:
    """Learn the tables from rows of statistics and 0/1 labels, both classes weighing the same."""
    weight = np.where(y == 1, 0.5 / max(1, y.sum()), 0.5 / max(1, (1 - y).sum())) * len(y)
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, bins + 1)[1:-1])) for f in range(x.shape[1])]
    model = AdditiveModel(edges, [np.zeros(len(e) + 1) for e in edges], {}, 0.0)
    b, odds, least = model.bins(x), np.zeros(len(y)), 0.002 * len(y)

    def left(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-odds))
        return np.bincount(cells, weight * (y - p), size), np.bincount(cells, weight * p * (1 - p), size)

    for _ in range(turns):
        for f, table in enumerate(model.tables):
            step = rate * _shallow_tree(*left(b[:, f], len(table)), least * 0.1)
            table += step
            odds += step[b[:, f]]
    # Pairs by how much of the rest their cells explain beyond the single tables.
    shape = lambda i, j: (len(model.tables[i]), len(model.tables[j]))
    cell = lambda i, j: b[:, i] * shape(i, j)[1] + b[:, j]
    explained = {}
    for i, j in combinations(range(len(edges)), 2):
        g, h = left(cell(i, j), shape(i, j)[0] * shape(i, j)[1])
        explained[i, j] = float((g * g / (h + 5.0)).sum())
    for i, j in sorted(explained, key=explained.get, reverse=True)[:pairs]:
        model.pairs[i, j] = np.zeros(shape(i, j))
    for _ in range(turns // 3):
        for (i, j), table in model.pairs.items():
            g, h = (v.reshape(shape(i, j)) for v in left(cell(i, j), table.size))
            # A tree of depth two: the first statistic is split once, each side by the second.
            first = _shallow_tree(g.sum(axis=1), h.sum(axis=1), least * 0.1, leaves=2)
            step = np.zeros_like(table)
            for side in np.unique(first):
                rows = first == side
                step[rows] = rate * _shallow_tree(g[rows].sum(axis=0), h[rows].sum(axis=0), least * 0.1, leaves=2)
            table += step
            odds += step[b[:, i], b[:, j]]
    return model


def _features_of(texts: pd.Series) -> np.ndarray:
    return np.array([text_features(t) for t in texts], dtype=float).reshape(-1, len(FEATURES))


def score_quality(docs: DataFrame, labels: DataFrame, learnable: Column, fit_rows: int = FIT_ROWS) -> DataFrame:
    """One row per document: doc_id and score, the probability that its quality is 1.

    The model is learned on the driver from the statistics of about ``fit_rows`` texts of
    each value of ``labels.quality``, out of the labels for which ``learnable`` holds. Null,
    empty and blank texts score as texts without words; repeated rows are scored each. With
    no labels every score is a half.
    """

    def measure(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_features_of(texts)))

    sample = labelled_texts(docs, labels, "quality", learnable, fit_rows)
    rows = sample.select(F.pandas_udf(measure, "array<double>")("text").alias("x"), "label").orderBy("label", "x").collect()
    x = np.array([r["x"] for r in rows], dtype=float).reshape(-1, len(FEATURES))
    y = np.array([r["label"] for r in rows], dtype=float)
    model = fit_additive_model(x, y) if len(y) else AdditiveModel([np.array([])] * len(FEATURES), [np.zeros(1)] * len(FEATURES), {}, 0.0)

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(model.score(_features_of(texts)))

    return docs.select("doc_id", F.pandas_udf(score, "double")("text").alias("score"))
