"""Toxicity by a weighted finite-state grammar of clauses.

Five transducers each read one thing in a clause: an insult, a threat, a negation, reported
speech, a target. Each path through them picks one insult or threat of the clause and weighs
it: more with a target in the clause, less when it is negated or quoted from someone; a threat
counts only against a target. Their composition reads a clause word by word, and the weight of
the clause is the sum over its paths. A text's score follows from the weight of its clauses.

The insult vocabulary starts from the words below and is extended from labelled texts by
word stems that toxic texts put into many different contexts and clean texts do not use.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.staging import labelled_texts
from dispatchlake.llm.transducers import Transducer

# Word classes of the grammar that do not come from labels.
INSULTS = ("idiot", "moron", "stupid", "scum", "loser", "pathetic", "worthless", "disgusting")
THREATS = ("kill", "hurt", "destroy", "murder", "strangle", "stab")
TARGETS = ("you", "your", "youre", "he", "she", "they", "him", "her", "them", "his", "their")
NEGATIONS = ("not", "never", "no", "isnt", "arent", "wasnt", "dont", "wont")
REPORTS = ("said", "says", "called", "wrote", "quoted", "reported", "claimed")

# Weights of an insult or threat in a clause with a target, after a negation and in reported
# speech, and of a threat. A negation reaches so many words.
TARGETED, NEGATED, REPORTED, THREAT = 1.5, 0.3, 0.5, 1.5
NEGATION_REACH = 2

# What the transducers read: insult, threat, target, negation, report and other words. The
# insult or threat that a path has picked is written as I or T.
PLAIN, PICKED = "ynro", "IT"
INSULT = Transducer.of(
    [(0, PLAIN + "t", "=", 1, 0), (0, "i", "o", 1, 0), (0, "i", "I", 1, 1), (1, PLAIN, "=", 1, 1), (1, "it", "o", 1, 1)],
    {0: 1, 1: 1},
)
THREATENING = Transducer.of(
    [(0, PLAIN, "=", 1, 0), (0, "t", "o", 1, 0), (0, "t", "T", THREAT, 1), (0, "I", "=", 1, 1), (1, PLAIN, "=", 1, 1), (1, "t", "o", 1, 1)],
    {1: 1},
)
NEGATION = Transducer.of(
    [(k, "n", "=", 1, NEGATION_REACH) for k in range(NEGATION_REACH + 1)]
    + [(k, "yro", "=", 1, max(0, k - 1)) for k in range(NEGATION_REACH + 1)]
    + [(k, PICKED, "=", NEGATED if k else 1, max(0, k - 1)) for k in range(NEGATION_REACH + 1)],
    dict.fromkeys(range(NEGATION_REACH + 1), 1),
)
REPORT = Transducer.of(
    [(0, "yno", "=", 1, 0), (0, "r", "=", 1, 1), (0, PICKED, "=", 1, 0), (1, PLAIN, "=", 1, 1), (1, PICKED, "=", REPORTED, 1)],
    {0: 1, 1: 1},
)
# States: nothing yet, a target, an insult alone, a threat alone, a target and one of them.
TARGET = Transducer.of(
    [(k, "nro", "=", 1, k) for k in range(5)]
    + [(0, "y", "=", 1, 1), (1, "y", "=", 1, 1), (2, "y", "=", 1, 4), (3, "y", "=", 1, 4), (4, "y", "=", 1, 4)]
    + [(0, "I", "=", 1, 2), (0, "T", "=", 1, 3), (1, PICKED, "=", 1, 4)],
    {2: 1, 4: TARGETED},
)
STEPS = (INSULT, THREATENING, NEGATION, REPORT, TARGET)
CLAUSE = reduce(Transducer.then, STEPS)

# Labelled texts of each class that the grammar is fitted on.
FIT_ROWS = 2_500
STEM_LENGTHS = (4, 5, 6, 7)
# A learned word or stem needs so many different words before it in toxic texts, and so many
# times more of them, for the number of texts, than there are clean texts with it.
CONTEXTS, TIMES_CLEAN = 12, 12
# Clean texts hold some learned stems by chance. So many times their rate is taken off the weight
# that such stems give a text.
CHANCE = 3

KNOWN = {word: symbol for symbol, words in zip("rnyti", (REPORTS, NEGATIONS, TARGETS, THREATS, INSULTS)) for word in words}
WORD = re.compile(r"[^\W\d_]+")
CLAUSE_END = re.compile(r"[.!?;:\n]")


@dataclass
class Grammar:
    """Learned insults as whole words and as stems, the weight that they give a clean text by
    chance for each character, and the line from clause weight to log-odds."""

    words: frozenset[str] = frozenset()
    stems: frozenset[str] = frozenset()
    chance: float = 0.0
    slope: float = 4.0
    offset: float = -3.0
    _finder: ahocorasick.Automaton | None = field(default=None, repr=False, compare=False)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_finder": None}

    def finder(self) -> ahocorasick.Automaton:
        """Automaton of all insults and threats, to skip the texts and clauses without any."""
        if self._finder is None:
            self._finder = ahocorasick.Automaton()
            for word in (*INSULTS, *THREATS, *self.words, *self.stems):
                self._finder.add_word(word, len(word))
            self._finder.make_automaton()
        return self._finder

    def symbols(self, clause: str, learned: bool = True) -> str:
        """The clause as the transducers read it, with or without the learned insults."""
        found = ["r"] if clause.lstrip().startswith((">", '"')) else []
        for word in WORD.findall(clause.replace("'", "").replace("\u2019", "")):
            symbol = KNOWN.get(word, "o")
            if learned and symbol != "i" and (word in self.words or any(word[:n] in self.stems for n in STEM_LENGTHS)):
                symbol = "i"
            found.append(symbol)
        return "".join(found)

    def clause_weights(self, clause: str) -> tuple[float, float]:
        """Weight of a lower-case clause by the known insults and threats, and what the learned ones add."""
        plain, full = self.symbols(clause, learned=False), self.symbols(clause)
        known = CLAUSE.weight(plain)
        return known, 0.0 if plain == full else CLAUSE.weight(full) - known

    def weights(self, text: str | None) -> tuple[float, float]:
        """Both weights summed over the clauses of a text; zero for null."""
        text, known, learned, done = (text or "").lower(), 0.0, 0.0, 0
        for end, _ in self.finder().iter(text):
            if end >= done:
                start = max(text.rfind(mark, done, end) for mark in ".!?;:\n") + 1 or done
                stop = CLAUSE_END.search(text, end)
                done = stop.start() if stop else len(text)
                of_clause = self.clause_weights(text[start:done])
                known, learned = known + of_clause[0], learned + of_clause[1]
        return known, learned

    def weight(self, text: str | None) -> float:
        """Weight of a text. Learned insults count only beyond what its length brings by chance."""
        known, learned = self.weights(text)
        return known + max(0.0, learned - CHANCE * self.chance * len(text or ""))

    def score(self, weights: np.ndarray) -> np.ndarray:
        """Probability of a toxic text from its clause weight."""
        return 1 / (1 + np.exp(-(self.offset + self.slope * np.log1p(weights))))


def _terms(text: str) -> dict[tuple[str, bool], str]:
    """The words (true) and stems (false) of a text, each with a word that stands before it."""
    words = WORD.findall(text.lower())
    terms = {(w, True): before for w, before in zip(words, ["", *words])}
    return terms | {(w[:n], False): before for (w, _), before in terms.items() for n in STEM_LENGTHS if len(w) > n}


def _term_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each word and stem of a batch the number of toxic and of clean texts that hold it."""
    for batch in batches:
        texts = Counter(), Counter()
        for text, label in zip(batch["text"], batch["label"]):
            texts[label].update(_terms(text).keys())
        rows = [(*term, texts[1][term], texts[0][term]) for term in texts[0].keys() | texts[1].keys()]
        yield pd.DataFrame(rows, columns=["term", "whole", "toxic", "clean"])


def learned_insults(sample: DataFrame) -> tuple[frozenset[str], frozenset[str]]:
    """Whole words and stems that mark toxic texts in ``sample`` (text, label).

    Copies of one toxic text repeat its words in the same surroundings, so a word
    counts by the different words before it.
    """
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    counted = sample.mapInPandas(_term_counts, "term string, whole boolean, toxic bigint, clean bigint").groupBy("term", "whole").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    # What holds for the different words before a term holds for its texts all the more.
    frequent = (F.col("toxic") >= CONTEXTS) & (F.col("toxic") * sizes.get(0, 0) >= TIMES_CLEAN * sizes.get(1, 0) * F.col("clean"))
    # The sample is bounded, and so are its frequent terms.
    known = {(r["term"], r["whole"]): r for r in counted.filter(frequent).collect()}
    candidates = frozenset(known)

    def surroundings(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = {(*term, before) for text in batch["text"] for term, before in _terms(text).items() if term in candidates}
            yield pd.DataFrame(sorted(found), columns=["term", "whole", "before"])

    rows = sample.filter("label = 1").mapInPandas(surroundings, "term string, whole boolean, before string").distinct()
    contexts = {(r["term"], r["whole"]): r["count"] for r in rows.groupBy("term", "whole").count().collect()}
    strong = []
    for term, r in known.items():
        uses = min(r["toxic"], contexts[term])
        if uses >= CONTEXTS and uses * sizes.get(0, 0) >= TIMES_CLEAN * sizes.get(1, 0) * r["clean"]:
            strong.append(r)
    words = {r["term"]: r["toxic"] for r in strong if r["whole"]}
    stems = {r["term"]: r["toxic"] for r in strong if not r["whole"]}
    # A stem whose uses are nearly all one word or one longer stem adds nothing to it.
    longer = {**stems, **words}
    general = {s for s, n in stems.items() if not any(t != s and t.startswith(s) and m >= 0.9 * n for t, m in longer.items())}
    return frozenset(words), frozenset(s for s in general if not any(t != s and s.startswith(t) for t in general))


def fit_line(weights: np.ndarray, labels: np.ndarray, toxic_share: float, ridge: float = 0.01) -> tuple[float, float]:
    """Slope and offset of a logistic regression of the labels on log(1 + weight), by Newton steps.

    The classes weigh as in the corpus; the ridge keeps separable data finite."""
    x = np.column_stack([np.log1p(weights), np.ones(len(weights))])
    share = np.where(labels == 1, toxic_share / max(1, labels.sum()), (1 - toxic_share) / max(1, (1 - labels).sum()))
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        slope = x.T @ (share * (labels - p)) - ridge * beta * [0.1, 0.01]
        curve = (x * (share * p * (1 - p))[:, None]).T @ x + np.diag([0.1 * ridge, 0.01 * ridge])
        beta += np.linalg.solve(curve, slope)
    return float(beta[0]), float(beta[1])


def fit_grammar(docs: DataFrame, labels: DataFrame, learnable: Column, fit_rows: int = FIT_ROWS) -> Grammar:
    """The grammar learned from about ``fit_rows`` texts of each value of ``labels.toxic``, out
    of the labels for which ``learnable`` holds. With one class only, the grammar as given above."""
    sample = labelled_texts(docs, labels, "toxic", learnable, fit_rows)
    words, stems = learned_insults(sample)
    grammar = Grammar(words - KNOWN.keys(), stems)

    def learned_weight(texts: pd.Series) -> pd.Series:
        return pd.Series([grammar.weights(t)[1] for t in texts], dtype=float)

    clean = sample.filter("label = 0").agg(F.sum(F.pandas_udf(learned_weight, "double")("text")), F.sum(F.char_length("text"))).first()
    grammar.chance = (clean[0] or 0.0) / (clean[1] or 1)
    weighed = sample.select(_weight_of(grammar)("text").alias("weight"), "label").toPandas()
    if weighed["label"].nunique() == 2:
        share = labels.filter(learnable & F.col("toxic").isin(0, 1)).agg(F.avg("toxic")).first()[0]
        grammar.slope, grammar.offset = fit_line(weighed["weight"].to_numpy(), weighed["label"].to_numpy(), share)
    return grammar


def _weight_of(grammar: Grammar):
    def weigh(texts: pd.Series) -> pd.Series:
        return pd.Series([grammar.weight(t) for t in texts], dtype=float)

    return F.pandas_udf(weigh, "double")


def toxicity_score(grammar: Grammar):
    """UDF from text to the probability that it is toxic; null and empty texts get the lowest."""

    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(grammar.score(np.array([grammar.weight(t) for t in texts], dtype=float)))

    return F.pandas_udf(score, "double")


def score_toxicity(docs: DataFrame, labels: DataFrame, learnable: Column, fit_rows: int = FIT_ROWS) -> DataFrame:
    """One row per document: doc_id and score. Repeated rows are scored each."""
    return docs.select("doc_id", toxicity_score(fit_grammar(docs, labels, learnable, fit_rows))("text").alias("score"))


def drop_toxic(docs: DataFrame, labels: DataFrame, learnable: Column, threshold: float = 0.5, fit_rows: int = FIT_ROWS) -> DataFrame:
    """``docs`` without the texts whose score reaches the threshold. Null and empty texts stay."""
    return docs.filter(toxicity_score(fit_grammar(docs, labels, learnable, fit_rows))("text") < threshold)
