"""Language identification by mixture inference.

A text is taken as a mixture of languages, each with its own distribution of character
n-grams. Expectation-maximisation estimates the proportions. Languages join the mixture one
at a time while the likelihood gains more than a penalty for the added proportion, so a text
in one language is explained by that language alone.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from math import log

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.staging import bounded_sample

# Texts of each language that its n-gram distribution is learned from.
FIT_ROWS = 1_500
# N-grams are counted by hash.
CELLS = 1 << 15
STEPS = 12
UNKNOWN = "und"
# Letters, and number signs such as a half or a raised two.
_LETTER_OR_SIGN = re.compile(r"[^\W\d_]")
_TO_SPACE = bytes(b if b >= 0x80 or chr(b).isalpha() else 0x20 for b in range(256))


def has_letter(text: str | None) -> bool:
    return any(m[0].isalpha() for m in _LETTER_OR_SIGN.finditer(text or ""))


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the text's byte trigrams and how often each occurs; words are set apart by one space."""
    plain = b" ".join([b"", *text.lower().encode("utf-8", "replace").translate(_TO_SPACE).split(), b""])
    b = np.frombuffer(plain, dtype=np.uint8).astype(np.uint32)
    if len(b) < 3:
        return np.zeros(0, dtype=np.int64), np.zeros(0)
    mixed = ((b[:-2] << 16) | (b[1:-1] << 8) | b[2:]) * np.uint32(0x9E3779B1)
    counts = np.bincount(mixed >> np.uint32(17), minlength=CELLS)
    cells = np.flatnonzero(counts)
    return cells, counts[cells].astype(float)


@dataclass
class LanguageMixture:
    """Languages and, for each n-gram cell, its probability in each of them."""

    languages: list[str]
    grams: np.ndarray

    def proportions(self, text: str | None) -> dict[str, float]:
        """Estimated share of each language found in the text; empty without letters."""
        if not self.languages or not has_letter(text):
            return {}
        cells, counts = gram_counts(text)
        likely, total = self.grams[cells], counts.sum()
        alone = counts @ np.log(likely)
        chosen, shares, fit = [int(alone.argmax())], np.ones(1), float(alone.max())
        while len(chosen) < len(self.languages):
            # The likelihood is concave in the shares: a language can only add to it if its
            # slope at share zero is above the total.
            slopes = (counts / (likely[:, chosen] @ shares)) @ likely
            slopes[chosen] = 0
            new = int(slopes.argmax())
            if slopes[new] <= total:
                break
            tried, part = [*chosen, new], np.append(shares * 0.8, 0.2)
            for _ in range(STEPS):
                joint = likely[:, tried] * part
                part = (counts / joint.sum(axis=1)) @ joint / total
            better = float(counts @ np.log(likely[:, tried] @ part))
            if better - fit <= 0.5 * log(total + 1) + 2:
                break
            chosen, shares, fit = tried, part, better
        return {self.languages[i]: float(s) for i, s in zip(chosen, shares)}


def _count_grams(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for lang, texts in batch.groupby("lang")["text"]:
            sums = np.zeros(CELLS)
            for text in texts:
                cells, counts = gram_counts(text)
                sums[cells] += counts
            found = np.flatnonzero(sums)
            yield pd.DataFrame({"lang": lang, "cell": found, "n": sums[found].astype(np.int64)})


def fit_languages(docs: DataFrame, learnable: Column, fit_rows: int = FIT_ROWS) -> LanguageMixture:
    """N-gram distributions from about ``fit_rows`` texts of each ``lang`` among the learnable rows.

    What reaches the driver is bounded by languages times cells."""
    known = docs.filter(learnable & F.col("lang").isNotNull() & F.col("text").isNotNull()).select("doc_id", "lang", "text")
    rows = bounded_sample(known, "lang", "doc_id", fit_rows).select("lang", "text").mapInPandas(_count_grams, "lang string, cell int, n bigint")
    counted = rows.groupBy("lang", "cell").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    grams = np.full((CELLS, len(languages)), 0.1)
    for i, lang in enumerate(languages):
        own = counted[counted["lang"] == lang]
        grams[own["cell"], i] += own["n"]
    return LanguageMixture(languages, grams / grams.sum(axis=0))


def identify_languages(docs: DataFrame, learnable: Column, fit_rows: int = FIT_ROWS) -> DataFrame:
    """One row per document: doc_id, lang_pred, score (the share of that language) and mixture,
    the share of each language found.

    A text that is null or has no letter is ``und`` with score 0 and no mixture; so is any
    text if nothing could be learned.
    """
    model = fit_languages(docs, learnable, fit_rows)

    def predict(texts: pd.Series) -> pd.DataFrame:
        shares = [model.proportions(t) for t in texts]
        best = [max(s.items(), key=lambda x: (x[1], x[0])) if s else (UNKNOWN, 0.0) for s in shares]
        return pd.DataFrame({"lang_pred": [b[0] for b in best], "score": [min(1.0, b[1]) for b in best], "mixture": shares})

    found = F.pandas_udf(predict, "lang_pred string, score double, mixture map<string,double>")("text")
    return docs.select("doc_id", found.alias("found")).select("doc_id", "found.*")
