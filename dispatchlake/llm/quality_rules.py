"""Quality rules: fixed text statistics and a learned decision list over them.

The list is an ordered set of rules, each a conjunction of thresholds on the statistics that
ends in drop. Sequential covering learns it: a rule grows by the threshold that best tells
bad from good among the rows it still covers, is pruned on rows set aside, and the rows it
explains are removed before the next rule. The result is a Spark conditional expression.

Statistics and verdicts are DataFrame expressions; the list is learned on the driver from a
bounded number of labelled statistics.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import log2

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.llm.staging import labelled_texts, staged

GAP = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]"
WINDOW_WORDS = 5
# Labelled texts of each class that the list is learned from.
FIT_ROWS = 3_000
# Thresholds tried for each statistic.
CUTS = 24

Rule = list[tuple[str, str, float]]

FEATURES = {
    "symbol_share": "n_symbols / greatest(1, word_chars)",
    "repeat_share": "n_repeat_words / greatest(1, n_words)",
    "dup_lines": "double(n_dup_lines)",
    "upper_share": "n_upper / greatest(1, word_chars)",
    "word_length": "word_chars / greatest(1, n_words)",
}


def text_statistics(docs: DataFrame, *keep: str) -> DataFrame:
    """The columns ``keep`` and the text's counts: n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and n_upper. All are zero for a null text."""
    text = F.coalesce("text", F.lit(""))
    count = lambda pattern: F.regexp_count(text, F.lit(pattern))
    counted = docs.select(
        *keep,
        F.transform(F.array_remove(F.split(text, GAP), ""), lambda w: F.xxhash64(w)).alias("words"),
        F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        (F.char_length(text) - count(r"[\x20\x09-\x0D]")).cast("bigint").alias("word_chars"),
        count(SYMBOLS).cast("bigint").alias("n_symbols"),
        count(r"\p{Lu}").cast("bigint").alias("n_upper"),
    )
    ahead = lambda i: [F.get("words", i + k) for k in range(1, WINDOW_WORDS)]
    hashed = F.transform("words", lambda w, i: F.xxhash64(w, *ahead(i)))
    windows = F.when(F.size("words") >= WINDOW_WORDS, F.slice(hashed, 1, F.size("words") - WINDOW_WORDS + 1))
    # Equal windows are neighbours once sorted by hash; the places that have an equal
    # neighbour, back in order, cover as many words as lie before the next place.
    near = counted.withColumn("windows", windows).withColumn(
        "sorted",
        F.when(
            F.size(F.array_distinct("windows")) < F.size("windows"),
            F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))),
        ),
    )
    same = lambda x, k: F.coalesce(F.get("sorted", k)["h"] == x["h"], F.lit(False))
    repeated = F.filter("sorted", lambda x, k: same(x, k - 1) | same(x, k + 1))
    covered = F.aggregate(
        F.sort_array(F.transform(repeated, lambda x: x["i"])),
        F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda acc, i: F.struct((i + WINDOW_WORDS).alias("end"), (acc["n"] + i + WINDOW_WORDS - F.greatest(acc["end"], i)).alias("n")),
        lambda acc: acc["n"],
    )
    return near.select(
        *keep,
        F.size("words").cast("bigint").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.coalesce(covered, F.lit(0)).cast("bigint").alias("n_repeat_words"),
        "n_upper",
    )


def _covers(rule: Rule, row: dict) -> bool:
    return all(row[f] > cut if sign == ">" else row[f] <= cut for f, sign, cut in rule)


def _tally(rule: Rule, rows: Sequence[dict]) -> tuple[int, int]:
    """Bad and good rows that the rule covers."""
    labels = [r["label"] for r in rows if _covers(rule, r)]
    return labels.count(0), labels.count(1)


def _grow(rows: Sequence[dict], least: int) -> Rule:
    """Thresholds added one by one by information gain on the bad rows, until no good row is left."""
    rule, inside = [], list(rows)
    while any(r["label"] for r in inside) and len(rule) < 4:
        bad = sum(not r["label"] for r in inside)
        if not bad:
            break
        before, best = log2(bad / len(inside)), (1e-9, None)
        for f in FEATURES:
            values = sorted({r[f] for r in inside})
            for cut in values[:: max(1, len(values) // CUTS)]:
                for sign in ">", "<=":
                    b, g = _tally([(f, sign, cut)], inside)
                    if b >= least:
                        best = max(best, (b * (log2(b / (b + g)) - before), (f, sign, cut)), key=lambda x: x[0])
        if best[1] is None:
            break
        rule.append(best[1])
        inside = [r for r in inside if _covers(rule, r)]
    return rule


def learn_decision_list(rows: Sequence[dict], least: int = 5, precision: float = 0.9) -> list[Rule]:
    """Rules that cover bad rows (label 0), in the order found, from dicts of features and label.

    Two thirds of the rows grow a rule; the rest prune its last thresholds and must find it
    right with the given ``precision``. Learning ends with the first rule that fails.
    """
    grow, prune, rules = [r for i, r in enumerate(rows) if i % 3], list(rows[::3]), []
    while sum(not r["label"] for r in grow) >= least:
        rule = _grow(grow, least)
        worth = lambda n: (lambda b, g: (b - g) / (b + g + 1e-9))(*_tally(rule[:n], prune))
        rule = rule[: max(range(1, len(rule) + 1), key=lambda n: (worth(n), -n), default=0)]
        bad, good = _tally(rule, grow)
        held_bad, held_good = _tally(rule, prune)
        if not rule or bad + held_bad < precision * (bad + good + held_bad + held_good):
            break
        rules.append(rule)
        grow, prune = [r for r in grow if not _covers(rule, r)], [r for r in prune if not _covers(rule, r)]
    return rules


def list_expression(rules: Sequence[Rule]) -> Column:
    """The decision list as one conditional expression over the features: the number of the
    first rule that drops the row, or null."""
    verdict = F.when(F.lit(False), F.lit(0))
    for n, rule in enumerate(rules):
        holds = F.lit(True)
        for f, sign, cut in rule:
            holds &= (F.expr(FEATURES[f]) > cut) if sign == ">" else (F.expr(FEATURES[f]) <= cut)
        verdict = verdict.when(holds, F.lit(n))
    return verdict


def apply_quality_rules(docs: DataFrame, labels: DataFrame, fit_rows: int = FIT_ROWS) -> DataFrame:
    """One row per document: doc_id, its statistics, base_failed (under 10 words, or over a
    fifth of them in repeated windows), ``rule``, the learned rule that drops it, and kept.

    The list is learned from about ``fit_rows`` texts of each value of ``labels.quality``.
    Without labels it is empty and the base rules decide alone. Null texts fail.
    """
    sample = text_statistics(labelled_texts(docs, labels, "quality", F.lit(True), fit_rows), "label")
    rows = sample.select("label", *[F.expr(e).alias(f) for f, e in FEATURES.items()]).orderBy("label", *FEATURES).collect()
    rules = learn_decision_list([r.asDict() for r in rows])
    measured = staged(text_statistics(docs, "doc_id"), "text-statistics")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    judged = measured.withColumns({"base_failed": failed, "rule": list_expression(rules)})
    return judged.withColumn("kept", ~F.col("base_failed") & F.col("rule").isNull())
