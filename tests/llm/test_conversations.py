"""Conversation repair against a search over all edits, on turns made up for the tests."""

import hashlib
import random
import re

import pytest

from dispatchlake.llm import conversation_repair
from dispatchlake.llm.conversation_repair import Repair, repair_conversations, repaired_turns
from dispatchlake.llm.turns import ordered_digest

SCHEMA = "conv_id bigint, turn bigint, role string, text string, position string, codes int"


def cheapest_by_table(codes):
    """(cost, initials) of the cheapest edits, from a table of all states solved by repetition."""
    n, follow = len(codes) // 2, {"": "su", "s": "u", "u": "a", "a": "u"}
    best = {(i, last): (10**9, "") for i in range(n + 1) for last in follow}
    best[n, ""] = best[n, "a"] = (0, "")
    changed = True
    while changed:
        changed = False
        for (i, last), known in list(best.items()):
            given, options = follow[last][-1], [known]
            options.append((best[i, given][0] + 2, "I" + best[i, given][1]))
            if i < n:
                initial, fault = codes[2 * i], codes[2 * i + 1]
                options.append((best[i + 1, last][0] + 3, "D" + best[i + 1, last][1]))
                if fault not in "bd":
                    options.append((best[i + 1, given][0] + 2 + (fault == "t"), "R" + best[i + 1, given][1]))
                    if initial in follow[last]:
                        options.append((best[i + 1, initial][0] + (fault == "t"), "K" + best[i + 1, initial][1]))
            if min(options) < known:
                best[i, last], changed = min(options), True
    return best[0, ""]


@pytest.mark.parametrize("stretch", [32, 2, 3])
def test_search_finds_the_cheapest_edits_and_the_first_of_equal_ones(stretch, monkeypatch):
    monkeypatch.setattr(conversation_repair, "STRETCH", stretch)
    rng = random.Random(2)
    for _ in range(600):
        codes = "".join(rng.choice("suaua-") + rng.choice("....tbd") for _ in range(rng.randint(0, 9)))
        cost, path = Repair(codes).cheapest()
        assert (cost, path) == cheapest_by_table(codes)
        roles = "".join((role or {"s": "s", "u": "u", "a": "a"}[codes[2 * at]])[0] for at, role in repaired_turns(codes, path))
        assert re.fullmatch("(s?(ua)+)?", roles)


def test_long_conversation():
    rng = random.Random(3)
    codes = "".join(rng.choice("ua") + rng.choice("....tbd") for _ in range(20_000))
    cost, path = Repair(codes).cheapest()
    assert sum(e in "DKR" for e in path) == 20_000 and cost > 10_000


TURNS = {
    1: [(0, "user", "Hello."), (1, "assistant", "Hi!")],
    2: [(None, "assistant", "First?"), (3, "user", "cut off"), (3, "user", "cut off"), (9, "assistant", " \n")],
    3: [(None, None, None)],
    4: [(0, "system", "Be kind."), (1, "tool", "x = 1.  "), (2, "assistant", "Done. \t")],
    None: [(1, "user", "Who?"), (2, "assistant", " ")],
    5: [(k, "user" if k % 2 == 0 else "assistant", f"Long {k} " + "word " * 20_000 + ".") for k in range(4)],
}


def test_report_and_repaired_turns(spark):
    rows = [(c, turn, role, text, "x", 7) for c, turns in TURNS.items() for turn, role, text in turns]
    report, turns = repair_conversations(spark.createDataFrame(rows, SCHEMA).repartition(5))
    found = {r.conv_id: tuple(r)[1:] for r in report.collect()}
    # gaps, blank, duplicate, truncated, illegal, cost, edits.
    assert found == {
        1: (0, 0, 0, 0, 0, 0, "KK"),
        2: (5, 1, 1, 1, 1, 11, "IKDDD"),
        3: (0, 1, 0, 0, 0, 3, "D"),
        4: (0, 0, 0, 0, 2, 2, "KRK"),
        5: (0, 0, 0, 0, 0, 0, "KKKK"),
        None: (0, 0, 0, 1, 0, 1, "KK"),
    }
    texts = {}
    for r in turns.orderBy("conv_id", "position").collect():
        texts.setdefault(r.conv_id, []).append((r.role, r.text))
    assert texts[1] == [("user", "Hello."), ("assistant", "Hi!")]
    assert texts[4] == [("system", "Be kind."), ("user", "x = 1.  "), ("assistant", "Done. \t")]
    assert 3 not in texts and len(texts[5]) == 4


def test_no_conversations(spark):
    report, turns = repair_conversations(spark.createDataFrame([], SCHEMA))
    assert report.count() == 0 and turns.count() == 0


def test_digest_follows_the_order(spark):
    rows = [(k % 3 if k % 4 else None, k, f"é{k}") for k in range(50)]
    found = {r.key: r.digest for r in ordered_digest(spark.createDataFrame(rows, "key bigint, at int, piece string"), "key", "at", "piece", ",").collect()}
    expected = {key: hashlib.sha256(",".join(p for k, _, p in rows if k == key).encode()).hexdigest() for key in {r[0] for r in rows}}
    assert found == expected
