"""Repair of conversation structure by iterative-deepening A*.

A conversation should be an optional system turn and then pairs of user and assistant turns.
A turn may be kept, deleted or given another role, and an empty turn may be inserted, each at
a cost. The cheapest edits are searched depth first in the order of the edits' initials, under
a cost bound that rises until a path fits. States that failed are remembered with the cost
that they need at least, so no bound searches them in vain again. The first path that fits is
the cheapest one, and of equally cheap ones the first by its initials.

Only one short code of each turn takes part in the search; texts stay in their table.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from dispatchlake.llm.staging import staged
from dispatchlake.llm.turns import numbered_turns

DELETE, INSERT, RENAME, TRUNCATED = 3, 2, 2, 1

# What may follow each role's initial; nothing has come before the first turn.
MAY_FOLLOW = {"": "su", "s": "u", "u": "a", "a": "u"}
COMPLETE = ("", "a")
ROLES = {"u": "user", "a": "assistant"}
# One code of two characters for each turn: its role's initial, or - for an unknown role, and its fault.
FAULTS = {"blank": "b", "duplicate": "d", "truncated": "t"}
SOUND = "."
# Turns that one search covers before it meets known costs.
STRETCH = 32

State = tuple[int, str]


class Repair:
    """The search over the turns of one conversation, given as a string of codes."""

    def __init__(self, codes: str):
        self.initials, self.faults = codes[::2], codes[1::2]
        # Deletions and truncated turns cost this much from each turn on, whatever the roles.
        self.rest = [0]
        for fault in reversed(self.faults):
            self.rest.append(self.rest[-1] + (DELETE if fault in "bd" else TRUNCATED if fault == "t" else 0))
        self.rest.reverse()
        self.needs: dict[State, int] = {}

    def at_least(self, state: State) -> int:
        """A cost below which no edits lead from the state to a complete conversation."""
        return self.needs.get(state, self.rest[state[0]])

    def edits(self, state: State) -> Iterator[tuple[str, int, State]]:
        """Initial, cost and next state of the possible edits, in the order of the initials."""
        at, last = state
        given = MAY_FOLLOW[last][-1]
        here = at < len(self.initials)
        if here:
            yield "D", DELETE, (at + 1, last)
        yield "I", INSERT, (at, given)
        if here and self.faults[at] not in "bd":
            extra = TRUNCATED if self.faults[at] == "t" else 0
            if self.initials[at] in MAY_FOLLOW[last]:
                yield "K", extra, (at + 1, self.initials[at])
            yield "R", RENAME + extra, (at + 1, given)

    def _within(self, start: State, bound: int, goal: int | None = None) -> str | None:
        """The first path by initials from ``start`` that costs at most ``bound``; None if there is
        none. With ``goal`` it ends at that turn, from where the costs are known."""
        stack, path = [(start, bound, self.edits(start))], []
        while stack:
            state, left, untried = stack[-1]
            if state[0] == goal or goal is None and state[0] == len(self.initials) and state[1] in COMPLETE:
                return "".join(path)
            for initial, cost, after in untried:
                if cost + self.at_least(after) <= left:
                    stack.append((after, left - cost, self.edits(after)))
                    path.append(initial)
                    break
            else:
                self.needs[state] = min(cost + self.at_least(after) for _, cost, after in self.edits(state))
                stack.pop()
                del path[-1:]
        return None

    def _deepen(self, start: State, goal: int | None = None) -> tuple[int, str]:
        while True:
            bound = self.at_least(start)
            path = self._within(start, bound, goal)
            if path is not None:
                return bound, path

    def cheapest(self) -> tuple[int, str]:
        """Cost and initials of the cheapest edits."""
        end, alone = len(self.initials), self.rest.copy()
        self.needs |= {(end, "u"): INSERT, (end, "s"): 2 * INSERT}
        # Long conversations are searched from the end in stretches. What lies behind a stretch
        # then has a known cost, and bounds rise only for the stretch itself.
        for goal in range(end, 0, -STRETCH):
            start = max(0, goal - STRETCH)
            known = min(self.at_least((goal, last)) for last in MAY_FOLLOW) - alone[goal]
            self.rest[start:goal] = [cost + known for cost in alone[start:goal]]
            for last in MAY_FOLLOW if start else ():
                self.needs[start, last] = self._deepen((start, last), goal)[0]
        return self._deepen((0, ""))


def repaired_turns(codes: str, path: str) -> list[tuple[int | None, str | None]]:
    """For each turn after the edits its position before them (None if inserted) and its new
    role (None if kept)."""
    turns, at, last = [], 0, ""
    for edit in path:
        if edit in "KRI":
            last = codes[2 * at] if edit == "K" else MAY_FOLLOW[last][-1]
            turns.append((None if edit == "I" else at, None if edit == "K" else ROLES[last]))
        at += edit != "I"
    return turns


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` in order (conv_id, turn, role, text, position), with the first ``fault`` of each
    (null if sound) and ``illegal``, whether its role may not follow the one before.

    A turn is blank without a character other than ASCII white space, a duplicate if its role
    and text came earlier in the conversation, and truncated if it does not end in ``.``, ``!``
    or ``?``.
    """
    numbered = numbered_turns(turns)
    # Hashes stand for the texts, so long texts are not compared or sorted again.
    alike = Window.partitionBy("conv_id", F.xxhash64("role", "text"), F.xxhash64(F.lit(1), "role", "text")).orderBy("position")
    fault = (
        F.when(~F.col("text").rlike(r"[^\x20\x09-\x0D]"), "blank")
        .when(F.row_number().over(alike) > 1, "duplicate")
        .when(~F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*+\z"), "truncated")
    )
    initial = F.substring("role", 1, 1)
    before = F.lag(initial).over(Window.partitionBy("conv_id").orderBy("position"))
    return numbered.withColumn("fault", fault).withColumn("illegal", ~F.concat(before, initial).isin("su", "ua", "au"))


def repair_conversations(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair the conversations of ``turns`` (conv_id, turn, role, text).

    Returns a report and the repaired turns. The report has one row per conversation: conv_id,
    gaps (turn numbers missing between the first and the last), the numbers of blank,
    duplicate, truncated and illegal turns, cost, and audit, the initials of the edits in
    order: Delete, Insert, Keep, Rerole. The repaired turns are conv_id, position, role and
    text.

    Roles are told by their first letter. Null texts are blank, and turns with a null or
    unknown role are not kept as they are. Repeated rows are duplicates. All rows with a null
    conv_id are one conversation. An empty table gives two empty ones.
    """
    faulty = staged(with_faults(turns), "turn-faults")
    initial = F.substring("role", 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    letter = F.lit(SOUND)
    for fault, code in FAULTS.items():
        letter = F.when(F.col("fault") == fault, code).otherwise(letter)
    coded = faulty.groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_distinct("turn"), F.lit(0)).cast("bigint").alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS),
        F.count_if("illegal").alias("illegal"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("position", F.concat(known, letter).alias("code")))), lambda t: t["code"]), "").alias("codes"),
    )

    def repair(codes: pd.Series) -> pd.DataFrame:
        found = [Repair(c).cheapest() for c in codes]
        places = [[{"position": p, "role": r} for p, r in repaired_turns(c, path)] for c, (_, path) in zip(codes, found)]
        return pd.DataFrame({"cost": [f[0] for f in found], "audit": [f[1] for f in found], "turns": places})

    search = F.pandas_udf(repair, "cost bigint, audit string, turns array<struct<position:int,role:string>>")
    repaired = staged(coded.withColumn("repair", search("codes")).select("conv_id", "gaps", *FAULTS, "illegal", "repair.*"), "repairs")
    places = repaired.select("conv_id", F.posexplode("turns").alias("position", "edited"))
    old = faulty.select(F.col("conv_id").alias("old_conv"), F.col("position").alias("old_position"), F.col("role").alias("old_role"), "text")
    same = F.col("conv_id").eqNullSafe(F.col("old_conv")) & (F.col("edited.position") == F.col("old_position"))
    turns_after = places.join(old, same, "left").select(
        "conv_id", "position", F.coalesce("edited.role", "old_role").alias("role"), F.coalesce("text", F.lit("")).alias("text")
    )
    return repaired.drop("turns"), turns_after
