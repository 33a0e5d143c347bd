"""Ingest: split feed lines into call fields, scrub them, reject malformed lines and keep
the latest accepted line per incident.

Arrival order is given by ordering columns (by default the feed file path, then the line
number); it is carried as data, never taken from partition order, so every operator
gives the same answer however the input is partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.functions.fields import escape_apostrophes, field_at, split_line, strip_quotes
from dispatchlake.schema import CALL_FIELDS, POSITION_COLUMNS

MAX_FIELDS = 7

HEADER = "header"
TOO_MANY_FIELDS = "too_many_fields"
EMPTY_KEY = "empty_key"
ACCEPTED = "accepted"


def skip_header(lines: DataFrame, line_no: str = "line_no") -> DataFrame:
    """Drop the first physical line of every file, whatever it holds."""
    return lines.filter(F.col(line_no) != 1)


def _with_parts(lines: DataFrame, line: str = "line") -> DataFrame:
    # The split runs once per line: generating the array through a one-element explode
    # keeps the optimizer from inlining the regular expression into every later filter
    # and projection that reads it.
    return lines.select("*", F.explode(F.array(split_line(line))).alias("_parts"))


def split_fields(lines: DataFrame, line: str = "line", keep: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """Split lines into the seven positional fields.

    field_count is the number of fields; with 8 or more all seven fields are null,
    otherwise missing trailing fields are empty strings.
    """
    parts = _with_parts(lines, line)
    too_many = F.size("_parts") > MAX_FIELDS
    fields = [F.when(~too_many, field_at("_parts", i)).alias(name) for i, name in enumerate(CALL_FIELDS)]
    return parts.select(*keep, F.size("_parts").cast("int").alias("field_count"), *fields)


def classify_lines(
    lines: DataFrame,
    line: str = "line",
    keep: Sequence[str] = POSITION_COLUMNS,
    header_line_no: str | None = "line_no",
) -> DataFrame:
    """One row per input line with its outcome and scrubbed fields.

    status is header (first line of a file, when ``header_line_no`` is given),
    too_many_fields (8 or more fields, checked first), empty_key (padded incident id
    empty) or accepted. Fields are null for header and too_many_fields rows. The raw
    line is kept for the reject log.
    """
    parts = _with_parts(lines, line)
    n = F.size("_parts")
    raw_id = field_at("_parts", MAX_FIELDS - 1)
    status = F.when(n > MAX_FIELDS, F.lit(TOO_MANY_FIELDS)).when(raw_id == "", F.lit(EMPTY_KEY)).otherwise(F.lit(ACCEPTED))
    if header_line_no is not None:
        status = F.when(F.col(header_line_no) == 1, F.lit(HEADER)).otherwise(status)
    usable = (status == ACCEPTED) | (status == EMPTY_KEY)
    cols: list[Column] = []
    for i, name in enumerate(CALL_FIELDS):
        c = field_at("_parts", i)
        if name == "report_location":
            c = strip_quotes(c)
        cols.append(F.when(usable, escape_apostrophes(c)).alias(name))
    raw = [] if "line" in keep else [F.col(line).alias("line")]
    return parts.select(*keep, *raw, status.alias("status"), n.cast("int").alias("field_count"), *cols)


def accepted_rows(classified: DataFrame, keep: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """Accepted lines: at most seven fields and a non-empty incident id. No deduplication."""
    return classified.filter(F.col("status") == ACCEPTED).select(*keep, *CALL_FIELDS)


def rejected_rows(classified: DataFrame, keep: Sequence[str] = POSITION_COLUMNS) -> DataFrame:
    """Lines that cannot be stored, with the reason (header lines are not rejects)."""
    raw = [] if "line" in keep else ["line"]
    return classified.filter(F.col("status").isin(TOO_MANY_FIELDS, EMPTY_KEY)).select(
        *keep, *raw, F.col("status").alias("reason")
    )


def latest_per_incident(accepted: DataFrame, order: Sequence[str] = POSITION_COLUMNS, key: str = "incident_id") -> DataFrame:
    """The last accepted line of each incident in arrival order, with the number of versions.

    Planned as a two-phase aggregate: each map task reduces its rows to one per incident
    before the shuffle, so an incident with millions of updates costs one row per task,
    not one task holding all of them.
    """
    others = [f for f in CALL_FIELDS if f != key]
    winner = F.max_by(F.struct(*[F.col(c) for c in [*others, *order]]), F.struct(*[F.col(c) for c in order]))
    agg = accepted.groupBy(key).agg(winner.alias("_w"), F.count(F.lit(1)).alias("versions"))
    return agg.select(*[F.col(f"_w.{c}").alias(c) if c != key else F.col(key) for c in CALL_FIELDS], *[F.col(f"_w.{c}").alias(c) for c in order], "versions")


def calls_of(latest: DataFrame) -> DataFrame:
    """Just the seven call fields."""
    return latest.select(*CALL_FIELDS)


def ingest_counts(classified: DataFrame) -> DataFrame:
    """One row of outcome counts over classified lines, calls counted as distinct accepted ids.

    The distinct count is a two-level aggregate keyed by incident id (partial counts
    before the shuffle), so no incident's lines are gathered in one place.
    """
    st = F.col("status")
    return classified.agg(
        F.count(F.lit(1)).alias("lines_read"),
        F.count_if(st == HEADER).alias("header_lines"),
        F.count_if(st == TOO_MANY_FIELDS).alias("too_many_fields"),
        F.count_if(st == EMPTY_KEY).alias("empty_key"),
        F.count_if(st == ACCEPTED).alias("accepted"),
        F.count_distinct(F.when(st == ACCEPTED, F.col("incident_id"))).alias("calls"),
    ).select(
        "lines_read",
        "header_lines",
        "too_many_fields",
        "empty_key",
        "accepted",
        (F.col("accepted") - F.col("calls")).alias("superseded"),
        "calls",
    )


def superseded_rows(accepted: DataFrame, order: Sequence[str] = POSITION_COLUMNS, key: str = "incident_id") -> DataFrame:
    """Accepted lines that are not their incident's last, with the winning position.

    The positions and the winners, a two-phase aggregate over them, are written first. With
    two stored tables to join, adaptive execution can split a hot incident's partition
    instead of sending it to a single task.
    """
    from dispatchlake.session import written_once

    narrow = written_once(accepted.select(*order, key), "positions")
    position = F.struct(*[F.col(c) for c in order])
    winners = narrow.groupBy(key).agg(F.max(position).alias("_win"))
    w = written_once(winners.select(key, *[F.col(f"_win.{c}").alias(f"winner_{c}") for c in order]), "winners")
    joined = narrow.join(w, key)
    same = F.lit(True)
    for c in order:
        same = same & F.col(c).eqNullSafe(F.col(f"winner_{c}"))
    return joined.filter(~same)
