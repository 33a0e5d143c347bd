"""The states an incident went through: runs of its lines that agree in every field.

Most incidents have few lines, which are brought together once and compared there. One incident
can also hold a large share of all lines; the lines of such a busy incident are never brought
together. They are compared inside blocks (a stretch of one feed file); what crosses a block's
edge comes from a summary of one row per incident and block.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dispatchlake.schema import CALL_FIELDS, POSITION_COLUMNS
from dispatchlake.session import written_once


def state_history(accepted: DataFrame, block_lines: int = 100_000) -> DataFrame:
    """One row per state of each incident, from its first line to the next state's first line.

    ``accepted`` has feed_file, line_no and the call fields. Consecutive lines of an incident
    with equal fields form one state; a return to earlier values is a new state. ``lines``
    counts the lines of a state; to_file and to_line_no are null for the incident's last.
    Incidents with more than ``block_lines`` lines are compared in blocks of so many lines.
    """
    accepted = written_once(accepted.select(*POSITION_COLUMNS, *CALL_FIELDS), "accepted-lines")
    busy = accepted.groupBy("incident_id").agg(F.count(F.lit(1)).alias("_n")).filter(F.col("_n") > block_lines)
    busy = written_once(busy.select("incident_id"), "busy-incidents")
    states = _states_of_whole_incidents(accepted.join(busy, "incident_id", "left_anti"))
    states = states.unionByName(_states_in_blocks(accepted.join(busy, "incident_id", "left_semi"), block_lines))
    return states.select(
        *[F.col(f) if f == "incident_id" else F.col(f"_state.{f}").alias(f) for f in CALL_FIELDS],
        "state_no",
        F.col("_from.file").alias("from_file"),
        F.col("_from.line_no").alias("from_line_no"),
        F.col("_to.file").alias("to_file"),
        F.col("_to.line_no").alias("to_line_no"),
        "lines",
    )


def _values() -> Column:
    return F.struct(*[F.col(f) for f in CALL_FIELDS if f != "incident_id"])


def _states_of_whole_incidents(accepted: DataFrame) -> DataFrame:
    """The states of incidents whose lines fit into one task; the lines are shuffled once."""
    here = F.struct(F.col("feed_file").alias("file"), "line_no")
    rows = accepted.select("incident_id", here.alias("_at"), _values().alias("_state"))
    in_order = Window.partitionBy("incident_id").orderBy("_at")
    rows = rows.withColumn("_before", F.lag("_state").over(in_order))
    changed = F.coalesce((F.col("_state") != F.col("_before")).cast("bigint"), F.lit(0))
    rows = rows.withColumn("state_no", F.sum(changed).over(in_order) + 1)
    states = rows.groupBy("incident_id", "state_no").agg(
        F.any_value("_state").alias("_state"), F.min("_at").alias("_from"), F.count(F.lit(1)).alias("lines")
    )
    return states.withColumn("_to", F.lead("_from").over(Window.partitionBy("incident_id").orderBy("state_no")))


def _states_in_blocks(accepted: DataFrame, block_lines: int) -> DataFrame:
    """The states of busy incidents, whose lines are too many for one task."""
    block = ["incident_id", "feed_file", "_block"]
    rows = accepted.select(
        "incident_id", "feed_file", F.floor((F.col("line_no") - 1) / block_lines).alias("_block"), "line_no", _values().alias("_state")
    )
    in_block = Window.partitionBy(*block).orderBy("line_no")
    rows = rows.withColumn("_before", F.lag("_state").over(in_block))
    changed = F.coalesce((F.col("_state") != F.col("_before")).cast("bigint"), F.lit(0))
    rows = rows.withColumn("_run", F.sum(changed).over(in_block))

    # The runs of equal lines in each block, each with the line that ends it there.
    runs = rows.groupBy(*block, "_run").agg(
        F.any_value("_state").alias("_state"), F.min("line_no").alias("_line"), F.count(F.lit(1)).alias("_n")
    )
    runs = runs.withColumn("_next_line", F.lead("_line").over(Window.partitionBy(*block).orderBy("_run")))
    runs = written_once(runs, "state-runs")

    # Per block: does its first run go on with the state before it, how many states started in
    # earlier blocks, and where does the first state of the later blocks start?
    blocks = runs.groupBy(*block).agg(
        F.min_by("_state", "_run").alias("_first"),
        F.max_by("_state", "_run").alias("_last"),
        F.max("_run").alias("_inner"),
        F.min("_line").alias("_first_line"),
        F.min(F.when(F.col("_run") == 1, F.col("_line"))).alias("_second_line"),
    )
    forward = Window.partitionBy("incident_id").orderBy("feed_file", "_block")
    backward = Window.partitionBy("incident_id").orderBy(F.desc("feed_file"), F.desc("_block"))
    last_before = F.lag("_last").over(forward)
    blocks = blocks.withColumn("_starts", (last_before.isNull() | (F.col("_first") != last_before)).cast("bigint"))
    start_line = F.when(F.col("_starts") == 1, F.col("_first_line")).otherwise(F.col("_second_line"))
    start = F.when(start_line.isNotNull(), F.struct(F.col("feed_file").alias("file"), start_line.alias("line_no")))
    earlier = Window.unboundedPreceding, -1
    blocks = blocks.withColumn("_start", start).select(
        *block,
        (F.coalesce(F.sum(F.col("_inner") + F.col("_starts")).over(forward.rowsBetween(*earlier)), F.lit(0)) + F.col("_starts")).alias("_offset"),
        F.min("_start").over(backward.rowsBetween(*earlier)).alias("_next_start"),
    )

    here = F.struct(F.col("feed_file").alias("file"), F.col("_line").alias("line_no"))
    end = F.when(F.col("_next_line").isNotNull(), F.struct(F.col("feed_file").alias("file"), F.col("_next_line").alias("line_no")))
    return (
        runs.join(blocks, block)
        .groupBy("incident_id", (F.col("_offset") + F.col("_run")).alias("state_no"))
        .agg(
            F.any_value("_state").alias("_state"),
            F.min(here).alias("_from"),
            F.max(F.coalesce(end, F.col("_next_start"))).alias("_to"),
            F.sum("_n").alias("lines"),
        )
    )
