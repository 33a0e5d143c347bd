"""Operators over arrival order that stay distributed.

A global position (1, 2, 3, ... over the whole feed) and a running maximum over all
earlier lines both look like single-partition windows. Here they are built from a
range-partitioned sort plus a small per-partition (or per-block) summary, so no task
ever holds more than its share of the lines.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlake.session import ensure_checkpoint_dir, materialize, written_once

_ID_SHIFT = 33  # monotonically_increasing_id = partition index << 33 | row index


def with_global_sequence(df: DataFrame, order: Sequence[str], name: str = "seq", partitions: int | None = None) -> DataFrame:
    """Add a 1-based position in ``order`` over the whole frame.

    The rows are range-partitioned and sorted, each row is stamped with its partition
    and its index inside it, and that layout is checkpointed to the shared checkpoint
    folder so the stamps stay fixed if tasks are re-run. Per-partition row counts (one
    row per partition) give each partition's offset.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in order]
    stamped = (
        df.repartitionByRange(n, *cols)
        .sortWithinPartitions(*cols)
        .select("*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid"))
        .checkpoint(eager=True)
    )
    sizes = stamped.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    # One row per partition: a size bound set by the partition count, safe to broadcast.
    joined = stamped.join(F.broadcast(offsets), "_pid")
    seq = F.col("_off") + (F.col("_mid") - F.shiftleft(F.col("_pid").cast("bigint"), _ID_SHIFT)) + 1
    return joined.select(seq.cast("bigint").alias(name), *[c for c in df.columns])


def with_file_line_sequence(df: DataFrame, file_col: str = "feed_file", line_col: str = "line_no", name: str = "seq") -> DataFrame:
    """Add a 1-based position over (file, line) order without moving the lines.

    When every file numbers its lines 1..n without gaps or repeats (checked here with
    one aggregate over the two key columns), a line's position is the number of lines in
    all earlier files plus its line number. Only the per-file summary, one row per file,
    is ordered and joined back. Otherwise the general range-partitioned numbering is used.
    """
    per_file = df.groupBy(file_col).agg(
        F.count(F.lit(1)).alias("_n"),
        F.min(line_col).alias("_lo"),
        F.max(line_col).alias("_hi"),
        F.count_distinct(line_col).alias("_d"),
    )
    per_file = materialize(per_file)
    # Dense files only, and no null keys (a null line number is not counted as distinct).
    ok = F.col(file_col).isNotNull() & (F.col("_lo") == 1) & (F.col("_hi") == F.col("_n")) & (F.col("_d") == F.col("_n"))
    dense = per_file.agg(F.coalesce(F.bool_and(ok), F.lit(True))).first()[0]
    if not dense:
        return with_global_sequence(df, [file_col, line_col], name)
    earlier = Window.orderBy(file_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_file.select(file_col, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_off"))
    # Stored, so that Spark sees how small it is and does not shuffle the lines to it.
    offsets = written_once(offsets, "file-offsets")
    seq = (F.col("_off") + F.col(line_col)).cast("bigint")
    return df.join(offsets, file_col).select(seq.alias(name), *df.columns)


def with_running_max_before(
    df: DataFrame,
    value: str,
    file_col: str = "feed_file",
    line_col: str = "line_no",
    name: str = "max_before",
    block_lines: int = 1_000_000,
) -> DataFrame:
    """Add the greatest non-null ``value`` over all rows earlier in (file, line) order.

    Lines are cut into blocks of ``block_lines`` consecutive line numbers of a file. The
    maximum over earlier blocks comes from a one-row-per-block summary (its running
    maximum is an ordered window over blocks, not lines); the maximum over earlier lines
    of the same block is a window over at most ``block_lines`` rows.
    """
    block = F.floor((F.col(line_col) - 1) / F.lit(block_lines)).cast("bigint")
    # Both the block summary and the per-line window read the rows.
    rows = materialize(df.withColumn("_block", block))
    summary = rows.groupBy(file_col, "_block").agg(F.max(value).alias("_block_max"))
    earlier_blocks = Window.orderBy(file_col, "_block").rowsBetween(Window.unboundedPreceding, -1)
    prefix = summary.select(file_col, "_block", F.max("_block_max").over(earlier_blocks).alias("_prefix_max"))
    in_block = Window.partitionBy(file_col, "_block").orderBy(line_col).rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("_local_max", F.max(value).over(in_block))
    out = local.join(prefix, [file_col, "_block"], "left").withColumn(name, F.greatest("_prefix_max", "_local_max"))
    return out.drop("_block", "_local_max", "_prefix_max")
