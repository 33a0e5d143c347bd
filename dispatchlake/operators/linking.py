"""Chains of calls at the same address with call times at most a gap apart.

Connected components of "same address, times within the gap" are runs of calls in time
order whose consecutive gaps are within the limit. A plain window per address would send
a very busy address to one task, so the rows are cut into (address, hour) blocks:
the links across block edges come from a one-row-per-block summary whose size is bounded
by the calendar span, not by the number of calls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlake.functions.timefmt import wall_clock_micros
from dispatchlake.session import materialize

_MICROS_PER_SECOND = 1_000_000


def chain_groups(
    calls: DataFrame,
    key: str = "address",
    time: str = "call_time",
    ident: str = "incident_id",
    gap_seconds: int = 600,
    bucket_seconds: int = 3_600,
) -> DataFrame:
    """Label each row with its chain: (key, ident, group_id, group_size).

    group_id is the smallest ident in the chain; group_size its number of rows.
    """
    micros = wall_clock_micros(time)
    rows = calls.select(
        F.col(key).alias("_k"),
        F.col(ident).alias("_id"),
        micros.alias("_t"),
    ).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_seconds * _MICROS_PER_SECOND)).cast("bigint"))
    gap = F.lit(gap_seconds * _MICROS_PER_SECOND)
    name = F.struct("_t", "_id")  # a chain is named by its first row

    # One pass over each block: a row after the block's first starts a chain when the gap
    # to the row before it exceeds the limit; the running maximum of those names is the
    # chain a row is in, unless no chain started inside the block before it.
    in_block = Window.partitionBy("_k", "_b").orderBy("_t", "_id")
    prev = F.lag("_t").over(in_block)
    rows = rows.withColumn("_inner_start", F.when(prev.isNotNull() & ((F.col("_t") - prev) > gap), name))
    rows = rows.withColumn("_local", F.max("_inner_start").over(in_block.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    # The block summary and the join back both read these rows: written once.
    rows = materialize(rows.select("_k", "_id", "_t", "_b", "_inner_start", "_local"))

    # Whether a block's first row starts a chain depends on the previous block's last
    # time; the chain in effect at a block's entry is carried over the block summary,
    # one row per (key, block).
    blocks = rows.groupBy("_k", "_b").agg(
        F.min(name).alias("_first"), F.max("_t").alias("_last_t"), F.max("_inner_start").alias("_last_inner")
    )
    by_block = Window.partitionBy("_k").orderBy("_b")
    prev_last = F.lag("_last_t").over(by_block)
    blocks = blocks.withColumn("_first_starts", prev_last.isNull() | ((F.col("_first._t") - prev_last) > gap))
    blocks = blocks.withColumn(
        "_block_last", F.coalesce("_last_inner", F.when(F.col("_first_starts"), F.col("_first")))
    )
    carried = F.max("_block_last").over(by_block.rowsBetween(Window.unboundedPreceding, -1))
    blocks = blocks.select("_k", "_b", F.when(F.col("_first_starts"), F.col("_first")).otherwise(carried).alias("_entry"))

    labelled = rows.join(blocks, ["_k", "_b"]).select("_k", "_b", "_id", F.coalesce("_local", "_entry").alias("_chain"))
    # The chain summary and the join back both read the labels: written once.
    rows = materialize(labelled)

    # At a busy address all calls may form one chain. Rows are counted and joined per block of
    # the chain; only the one-row-per-block summary is brought together per chain.
    parts = materialize(rows.groupBy("_k", "_b", "_chain").agg(F.min("_id").alias("_least"), F.count(F.lit(1)).alias("_n")))
    stats = parts.groupBy("_k", "_chain").agg(F.min("_least").alias("group_id"), F.sum("_n").alias("group_size"))
    per_block = materialize(parts.join(stats, ["_k", "_chain"]).select("_k", "_b", "_chain", "group_id", "group_size"))
    out = rows.join(per_block, ["_k", "_b", "_chain"])
    return out.select(F.col("_k").alias(key), F.col("_id").alias(ident), "group_id", "group_size")
