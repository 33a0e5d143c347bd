"""Analysis of call records: stored-name mapping, labels, fire filter, counts and ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dispatchlake.functions.fields import cleanse_label, is_fire
from dispatchlake.schema import CALL_FIELDS, STORED_COLUMNS, STORED_NAMES


def from_stored(stored: DataFrame) -> DataFrame:
    """Stored calls table -> call records (record field names, values unchanged)."""
    return stored.select(*[F.col(STORED_NAMES[f]).alias(f) for f in CALL_FIELDS])


def to_stored(calls: DataFrame) -> DataFrame:
    """Call records -> stored column names, key first."""
    inverse = {v: k for k, v in STORED_NAMES.items()}
    return calls.select(*[F.col(inverse[c]).alias(c) for c in STORED_COLUMNS])


def fire_calls(calls: DataFrame, call_type: str = "call_type") -> DataFrame:
    """Calls whose raw type names a fire."""
    return calls.filter(is_fire(call_type))


def label_counts(calls: DataFrame, call_type: str = "call_type") -> DataFrame:
    """Calls per cleansed label (null and empty labels are their own groups).

    Only the type column is read; the count is a partial-then-final hash aggregate.
    """
    return calls.select(cleanse_label(call_type).alias("call_type")).groupBy("call_type").agg(F.count(F.lit(1)).alias("count"))


def call_totals(calls: DataFrame, call_type: str = "call_type") -> DataFrame:
    """One row: all calls and fire calls, in a single pass."""
    return calls.agg(F.count(F.lit(1)).alias("total_calls"), F.count_if(is_fire(call_type)).alias("fire_calls"))


def ranked(counts: DataFrame, count: str = "count", label: str = "call_type") -> DataFrame:
    """Rank 1 for the largest count, ties by label ascending with null last; no gaps.

    The input has one row per distinct label, so the single ordered window sorts labels,
    not calls.
    """
    w = Window.orderBy(F.col(count).desc(), F.col(label).asc_nulls_last())
    return counts.withColumn("rank", F.row_number().over(w).cast("int"))


def top_n(counts: DataFrame, n: int, count: str, label: str, rank_name: str = "rank") -> DataFrame:
    """The n largest rows by count, ties by label ascending, with a 1-based rank.

    Each task keeps its own n best rows before one task merges them, so only
    n rows per task move.
    """
    best = counts.orderBy(F.col(count).desc(), F.col(label).asc_nulls_last()).limit(n)
    w = Window.orderBy(F.col(count).desc(), F.col(label).asc_nulls_last())
    return best.withColumn(rank_name, F.row_number().over(w).cast("int"))
