"""Helpers shared by the corpus operators: staged tables, hold-out splits, bounded samples."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.session import scratch_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once as Parquet in the shared scratch folder and read back.

    Later plans read the files instead of recomputing the work above them, a lost executor
    costs only its own tasks, and the optimizer sees the table's true size.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether crc32 of the id's text leaves the remainder ``fold``; false for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def bounded_sample(df: DataFrame, group: str, key: str, rows: int) -> DataFrame:
    """About ``rows`` rows of each value of ``group``, or all where there are fewer.

    A row is taken when the hash of its key falls below its group's share, so the choice
    needs no sort or shuffle and is the same on every run. ``group`` must have few values.
    """
    counts = df.groupBy(group).count().collect()
    position = F.pmod(F.xxhash64(F.lit("sample"), F.col(key)), F.lit(1_000_000))
    share = F.lit(0)
    for value, count in ((r[0], r[1]) for r in counts):
        share = F.when(F.col(group).eqNullSafe(F.lit(value)), F.lit(min(1_000_000, -(-rows * 1_000_000 // count)))).otherwise(share)
    return df.filter(position < share)


def labelled_texts(docs: DataFrame, labels: DataFrame, label: str, learnable: Column, rows: int) -> DataFrame:
    """Texts with their 0/1 label, about ``rows`` of each class: (text, label), staged.

    Only labels for which ``learnable`` holds are read. Rows without text or label are left out.
    An id that has several texts or labels counts once, with the last text and label in order.
    """
    known = labels.filter(learnable & F.col(label).isin(0, 1)).select("doc_id", F.col(label).cast("int").alias("label"))
    # The sample has a stated bound of two classes of ``rows`` ids, so it is safe to broadcast.
    chosen = bounded_sample(known, "label", "doc_id", rows).groupBy("doc_id").agg(F.max("label").alias("label"))
    texts = docs.filter(F.col("text").isNotNull()).select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    return staged(texts.groupBy("doc_id", "label").agg(F.max("text").alias("text")).select("text", "label"), "labelled")
