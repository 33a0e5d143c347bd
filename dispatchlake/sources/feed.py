"""Feed sources: the raw call feed as rows of (feed_file, line_no, line)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from dispatchlake.schema import FEED_LINE_SCHEMA
from dispatchlake.session import written_once


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin the rows over at least ``min_partitions`` tasks when the scan yields fewer.

    Line parsing is CPU-bound and a table written as a few large row groups scans as a
    few tasks. A large input already splits into many more partitions than the cluster
    has cores, and is left untouched, so no shuffle is added at scale.
    """
    wanted = min_partitions or df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= wanted:
        return df
    return df.repartition(wanted)


def in_even_shares(lines: DataFrame, order: Sequence[str], stretch: int = 10_000) -> DataFrame:
    """Deal the lines out evenly over tasks that Spark sizes, in stretches that stay together.

    A well compressed table holds many more lines in one piece of a file than a task should sort.
    A stretch is ``stretch`` numbers of the first numeric column of ``order`` (of one feed file),
    so that a line which soon follows an earlier one of its incident still meets it in a task.
    """
    number = next(c for c in order if isinstance(lines.schema[c].dataType, NumericType))
    keyed = lines.withColumn("_stretch", F.floor(F.col(number) / stretch))
    return keyed.repartition(*order[: order.index(number)], "_stretch").drop("_stretch")


def read_feed_table(spark: SparkSession, path: str, fmt: str = "parquet", options: dict | None = None, spread_lines: bool = True) -> DataFrame:
    """Feed lines already landed as a table with columns feed_file, line_no, line."""
    df = (
        spark.read.format(fmt)
        .options(**(options or {}))
        .load(path)
        .select(F.col("feed_file").cast("string"), F.col("line_no").cast("bigint"), F.col("line").cast("string"))
    )
    return spread(df) if spread_lines else df


def read_feed_text(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw feed files (plain or gzip text, any path or glob) as (feed_file, line_no, line).

    Lines are read as UTF-8 without their line break. Every input split (a whole gzip
    file, or a byte range of a plain file) is read by one task in file order, so a row's
    index inside its split plus the number of lines in the file's earlier splits gives
    its line number. The split summary has one row per split, whatever the line count.
    """
    raw = (
        spark.read.format("text")
        .load(paths)
        .select(
            F.col("_metadata.file_path").alias("feed_file"),
            F.col("_metadata.file_block_start").alias("_split"),
            F.col("value").alias("line"),
            F.monotonically_increasing_id().alias("_row_id"),
        )
    )
    splits = raw.groupBy("feed_file", "_split").agg(F.min("_row_id").alias("_first_id"), F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("feed_file").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = splits.select("feed_file", "_split", "_first_id", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    # Stored, so that Spark sees how small it is and does not shuffle the lines to it.
    splits = written_once(splits, "feed-splits")
    return raw.join(splits, ["feed_file", "_split"]).select(
        "feed_file",
        (F.col("_before") + F.col("_row_id") - F.col("_first_id") + 1).alias("line_no"),
        "line",
    )


def empty_feed(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], FEED_LINE_SCHEMA)
