"""Physical-plan properties the jobs rely on to scale."""

import re

from pyspark.sql import functions as F

from dispatchlake.functions.timefmt import parse_call_time
from dispatchlake.operators.ingest import accepted_rows, classify_lines, latest_per_incident
from dispatchlake.operators.ordering import with_file_line_sequence
from dispatchlake.plans import feed_jobs
from dispatchlake.plans.common import feed_lines
from dispatchlake.sources.feed import in_even_shares


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_field_split_runs_once_per_line(spark, sf_small):
    accepted = accepted_rows(classify_lines(feed_lines(spark, sf_small)))
    assert len(re.findall(r"split\(regexp_replace", _plan(accepted))) == 1


def test_latest_line_combines_before_the_shuffle(spark, sf_small):
    plan = _plan(latest_per_incident(accepted_rows(classify_lines(feed_lines(spark, sf_small)))))
    assert "partial_max_by" in plan
    assert "Window" not in plan


def test_distinct_estimates_shuffle_sketches(spark, sf_small):
    plan = _plan(feed_jobs.approx_distinct_incidents_per_day(spark, sf_small))
    assert "partial_approx_count_distinct" in plan


def test_dense_line_numbering_does_not_sort_the_lines(spark, sf_small):
    plan = _plan(with_file_line_sequence(feed_lines(spark, sf_small, spread_lines=False)))
    assert "rangepartitioning" not in plan.lower()


def test_superseded_rows_use_no_window_per_incident(spark, sf_small):
    plan = _plan(feed_jobs.superseded_feed_rows(spark, sf_small))
    assert "Window" not in plan


def test_call_time_parses_the_day_once(spark):
    assert _plan(spark.range(1).select(parse_call_time(F.col("id").cast("string")).alias("t"))).count("date_format") == 1


def test_lines_of_one_large_piece_are_shared_out(spark):
    # Made-up lines, all in one of eight partitions: more pieces than cores, but one holds it all.
    numbers = F.col("id").alias("line_no")
    lines = spark.range(1, 200_001, numPartitions=1).select(F.lit("a").alias("feed_file"), numbers, F.sha2(F.col("id").cast("string"), 256).alias("line"))
    lines = lines.repartition(8, "feed_file")
    shares = in_even_shares(lines, ["feed_file", "line_no"]).groupBy(F.spark_partition_id()).agg(F.count("*").alias("n"), F.max("line")).collect()
    assert sum(r.n for r in shares) == 200_000
    assert max(r.n for r in shares) < 100_000
