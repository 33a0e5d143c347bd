"""Laws the flows keep on the real tables: accounting, read-back, re-export, partitioning."""

from pyspark.sql import functions as F

from dispatchlake.functions.fields import is_fire
from dispatchlake.operators.ingest import accepted_rows, classify_lines, latest_per_incident
from dispatchlake.plans.common import feed_lines
from tests.compare import assert_same_rows, spark_rows


def test_latest_line_does_not_depend_on_partitioning(spark, sf_small):
    lines = feed_lines(spark, sf_small)
    a = latest_per_incident(accepted_rows(classify_lines(lines.repartition(3))))
    b = latest_per_incident(accepted_rows(classify_lines(lines.repartition(11, "line").sortWithinPartitions(F.desc("line_no")))))
    assert_same_rows(spark_rows(a), spark_rows(b))
