"""Each job's result equals its reference SQL run by DuckDB over the same tables."""

import pytest

from dispatchlake.plans import (
    call_reports,
    report_sql,
)
from tests.compare import assert_same_rows, duckdb_rows, spark_rows


REPORT_CASES = {
    name: (getattr(call_reports, name), getattr(report_sql, name.upper() + "_SQL"))
    for name in [
        "daily_call_counts",
        "hourly_call_volume",
        "call_type_counts_by_day",
        "top_fire_addresses",
        "label_merge_report",
        "call_time_format_check",
        "coordinate_quality",
        "geo_grid_counts",
        "repeat_call_addresses",
        "store_feed_changes",
        "frequency_drift_vs_prior",
        "fire_calls_without_day",
        "fire_calls_per_date",
        "call_volume_anomalies",
        "linked_duplicate_calls",
    ]
}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(REPORT_CASES))
def test_report_matches_reference_sql(spark, data_root, name, which):
    job, sql = REPORT_CASES[name]
    data_dir = f"{data_root}/{which}"
    assert_same_rows(spark_rows(job(spark, data_dir)), duckdb_rows(data_dir, sql))
