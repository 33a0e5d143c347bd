"""Every runnable job by name, for the command line."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from dispatchlake.plans import call_reports, call_tables, export_jobs, feed_jobs, flows, store_jobs, stream_jobs

Job = Callable[[SparkSession, str], DataFrame]


def jobs() -> dict[str, Job]:
    found: dict[str, Job] = {}
    for module in (feed_jobs, store_jobs, export_jobs, call_reports, call_tables, flows, stream_jobs):
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found
