"""Jobs over exported daily documents from earlier runs (bucket, object_key, body, last_modified)."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake.operators import exports as ex
from dispatchlake.operators.documents import daily_documents, keyed_fire_calls
from dispatchlake.plans.common import export_objects, feed_calls
from dispatchlake.plans.flows import fire_daily_export_job
from dispatchlake.session import scratch_path, written_once
from dispatchlake.sources.own_export import OwnExport


def export_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every exported object with its size in bytes."""
    return ex.manifest(export_objects(spark, data_dir))


def read_back_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per call object of every valid exported document."""
    return ex.read_back_calls(export_objects(spark, data_dir))


DEFAULT_DAY = "02/14/2024"


def read_back_one_day(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    """The call objects of one day key from every export run."""
    objects = export_objects(spark, data_dir).filter(F.col("object_key") == F.lit(day))
    return ex.read_back_calls(objects)


def invalid_export_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exported documents that are not a JSON array of objects."""
    return ex.invalid_objects(export_objects(spark, data_dir))


def latest_export_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each day key, the document of the most recent export run."""
    return ex.latest_per_key(export_objects(spark, data_dir))


def export_day_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per exported document: validity, calls, distinct incidents and bytes."""
    return ex.day_totals(export_objects(spark, data_dir))


def export_changed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which day documents a new export must write, compared with the latest earlier export."""
    new_docs = fire_daily_export_job(spark, data_dir)
    earlier = ex.latest_per_key(export_objects(spark, data_dir))
    return ex.changed_days(new_docs, earlier)


def restore_calls(objects: DataFrame, root: str) -> None:
    """Rebuild the stored fire calls from exported documents; write three tables under ``root``.

    calls: the restored table. unreadable: the documents that are not valid, which cost only the
    calls that no valid document holds. no_id: the call objects without an incident id.
    """
    ex.invalid_objects(objects).write.mode("overwrite").parquet(os.path.join(root, "unreadable"))
    found = written_once(ex.read_back_calls(objects, ("bucket", "object_key", "last_modified")), "exported-calls")
    has_id = F.coalesce(F.col("incidentId") != "", F.lit(False))
    found.filter(~has_id).write.mode("overwrite").parquet(os.path.join(root, "no_id"))
    ex.newest_calls(found.filter(has_id)).write.mode("overwrite").parquet(os.path.join(root, "calls"))


def restore_calls_from_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored fire calls, rebuilt from the documents of all export runs after a loss."""
    root = scratch_path(spark, "restored")
    restore_calls(export_objects(spark, data_dir), root)
    return spark.read.parquet(os.path.join(root, "calls"))


def export_incremental_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bring an existing daily export up to date, touching only the documents that differ.

    The export starts out as the latest earlier document of each day. Returns it read back,
    with a mark on the documents that this run wrote.
    """
    export = OwnExport(spark, "incremental-export")
    export.add(ex.latest_per_key(export_objects(spark, data_dir)).select(F.col("object_key").alias("call_date"), "body"))
    calls = written_once(keyed_fire_calls(feed_calls(spark, data_dir)), "fire-calls")
    rewritten = export.update(daily_documents(calls))
    return export.documents().join(rewritten.withColumn("rewritten", F.lit(True)), "call_date", "left").select(
        "call_date", "body", F.coalesce("rewritten", F.lit(False)).alias("rewritten")
    )


# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "export_manifest",
    "read_back_export",
    "read_back_one_day",
    "invalid_export_objects",
    "latest_export_per_day",
    "export_day_totals",
    "export_changed_days",
    "restore_calls_from_exports",
    "export_incremental_rewrite",
)
