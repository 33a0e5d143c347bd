"""Loaders shared by the jobs: input tables and the calls derived from the feed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dispatchlake.operators.ingest import accepted_rows, calls_of, classify_lines, latest_per_incident
from dispatchlake.sources.feed import read_feed_table
from dispatchlake.sources.tables import read_table, table_path

FEED_TABLE = "call_feed_lines"
STORE_TABLE = "incident_store"
EXPORT_TABLE = "export_objects"
PRIOR_FREQUENCY_TABLE = "prior_call_types"


def feed_lines(spark: SparkSession, data_dir: str, spread_lines: bool = True) -> DataFrame:
    return read_feed_table(spark, table_path(data_dir, FEED_TABLE), spread_lines=spread_lines)


def incident_store(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, STORE_TABLE))


def export_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, EXPORT_TABLE))


def prior_call_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, PRIOR_FREQUENCY_TABLE))


def classified_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line with its outcome (header, too_many_fields, empty_key, accepted)."""
    return classify_lines(feed_lines(spark, data_dir))


def accepted_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    return accepted_rows(classified_feed(spark, data_dir))


def latest_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Latest accepted line per incident, with its position and number of versions."""
    return latest_per_incident(accepted_feed(spark, data_dir))


def feed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The calls the feed yields: one row per incident, the last accepted line winning."""
    return calls_of(latest_feed(spark, data_dir))
