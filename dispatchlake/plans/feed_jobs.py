"""Jobs over the raw feed lines: parsing steps, outcomes, versions and arrival history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake.functions.fields import day_key, escape_apostrophes, strip_quotes
from dispatchlake.functions.timefmt import hours_between, parse_call_time
from dispatchlake.operators.calls import top_n
from dispatchlake.operators.ingest import (
    ACCEPTED,
    EMPTY_KEY,
    TOO_MANY_FIELDS,
    ingest_counts,
    latest_per_incident,
    rejected_rows,
    skip_header,
    split_fields as split_fields_of,
    superseded_rows,
)
from dispatchlake.operators.ordering import with_file_line_sequence, with_running_max_before
from dispatchlake.plans.common import accepted_feed, classified_feed, feed_lines
from dispatchlake.schema import CALL_FIELDS, POSITION_COLUMNS



def _position():
    """Arrival position as an orderable struct (file path, then line number)."""
    return F.struct(*[F.col(c) for c in POSITION_COLUMNS])


def scan_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All feed lines with their 1-based position in arrival order (file path, then line)."""
    lines = feed_lines(spark, data_dir, spread_lines=False)
    return with_file_line_sequence(lines).select("seq", "feed_file", "line_no", "line")


def skip_header_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every feed line except the first physical line of each file."""
    return skip_header(feed_lines(spark, data_dir))


def split_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each non-header line split into its seven positional fields, with the field count."""
    return split_fields_of(skip_header(feed_lines(spark, data_dir)))


def _split_usable(spark: SparkSession, data_dir: str) -> DataFrame:
    return split_fields(spark, data_dir).filter(F.col("field_count") <= 7)


def strip_location_quotes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report location of split lines with every double quote deleted."""
    return _split_usable(spark, data_dir).select(*POSITION_COLUMNS, strip_quotes("report_location").alias("report_location"))


def escape_apostrophe_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """The seven fields of split lines with apostrophes escaped (location quotes deleted first)."""
    split = _split_usable(spark, data_dir)
    cols = []
    for f in CALL_FIELDS:
        c = strip_quotes(f) if f == "report_location" else F.col(f)
        cols.append(escape_apostrophes(c).alias(f))
    return split.select(*POSITION_COLUMNS, *cols)


def accepted_call_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scrubbed lines that are valid calls; repeats and re-sends all kept."""
    return accepted_feed(spark, data_dir)


def rejected_feed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines that cannot be stored, with reason too_many_fields or empty_key."""
    return rejected_rows(classified_feed(spark, data_dir))


def latest_line_per_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Last accepted line of each incident, its position and the number of versions."""
    return latest_per_incident(accepted_feed(spark, data_dir))


def ingest_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row accounting for every feed line."""
    return ingest_counts(classified_feed(spark, data_dir))


def superseded_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted lines replaced by a later line of the same incident, with the winner's position."""
    return superseded_rows(accepted_feed(spark, data_dir)).select(
        "feed_file",
        "line_no",
        "incident_id",
        F.col("winner_feed_file").alias("winner_file"),
        F.col("winner_line_no").alias("winner_line_no"),
    )


def incident_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident: versions, distinct raw types, first and last type and time."""
    acc = accepted_feed(spark, data_dir)
    agg = acc.groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("versions"),
        F.count_distinct("call_type").alias("distinct_types"),
        F.min_by(F.struct("call_type", "date_time"), _position()).alias("first"),
        F.max_by(F.struct("call_type", "date_time"), _position()).alias("last"),
    )
    return agg.select(
        "incident_id",
        "versions",
        "distinct_types",
        F.col("first.call_type").alias("first_call_type"),
        F.col("last.call_type").alias("last_call_type"),
        F.col("first.date_time").alias("first_date_time"),
        F.col("last.date_time").alias("last_date_time"),
        (~F.col("first.call_type").eqNullSafe(F.col("last.call_type"))).alias("type_changed"),
    )


def exact_resend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty, non-header line texts that arrive two or more times, with the first arrival."""
    lines = skip_header(feed_lines(spark, data_dir)).filter(F.col("line") != "")
    agg = lines.groupBy("line").agg(F.count(F.lit(1)).alias("copies"), F.min(_position()).alias("first"))
    return agg.filter(F.col("copies") >= 2).select(
        "line", "copies", F.col("first.feed_file").alias("first_file"), F.col("first.line_no").alias("first_line_no")
    )


def late_arriving_calls(spark: SparkSession, data_dir: str, late_hours: float = 24.0) -> DataFrame:
    """Accepted lines whose call time is more than a day older than the newest time seen before."""
    acc = accepted_feed(spark, data_dir).select(*POSITION_COLUMNS, "incident_id", parse_call_time("date_time").alias("call_time"))
    withmax = with_running_max_before(acc, "call_time")
    lag = hours_between("call_time", "max_before")
    return withmax.filter(F.col("call_time").isNotNull() & (lag > late_hours)).select(
        *POSITION_COLUMNS, "incident_id", "call_time", lag.alias("lag_hours")
    )


def most_updated_incidents(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n incidents with the most accepted lines, with the type of the last one."""
    agg = accepted_feed(spark, data_dir).groupBy("incident_id").agg(
        F.count(F.lit(1)).alias("versions"), F.max_by("call_type", _position()).alias("last_call_type")
    )
    return top_n(agg, n, "versions", "incident_id").select("rank", "incident_id", "versions", "last_call_type")


def feed_file_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feed file: lines, the dropped first line, outcome counts and distinct incidents."""
    c = classified_feed(spark, data_dir)
    st = F.col("status")
    return c.groupBy("feed_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.min(F.when(F.col("line_no") == 1, F.col("line"))).alias("first_line"),
        F.count_if(st == TOO_MANY_FIELDS).alias("too_many_fields"),
        F.count_if(st == EMPTY_KEY).alias("empty_key"),
        F.count_if(st == ACCEPTED).alias("accepted"),
        F.count_distinct(F.when(st == ACCEPTED, F.col("incident_id"))).alias("incidents"),
    )


def approx_distinct_incidents_per_day(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per text day key of accepted lines, a HyperLogLog++ estimate of distinct incidents.

    Each task keeps one fixed-size sketch per day, so the shuffle carries sketches, not ids.
    """
    acc = accepted_feed(spark, data_dir).select("incident_id", day_key("date_time").alias("call_date"))
    return (
        acc.filter(F.col("call_date").isNotNull())
        .groupBy("call_date")
        .agg(F.approx_count_distinct("incident_id", rsd).cast("double").alias("approx_incidents"))
    )


# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "scan_feed_lines",
    "skip_header_lines",
    "split_fields",
    "strip_location_quotes",
    "escape_apostrophe_fields",
    "accepted_call_rows",
    "rejected_feed_lines",
    "latest_line_per_incident",
    "ingest_audit",
    "superseded_feed_rows",
    "incident_version_history",
    "exact_resend_lines",
    "late_arriving_calls",
    "most_updated_incidents",
    "feed_file_summary",
    "approx_distinct_incidents_per_day",
)
