"""Tables for analysts, built from the feed: typed calls, the history of calls, and what
happened around fires."""

from __future__ import annotations

import os
import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dispatchlake.functions.coords import coordinate_problem
from dispatchlake.functions.fields import is_fire
from dispatchlake.functions.timefmt import parse_any_call_time
from dispatchlake.operators import nearby
from dispatchlake.operators.history import state_history
from dispatchlake.plans.common import accepted_feed, feed_calls
from dispatchlake.schema import CALL_FIELDS, POSITION_COLUMNS
from dispatchlake.session import scratch_path, written_once

CLEAN_COLUMNS = ("case_id", "address", "call_type", "is_fire", "call_time", "latitude", "longitude", "id_spellings")


def case_id(incident_id: str) -> Column:
    """An incident id without white space at its ends and with a-z in upper case."""
    return F.translate(F.btrim(F.col(incident_id), F.lit(" \t\r\n")), string.ascii_lowercase, string.ascii_uppercase)


def write_clean_calls(accepted: DataFrame, root: str) -> None:
    """Write three tables under ``root`` from accepted feed lines.

    calls: one typed row per case, by calendar day of the call, so that one day can be read
    alone. no_case: the lines whose id is only white space. unreadable: the calls whose time or
    coordinates are given but could not be read.
    """
    position = F.struct(*POSITION_COLUMNS)
    lines = accepted.withColumn("case_id", case_id("incident_id"))
    # Per spelling of an id first; lines without a case stay apart, each by its position.
    own = F.when(F.col("case_id") == "", position)
    spellings = lines.groupBy("case_id", "incident_id", own.alias("_own")).agg(
        F.max(position).alias("_at"), F.max_by(F.struct(*[f for f in CALL_FIELDS if f != "incident_id"]), position).alias("_call")
    )
    spellings = written_once(spellings, "id-spellings")
    spellings.filter("case_id = ''").select("_at.*", "incident_id", "_call.*").write.mode("overwrite").parquet(os.path.join(root, "no_case"))

    last = spellings.filter("case_id <> ''").groupBy("case_id").agg(F.max_by("_call", "_at").alias("_call"), F.count(F.lit(1)).alias("id_spellings"))
    raw = last.select("case_id", "_call.*", "id_spellings")
    valid = coordinate_problem("latitude", "longitude").isNull()
    typed = raw.select(
        "case_id",
        "address",
        "call_type",
        is_fire("call_type").alias("is_fire"),
        parse_any_call_time("date_time").alias("call_time"),
        *[F.when(valid, F.col(c).try_cast("double")).alias(c) for c in ("latitude", "longitude")],
        "id_spellings",
        F.struct("date_time", "latitude", "longitude").alias("_raw"),
    )
    typed = written_once(typed, "typed-calls")
    time_lost = F.col("call_time").isNull() & (F.col("_raw.date_time") != "")
    place_lost = F.col("latitude").isNull() & ((F.col("_raw.latitude") != "") | (F.col("_raw.longitude") != ""))
    typed.filter(time_lost | place_lost).select("case_id", "_raw.*").write.mode("overwrite").parquet(os.path.join(root, "unreadable"))
    (
        typed.select(*CLEAN_COLUMNS, F.to_date("call_time").alias("call_day"))
        # Neighbouring tasks share a busy day, and most days lie in one file.
        .repartitionByRange("call_day", "case_id")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("call_day")
        .parquet(os.path.join(root, "calls"))
    )


def build_clean_calls_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed calls table of the feed, one row per case however its id was spelled."""
    root = scratch_path(spark, "clean-calls")
    write_clean_calls(accepted_feed(spark, data_dir), root)
    schema = (
        "case_id string, address string, call_type string, is_fire boolean, call_time timestamp_ntz, "
        "latitude double, longitude double, id_spellings bigint, call_day date"
    )
    return spark.read.schema(schema).parquet(os.path.join(root, "calls")).select(*CLEAN_COLUMNS)


def call_state_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state each incident was in, stored; any earlier calls table can be read from it.

    The calls as they stood at a feed position are the states that start at or before it and
    end after it or not at all.
    """
    return written_once(state_history(accepted_feed(spark, data_dir)), "call-history")


def calls_near_fires(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each fire call, the other calls within one kilometre in the hour after it."""
    return nearby.calls_near_fires(feed_calls(spark, data_dir))


# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
    "build_clean_calls_table",
    "call_state_history",
    "calls_near_fires",
)
