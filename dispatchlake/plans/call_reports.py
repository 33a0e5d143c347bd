"""Reports over the calls the feed yields (latest accepted line per incident).

Counts, quality checks, geography, calendar series, estimates and comparisons with the
stored table and an earlier frequency table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dispatchlake.functions.coords import coordinate_problem, grid_cell
from dispatchlake.functions.fields import cleanse_label, day_key, is_fire
from dispatchlake.functions.timefmt import calendar_day, is_call_time_shape, parse_call_time
from dispatchlake.operators.calls import label_counts, top_n
from dispatchlake.operators.linking import chain_groups
from dispatchlake.plans.common import feed_calls, incident_store, prior_call_types
from dispatchlake.schema import STORED_NAMES


def daily_call_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and fire calls per text day key (null key included)."""
    calls = feed_calls(spark, data_dir)
    return calls.groupBy(day_key("date_time").alias("call_date")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(is_fire("call_type")).alias("fire_calls")
    )


def hourly_call_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per hour of day of the parsed call time (null when it does not parse)."""
    calls = feed_calls(spark, data_dir)
    return calls.groupBy(F.hour(parse_call_time("date_time")).cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("calls"))


def call_type_counts_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls per (text day key, cleansed label)."""
    calls = feed_calls(spark, data_dir)
    return calls.groupBy(day_key("date_time").alias("call_date"), cleanse_label("call_type").alias("call_type")).agg(
        F.count(F.lit(1)).alias("count")
    )


def top_fire_addresses(spark: SparkSession, data_dir: str, n: int = 20) -> DataFrame:
    """The n addresses with the most fire calls (empty address left out)."""
    calls = feed_calls(spark, data_dir).filter(is_fire("call_type") & (F.col("address") != ""))
    counts = calls.groupBy("address").agg(F.count(F.lit(1)).alias("fire_calls"))
    return top_n(counts, n, "fire_calls", "address").select("rank", "address", "fire_calls")


def label_merge_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels reached by two or more distinct raw call types, with those types and the calls."""
    calls = feed_calls(spark, data_dir).select("call_type", cleanse_label("call_type").alias("label"))
    per_raw = calls.groupBy("label", "call_type").agg(F.count(F.lit(1)).alias("n"))
    per_label = per_raw.groupBy("label").agg(
        F.sort_array(F.collect_list("call_type")).alias("raw_types"), F.sum("n").alias("calls")
    )
    return per_label.filter(F.size("raw_types") >= 2).select(
        F.col("label").alias("call_type"), "raw_types", F.col("calls").cast("bigint")
    )


def call_time_format_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls whose time is not a valid feed date and time, with the kind of problem."""
    calls = feed_calls(spark, data_dir)
    dt = F.col("date_time")
    problem = (
        F.when(dt == "", F.lit("empty"))
        .when(F.char_length(dt) < 10, F.lit("short"))
        .when(is_call_time_shape(dt), F.lit("invalid_date"))
        .otherwise(F.lit("other_format"))
    )
    return calls.filter(parse_call_time(dt).isNull()).select("incident_id", "date_time", problem.alias("problem"))


def coordinate_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls whose coordinates are missing, not numbers, out of range or both zero."""
    calls = feed_calls(spark, data_dir)
    p = coordinate_problem("latitude", "longitude")
    return calls.select("incident_id", "latitude", "longitude", p.alias("problem")).filter(F.col("problem").isNotNull())


def geo_grid_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calls and fire calls per 0.01-degree cell of valid coordinates."""
    calls = feed_calls(spark, data_dir).filter(coordinate_problem("latitude", "longitude").isNull())
    return calls.groupBy(grid_cell("latitude").alias("cell_lat"), grid_cell("longitude").alias("cell_lon")).agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(is_fire("call_type")).alias("fire_calls")
    )


def repeat_call_addresses(spark: SparkSession, data_dir: str, min_calls: int = 3) -> DataFrame:
    """Addresses with at least ``min_calls`` calls on one text day key."""
    calls = feed_calls(spark, data_dir).withColumn("call_date", day_key("date_time"))
    calls = calls.filter(F.col("call_date").isNotNull() & (F.col("address") != ""))
    agg = calls.groupBy("address", "call_date").agg(
        F.count(F.lit(1)).alias("calls"), F.count_if(is_fire("call_type")).alias("fire_calls")
    )
    return agg.filter(F.col("calls") >= min_calls)


_COMPARED = ["address", "call_type", "date_time", "latitude", "longitude", "report_location"]


def store_feed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each id as new, store_only, changed (with the differing stored columns) or unchanged."""
    feed = feed_calls(spark, data_dir).select(
        F.col("incident_id").alias("id"), *[F.col(c).alias(f"f_{c}") for c in _COMPARED], F.lit(True).alias("_in_feed")
    )
    store = incident_store(spark, data_dir).select(
        "id", *[F.col(STORED_NAMES[c]).alias(f"s_{c}") for c in _COMPARED], F.lit(True).alias("_in_store")
    )
    j = feed.join(store, "id", "full_outer")
    differs = {c: F.coalesce(F.col(f"f_{c}") != F.col(f"s_{c}"), F.lit(True)) for c in _COMPARED}
    names = F.array_compact(F.array(*[F.when(differs[c], F.lit(STORED_NAMES[c])) for c in _COMPARED]))
    both = F.col("_in_feed").isNotNull() & F.col("_in_store").isNotNull()
    change = (
        F.when(F.col("_in_store").isNull(), F.lit("new"))
        .when(F.col("_in_feed").isNull(), F.lit("store_only"))
        .when(F.size(names) > 0, F.lit("changed"))
        .otherwise(F.lit("unchanged"))
    )
    empty = F.array().cast("array<string>")
    return j.select("id", change.alias("change"), F.when(both, names).otherwise(empty).alias("changed_columns"))


def frequency_drift_vs_prior(spark: SparkSession, data_dir: str) -> DataFrame:
    """This run's label counts next to an earlier run's stored counts, with the difference."""
    new = label_counts(feed_calls(spark, data_dir)).select("call_type", F.col("count").alias("new_count"))
    prior = prior_call_types(spark, data_dir).select(
        F.col("calltype").alias("call_type"), F.col("count").cast("bigint").alias("prior_count")
    )
    j = prior.join(new, "call_type", "full_outer")
    delta = F.coalesce(F.col("new_count"), F.lit(0)) - F.coalesce(F.col("prior_count"), F.lit(0))
    return j.select("call_type", "prior_count", "new_count", delta.cast("bigint").alias("delta"))


def fire_calls_without_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire calls whose time is too short to give a day key (so in no daily document)."""
    calls = feed_calls(spark, data_dir)
    return calls.filter(is_fire("call_type") & (F.char_length("date_time") < 10)).select("incident_id", "date_time")


def fire_calls_per_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fire calls per real calendar date with a running total in date order.

    The running total is an ordered window over one row per date.
    """
    calls = feed_calls(spark, data_dir).filter(is_fire("call_type"))
    per_day = calls.select(calendar_day("date_time").alias("call_day")).filter(F.col("call_day").isNotNull())
    per_day = per_day.groupBy("call_day").agg(F.count(F.lit(1)).alias("fire_calls"))
    w = Window.orderBy("call_day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.withColumn("running_fire_calls", F.sum("fire_calls").over(w).cast("bigint"))


def call_volume_anomalies(spark: SparkSession, data_dir: str, baseline_days: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Calendar days whose call count exceeds mean + sigmas * sd of the previous days.

    Every date from the first to the last call day is present (0 when no calls); the
    ordered windows run over one row per date.
    """
    calls = feed_calls(spark, data_dir)
    per_day = (
        calls.select(calendar_day("date_time").alias("call_day"))
        .filter(F.col("call_day").isNotNull())
        .groupBy("call_day")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    span = per_day.agg(F.min("call_day").alias("lo"), F.max("call_day").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("call_day"))
    dense = days.join(per_day, "call_day", "left").select("call_day", F.coalesce("calls", F.lit(0)).cast("bigint").alias("calls"))
    ordered = Window.orderBy("call_day")
    prev = ordered.rowsBetween(-baseline_days, -1)
    out = dense.select(
        "call_day",
        "calls",
        F.row_number().over(ordered).alias("_i"),
        F.avg("calls").over(prev).alias("baseline_mean"),
        F.stddev_pop("calls").over(prev).alias("baseline_sd"),
    )
    out = out.filter(F.col("_i") > baseline_days)
    anomaly = F.col("calls") > F.col("baseline_mean") + F.lit(sigmas) * F.col("baseline_sd")
    return out.select("call_day", "calls", "baseline_mean", "baseline_sd", anomaly.alias("anomaly"))


def approx_top_call_types(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Labels holding at least ``share`` of all calls, with their counts.

    Labels are few, so a partial-then-final count is both exact and the cheapest plan:
    each task keeps one counter per label. The share is taken over the per-label table.
    """
    counts = label_counts(feed_calls(spark, data_dir))
    total = F.sum("count").over(Window.partitionBy())
    return (
        counts.withColumn("_n", total)
        .filter(F.col("count") >= F.lit(share) * F.col("_n"))
        .select("call_type", F.col("count").cast("double").alias("approx_count"))
    )


def approx_distinct_addresses_per_type(spark: SparkSession, data_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per label, a HyperLogLog++ estimate of distinct addresses (fixed-size sketch per task)."""
    calls = feed_calls(spark, data_dir)
    return calls.groupBy(cleanse_label("call_type").alias("call_type")).agg(
        F.approx_count_distinct("address", rsd).cast("double").alias("approx_addresses")
    )


def sample_fire_calls(spark: SparkSession, data_dir: str, fraction: float = 0.01, seed: int = 20240101) -> DataFrame:
    """A reproducible Bernoulli sample of fire calls.

    Each call is kept when a seeded 64-bit hash of its incident id falls below the
    fraction, so the sample depends only on the seed and the data, never on partitioning.
    """
    calls = feed_calls(spark, data_dir).filter(is_fire("call_type"))
    u = F.pmod(F.xxhash64(F.lit(seed), F.col("incident_id")), F.lit(1 << 53)) / F.lit(float(1 << 53))
    return calls.filter(u < F.lit(fraction))


def linked_duplicate_calls(spark: SparkSession, data_dir: str, gap_minutes: int = 10) -> DataFrame:
    """Calls chained at one address within ``gap_minutes`` of each other, grouped."""
    calls = feed_calls(spark, data_dir).select("incident_id", "address", parse_call_time("date_time").alias("call_time"))
    calls = calls.filter((F.col("address") != "") & F.col("call_time").isNotNull())
    groups = chain_groups(calls, "address", "call_time", "incident_id", gap_seconds=gap_minutes * 60)
    return groups.filter(F.col("group_size") >= 2).select("incident_id", "group_id", "group_size")


def call_hotspot_clusters(spark: SparkSession, data_dir: str, k: int = 8) -> DataFrame:
    """k geographic hotspots of the calls with valid coordinates: centre and member counts."""
    from dispatchlake.operators.hotspots import hotspot_clusters

    calls = feed_calls(spark, data_dir).filter(coordinate_problem("latitude", "longitude").isNull())
    points = calls.select(
        F.col("latitude").cast("double").alias("lat"),
        F.col("longitude").cast("double").alias("lon"),
        is_fire("call_type").alias("fire"),
    )
    return hotspot_clusters(points, k=k)


def daily_volume_forecast(spark: SparkSession, data_dir: str, horizon: int = 14) -> DataFrame:
    """Per cleansed label, forecast daily calls for the ``horizon`` days after the history."""
    from dispatchlake.operators.forecast import dense_daily_series, forecast

    calls = feed_calls(spark, data_dir)
    events = calls.select(cleanse_label("call_type").alias("call_type"), calendar_day("date_time").alias("call_day"))
    # The series (one row per label and day) feeds three aggregations; checkpointing it
    # to the shared checkpoint folder keeps the feed from being parsed three times.
    series = dense_daily_series(events.filter(F.col("call_day").isNotNull())).checkpoint(eager=True)
    return forecast(series, horizon)


# Jobs of this module that take (spark, data_dir), by name.
JOBS = (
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
    "approx_top_call_types",
    "approx_distinct_addresses_per_type",
    "sample_fire_calls",
    "linked_duplicate_calls",
    "call_hotspot_clusters",
    "daily_volume_forecast",
)
