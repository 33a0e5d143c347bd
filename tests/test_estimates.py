"""Estimates, samples, clusters and forecasts checked against exact values or known truth."""

import datetime as dt
import math

from pyspark.sql import functions as F

from dispatchlake.functions.fields import cleanse_label, day_key, is_fire
from dispatchlake.operators.forecast import dense_daily_series, forecast
from dispatchlake.operators.hotspots import hotspot_clusters
from dispatchlake.plans import call_reports, feed_jobs
from dispatchlake.plans.common import accepted_feed, feed_calls


def test_approx_distinct_incidents_within_five_percent(spark, sf_small):
    approx = {r.call_date: r.approx_incidents for r in feed_jobs.approx_distinct_incidents_per_day(spark, sf_small).collect()}
    acc = accepted_feed(spark, sf_small).select("incident_id", day_key("date_time").alias("d")).filter("d is not null")
    exact = {r.d: r.n for r in acc.groupBy("d").agg(F.count_distinct("incident_id").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_approx_distinct_addresses_within_five_percent(spark, sf_small):
    approx = {r.call_type: r.approx_addresses for r in call_reports.approx_distinct_addresses_per_type(spark, sf_small).collect()}
    calls = feed_calls(spark, sf_small).select(cleanse_label("call_type").alias("l"), "address")
    exact = {r.l: r.n for r in calls.groupBy("l").agg(F.count_distinct("address").alias("n")).collect()}
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)


def test_top_call_types_thresholds(spark, sf_small):
    got = {r.call_type: r.approx_count for r in call_reports.approx_top_call_types(spark, sf_small).collect()}
    calls = feed_calls(spark, sf_small).select(cleanse_label("call_type").alias("l"))
    exact = {r.l: r["count"] for r in calls.groupBy("l").count().collect()}
    n = sum(exact.values())
    assert {k for k, v in exact.items() if v >= 0.01 * n} <= set(got)
    assert all(exact[k] >= 0.009 * n and abs(got[k] - exact[k]) <= 0.001 * n for k in got)


def test_sample_is_reproducible_and_sized(spark, sf_small):
    a = call_reports.sample_fire_calls(spark, sf_small)
    b = call_reports.sample_fire_calls(spark, sf_small.rstrip("/") + "/")
    ids = sorted(r.incident_id for r in a.collect())
    assert ids == sorted(r.incident_id for r in b.collect())
    assert len(ids) == len(set(ids))
    m = feed_calls(spark, sf_small).filter(is_fire("call_type")).count()
    assert abs(len(ids) - 0.01 * m) <= 4 * math.sqrt(0.0099 * m) + 2
    fire_ids = {r.incident_id for r in feed_calls(spark, sf_small).filter(is_fire("call_type")).collect()}
    assert set(ids) <= fire_ids


def test_hotspots_assign_every_point_once(spark):
    # Three made-up clusters of points around known centres.
    pts = []
    for ci, (lat, lon) in enumerate([(47.5, -122.4), (47.7, -122.2), (47.6, -122.3)]):
        for i in range(200):
            pts.append((lat + (i % 10) * 0.001, lon + (i // 10) * 0.0005, i % 4 == 0))
    df = spark.createDataFrame(pts, "lat double, lon double, fire boolean")
    out = hotspot_clusters(df, k=3, seed=1).collect()
    assert sum(r.calls for r in out) == 600 and sum(r.fire_calls for r in out) == 150
    centres = sorted((r.center_lat, r.center_lon) for r in out)
    # Each centre is the mean of its 200 members: offsets average 0.0045 and 0.00475.
    expected = sorted((lat + 0.0045, lon + 0.00475) for lat, lon in [(47.5, -122.4), (47.7, -122.2), (47.6, -122.3)])
    assert all(abs(a[0] - b[0]) < 1e-9 and abs(a[1] - b[1]) < 1e-9 for a, b in zip(centres, expected))


def test_forecast_recovers_trend_and_weekday(spark):
    start = dt.date(2024, 1, 1)
    rows = []
    for t in range(70):
        day = start + dt.timedelta(days=t)
        y = 20 + t + (6 if day.weekday() == 5 else 0)
        rows += [("A", day)] * y
    series = dense_daily_series(spark.createDataFrame(rows, "call_type string, call_day date"))
    got = {r.forecast_day: r.forecast_calls for r in forecast(series, 14).collect()}
    assert len(got) == 14
    # The fitted line absorbs the weekday mean; the weekday effect restores the pattern.
    sat = [d for d in got if d.weekday() == 5]
    other = [d for d in got if d.weekday() != 5]
    for d in other:
        t = (d - start).days
        assert abs(got[d] - (20 + t)) < 1.5
    for d in sat:
        t = (d - start).days
        assert abs(got[d] - (26 + t)) < 1.5


def test_forecast_job_covers_every_label(spark, sf_small):
    out = call_reports.daily_volume_forecast(spark, sf_small)
    from dispatchlake.functions.timefmt import calendar_day

    # Labels with at least one call on a real calendar day have a history to learn from.
    dated = feed_calls(spark, sf_small).filter(calendar_day("date_time").isNotNull())
    labels = dated.select(cleanse_label("call_type")).distinct().count()
    assert out.count() == 14 * labels
    assert out.filter(F.col("forecast_calls") < 0).count() == 0
