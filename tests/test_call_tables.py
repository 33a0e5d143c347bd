"""Typed calls, call history, calls near fires, and exports that are restored or brought up to
date, on hand-written rows. All calls here are made up."""

import datetime as dt

import pytest

from dispatchlake.functions.timefmt import parse_any_call_time
from dispatchlake.operators.history import state_history
from dispatchlake.operators.nearby import calls_near_fires
from dispatchlake.plans.call_tables import write_clean_calls
from dispatchlake.plans.export_jobs import restore_calls
from dispatchlake.schema import CALL_FIELDS

LINES = "feed_file string, line_no bigint, " + ", ".join(f"{f} string" for f in CALL_FIELDS)


def line(file, no, incident, kind="Aid", time="01/01/2024 10:00:00", lat="47.6", lon="-122.3"):
    return (file, no, "1 Elm St", kind, time, lat, lon, "", incident)


@pytest.mark.parametrize("block_lines", [1, 2, 100])
def test_states_across_blocks_and_files(spark, block_lines):
    kinds = [("a", 2, "Aid"), ("a", 3, "Aid"), ("a", 5, "Fire"), ("b", 2, "Fire"), ("b", 9, "Aid"), ("c", 2, "Aid"), ("d", 1, "Aid")]
    rows = [line(f, n, "X", k) for f, n, k in kinds] + [line("c", 3, "Y")]
    found = state_history(spark.createDataFrame(rows, LINES), block_lines).collect()
    got = sorted((r.incident_id, r.state_no, r.call_type, r.from_file, r.from_line_no, r.to_file, r.to_line_no, r.lines) for r in found)
    assert got == [
        ("X", 1, "Aid", "a", 2, "a", 5, 2),
        ("X", 2, "Fire", "a", 5, "b", 9, 2),
        ("X", 3, "Aid", "b", 9, None, None, 3),
        ("Y", 1, "Aid", "c", 3, None, None, 1),
    ]


def test_history_shuffles_the_lines_of_usual_incidents_once(spark):
    states = state_history(spark.createDataFrame([line("a", 2, "X"), line("b", 2, "X", "Fire")], LINES))
    usual = states._jdf.queryExecution().optimizedPlan().children().head().toString()
    assert "Aggregate" in usual and "Join LeftAnti" in usual and "state-runs" not in usual
    assert [r.lines for r in states.collect()] == [1, 1]


def test_call_time_layouts(spark):
    texts = {
        "01/02/2024 12:05:06 AM": dt.datetime(2024, 1, 2, 0, 5, 6),
        "01/02/2024 13:05:06": dt.datetime(2024, 1, 2, 13, 5, 6),
        "2024-02-29T23:59:59": dt.datetime(2024, 2, 29, 23, 59, 59),
        "1/2/24 3:04": dt.datetime(2024, 1, 2, 3, 4),
        "2023-02-29T00:00:00": None, "13/2/24 3:04": None, "1/2/24 24:00": None, "1/2/24 3:04 ": None, "": None,
    }
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_any_call_time("t").alias("v")).collect()
    assert {r.t: r.v for r in rows} == texts


def test_clean_calls_with_lost_values(spark, tmp_path):
    rows = [line("a", 2, " x1\r", "Car Fire"), line("a", 3, "X1", time="soon"), line("b", 2, "x2", lat="north"), line("b", 3, " \t"), line("b", 4, " \t")]
    write_clean_calls(spark.createDataFrame(rows, LINES), str(tmp_path))
    calls = {r.case_id: r for r in spark.read.parquet(f"{tmp_path}/calls").collect()}
    assert (calls["X1"].id_spellings, calls["X1"].call_time, calls["X1"].latitude, calls["X1"].is_fire) == (2, None, 47.6, False)
    assert (calls["X2"].call_day, calls["X2"].latitude, calls["X2"].longitude) == (dt.date(2024, 1, 1), None, None)
    assert sorted(r.line_no for r in spark.read.parquet(f"{tmp_path}/no_case").collect()) == [3, 4]
    assert sorted(r.case_id for r in spark.read.parquet(f"{tmp_path}/unreadable").collect()) == ["X1", "X2"]


def test_calls_near_a_fire(spark):
    at = "01/01/2024 {}".format
    rows = [
        line("a", 1, "F1", "Fire", at("10:00:00")),
        line("a", 2, "F2", "Fire", at("10:00:00")),  # same place and time
        line("a", 3, "C1", "Aid", at("11:00:00"), "47.608"),  # the last second, about 890 m away
        line("a", 4, "C2", "Aid", at("11:00:01")),
        line("a", 5, "C3", "Aid", at("10:30:00"), "47.61"),  # about 1.1 km away
        line("a", 6, "C4", "Aid", at("09:59:59")),
        line("a", 7, "F3", "Fire", at("10:00:00"), "0.001", "179.999"),
        line("a", 8, "C5", "Aid", at("10:10:00"), "0.001", "-179.999"),  # across the date line
        line("a", 9, "F4", "Fire", "no time"),
        line("a", 10, "F5", "Fire", at("23:30:00"), "89.999", "0"),
        line("a", 11, "C6", "Aid", "01/02/2024 00:30:00", "89.999", "180"),  # across the pole
    ]
    found = {r.incident_id: (r.nearby_calls, r.nearby_fire_calls) for r in calls_near_fires(spark.createDataFrame(rows, LINES)).collect()}
    assert found == {"F1": (2, 1), "F2": (2, 1), "F3": (1, 0), "F5": (1, 0)}


def test_restore_takes_the_newest_object(spark, tmp_path):
    call = '{{"address":"{}","callType":"Fire","incidentId":{}}}'.format
    first, second = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        ("b1", "d1", "[" + call("old", '"A"') + "," + call("only here", '"B"') + "]", first),
        ("b2", "d1", "[" + call("new", '"A"') + "," + call("no id", "null") + "," + call("no id", '""') + "]", second),
        ("b3", "d1", "[" + call("cut off", '"C"'), second),
    ]
    restore_calls(spark.createDataFrame(rows, "bucket string, object_key string, body string, last_modified timestamp"), str(tmp_path))
    calls = spark.read.parquet(f"{tmp_path}/calls").collect()
    assert sorted((r.id, r.address, r.latitude, r.bucket) for r in calls) == [("A", "new", None, "b2"), ("B", "only here", None, "b1")]
    assert [r.bucket for r in spark.read.parquet(f"{tmp_path}/unreadable").collect()] == ["b3"]
    assert spark.read.parquet(f"{tmp_path}/no_id").count() == 2
