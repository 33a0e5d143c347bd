"""Reports over a small feed whose results are worked out by hand. All calls here are made up."""

import datetime as dt
from math import sqrt

import pytest

from dispatchlake.plans import call_reports, feed_jobs
from tests.feeds import feed_frame

HEADER = "Address,Call Type,Call Time,Latitude,Longitude,Report Location,Incident ID"
STORE = "id string, address string, calltype string, calltime string, latitude string, longitude string, location string, written_at timestamp"


def call(incident, kind="Aid", day="01/01/2024", lat="47.1", lon="-122.1"):
    return f"1 Elm St,{kind},{day} 01:00:00 AM,{lat},{lon},here,{incident}"


@pytest.fixture
def tables(spark, tmp_path):
    """Writes feed files, and rows of the stored table, to a data folder and returns it."""

    def write(*files, store=()):
        feed_frame(spark, [(f"f{i}", [HEADER, *lines]) for i, lines in enumerate(files)]).write.parquet(f"{tmp_path}/call_feed_lines.parquet")
        spark.createDataFrame([(*row, None) for row in store], STORE).write.parquet(f"{tmp_path}/incident_store.parquet")
        return str(tmp_path)

    return write


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_coordinates_and_grid_cells(spark, tables):
    places = {
        "A": ("47.600000", "-122.334"), "B": ("47.609", "-122.3399"), "C": ("-0.001", "180"), "D": ("90", "0"),
        "E": ("", "-122.1"), "F": ("47.1a", "-122.1"), "G": ("90.0001", "0"), "H": ("0.0", "-0"), "I": ("1", "-180.5"), "J": (".5", "1"),
    }
    data = tables([call(i, "Car Fire" if i == "B" else "Aid", lat=lat, lon=lon) for i, (lat, lon) in places.items()])
    problems = {r.incident_id: r.problem for r in call_reports.coordinate_quality(spark, data).collect()}
    assert problems == {"E": "missing", "F": "not_number", "G": "out_of_range", "H": "zero", "I": "out_of_range", "J": "not_number"}
    assert rows(call_reports.geo_grid_counts(spark, data)) == [(-1, 18000, 1, 0), (4760, -12234, 2, 1), (9000, 0, 1, 0)]


def test_a_day_far_above_the_week_before(spark, tables):
    calls = {1: 1, 2: 1, 4: 2, 5: 1, 6: 1, 7: 1, 8: 3, 9: 1}
    data = tables([call(f"{day}-{i}", day=f"01/{day:02}/2024") for day, n in calls.items() for i in range(n)] + [call("X", day="13/01/2024")])
    first, second = rows(call_reports.call_volume_anomalies(spark, data))
    # The third of January has no call and counts as zero.
    assert first == (dt.date(2024, 1, 8), 3, 1.0, pytest.approx(sqrt(2 / 7)), True)
    assert second == (dt.date(2024, 1, 9), 1, pytest.approx(9 / 7), pytest.approx(sqrt(38) / 7), False)


def test_versions_in_arrival_order(spark, tables):
    data = tables([call("X", "Aid"), call("X", "Fire"), call("Y")], [call("X", "Aid", day="01/05/2024")], [call("Y", "aid")])
    time = "01/{:02}/2024 01:00:00 AM".format
    assert rows(feed_jobs.incident_version_history(spark, data)) == [
        ("X", 3, 2, "Aid", "Aid", time(1), time(5), False),
        ("Y", 2, 2, "Aid", "aid", time(1), time(1), True),
    ]
