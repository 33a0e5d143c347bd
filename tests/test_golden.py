"""The whole pipeline on a hand-written 14-line gzip feed, and single-value cases.

The feed rows below are made up for the test (addresses and ids are not real calls).
"""

import gzip

import pytest

from dispatchlake.functions.fields import call_json, cleanse_label, day_key, is_fire, split_line
from dispatchlake.sources.feed import read_feed_text

GOLDEN_LINES = [
    "address,type,time,lat,lon,location,id",
    '1 Pine St,Aid Response,01/01/2024 00:05:00,47.60,-122.33,"(47.60, -122.33)",F01',
    '2 Pine St,Auto Fire Alarm,01/01/2024 01:00:00,47.61,-122.34,"(47.61, -122.34)",F02',
    "3 O'Brien Pl,Brush FIRE,01/01/2024 02:00:00,47.62,-122.35,\"(47.62, -122.35)\",F03",
    '"4 Main St, Unit 2","Fire, Rubbish",01/02/2024 03:00:00,,,,F04',
    "5 Pine St,Car-Fire,01/02/2024 04:00:00,,,,F05,,",
    "6 Pine St,Wildfire,01/02/2024 05:00:00,,,,F06",
    '7 Pine St,"Medic Response, 7 per Rule",01/02/2024 06:00:00,,,,F07',
    "8 Pine St,Medic Response- 7 per Rule,01/02/2024 07:00:00,,,,F08",
    "9 Pine St,Fire in Building,01/03/2024 08:00:00,,,,F09,extra",
    "10 Pine St,Fire in Building,01/03/2024 09:00:00",
    "2 Pine St,Aid Response,01/01/2024 01:00:00,,,,F02",
    "",
    "11 Café Ct,Fire - Brush,01/03/2024 10:00:00,,,,F10",
]

EXPECTED_RANKING = [
    ("Aid Response", 2, 1),
    ("Medic Response 7 per Rule", 2, 2),
    ("Brush FIRE", 1, 3),
    ("CarFire", 1, 4),
    ("Fire  Brush", 1, 5),
    ("Fire Rubbish", 1, 6),
    ("Wildfire", 1, 7),
]

EXPECTED_DOCUMENTS = {
    "01/01/2024": '[{"address":"3 O[esc quote]Brien Pl","callType":"Brush FIRE","dateTime":"01/01/2024 02:00:00",'
    '"latitude":"47.62","longitude":"-122.35","reportLocation":"(47.62, -122.35)","incidentId":"F03"}]',
    "01/02/2024": '[{"address":"\\"4 Main St, Unit 2\\"","callType":"\\"Fire, Rubbish\\"","dateTime":"01/02/2024 03:00:00",'
    '"latitude":"","longitude":"","reportLocation":"","incidentId":"F04"},{"address":"5 Pine St","callType":"Car-Fire",'
    '"dateTime":"01/02/2024 04:00:00","latitude":"","longitude":"","reportLocation":"","incidentId":"F05"}]',
    "01/03/2024": '[{"address":"11 Café Ct","callType":"Fire - Brush","dateTime":"01/03/2024 10:00:00","latitude":"",'
    '"longitude":"","reportLocation":"","incidentId":"F10"}]',
}


@pytest.fixture()
def golden_feed(tmp_path):
    path = tmp_path / "feeds" / "calls_0001.csv.gz"
    path.parent.mkdir(parents=True)
    with gzip.open(path, "wt", encoding="utf-8", newline="\n") as f:
        f.write("\n".join(GOLDEN_LINES) + "\n")
    return str(path)


def test_gzip_text_source_numbers_lines(spark, golden_feed):
    rows = read_feed_text(spark, golden_feed).orderBy("line_no").collect()
    assert [r.line_no for r in rows] == list(range(1, 15))
    assert [r.line for r in rows] == GOLDEN_LINES


def _one(spark, expr, value, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr.alias("r")).first().r


@pytest.mark.parametrize(
    "line, fields",
    [
        ('a,"b,c",d,,', ["a", '"b,c"', "d"]),
        ('a,b"c,d,e', ['a,b"c', "d", "e"]),
        ('a,"b""c",d', ["a", '"b""c"', "d"]),
        ("", [""]),
        ("x,y\r", ["x", "y\r"]),
    ],
)
def test_split_cases(spark, line, fields):
    assert _one(spark, split_line("v"), line) == fields


def test_cleanse_only_deletes(spark):
    assert _one(spark, cleanse_label("v"), "--") == ""
    assert _one(spark, cleanse_label("v"), "Fire - Brush") == "Fire  Brush"
    assert _one(spark, cleanse_label("v"), "Water Rescue|Shore") == "Water RescueShore"
    assert _one(spark, cleanse_label("v"), None) is None


@pytest.mark.parametrize("value", ["Fire", "Brush FIRE", "Car-Fire", '"Fire, Rubbish"', " fire ", "Brush Fire Small"])
def test_fire_kept(spark, value):
    assert _one(spark, is_fire("v"), value) is True


@pytest.mark.parametrize("value", ["Wildfire", "Fire_Watch", "Fire2", "Fi-re", "", None, "Fire\n", "éFire", "Bonfire", "f\u0131re"])
def test_fire_dropped(spark, value):
    assert _one(spark, is_fire("v"), value) is False


def test_day_key(spark):
    assert _one(spark, day_key("v"), "1/2/24") is None
    assert _one(spark, day_key("v"), "13/45/2024 x") == "13/45/2024"
    assert _one(spark, day_key("v"), "1/5/24 3:07") == "1/5/24 3:0"
    assert _one(spark, day_key("v"), None) is None


def test_json_keeps_nulls_and_order(spark):
    df = spark.createDataFrame(
        [("a", None, "t", "1", "2", "(1, 2)", "F1")],
        "address string, call_type string, date_time string, latitude string, longitude string, report_location string, incident_id string",
    )
    assert df.select(call_json().alias("j")).first().j == (
        '{"address":"a","callType":null,"dateTime":"t","latitude":"1","longitude":"2","reportLocation":"(1, 2)","incidentId":"F1"}'
    )


def test_call_time_ignores_session_time_zone(spark):
    from dispatchlake.functions.timefmt import hours_between, parse_call_time

    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([("03/10/2024 01:30:00 AM", "03/10/2024 02:30:00")], "a string, b string")
        row = df.select(
            parse_call_time("b").alias("t"), hours_between(parse_call_time("a"), parse_call_time("b")).alias("h")
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert row.t.hour == 2 and row.t.minute == 30
    assert row.h == 1.0


@pytest.mark.parametrize("value", ["02/30/2024 01:00:00", "13/01/2024 01:00:00", "01/01/2024 00:10:00 AM", "01/01/2024 24:00:00", "1/1/2024 01:00:00"])
def test_call_time_rejects_impossible_values(spark, value):
    from dispatchlake.functions.timefmt import parse_call_time

    assert _one(spark, parse_call_time("v"), value) is None


def test_gzip_files_sharing_a_partition_keep_their_own_numbering(spark, tmp_path):
    # Three small made-up feed files; Spark packs small files into shared input partitions.
    folder = tmp_path / "many"
    folder.mkdir()
    expected = {}
    for i, size in enumerate([3, 1, 5]):
        lines = [f"{i} Elm St,Aid Response,01/0{i + 1}/2024 10:00:00,,,,G{i}{n}" for n in range(size)]
        with gzip.open(folder / f"calls_{i}.csv.gz", "wt", encoding="utf-8") as f:
            f.write("\n".join(lines) + "\n")
        expected[f"calls_{i}.csv.gz"] = lines
    rows = read_feed_text(spark, str(folder / "*.csv.gz")).collect()
    got = {}
    for r in rows:
        got.setdefault(r.feed_file.rsplit("/", 1)[-1], {})[r.line_no] = r.line
    assert {k: [v[n] for n in sorted(v)] for k, v in got.items()} == expected
    assert all(sorted(v) == list(range(1, len(v) + 1)) for v in got.values())


def test_plain_text_file_split_across_tasks_keeps_line_order(spark, tmp_path):
    # A made-up plain-text feed large enough to be cut into several input splits.
    lines = [f"{n} Elm St,Aid Response,01/01/2024 10:00:00,,,,H{n:05d}" for n in range(4000)]
    path = tmp_path / "calls_plain.csv"
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    try:
        splits = spark.read.text(str(path)).rdd.getNumPartitions()
        rows = read_feed_text(spark, str(path)).collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert splits > 1
    got = sorted((r.line_no, r.line) for r in rows)
    assert got == [(i + 1, line) for i, line in enumerate(lines)]


def _split_by_rule(line: str) -> list[str]:
    """The splitting rule stated directly: drop trailing commas, then cut at every comma
    followed by an even number of double quotes up to the end of the line."""
    text = line.rstrip(",")
    fields, start = [], 0
    for i, ch in enumerate(text):
        if ch == "," and text[i + 1 :].count('"') % 2 == 0:
            fields.append(text[start:i])
            start = i + 1
    fields.append(text[start:])
    return fields


def test_split_matches_the_rule_on_random_lines(spark):
    import random

    rng = random.Random(7)
    # Made-up lines over a small alphabet rich in commas, quotes and apostrophes.
    alphabet = ["a", "b", ",", ",", '"', " ", "'", "\r", "é"]
    lines = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 24))) for _ in range(3000)]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(lines)], "i int, v string")
    got = {r.i: r.p for r in df.select("i", split_line("v").alias("p")).collect()}
    assert all(got[i] == _split_by_rule(s) for i, s in enumerate(lines))


def test_fire_test_matches_the_rule_on_random_values(spark):
    import random
    import re

    breaks = "\n\r\u0085\u2028\u2029"

    def by_rule(value: str) -> bool:
        # The word "fire" in any case, not touching a letter, digit or underscore of any
        # script, in a value holding no line break.
        return not any(b in value for b in breaks) and re.search(r"(?<![^\W_])(?<!_)fire(?![^\W_])(?!_)", value, re.I) is not None

    rng = random.Random(11)
    # Made-up call types built from fragments around the word.
    parts = ["fire", "Fire", "FIRE", "work", "wild", "_", "-", " ", "2", "é", ",", '"', "\n", "\r", "Brush"]
    values = ["".join(rng.choice(parts) for _ in range(rng.randint(0, 5))) for _ in range(3000)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, v string")
    got = {r.i: r.f for r in df.select("i", is_fire("v").alias("f")).collect()}
    assert all(got[i] == by_rule(v) for i, v in enumerate(values))
