"""Validity of exported document bodies (made-up bodies, not real exports)."""

import pytest
from pyspark.sql import functions as F

from dispatchlake.operators.exports import day_totals, is_valid_document, read_back_calls

CASES = [
    ("[]", True),
    ("[{}]", True),
    (" [{}] ", True),
    ('[{"incidentId":"a"}]\n', True),
    ('[{"a":{"b":1}}]', True),
    ("[{},{}]", True),
    ("[{}]xyz", False),
    ("[{}] [{}]", False),
    ("[{}]}", False),
    ("[{}]]", False),
    ('[{}],"a":[1]', False),
    ("[{}] // note", False),
    ('[{"a":1},]', False),
    ("[{'a':1}]", False),
    ('[{"a":NaN}]', False),
    ("[1]", False),
    ("[null]", False),
    ("[[]]", False),
    ("{}", False),
    ('"text"', False),
    ("null", False),
    ("", False),
    ('[{"address":"1 Elm St","callType":"Fire"', False),
]


@pytest.mark.parametrize("body, valid", CASES)
def test_validity(spark, body, valid):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(is_valid_document(F.col("body")).alias("v")).first().v is valid


def test_read_back_and_totals(spark):
    rows = [
        ("b1", "01/02/2024", '[{"incidentId":"F1","callType":"Fire","latitude":null},{"incidentId":"F1"},{"address":"x\\"y"}]', None),
        ("b1", "01/03/2024", '[{"incidentId":"F2"', None),
        ("b2", "2024-01-02", "[]", None),
    ]
    df = spark.createDataFrame(rows, "bucket string, object_key string, body string, last_modified timestamp")
    calls = read_back_calls(df).orderBy("position").collect()
    assert [(r.object_key, r.position, r.incidentId, r.callType, r.latitude) for r in calls] == [
        ("01/02/2024", 0, "F1", "Fire", None),
        ("01/02/2024", 1, "F1", None, None),
        ("01/02/2024", 2, None, None, None),
    ]
    assert calls[2].address == 'x"y'
    totals = {r.object_key: (r.valid, r.calls, r.distinct_incidents) for r in day_totals(df).collect()}
    assert totals == {"01/02/2024": (True, 3, 1), "01/03/2024": (False, None, None), "2024-01-02": (True, 0, 0)}
