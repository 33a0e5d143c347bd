"""The flows replace what they wrote before, whatever the session's settings, and check their export."""

import pytest

from dispatchlake.functions.coords import grid_cell
from dispatchlake.operators.exports import is_valid_document
from dispatchlake.operators.linking import chain_groups
from dispatchlake.session import runs_on_one_machine

HEADER = "Address,Call Type,Call Time,Latitude,Longitude,Report Location,Incident ID"
GOOD = "1 Elm St,Fire,01/02/2024 01:00:00,47.1,-122.1,,F01"
TOO_MANY = "1 Elm St,Fire,01/02/2024 01:00:00,47.1,-122.1,,F02,extra,more"


@pytest.fixture
def dynamic_overwrite(spark):
    key = "spark.sql.sources.partitionOverwriteMode"
    spark.conf.set(key, "dynamic")
    yield
    spark.conf.unset(key)


@pytest.mark.parametrize(
    "body, valid",
    [('[{"a":"1"}]', True), ("[]", True), ('[{"a":{"b":[1]}}]', True), ('["{x"]', False), ('[{"address":"a"},"{x}"]', False), ('[{"a":1},null]', False), ('{"a":1}', False)],
)
def test_document_is_an_array_of_objects(spark, body, valid):
    df = spark.createDataFrame([(body,)], "body string")
    assert df.select(is_valid_document(df.body)).first()[0] is valid


def test_grid_cell_reads_every_digit(spark):
    values = {"47.129": 4712, "-122.1": -12210, "-122.100": -12210, "-122.1001": -12211, "-0.00" + "0" * 50 + "1": -1}
    df = spark.createDataFrame([(v,) for v in values], "v string")
    assert {r[0]: r[1] for r in df.select("v", grid_cell("v")).collect()} == values


def test_only_one_machine_may_use_a_temporary_folder():
    assert runs_on_one_machine("local") and runs_on_one_machine("local[8]")
    assert not any(map(runs_on_one_machine, ["local-cluster[3,2,1024]", "yarn", "spark://host:7077", "k8s://host"]))


def test_busy_address_is_joined_per_hour(spark):
    rows = [("a", f"01/02/2024 {h:02}:{m:02}:00", f"{h:02}{m:02}") for h in range(5) for m in range(0, 60, 5)]
    calls = spark.createDataFrame(rows, "address string, t string, incident_id string").selectExpr("address", "to_timestamp_ntz(t, 'MM/dd/yyyy HH:mm:ss') AS call_time", "incident_id")
    found = chain_groups(calls)
    assert {(r.group_id, r.group_size) for r in found.collect()} == {("0000", 60)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "_b#" in plan[plan.index("Join") :].split("\n")[0]
