"""Analysis of exported daily documents held as (bucket, object_key, body, last_modified).

A body is valid when it parses in full as a JSON array whose elements are all objects.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dispatchlake.schema import CALL_FIELDS, JSON_FIELDS, JSON_NAMES, STORED_COLUMNS, STORED_NAMES

_ELEMENTS = "array<string>"
# A document as an array of call objects with the seven string fields.
CALLS_ARRAY_SCHEMA = "array<struct<" + ",".join(f"{f}:string" for f in JSON_FIELDS) + ">>"
_CALLS = CALLS_ARRAY_SCHEMA


# Strict JSON: no single quotes, no NaN or Infinity (comments are off by default).
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def json_elements(body: Column) -> Column:
    """Raw JSON text of each array element; null unless the body is exactly one JSON array.

    The parser stops after the first complete value, so the body is also embedded as an
    object field and as an array item: text after the array cannot be valid in both
    positions (the first needs a field name after a comma, the second a value).
    """
    as_field = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "struct<v: array<string>>", _STRICT).getField("v")
    as_item = F.from_json(F.concat(F.lit("["), body, F.lit("]")), "array<array<string>>", _STRICT)
    return F.when(as_item.isNotNull() & (F.size(as_item) == 1), as_field)


def is_valid_document(body: Column) -> Column:
    """True when the body is a JSON array whose elements are all objects."""
    elems = json_elements(body)
    # A string that merely starts with a brace is no object: each element must also parse as a map.
    maps = F.from_json(F.concat(F.lit('{"v":'), body, F.lit("}")), "struct<v: array<map<string,string>>>", _STRICT).getField("v")
    all_objects = F.forall(elems, lambda e: F.coalesce(F.ltrim(e).startswith("{"), F.lit(False)))
    all_maps = (F.size(maps) == F.size(elems)) & F.forall(maps, lambda m: m.isNotNull())
    return F.coalesce(elems.isNotNull() & all_objects & all_maps, F.lit(False))


def with_validity(objects: DataFrame) -> DataFrame:
    return objects.select("*", is_valid_document(F.col("body")).alias("valid"))


def manifest(objects: DataFrame) -> DataFrame:
    return objects.select("bucket", "object_key", F.octet_length("body").cast("bigint").alias("size_bytes"), "last_modified")


def invalid_objects(objects: DataFrame) -> DataFrame:
    return (
        with_validity(objects)
        .filter(~F.col("valid"))
        .select("bucket", "object_key", F.octet_length("body").cast("bigint").alias("size_bytes"))
    )


def read_back_calls(objects: DataFrame, keep: Sequence[str] = ("bucket", "object_key")) -> DataFrame:
    """One row per call object of every valid body, with its 0-based array position."""
    valid = with_validity(objects).filter(F.col("valid"))
    parsed = valid.select(*keep, F.from_json("body", _CALLS, _STRICT).alias("calls"))
    exploded = parsed.select(*keep, F.posexplode("calls").alias("position", "c"))
    return exploded.select(*keep, F.col("position").cast("int"), *[F.col(f"c.{f}").alias(f) for f in JSON_FIELDS])


def newest_calls(objects: DataFrame) -> DataFrame:
    """The stored calls that call objects (with last_modified) stand for, one row per incident id.

    The object of the latest document supplies the whole row; ties go to the greatest bucket,
    then object key, then position.
    """
    order = F.struct("last_modified", "bucket", "object_key", "position")
    stored = {STORED_NAMES[f]: JSON_NAMES[f] for f in CALL_FIELDS}
    row = F.struct(*[F.col(stored[c]).alias(c) for c in STORED_COLUMNS if c != "id"], "bucket", "object_key")
    return objects.groupBy(F.col("incidentId").alias("id")).agg(F.max_by(row, order).alias("w")).select("id", "w.*")


def day_totals(objects: DataFrame) -> DataFrame:
    v = with_validity(objects)
    calls = F.from_json("body", _CALLS, _STRICT)
    ids = F.filter(calls.getField("incidentId"), lambda x: x.isNotNull())
    return v.select(
        "bucket",
        "object_key",
        "valid",
        F.when(F.col("valid"), F.size(calls)).cast("bigint").alias("calls"),
        F.when(F.col("valid"), F.size(F.array_distinct(ids))).cast("bigint").alias("distinct_incidents"),
        F.octet_length("body").cast("bigint").alias("size_bytes"),
    )


def latest_per_key(objects: DataFrame) -> DataFrame:
    """For each object key, the object of the latest run (ties: greatest bucket; null time loses)."""
    order = F.struct(F.col("last_modified").isNotNull(), F.col("last_modified"), F.col("bucket"))
    w = F.max_by(F.struct("bucket", "last_modified", "body"), order)
    return objects.groupBy("object_key").agg(w.alias("w"), F.count(F.lit(1)).alias("runs")).select(
        "object_key", "w.bucket", "w.last_modified", "w.body", "runs"
    )


def changed_days(new_docs: DataFrame, earlier: DataFrame) -> DataFrame:
    """Status of each day key comparing new documents with the latest earlier ones."""
    n = new_docs.select(F.col("call_date").alias("k"), F.col("body").alias("new_body"), F.lit(True).alias("in_new"))
    o = earlier.select(F.col("object_key").alias("k"), F.col("body").alias("old_body"), F.lit(True).alias("in_old"))
    j = n.join(o, "k", "full_outer")
    status = (
        F.when(F.col("in_old").isNull(), F.lit("new"))
        .when(F.col("in_new").isNull(), F.lit("removed"))
        .when(F.col("new_body") == F.col("old_body"), F.lit("unchanged"))
        .otherwise(F.lit("changed"))
    )
    return j.select(F.col("k").alias("call_date"), status.alias("status"))
