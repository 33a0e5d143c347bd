"""Row-set comparison of a Spark result with DuckDB reference SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from collections import Counter

import duckdb


def norm(value):
    if isinstance(value, float):
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, dict):
        return tuple(sorted((k, norm(v)) for k, v in value.items()))
    return value


def duckdb_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return [tuple(norm(v) for v in row) for row in con.execute(sql).fetchall()]


def spark_rows(df) -> list[tuple]:
    return [tuple(norm(v) for v in row) for row in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, f"{len(actual)} vs {len(expected)} rows; missing={missing} extra={extra}"
