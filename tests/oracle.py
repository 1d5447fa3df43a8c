"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime
import glob
import json
import math
import os
from collections import Counter

import duckdb


def duck_connection(folder: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, digits) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, datetime.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, dict):
        return json.dumps(v, sort_keys=True, default=str)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def spark_rows(df):
    return [tuple(r) for r in df.collect()]


def duck_rows(folder: str, sql: str):
    con = duck_connection(folder)
    try:
        return con.execute(sql).fetchall()
    finally:
        con.close()


def assert_same(df, folder: str, sql: str, digits: int = 6):
    got = normalise(spark_rows(df), digits)
    want = normalise(duck_rows(folder, sql), digits)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} rows e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} rows e.g. {list(extra)[:3]}")
