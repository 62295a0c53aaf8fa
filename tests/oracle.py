"""Compare a Spark result with the same result stated in SQL over DuckDB views."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = ["cameras", "frames", "frame_files", "frame_messages", "events"]


def duck(tables_dir: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return _norm(v.asDict(recursive=True))
    return v


def rows_of_spark(df):
    return sorted((tuple(_norm(x) for x in r) for r in df.collect()), key=repr)


def rows_of_sql(tables_dir: str, sql: str, columns: list[str]):
    con = duck(tables_dir)
    rel = con.sql(sql)
    got = rel.select(*[f'"{c}"' for c in columns]).fetchall()
    return sorted((tuple(_norm(x) for x in r) for r in got), key=repr)


def assert_same(df, tables_dir: str, sql: str):
    cols = df.columns
    a = rows_of_spark(df)
    b = rows_of_sql(tables_dir, sql, cols)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b
