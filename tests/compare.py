"""Compare a Spark result with DuckDB reference SQL as multisets of rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def duck(sql: str, tables_dir: str, names: list[str]) -> tuple[list, list]:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM "
                    f"read_parquet('{tables_dir}/{n}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def assert_same(df, sql: str, tables_dir: str, names: list[str]) -> None:
    cols, expected = duck(sql, tables_dir, names)
    got = df.select(*cols).collect()
    a = sorted((tuple(_norm(v) for v in r) for r in got), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    assert len(a) == len(b), f"row count {len(a)} != {len(b)}"
    for x, y in zip(a, b):
        assert x == y, f"{x} != {y}"
