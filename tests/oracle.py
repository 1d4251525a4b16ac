"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import os

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, decimal.Decimal):
        return ("n", str(v.normalize()) if v == v.to_integral() is False else format(v.normalize(), "f"))
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, bool) or v is None or isinstance(v, (int, str)):
        return v
    if isinstance(v, (dt.datetime, dt.date)):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((k, norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def spark_rows(df):
    return sorted((tuple(norm(x) for x in tuple(r)) for r in df.collect()), key=repr)


def duck_rows(con, sql):
    return sorted((tuple(norm(x) for x in r) for r in con.execute(sql).fetchall()), key=repr)


def assert_same(df, con, sql, label=""):
    got = spark_rows(df)
    want = duck_rows(con, sql)
    if got != want:
        gs, ws = set(got), set(want)
        extra = sorted(gs - ws, key=repr)[:5]
        missing = sorted(ws - gs, key=repr)[:5]
        raise AssertionError(
            f"{label}: {len(got)} rows vs {len(want)} expected\n only in spark: {extra}\n only in duckdb: {missing}"
        )


def parsed_json(s):
    return None if s is None else json.loads(s, parse_float=decimal.Decimal)
