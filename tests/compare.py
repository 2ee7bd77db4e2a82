"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb
from pyspark.sql import Row

from tessera.sources.tables import TABLES


def duck_connection(base: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{base}/{name}.parquet')")
    return con


def _norm(v):
    if isinstance(v, Row):
        v = v.asDict()
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)) and not isinstance(v, bool):
        return float(v)
    if isinstance(v, float):
        return v
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return json.dumps([("" if x is None else x) for x in row], default=str, sort_keys=True)


def _close(a, b, rel=1e-6, abs_=1e-6):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(x) for x in r) for r in rel.fetchall()]


def rounded(rows, digits=4):
    def r(x):
        if isinstance(x, float):
            return round(x, digits)
        if isinstance(x, tuple):
            return tuple(r(y) for y in x)
        return x
    return [tuple(r(x) for x in row) for row in rows]


def assert_same(df, con, sql, ordered=False, rel=1e-6, abs_=1e-6):
    columns, expected = duck_rows(con, sql)
    got = spark_rows(df)
    assert list(df.columns) == list(columns), f"columns {df.columns} != {columns}"
    assert len(got) == len(expected), f"{len(got)} rows != {len(expected)} expected"
    if not ordered:
        got = sorted(got, key=lambda r: _key(rounded([r])[0]))
        expected = sorted(expected, key=lambda r: _key(rounded([r])[0]))
    bad = [(g, e) for g, e in zip(got, expected) if not _close(g, e, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"
