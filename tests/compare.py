"""Compare a Spark result with a DuckDB query as multisets of normalised rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from subsight.tables import TABLES


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return decimal.Decimal(v).normalize()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()), key=_key)


def duckdb_rows(sql: str, root: str, columns):
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(f"SELECT {', '.join(columns)} FROM ({sql}) AS q")
    return sorted((tuple(_norm(x) for x in r) for r in cur.fetchall()), key=_key)


def assert_same(df, sql: str, root: str, columns=None):
    columns = columns or df.columns
    got = spark_rows(df, columns)
    want = duckdb_rows(sql, root, columns)
    if got != want:
        g, w = set(got), set(want)
        extra = [r for r in got if r not in w][:5]
        missing = [r for r in want if r not in g][:5]
        raise AssertionError(
            f"{len(got)} rows from Spark, {len(want)} from SQL\n"
            f"only in Spark: {extra}\nonly in SQL: {missing}")
