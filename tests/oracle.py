"""Compare a Spark result with DuckDB SQL over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import json
import math
import os

import duckdb


def duck(data_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 6)
    if isinstance(value, decimal.Decimal):
        return round(float(value), 6)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, dict):
        return json.dumps({k: norm(v) for k, v in value.items()}, sort_keys=True)
    return value


def rows_of(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(norm(v) for v in row) for row in df.collect()]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else "") for v in row)


def assert_same(df, data_dir: str, sql: str) -> None:
    cols, got = rows_of(df)
    dcols, expect = duck(data_dir, sql)
    assert [c.lower() for c in cols] == [c.lower() for c in dcols], (cols, dcols)
    expect = [tuple(norm(v) for v in row) for row in expect]
    got_sorted = sorted(got, key=sort_key)
    exp_sorted = sorted(expect, key=sort_key)
    assert len(got_sorted) == len(exp_sorted), (len(got_sorted), len(exp_sorted))
    for g, e in zip(got_sorted, exp_sorted):
        assert g == e, (g, e)
