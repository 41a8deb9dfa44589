"""Compare a Spark result with the same report written as DuckDB SQL."""

from __future__ import annotations

import datetime
import decimal
import math
import os

import duckdb

TABLES = ("case_reports", "vaccination_reports", "property_sales", "events", "lineitem")


def duckdb_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, type(x).__name__, str(x)) for x in row)


def normalized(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def assert_same(df, tables_dir: str, sql: str, ordered: bool = False):
    """Same columns and the same multiset of rows (and the same order when `ordered`)."""
    cols, expected = duckdb_rows(tables_dir, sql)
    got = df.collect()
    assert list(df.columns) == cols, (df.columns, cols)
    g = [tuple(_norm(v) for v in r) for r in got]
    e = [tuple(_norm(v) for v in r) for r in expected]
    assert len(g) == len(e), (len(g), len(e))
    if ordered:
        assert g == e
    else:
        assert sorted(g, key=_key) == sorted(e, key=_key)
    return got
