"""Order-insensitive comparison of a Spark result with DuckDB reference SQL."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["listing_snapshots", "lead_contacts", "landed_files"]


def duck(sql: str, sf_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(sf_dir, t + '.parquet')}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return int(v) if v == int(v) else float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def rows_of(df, columns):
    return sorted((tuple(norm(r[c]) for c in columns) for r in df.collect()), key=key)


def compare(df, sql: str, sf_dir: str, columns=None, ordered=False):
    """Return a description of the first difference, or None when equal."""
    cols, ref = duck(sql, sf_dir)
    columns = columns or df.columns
    idx = [cols.index(c) for c in columns]
    ref_rows = [tuple(norm(r[i]) for i in idx) for r in ref]
    if ordered:
        got = [tuple(norm(r[c]) for c in columns) for r in df.collect()]
    else:
        got = rows_of(df, columns)
        ref_rows = sorted(ref_rows, key=key)
    if got == ref_rows:
        return None
    if len(got) != len(ref_rows):
        return f"row count {len(got)} != {len(ref_rows)}"
    for a, b in zip(got, ref_rows):
        if a != b:
            return f"first difference: spark={a} reference={b}"
    return "differs"
