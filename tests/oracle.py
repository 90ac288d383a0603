"""Compare a Spark result with SQL run by DuckDB over the same Parquet tables.

Both sides are brought to plain values first: timestamps as epoch
microseconds, dates as ISO text, decimals and floats as rounded floats.  Rows
are compared as multisets.
"""

from __future__ import annotations

import glob
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, TimestampNTZType, TimestampType


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _plain_spark(df: DataFrame, columns) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        if f.name not in columns:
            continue
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (TimestampType, TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def _plain_duck(con, sql: str, columns) -> list[tuple]:
    rel = con.sql(sql)
    exprs = []
    for name, dtype in zip(rel.columns, rel.types):
        if name not in columns:
            continue
        t = str(dtype).upper()
        q = f'"{name}"'
        if t.startswith("TIMESTAMP"):
            exprs.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            exprs.append(f"strftime({q}, '%Y-%m-%d') AS {q}")
        else:
            exprs.append(q)
    return con.sql(f"SELECT {', '.join(exprs)} FROM ({sql})").fetchall()


def _norm(v, digits: int):
    if isinstance(v, (float, Decimal)):
        f = float(v)
        if math.isnan(f):
            return "NaN"
        return round(f, digits)
    return v


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, (float, Decimal)) or isinstance(b, (float, Decimal)):
        fa, fb = float(a), float(b)
        if math.isnan(fa) or math.isnan(fb):
            return math.isnan(fa) and math.isnan(fb)
        return abs(fa - fb) <= tol + 1e-9 * max(abs(fa), abs(fb))
    return a == b


def _sort_key(r):
    return tuple((v is not None, str(round(float(v), 1)) if isinstance(v, (float, Decimal)) else str(v)) for v in r)


def compare(df: DataFrame, con, sql: str, ignore=(), key=(), tol: float = 0.0101, approx: dict | None = None):
    """Assert that ``df`` and ``sql`` return the same rows (ignoring columns in ``ignore``).

    Numbers may differ by ``tol`` (the last digit of a rounded mean can fall
    either way when two engines sum in different orders).  With ``key`` rows
    are matched on those columns; otherwise both sides are sorted and compared
    in order.  ``approx`` maps columns to a relative tolerance (approximate
    distinct counts).
    """
    approx = approx or {}
    columns = [c for c in df.columns if c not in ignore]
    duck_cols = con.sql(sql).columns
    missing = [c for c in columns if c not in duck_cols]
    assert not missing, f"oracle lacks columns {missing}"
    got = _plain_spark(df, columns)
    want = _plain_duck(con, sql, columns)
    order = [c for c in duck_cols if c in columns]
    idx = [order.index(c) for c in columns]
    want = [tuple(r[i] for i in idx) for r in want]
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"

    def same(g, w):
        for i, c in enumerate(columns):
            if c in approx and g[i] is not None and w[i] is not None:
                if abs(g[i] - w[i]) > approx[c] * max(abs(w[i]), 1):
                    return c
            elif not _close(g[i], w[i], tol):
                return c
        return None

    if key:
        ki = [columns.index(k) for k in key]
        ref = {}
        for r in want:
            ref.setdefault(tuple(r[i] for i in ki), []).append(r)
        for r in got:
            k = tuple(r[i] for i in ki)
            assert k in ref, f"key {k} only in spark: {r}"
            bad = same(r, ref[k][0])
            assert bad is None, f"column {bad} differs for key {k}:\nspark {r}\nsql   {ref[k][0]}"
        return
    gs, ws = sorted(got, key=_sort_key), sorted(want, key=_sort_key)
    for g, w in zip(gs, ws):
        bad = same(g, w)
        assert bad is None, f"column {bad} differs:\nspark {g}\nsql   {w}\ncolumns {columns}"
