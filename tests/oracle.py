"""Comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os

import duckdb


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(base_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        if math.isinf(v) or v == 0.0:
            return v + 0.0
        # Significant digits, so sums in a different order still compare equal.
        return round(v, digits - 1 - int(math.floor(math.log10(abs(v))))) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    return v


def rows_of(records, columns, digits):
    return sorted((tuple(_norm(r[c], digits) for c in columns) for r in records), key=repr)


def assert_same(df, base_dir: str, sql: str, digits: int = 9):
    """The Spark frame and the DuckDB query give the same rows (as multisets)."""
    columns = df.columns
    got = rows_of([r.asDict(recursive=True) for r in df.collect()], columns, digits)
    rel = duck(base_dir).sql(sql)
    names = rel.columns
    assert [n.lower() for n in names] == [c.lower() for c in columns], (names, columns)
    want = rows_of([dict(zip(columns, t)) for t in rel.fetchall()], columns, digits)
    assert len(got) == len(want), (len(got), len(want))
    diff = [(a, b) for a, b in zip(got, want) if a != b]
    assert not diff, diff[:5]
