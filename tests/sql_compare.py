"""Helpers to compare a Spark result with the DuckDB reference SQL over the same tables."""

import math

import duckdb

from brewchain.sources.tables import TABLE_NAMES


def duckdb_views(folder: str):
    con = duckdb.connect()
    for name in TABLE_NAMES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6) + 0.0
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_duckdb(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(row[i]) for i in idx) for row in rel.fetchall()]


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def assert_same_rows(got, expected, label=""):
    g = sorted(got, key=_key)
    e = sorted(expected, key=_key)
    assert len(g) == len(e), f"{label}: {len(g)} rows, expected {len(e)}"
    bad = [(a, b) for a, b in zip(g, e) if not _close(a, b)]
    assert not bad, f"{label}: {len(bad)} rows differ, first: {bad[:3]}"


def _close(a, b):
    for x, y in zip(a, b):
        if isinstance(x, float) and isinstance(y, (float, int)):
            if abs(x - y) > 1e-6 * max(1.0, abs(y)):
                return False
        elif x != y:
            return False
    return True
