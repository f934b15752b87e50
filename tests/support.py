"""Helpers comparing a Spark result with reference SQL run in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

TABLES = ("app_log", "db_changes", "catalog_changes", "config_changes", "base_dic", "segment_dict")


def duck(source_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{source_dir}/{t}.parquet'")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of_spark(df, columns):
    return [tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect()]


def rows_of_sql(con, sql, columns):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(_norm(r[i]) for i in idx) for r in rel.fetchall()]


def assert_same_rows(got, want, limit=5):
    def key(r):
        return tuple((x is None, repr(x)) for x in r)
    g = sorted(got, key=key)
    w = sorted(want, key=key)
    if g == w:
        return
    from collections import Counter
    cg, cw = Counter(g), Counter(w)
    extra = list((cg - cw).elements())[:limit]
    missing = list((cw - cg).elements())[:limit]
    raise AssertionError(f"{len(g)} rows vs {len(w)} expected; extra {extra}; missing {missing}")


def compare(df, con, sql, exclude=()):
    columns = [c for c in df.columns if c not in exclude]
    assert_same_rows(rows_of_spark(df, columns), rows_of_sql(con, sql, columns))
