"""Compare a Spark job's result with DuckDB SQL over the same landed tables."""

from __future__ import annotations

import datetime as dt
import glob
import os
from collections import Counter

import duckdb


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def spark_rows(df):
    return Counter(tuple(norm(x) for x in r) for r in df.collect())


def duck_rows(con, sql):
    return Counter(tuple(norm(x) for x in r) for r in con.execute(sql).fetchall())


def assert_same(df, con, sql, columns=None):
    got, want = spark_rows(df), duck_rows(con, sql)
    if columns is not None:
        assert df.columns == columns
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:3]} extra {list(extra)[:3]}")
