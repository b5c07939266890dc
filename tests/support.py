"""Helpers: compare a Spark result with the same question asked of DuckDB."""

from __future__ import annotations

import math
import os
import time
from datetime import date, datetime, timezone
from decimal import Decimal

import duckdb

os.environ["TZ"] = "UTC"
time.tzset()

TABLES = ["payments", "payments_history", "tx_features", "score_log", "cardholders", "terminals"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime):
        if v.tzinfo is not None:
            v = v.astimezone(timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, date):
        return datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if a == "NaN" or b == "NaN":
        return a == b
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if isinstance(a, float) or isinstance(b, float):
            if math.isinf(a) or math.isinf(b):
                return a == b
            return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def duck_rows(con, sql):
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def assert_same(spark_df, con, sql, key=None, rel=1e-9, abs_=1e-9):
    """The Spark result and the DuckDB result hold the same rows (floats within tolerance)."""
    cols, want = duck_rows(con, sql)
    assert spark_df.columns == list(cols), (spark_df.columns, cols)
    got = spark_rows(spark_df)
    assert len(got) == len(want), f"row counts differ: spark {len(got)}, duckdb {len(want)}"
    idx = [cols.index(c) for c in (key or cols)]
    got.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    want.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    bad = [(a, b) for a, b in zip(got, want) if not _close(a, b, rel, abs_)]
    assert not bad, f"{len(bad)} rows differ; first: spark {bad[0][0]} vs duckdb {bad[0][1]}"
    return len(got)
