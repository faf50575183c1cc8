"""Compare a Spark result with a DuckDB reference query over the same tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, tables_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(tables_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else round(float(v), 6)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return pd.Timestamp(v).isoformat()
    if v is pd.NaT:
        return None
    return v


def normalise(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    rows = []
    for rec in frame[columns].itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(x) if not (isinstance(x, float) and math.isnan(x)) else None for x in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def spark_frame(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([r.asDict() for r in rows], columns=df.columns)


def assert_same_rows(df, sql: str, tables_dir: str) -> int:
    """Assert the Spark DataFrame and the DuckDB query return the same multiset of rows."""
    got = spark_frame(df)
    want = duckdb_frame(sql, tables_dir)
    assert list(want.columns) == list(got.columns), (list(want.columns), list(got.columns))
    a = normalise(got, list(got.columns))
    b = normalise(want, list(got.columns))
    if a != b:
        sa, sb = set(a), set(b)
        raise AssertionError(
            f"{len(a)} rows vs {len(b)} expected; only in Spark: {sorted(sa - sb, key=str)[:5]}; "
            f"only in SQL: {sorted(sb - sa, key=str)[:5]}"
        )
    return len(a)
