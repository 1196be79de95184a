"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet feeds."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

FEEDS = [
    "circle_registry", "radio_sessions", "iot_registry", "cohort", "cell_inventory",
    "cell_counters", "hourly_sessions", "roaming_lu_events",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if v is pd.NaT:
        return None
    return v


def rows(df: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in df.itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, repr(round(v, 6)) if isinstance(v, float) else repr(v)) for v in row)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def diff(spark_df, sql: str, data_dir: str, rel: float = 1e-9) -> str | None:
    """``None`` when the Spark DataFrame and the SQL give the same bag of rows and columns."""
    left = spark_df.toPandas()
    right = duckdb_frame(data_dir, sql)
    if list(left.columns) != list(right.columns):
        return f"columns differ:\n spark {list(left.columns)}\n sql   {list(right.columns)}"
    a, b = sorted(rows(left), key=_key), sorted(rows(right), key=_key)
    if len(a) != len(b):
        return f"row counts differ: spark {len(a)} sql {len(b)}"
    for x, y in zip(a, b):
        if not _close(x, y, rel):
            return f"first differing row:\n spark {x}\n sql   {y}"
    return None
