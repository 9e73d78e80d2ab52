"""Compare a Spark result with DuckDB SQL over the same snapshot tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["posts", "source_files", "community_list", "post_scores", "post_vectors"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{root}/{t}.parquet'")
    return con


def norm(v, places=6):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        if math.isnan(v):
            return None
        return float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        if pd.isna(v):
            return None
        return v.tz_localize(None).isoformat() if v.tzinfo else v.isoformat()
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x, places)) for k, x in v.items()))
    if isinstance(v, (list, tuple, np.ndarray)):
        if len(v) and isinstance(v[0], tuple) and len(v[0]) == 2 and isinstance(v[0][0], str):
            return tuple(sorted((k, norm(x, places)) for k, x in v))
        return tuple(norm(x, places) for x in v)
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(v):
    if v is None:
        return ""
    if isinstance(v, float):
        return f"{round(v, 3):.3f}"
    if isinstance(v, tuple):
        return "(" + ",".join(_sort_key(x) for x in v) + ")"
    return str(v)


def rows_of(df: pd.DataFrame, cols, places=6):
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(norm(x, places) for x in rec))
    return sorted(out, key=lambda r: tuple(_sort_key(x) for x in r))


def close(x, y, tol=1e-6):
    if isinstance(x, float) or isinstance(y, float):
        if x is None or y is None:
            return x is None and y is None
        return math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(close(a, b, tol) for a, b in zip(x, y))
    return x == y


def spark_rows(sdf):
    """Rows of a Spark result as a pandas frame (maps become sorted pairs)."""
    rows = [r.asDict(recursive=True) for r in sdf.collect()]
    return pd.DataFrame(rows, columns=sdf.columns)


def assert_matches(sdf, sql: str, root: str, places: int = 6):
    got = spark_rows(sdf)
    cur = duck(root).execute(sql)
    names = [d[0] for d in cur.description]
    want = pd.DataFrame(cur.fetchall(), columns=names)
    cols = list(sdf.columns)
    missing = [c for c in cols if c not in want.columns]
    assert not missing, f"oracle lacks columns {missing}"
    a, b = rows_of(got, cols, places), rows_of(want, cols, places)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs oracle {len(b)}"
    bad = [(x, y) for x, y in zip(a, b) if not close(x, y)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
