"""Row-set comparison of a Spark result with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(root: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, _dt.date) and not isinstance(v, _dt.datetime):
        return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.replace(tzinfo=None) if hasattr(v, "tzinfo") else v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    rows = [tuple(_norm(v) for v in r) for r in df[cols].itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tol, abs_tol=tol)
    if hasattr(a, "date") and hasattr(b, "date") and not isinstance(a, str):
        return a == b
    return a == b


def diff(spark_df, root: str, sql: str, key: list[str] | None = None, tol: float = 1e-6,
         limit: int = 5) -> list[str]:
    """Differences between the Spark rows and the SQL rows (empty when equal).

    Rows are matched on ``key`` when given (every column otherwise) after
    sorting; floats compare within ``tol``.
    """
    left = spark_df.toPandas()
    right = duckdb_frame(root, sql)
    cols = list(left.columns)
    missing = [c for c in cols if c not in right.columns]
    if missing:
        return [f"reference lacks columns {missing}"]
    problems = []
    if len(left) != len(right):
        problems.append(f"row count {len(left)} != {len(right)}")
    if key:
        lmap = {tuple(_norm(v) for v in k): tuple(_norm(v) for v in row)
                for k, row in zip(left[key].itertuples(index=False, name=None),
                                  left[cols].itertuples(index=False, name=None))}
        rmap = {tuple(_norm(v) for v in k): tuple(_norm(v) for v in row)
                for k, row in zip(right[key].itertuples(index=False, name=None),
                                  right[cols].itertuples(index=False, name=None))}
        for k in sorted(set(lmap) | set(rmap), key=str):
            a, b = lmap.get(k), rmap.get(k)
            if a is None or b is None or not _close(a, b, tol):
                problems.append(f"key {k}: spark={a} reference={b}")
                if len(problems) > limit:
                    break
        return problems
    la, ra = _rows(left, cols), _rows(right, cols)
    for a, b in zip(la, ra):
        if not _close(a, b, tol):
            problems.append(f"spark={a} reference={b}")
            if len(problems) > limit:
                break
    return problems
