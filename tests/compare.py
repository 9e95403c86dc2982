"""The landed test tables, and comparison of a Spark result with a DuckDB result over them."""

from __future__ import annotations

import math
import os
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ["delivery_orders", "order_csv_lines", "listing_pulls", "predict_requests", "service_areas"]


def data_dir() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


def duck_for(base: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{base}/{t}.parquet'")
    return con


def _norm(v):
    if v is None or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return abs(float(a) - float(b)) <= max(abs_, rel * max(abs(float(a)), abs(float(b))))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        return str(pd.Timestamp(a)) == str(pd.Timestamp(b))
    return str(a) == str(b)


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row):
    return tuple((0, "") if v is None else (1, str(v)) for v in row)


def diff_frames(got: pd.DataFrame, want: pd.DataFrame, columns: list[str] | None = None,
                rel: float = 1e-9, limit: int = 5) -> list[str]:
    """Differences between two results compared as multisets of rows."""
    columns = columns or list(want.columns)
    problems = []
    missing = [c for c in columns if c not in got.columns]
    if missing:
        return [f"missing columns {missing}"]
    a = sorted(rows_of(got, columns), key=_key)
    b = sorted(rows_of(want, columns), key=_key)
    if len(a) != len(b):
        problems.append(f"row count {len(a)} != {len(b)}")
    for x, y in zip(a, b):
        if not all(_close(p, q, rel) for p, q in zip(x, y)):
            problems.append(f"got {x} want {y}")
            if len(problems) >= limit:
                break
    return problems
