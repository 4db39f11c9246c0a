"""Compare a Spark result with a DuckDB query over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["cell_samples", "cells", "upload_files", "training_jobs", "run_reports", "forecast_requests"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6)) if isinstance(v, float) else (1, str(v)) for v in row)


def mismatch(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-6, abs_: float = 1e-9) -> str | None:
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} != {list(want.columns)}"
    if len(got) != len(want):
        return f"rows {len(got)} != {len(want)}"
    a = sorted((tuple(_norm(v) for v in r) for r in got.itertuples(index=False)), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in want.itertuples(index=False)), key=_key)
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if u is None and v is None:
                continue
            if isinstance(u, float) or isinstance(v, float):
                if u is None or v is None:
                    return f"{x} != {y}"
                if not (math.isclose(float(u), float(v), rel_tol=rel, abs_tol=abs_) or u == v):
                    return f"{x} != {y}"
            elif u != v:
                return f"{x} != {y}"
    return None
