"""Helpers to compare query results with a reference engine."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd

TABLES = (
    "sender_frames", "receiver_frames", "tap_frames", "generator_log", "capture_lines", "traces", "testbed_hosts",
)


def duckdb_connection(folder: str):
    """A DuckDB connection with the campaign tables of ``folder`` as views."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, (np.floating,)):
        return None if np.isnan(v) else float(v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo is None else v.tz_convert("UTC").tz_localize(None)
    return v


def _sort_key(row, float_digits):
    key = []
    for v in row:
        if v is None:
            key.append((0, ""))
        elif isinstance(v, float) and v.is_integer() and abs(v) < 2**53:
            key.append((1, int(v)))
        elif isinstance(v, float):
            key.append((1, float(f"{v:.{float_digits}g}") if math.isfinite(v) else v))
        elif isinstance(v, int) and not isinstance(v, bool):
            key.append((1, v))
        else:
            key.append((2, str(v)))
    return key


def compare_frames(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9, atol: float = 1e-9,
                   float_digits: int = 13) -> list[str]:
    """Differences between two results as a multiset of rows (empty when they agree)."""
    problems = []
    if sorted(got.columns) != sorted(want.columns):
        return [f"columns differ: {list(got.columns)} vs {list(want.columns)}"]
    cols = list(want.columns)
    g = [tuple(_norm_value(v) for v in r) for r in got[cols].itertuples(index=False, name=None)]
    w = [tuple(_norm_value(v) for v in r) for r in want[cols].itertuples(index=False, name=None)]
    if len(g) != len(w):
        problems.append(f"row counts differ: {len(g)} vs {len(w)}")
    g.sort(key=lambda r: _sort_key(r, float_digits))
    w.sort(key=lambda r: _sort_key(r, float_digits))
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            if x is None or y is None:
                if x is not y and not (x is None and y is None):
                    problems.append(f"{c}: {x!r} vs {y!r} in {a} / {b}")
                    break
            elif isinstance(x, float) or isinstance(y, float):
                if not (x == y or math.isclose(float(x), float(y), rel_tol=rtol, abs_tol=atol)):
                    problems.append(f"{c}: {x!r} vs {y!r} in {a} / {b}")
                    break
            elif x != y:
                problems.append(f"{c}: {x!r} vs {y!r} in {a} / {b}")
                break
        if len(problems) > 10:
            break
    return problems
