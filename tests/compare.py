"""Compare a Spark result with a reference result as multisets of rows (floats with tolerance)."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, float, np.integer, np.floating)):
        f = float(v)
        return None if math.isnan(f) else f
    if hasattr(v, "isoformat"):
        return str(pd.Timestamp(v))
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def _sort_key(row):
    out = []
    for x in row:
        if x is None:
            out.append((1, ""))
        elif isinstance(x, float):
            out.append((0, f"{round(x, 4):+.4f}"))
        else:
            out.append((0, str(x)))
    return out


def rows_of(pdf: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in rec) for rec in pdf.itertuples(index=False, name=None)]
    return sorted(rows, key=_sort_key)


def same_value(a, b, rel: float = 1e-7, abs_tol: float = 1e-6) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_frames(left: pd.DataFrame, right: pd.DataFrame, columns):
    a, b = rows_of(left[list(columns)]), rows_of(right[list(columns)])
    assert len(a) == len(b), f"row counts differ: {len(a)} vs reference {len(b)}"
    bad = [(x, y) for x, y in zip(a, b)
           if len(x) != len(y) or not all(same_value(p, q) for p, q in zip(x, y))]
    assert not bad, f"{len(bad)} rows differ, first: {bad[:3]}"


def assert_same_rows(spark_df, duck_con, sql: str, columns=None):
    columns = columns or spark_df.columns
    assert_same_frames(spark_df.select(*columns).toPandas(), duck_con.execute(sql).df(), columns)
