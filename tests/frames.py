"""Order-insensitive comparison of two result tables, with a float tolerance."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd


def _normalize(df: pd.DataFrame) -> pd.DataFrame:
    df = df.copy()
    for c in df.columns:
        if isinstance(df[c].dtype, pd.DatetimeTZDtype):
            df[c] = df[c].dt.tz_convert("UTC").dt.tz_localize(None)
        if df[c].dtype == object:
            df[c] = df[c].map(lambda v: tuple(v) if isinstance(v, (list, np.ndarray)) else v)
            # Spark gives dates as such, DuckDB as time stamps.
            df[c] = df[c].map(lambda v: pd.Timestamp(v) if type(v) is dt.date else v)
    return df


def _sort_key(df: pd.DataFrame) -> list[str]:
    exact = [c for c in df.columns
             if df[c].dtype == object or str(df[c].dtype).startswith(("int", "Int", "bool", "date", "datetime"))]
    return exact or list(df.columns)


def table_difference(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-9) -> str | None:
    """None when both tables hold the same rows (in any order), else the first difference."""
    got, want = _normalize(got), _normalize(want)
    if list(got.columns) != list(want.columns):
        return f"columns {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"rows {len(got)} vs {len(want)}"
    key = _sort_key(got)
    got = got.sort_values(key, na_position="last").reset_index(drop=True)
    want = want.sort_values(key, na_position="last").reset_index(drop=True)
    for c in got.columns:
        x, y = got[c], want[c]
        if pd.api.types.is_float_dtype(x) or pd.api.types.is_float_dtype(y):
            xv = pd.to_numeric(x, errors="coerce").to_numpy(float)
            yv = pd.to_numeric(y, errors="coerce").to_numpy(float)
            bad = ~((np.isnan(xv) & np.isnan(yv)) | np.isclose(xv, yv, rtol=rtol, atol=atol))
            if bad.any():
                i = int(np.flatnonzero(bad)[0])
                return f"column {c} row {i}: {xv[i]} vs {yv[i]} ({int(bad.sum())} differ)"
        else:
            xs = x.astype(object).where(x.notna(), None).tolist()
            ys = y.astype(object).where(y.notna(), None).tolist()
            for i, (p, q) in enumerate(zip(xs, ys)):
                if p != q:
                    return f"column {c} row {i}: {p!r} vs {q!r}"
    return None
