"""Helpers of the tests: DuckDB over the parquet tables and frame comparison."""

from __future__ import annotations

import glob
import os

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB with every parquet table of ``data_dir`` as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalise(pdf: pd.DataFrame) -> pd.DataFrame:
    out = pdf.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None).astype("datetime64[us]")
        elif pd.api.types.is_datetime64_any_dtype(s):
            out[c] = s.astype("datetime64[us]")
        elif s.dtype == object and len(s.dropna()) and hasattr(s.dropna().iloc[0], "year") \
                and not isinstance(s.dropna().iloc[0], str):
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def _text(v):
    if v is None or (np.isscalar(v) and pd.isna(v)) or v is pd.NA or v is pd.NaT:
        return None
    return str(v)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str], atol: float = 1e-9,
                     rel: float = 1e-9, columns: list[str] | None = None) -> None:
    """Same set of keys and equal values per key (floats within tolerance, NULLs equal)."""
    columns = columns or list(expected.columns)
    a = _normalise(actual[columns]).sort_values(key).reset_index(drop=True)
    e = _normalise(expected[columns]).sort_values(key).reset_index(drop=True)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    dup = a.duplicated(subset=key).sum()
    assert dup == 0, f"{dup} repeated keys"
    for k in key:
        mism = (a[k].astype(str) != e[k].astype(str)).sum()
        assert mism == 0, f"key column {k}: {mism} rows differ"
    for c in columns:
        if c in key:
            continue
        x, y = a[c], e[c]
        if pd.api.types.is_numeric_dtype(x) and pd.api.types.is_numeric_dtype(y) and not (
                pd.api.types.is_bool_dtype(x) or pd.api.types.is_bool_dtype(y)):
            xv, yv = x.astype(float).to_numpy(), y.astype(float).to_numpy()
            both_nan = np.isnan(xv) & np.isnan(yv)
            close = np.isclose(xv, yv, atol=atol, rtol=rel) | both_nan
            bad = np.where(~close)[0]
            assert len(bad) == 0, (f"column {c}: {len(bad)} rows differ, e.g.\n"
                                   f"{pd.concat([a.loc[bad[:5], key], x[bad[:5]], y[bad[:5]]], axis=1)}")
        else:
            xs = x.astype(object).map(_text)
            ys = y.astype(object).map(_text)
            bad = np.where(~((xs == ys) | (xs.isna() & ys.isna())))[0]
            assert len(bad) == 0, (f"column {c}: {len(bad)} rows differ, e.g.\n"
                                   f"{pd.concat([a.loc[bad[:5], key], x[bad[:5]], y[bad[:5]]], axis=1)}")
