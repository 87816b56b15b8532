"""Run reference SQL in DuckDB over the same Parquet tables and compare with Spark results."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import numpy as np
import pandas as pd


def duckdb_frame(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(source_dir, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = pd.DataFrame(index=range(len(df)))
    for c in df.columns:
        s = df[c].reset_index(drop=True)
        if pd.api.types.is_datetime64_any_dtype(s):
            s = s.astype("datetime64[us]").astype("int64").where(s.notna(), None)
            s = s.astype("object")
        elif pd.api.types.is_bool_dtype(s):
            s = s.astype("object")
        elif pd.api.types.is_numeric_dtype(s):
            s = s.astype("float64")
        else:
            s = s.astype("object")
        out[c] = s
    return out


def _key(v):
    if v is None or (isinstance(v, float) and math.isnan(v)):
        return (0, "")
    if isinstance(v, (int, float, np.floating, np.integer)):
        return (1, round(float(v), 6))
    return (2, str(v))


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, rel: float = 1e-6,
                        abs_tol: float = 1e-6, ordered: bool = False) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"rows {len(actual)} != {len(expected)}"
    a, e = _normalise(actual), _normalise(expected)
    cols = list(a.columns)
    if not ordered:
        a = a.iloc[sorted(range(len(a)), key=lambda i: [_key(a.iloc[i][c]) for c in cols])].reset_index(drop=True)
        e = e.iloc[sorted(range(len(e)), key=lambda i: [_key(e.iloc[i][c]) for c in cols])].reset_index(drop=True)
    for c in cols:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            xn = x is None or (isinstance(x, float) and math.isnan(x))
            yn = y is None or (isinstance(y, float) and math.isnan(y))
            assert xn == yn, f"column {c} row {i}: {x!r} vs {y!r}"
            if xn:
                continue
            if isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), f"column {c} row {i}: {x!r} vs {y!r}"
            else:
                assert x == y, f"column {c} row {i}: {x!r} vs {y!r}"


def check_against_sql(df, sql: str, source_dir: str, ordered: bool = False, **tol) -> pd.DataFrame:
    actual = df.toPandas()
    expected = duckdb_frame(sql, source_dir)
    assert_frames_match(actual, expected, ordered=ordered, **tol)
    return actual
