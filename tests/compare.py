"""Order-insensitive comparison of result tables, with a float tolerance."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["ratings", "movie_lines", "rating_lines"]


def run_duckdb(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if x is None else (1, round(x, 6) if isinstance(x, float) else x) for x in row)


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return sorted(out, key=lambda r: tuple(str(k) for k in _key(r)))


def _close(a, b, tol: float) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same_rows(spark_df: pd.DataFrame, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    assert list(spark_df.columns) == list(expected.columns), (list(spark_df.columns), list(expected.columns))
    assert len(spark_df) == len(expected), (len(spark_df), len(expected))
    cols = list(expected.columns)
    got, want = _rows(spark_df, cols), _rows(expected, cols)
    for g, w in zip(got, want):
        assert all(_close(x, y, tol) for x, y in zip(g, w)), f"{g} != {w}"
