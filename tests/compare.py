"""Compare a Spark result with the same result stated in SQL and run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = [
    "loan_applications", "intake_lines", "outcome_updates", "decision_log", "code_book", "tuning_grid", "embeddings",
]


def duckdb_result(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, 9)
    if hasattr(value, "tolist"):
        return _normalize(value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_normalize(v) for v in value)
    if isinstance(value, pd.Timestamp):
        return value.tz_localize(None) if value.tzinfo is not None else value
    if value is pd.NaT:
        return None
    return value


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in df[columns].itertuples(index=False, name=None):
        row = []
        for v in rec:
            if v is not None and not isinstance(v, (list, tuple, str)) and not hasattr(v, "tolist"):
                try:
                    if pd.isna(v):
                        v = None
                except (TypeError, ValueError):
                    pass
            row.append(_normalize(v))
        out.append(tuple(row))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9) -> None:
    """Same column names, same row multiset; floats equal within `tol`."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns) or sorted(got.columns) == sorted(expected.columns), (
        list(got.columns), list(expected.columns))
    columns = list(got.columns)
    a, b = _rows(got, columns), _rows(expected, columns)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} sql {len(b)}"
    for ra, rb in zip(a, b):
        for col, x, y in zip(columns, ra, rb):
            if isinstance(x, float) and isinstance(y, float):
                assert abs(x - y) <= tol * max(1.0, abs(y)), (col, ra, rb)
            elif isinstance(x, float) or isinstance(y, float):
                assert x == y or (x is not None and y is not None and abs(float(x) - float(y)) <= tol), (col, ra, rb)
            else:
                assert x == y, (col, ra, rb)
