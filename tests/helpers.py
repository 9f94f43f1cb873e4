"""Comparison helpers: DuckDB views over the landed tables and tolerant frame equality."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["customer_records", "record_batches", "markets", "campaigns"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """DuckDB connection with each landed table as a view of its name."""
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def assert_frames_match(actual: pd.DataFrame, expected: pd.DataFrame, key=None,
                        rel=1e-9, abs_tol=1e-6):
    """Same columns and rows (sorted by ``key``), doubles within tolerance."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    key = list(key or actual.columns)
    a = actual.sort_values(key, na_position="first").reset_index(drop=True)
    e = expected.sort_values(key, na_position="first").reset_index(drop=True)
    for col in a.columns:
        for i, (x, y) in enumerate(zip(a[col].tolist(), e[col].tolist())):
            if _missing(x) and _missing(y):
                continue
            assert not (_missing(x) or _missing(y)), (col, i, x, y)
            if isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (col, i, x, y)
            else:
                assert _norm(x) == _norm(y), (col, i, x, y)


def _missing(v) -> bool:
    if v is None:
        return True
    try:
        return bool(pd.isna(v))
    except (TypeError, ValueError):
        return False


def _norm(v):
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, datetime.date) and not isinstance(v, datetime.datetime):
        return datetime.datetime(v.year, v.month, v.day)
    return v


def check_against_sql(spark_df, sql: str, data_dir: str, key=None, **tol):
    expected = duck(data_dir).sql(sql).df()
    actual = spark_df.toPandas()
    assert_frames_match(actual, expected, key, **tol)
    return actual
