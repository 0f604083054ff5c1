"""Comparison helpers: a Spark result against a DuckDB statement."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import duckdb
import pandas as pd

TABLES = [
    "observations",
    "static_fields",
    "static_arrays",
    "archives",
    "station_payloads",
    "model_forecasts",
    "run_logs",
    "checkpoints",
    "result_files",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.execute(f"SET temp_directory = '{tempfile.mkdtemp(prefix='gridcast-duck-')}'")
    con.execute("SET max_temp_directory_size = '4GB'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            s = pd.to_datetime(out[c], utc=True)
            out[c] = s.dt.tz_localize(None).astype("datetime64[us]")
    return out


def frames_equal(actual: pd.DataFrame, expected: pd.DataFrame, keys: list[str] | None = None, tol: float = 1e-6):
    """Assert two result frames hold the same rows (order-free, tolerant floats)."""
    a, e = _norm(actual), _norm(expected)
    assert list(a.columns) == list(e.columns), (list(a.columns), list(e.columns))
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    sort = keys or list(a.columns)
    a = a.sort_values(sort, kind="mergesort", na_position="first").reset_index(drop=True)
    e = e.sort_values(sort, kind="mergesort", na_position="first").reset_index(drop=True)
    for c in a.columns:
        for idx, (x, y) in enumerate(zip(a[c].tolist(), e[c].tolist())):
            if _isnull(x) and _isnull(y):
                continue
            if isinstance(x, float) or isinstance(y, float):
                assert not _isnull(x) and not _isnull(y), (c, idx, x, y)
                if math.isinf(x) or math.isinf(y):
                    assert x == y, (c, idx, x, y)
                else:
                    assert math.isclose(float(x), float(y), rel_tol=tol, abs_tol=tol), (c, idx, x, y)
            elif isinstance(x, (datetime.date, pd.Timestamp)) or isinstance(y, (datetime.date, pd.Timestamp)):
                assert pd.Timestamp(x) == pd.Timestamp(y), (c, idx, x, y)
            else:
                assert x == y, (c, idx, x, y)


def _isnull(x) -> bool:
    if x is None:
        return True
    try:
        return bool(pd.isna(x))
    except (TypeError, ValueError):
        return False


def check_against_sql(spark_df, sql: str, base_dir: str, keys: list[str] | None = None, tol: float = 1e-6):
    actual = spark_df.toPandas()
    # toPandas renders instants as wall-clock times of the session time zone.
    tz = spark_df.sparkSession.conf.get("spark.sql.session.timeZone")
    for c in actual.columns:
        if pd.api.types.is_datetime64_any_dtype(actual[c]) and actual[c].dt.tz is None and tz not in ("UTC", "Z"):
            actual[c] = actual[c].dt.tz_localize(tz).dt.tz_convert("UTC").dt.tz_localize(None)
    expected = duck(base_dir).execute(sql).df()
    expected.columns = list(actual.columns)
    frames_equal(actual, expected, keys, tol)
    return actual
