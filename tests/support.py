"""Helpers for comparing a Spark result with DuckDB SQL or with expected rows."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

TABLE_NAMES = ("trade_log", "feed_frames", "raw_records", "mirror_records", "bar_records",
               "partial_bars")


def data_root() -> str:
    """Folder holding sf0.001, sf0.01, sf0.1 and odd (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


def data_dir(name: str) -> str:
    return os.path.join(data_root(), name)


def duckdb_rows(base_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    """Normalise a cell so Spark and DuckDB values compare by meaning."""
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        return ("dec", value.normalize() if value != 0 else decimal.Decimal(0))
    if isinstance(value, float):
        if math.isnan(value):
            return ("nan",)
        return ("f", float(f"{value:.9g}"))
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", value)
    if isinstance(value, (bytes, bytearray, memoryview)):
        return ("b", bytes(value))
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, int):
        return value
    return value


def normalised(rows) -> Counter:
    return Counter(tuple(norm(v) for v in row) for row in rows)


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, [tuple(r) for r in df.collect()]


def assert_same_rows(df, base_dir: str, sql: str, float_cols: tuple[str, ...] = ()):
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(base_dir, sql)
    assert s_cols == d_cols, (s_cols, d_cols)
    left, right = normalised(s_rows), normalised(d_rows)
    if left != right and _close_enough(s_rows, d_rows):
        return
    if left != right:
        only_s = list((left - right).elements())[:5]
        only_d = list((right - left).elements())[:5]
        raise AssertionError(f"{sum((left - right).values())} rows only in Spark, e.g. {only_s}; "
                             f"{sum((right - left).values())} only in DuckDB, e.g. {only_d}")


def assert_same_frames(left_df, right_df):
    """Two Spark results hold the same rows (as multisets), compared on the driver.

    Only for the small tables the tests use.
    """
    assert left_df.columns == right_df.columns, (left_df.columns, right_df.columns)
    left, right = normalised(left_df.collect()), normalised(right_df.collect())
    if left != right:
        raise AssertionError(f"only left: {list((left - right).elements())[:5]}; "
                             f"only right: {list((right - left).elements())[:5]}")


def _split(row):
    exact = tuple(norm(v) for v in row if not isinstance(v, float))
    approx = tuple(v for v in row if isinstance(v, float))
    return exact, approx


def _close_enough(a_rows, b_rows, rel=1e-7) -> bool:
    """Rows equal in their non-float cells and within ``rel`` in their float cells."""
    if len(a_rows) != len(b_rows):
        return False
    a = sorted((_split(r) for r in a_rows), key=lambda x: repr(x[0]))
    b = sorted((_split(r) for r in b_rows), key=lambda x: repr(x[0]))
    for (ea, fa), (eb, fb) in zip(a, b):
        if ea != eb or len(fa) != len(fb):
            return False
        if not all(math.isclose(x, y, rel_tol=rel, abs_tol=1e-9) for x, y in zip(fa, fb)):
            return False
    return True
