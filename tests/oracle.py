"""Comparing a Spark result with expected-result SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = ["yellow_trips_2024", "yellow_trips_2023", "yellow_trips_2022", "zone_geom"]


def duck(sql: str, source_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NaT or v is pd.NA:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return v
    if hasattr(v, "item"):
        return v.item()
    return v


def rows_of(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False):
        rows.append(tuple(_norm(v) for v in rec))
    return rows


def _key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def _same(a, b, tol) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(float(a), float(b), rel_tol=tol, abs_tol=tol)
    if isinstance(a, dt.datetime) or isinstance(b, dt.datetime):
        return pd.Timestamp(a) == pd.Timestamp(b)
    if isinstance(a, dt.date) or isinstance(b, dt.date):
        return pd.Timestamp(a).date() == pd.Timestamp(b).date()
    return a == b


def assert_same_rows(spark_df, expected: pd.DataFrame, tol: float = 1e-9, ordered: bool = False) -> None:
    """The Spark result equals the expected rows (as a multiset unless ``ordered``)."""
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = rows_of(got), rows_of(expected)
    assert len(a) == len(b), (len(a), len(b))
    if not ordered:
        a = sorted(a, key=lambda r: tuple(str(_norm(v)) for v in r))
        b = sorted(b, key=lambda r: tuple(str(_norm(v)) for v in r))
    for i, (x, y) in enumerate(zip(a, b)):
        assert len(x) == len(y)
        for j, (u, v) in enumerate(zip(x, y)):
            assert _same(u, v, tol), (i, got.columns[j], x, y)
