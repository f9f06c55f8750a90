"""Comparing a Spark query with reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ("review_messages", "scoring_answers", "product_catalog", "review_store", "alert_store")


def run_sql(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _normal(value):
    if value is None or value is pd.NA:
        return None
    if isinstance(value, np.generic):
        value = value.item()
    if isinstance(value, float) and math.isnan(value):
        return None
    if isinstance(value, dt.date) and not isinstance(value, dt.datetime):
        value = pd.Timestamp(value)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is None:
            value = value.tz_localize("UTC")
        return int(value.value // 1000)
    if hasattr(value, "isoformat") and hasattr(value, "year") and hasattr(value, "hour"):
        ts = pd.Timestamp(value)
        if ts.tzinfo is None:
            ts = ts.tz_localize("UTC")
        return int(ts.value // 1000)
    if hasattr(value, "tolist"):
        return tuple(_normal(v) for v in value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(_normal(v) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, (int,)):
        return int(value)
    if isinstance(value, float) and value == int(value) and abs(value) < 2**53:
        return float(value)
    return value


def rows(frame: pd.DataFrame, columns: list[str]) -> list[tuple]:
    frame = frame[columns]
    out = []
    for rec in frame.itertuples(index=False, name=None):
        out.append(tuple(_normal(v) for v in rec))
    return out


def _key(row: tuple) -> tuple:
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def diff(actual: list[tuple], expected: list[tuple], rel: float = 0.0) -> list[str]:
    """Multiset difference with optional relative tolerance on floats."""
    a = sorted(actual, key=_key)
    e = sorted(expected, key=_key)
    problems = []
    if len(a) != len(e):
        problems.append(f"row count {len(a)} != {len(e)}")
    for x, y in zip(a, e):
        if x == y:
            continue
        if rel and len(x) == len(y) and all(
            u == v or (isinstance(u, float) and isinstance(v, float) and math.isclose(u, v, rel_tol=rel))
            for u, v in zip(x, y)
        ):
            continue
        problems.append(f"{x} != {y}")
        if len(problems) > 5:
            break
    return problems


def spark_rows(df, columns: list[str] | None = None) -> list[tuple]:
    columns = columns or df.columns
    return rows(df.select(*columns).toPandas(), columns)
