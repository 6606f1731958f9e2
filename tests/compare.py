"""Helpers to compare a Spark result with a DuckDB result, order-insensitively."""

import datetime as dt
import math

import duckdb
import pandas as pd

FEEDS = ["circuits", "constructors", "drivers", "races", "results", "lap_times", "pit_stops", "qualifying"]


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{folder}/{name}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if isinstance(v, (dt.date, pd.Timestamp)):
        return pd.Timestamp(v).isoformat()
    if isinstance(v, float):
        return round(v, 6)
    if hasattr(v, "item"):
        v = v.item()
        return round(v, 6) if isinstance(v, float) else v
    return v


def rows(df: pd.DataFrame, columns) -> list[tuple]:
    out = [tuple(_norm(v) for v in rec) for rec in df[list(columns)].itertuples(index=False, name=None)]
    return sorted(out, key=lambda t: tuple((x is None, str(x)) for x in t))


def assert_same(spark_df, expected: pd.DataFrame, rel=1e-9):
    got = spark_df.toPandas()
    cols = list(got.columns)
    a, b = rows(got, cols), rows(expected, cols)
    assert len(a) == len(b), f"row counts differ: {len(a)} vs {len(b)}"
    for x, y in zip(a, b):
        for u, v in zip(x, y):
            if isinstance(u, float) and isinstance(v, (float, int)):
                assert math.isclose(u, v, rel_tol=rel, abs_tol=1e-6), (x, y)
            else:
                assert u == v, (x, y)
