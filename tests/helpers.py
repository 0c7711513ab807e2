"""Shared helpers: a DuckDB connection over a table folder and frame comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

LANDED_TABLES = [
    "crypto_klines", "commodity_bars", "news_articles", "trade_messages",
    "run_events", "task_log", "feed_cursors", "featured_articles",
]


def data_dir(name: str) -> str:
    """A scale folder (sf0.001, sf0.01, sf0.1, odd) under TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in LANDED_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


def duck_frame(root: str, sql: str) -> pd.DataFrame:
    return duck(root).execute(sql).df()


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return v
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_localize(None) if v.tzinfo is not None else v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rows_of(frame: pd.DataFrame, columns) -> list[tuple]:
    out = []
    for rec in frame[list(columns)].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, columns, rel: float = 1e-9):
    """Multiset equality of the given columns, floats within ``rel``."""
    a = sorted(rows_of(actual, columns), key=_sort_key)
    e = sorted(rows_of(expected, columns), key=_sort_key)
    assert len(a) == len(e), f"row counts differ: {len(a)} != {len(e)}"
    for ra, re_ in zip(a, e):
        for col, va, ve in zip(columns, ra, re_):
            if isinstance(va, float) or isinstance(ve, float):
                if va is None or ve is None:
                    assert va is None and ve is None, (col, ra, re_)
                else:
                    assert math.isclose(float(va), float(ve), rel_tol=rel, abs_tol=1e-12), (col, ra, re_)
            else:
                assert va == ve, (col, ra, re_)
