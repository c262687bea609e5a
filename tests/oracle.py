"""Comparing a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = (
    "txn_export", "txn_summary_export", "txn_feed_export", "export_lines", "saved_views", "search_requests", "stores",
)


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_result(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.9g}")
    if isinstance(v, pd.Timestamp):
        return None if pd.isna(v) else v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT or v is pd.NA:
        return None
    if hasattr(v, "isoformat") and not isinstance(v, str):
        import datetime as _dt
        if isinstance(v, _dt.datetime):
            return v.replace(tzinfo=None)
        if isinstance(v, _dt.date):
            return _dt.datetime(v.year, v.month, v.day)
    if isinstance(v, int) and not isinstance(v, bool):
        return float(f"{float(v):.9g}")
    return v


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(x) for x in r) for r in records), key=lambda t: tuple((x is None, str(x)) for x in t))


def spark_rows(df) -> list[tuple]:
    return rows_of([tuple(r) for r in df.collect()])


def duck_rows(pdf: pd.DataFrame) -> list[tuple]:
    return rows_of(pdf.astype(object).where(pdf.notna(), None).itertuples(index=False, name=None))


def close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-6, abs_tol=1e-6)
    return a == b


def assert_same(spark_df, tables_dir: str, sql: str) -> None:
    """Spark and DuckDB agree as multisets of rows (floats to ~7 significant digits)."""
    reference = duckdb_result(tables_dir, sql)
    assert list(spark_df.columns) == list(reference.columns)
    expected = duck_rows(reference)
    got = spark_rows(spark_df)
    assert len(got) == len(expected), f"row count {len(got)} != {len(expected)}"
    for g, e in zip(got, expected):
        assert len(g) == len(e) and all(close(x, y) for x, y in zip(g, e)), f"{g} != {e}"
