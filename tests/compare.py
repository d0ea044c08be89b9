"""Compare a Spark result with a DuckDB result as multisets of rows."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

from conftest import TABLES


def duckdb_result(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.sql("SET TimeZone = 'UTC'")
    for table in TABLES:
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM '{folder}/{table}.parquet'")
    return con.sql(sql).df()


def _norm(value, digits: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, digits)
    if hasattr(value, "item"):
        return _norm(value.item(), digits)
    if isinstance(value, pd.Timestamp):
        return value.tz_convert("UTC").value if value.tzinfo else value.value
    return value


def _rows(df: pd.DataFrame, digits: int) -> list[tuple]:
    rows = []
    for rec in df.astype(object).where(pd.notna(df), None).itertuples(index=False):
        rows.append(tuple(_norm(v, digits) for v in rec))
    return sorted(rows, key=lambda r: tuple((v is None, str(v)) for v in r))


def assert_same_rows(spark_df, expected: pd.DataFrame, digits: int = 6) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    a, b = _rows(got, digits), _rows(expected, digits)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    mismatches = [(x, y) for x, y in zip(a, b) if x != y]
    assert not mismatches, f"{len(mismatches)} rows differ, first: {mismatches[:3]}"
