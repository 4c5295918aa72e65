"""Comparing a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
import datetime as dt
import decimal

import duckdb
import pandas as pd

TABLES = ("post_files", "tick_files", "quote_responses", "submission_polls", "bucket_notices", "job_runs",
          "snapshot_items", "run_writes")


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 9)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist())
    return v


def rows_of_spark(df) -> list[tuple]:
    pdf = df.toPandas()
    return sorted((tuple(_norm(v) for v in r) for r in pdf.itertuples(index=False)), key=repr)


def rows_of_sql(con, sql: str) -> list[tuple]:
    pdf = con.execute(sql).df()
    return sorted((tuple(_norm(None if (not isinstance(v, (list, tuple)) and not hasattr(v, 'tolist') and pd.isna(v)) else v)
                         for v in r) for r in pdf.itertuples(index=False)), key=repr)


def rel_close(a, b, tol=1e-9) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= tol * max(1.0, abs(a), abs(b))
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(rel_close(x, y, tol) for x, y in zip(a, b))
    return a == b


def assert_same(spark_rows: list[tuple], sql_rows: list[tuple]) -> None:
    assert len(spark_rows) == len(sql_rows), f"{len(spark_rows)} rows from Spark, {len(sql_rows)} from SQL"
    bad = [(a, b) for a, b in zip(spark_rows, sql_rows) if not rel_close(a, b)]
    assert not bad, f"{len(bad)} rows differ, first: {bad[0]}"
