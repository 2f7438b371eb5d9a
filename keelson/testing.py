"""Comparing query results with expected results (for tests).

Rows are compared as multisets after normalising values: floats rounded
to a number of significant digits (and
values below 1e-9 to zero), arrays to tuples, timestamps to UTC
ISO text, so results from Spark and from DuckDB compare equal when they
agree.
"""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import numpy as np
import pandas as pd


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) or isinstance(v, np.floating):
        f = float(v)
        if math.isnan(f):
            return "nan"
        if abs(f) < 1e-9:
            return 0.0
        return float(f"{f:.{digits}g}")
    if isinstance(v, (bool, np.bool_)):
        return bool(v)
    if isinstance(v, (int, np.integer)):
        return int(v)
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if v is pd.NaT:
        return None
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def normalise(rows, columns: list[str], digits: int = 9) -> Counter:
    out = Counter()
    for r in rows:
        out[tuple(_norm(r[c], digits) for c in columns)] += 1
    return out


def spark_rows(df) -> list[dict]:
    return [r.asDict() for r in df.collect()]


def duckdb_rows(con, sql: str) -> list[dict]:
    rel = con.sql(sql)
    cols = rel.columns
    return [dict(zip(cols, t)) for t in rel.fetchall()], cols


def compare(spark_df, con, sql: str, digits: int = 9) -> tuple[bool, str]:
    """(equal, message) for a Spark DataFrame against a DuckDB query."""
    s_rows = spark_rows(spark_df)
    d_rows, d_cols = duckdb_rows(con, sql)
    cols = list(spark_df.columns)
    missing = [c for c in cols if c not in d_cols]
    if missing:
        return False, f"expected result lacks columns {missing}"
    a = normalise(s_rows, cols, digits)
    b = normalise(d_rows, cols, digits)
    if a == b:
        return True, f"{sum(a.values())} rows equal"
    only_a = list((a - b).elements())[:3]
    only_b = list((b - a).elements())[:3]
    return False, (f"spark {sum(a.values())} rows, expected {sum(b.values())} rows; "
                   f"only in spark {only_a}; only in expected {only_b}")


def duckdb_with_tables(data_dir: str, names: list[str]):
    """A DuckDB connection with each named Parquet table registered as a view."""
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for n in names:
        con.execute(f"CREATE VIEW {n} AS SELECT * FROM read_parquet('{data_dir}/{n}.parquet')")
    return con
